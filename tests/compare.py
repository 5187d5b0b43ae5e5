"""Order-insensitive assertions for comparing a DataFrame with expected rows."""

import math
import pathlib

import duckdb
from pyspark.sql import functions as F

from tests.awkward import SCHEMAS


def collect_rows(df):
    """Collect rows as dicts via Arrow, which preserves naive timestamps in any time zone."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_normalize_value, value))


def _sort_rows(rows, columns):
    tuples = [
        tuple(_normalize_value(row[column]) for column in columns) for row in rows
    ]
    return sorted(
        tuples, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df, expected, ignore=()):
    """Assert that ``df`` has exactly the expected rows, comparing its columns except ``ignore``."""
    columns = df.drop(*ignore).columns
    actual_rows = _sort_rows(collect_rows(df.drop(*ignore)), columns)
    expected_rows = _sort_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n got {actual_row!r:.900}\nwant {expected_row!r:.900}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def assert_matches_sql(df, query, site):
    """Assert that ``df`` matches the non-empty result of a DuckDB query on the site's tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(f"CREATE VIEW {table} AS FROM '{site}/{table}.parquet'")
        relation = connection.sql(query)
        columns = relation.columns
        rows = relation.fetchall()
    assert rows and df.columns == list(columns)
    assert_rows_equal(df, [dict(zip(columns, row)) for row in rows])


def assert_result_schema(df, job):
    """The frame has the columns and types that ``result_columns.txt`` lists for the job."""
    lines = (
        pathlib.Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    )
    expected_schemas = dict(line.split(": ", 1) for line in lines)
    assert ", ".join(" ".join(column) for column in df.dtypes) == expected_schemas[job]


def mask_generated_answers(outcomes):
    """Null out successful answers, since their wording depends on the generator."""
    return outcomes.withColumn(
        "answer", F.when(F.col("status") != "ok", F.col("answer"))
    )
