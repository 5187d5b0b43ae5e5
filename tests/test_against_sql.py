"""Tests that jobs with a reference SQL query return the same rows as DuckDB."""

import pytest

from chartloom.cli import discover_jobs
from chartloom.queries import duckdb_sql
from tests.compare import assert_matches_sql

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for name, statement in vars(duckdb_sql).items()
    if name.endswith("_SQL")
}
# These jobs need boilerplate sentences or long duplicated passages, which the edge-case site lacks.
SAMPLE_SITE_JOBS = ("cloned_passages", "unlisted_terms")


@pytest.mark.parametrize("name", SAMPLE_SITE_JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample, name):
    site_dir = sample("sf0.001")
    assert_matches_sql(
        discover_jobs()[name](spark, site_dir), SQL_STATEMENTS[name], site_dir
    )
