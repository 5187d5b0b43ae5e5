"""Small corpus fixtures for testing the corpus operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    """row_key document salt salts row digest kept score evidence size position
    fingerprint n_words base_failed clean_text depleted notices usage spans strict_spans label host
    lines ids shard group content target positions _rank""".split()
)


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory):
    """Factory that round-trips rows through Parquet files and adds conflicting columns."""

    def build_df(rows, schema=corpus.DOCUMENT_SCHEMA, files=3):
        table_dir = tmp_path_factory.mktemp("corpus")
        for file_index in range(files):
            file_rows = [
                dict(zip(schema.names, row)) for row in rows[file_index::files]
            ]
            pq.write_table(
                pa.Table.from_pylist(file_rows, schema),
                table_dir / f"part-{file_index}.parquet",
            )
        conflicting_columns = {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        }
        return spark.read.parquet(str(table_dir)).withColumns(conflicting_columns)

    return build_df


@pytest.fixture(scope="session")
def odd_docs(stored):
    return stored(corpus.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(stored):
    return stored([], files=1)
