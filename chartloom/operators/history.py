"""Helpers for reading append-only tables.

Stored rows are never updated or rewritten, so a batch's cost scales with its own size. A job updates
rows by appending new versions, and identifies the current ones by a column such as ``filed_at``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.skew import lookup


def latest(
    df: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows with their key's highest ``version_col``, taken from ``versions`` if given.

    Outdated versions are found from the key and version columns alone, then removed by an anti-join.
    """
    versions = (
        (df if versions is None else versions).select(*key_cols, version_col).distinct()
    )
    max_versions = versions.groupBy(*key_cols).agg(F.max(version_col).alias("newest"))
    outdated = lookup(versions, max_versions, key_cols, "inner").filter(
        F.col(version_col) < F.col("newest")
    )
    return lookup(df, outdated.drop("newest"), [*key_cols, version_col], "left_anti")


def read_rows_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Read the rows of a Parquet table that match ``keys``, which should be materialized.

    The key columns are scanned first to prune files; other columns are read only from matching files.
    """
    if table.inputFiles():
        file_path = F.col("_metadata.file_path")
        matches = lookup(
            table.select(*keys.columns, file_path), keys, keys.columns, "left_semi"
        )
        matching_files = [
            path for (path,) in matches.select("file_path").distinct().collect()
        ]
        table = table.filter(file_path.isin(matching_files))
    return lookup(table, keys, keys.columns, "left_semi")
