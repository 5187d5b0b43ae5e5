"""Table fingerprints for detecting input changes between job runs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checksum(hashes: Column) -> Column:
    """Aggregate hashes into a short, order-independent checksum string."""
    return F.concat_ws(":", F.count("*"), F.sum(hashes.cast("decimal(20)")))


def _row_hash(df: DataFrame) -> Column:
    # Spark's hash skips nulls, so include null flags to distinguish which columns are null.
    return F.xxhash64("*", *(F.isnull(name) for name in df.columns)).alias("hash")


def compute_fingerprints(*dfs: DataFrame) -> list[str]:
    """Compute a checksum for each DataFrame in a single job that shuffles one row per task."""
    if not dfs:
        return []
    hashed_dfs = (
        df.select(F.lit(index).alias("table"), _row_hash(df))
        for index, df in enumerate(dfs)
    )
    checksums_df = (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy("table")
        .agg(checksum(F.col("hash")))
    )
    checksums = dict(checksums_df.collect())
    return [checksums.get(index, "0") for index in range(len(dfs))]
