"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.session import run_concurrently
from chartloom.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder_override: ContextVar[TemporaryFolder | None] = ContextVar(
    "short_lived", default=None
)


@cache
def _get_session_folder(spark: SparkSession, shared: str | None) -> TemporaryFolder:
    if shared is None:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared = tempfile.gettempdir()
    return TemporaryFolder(spark, shared)


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    shared = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return _scratch_folder_override.get() or _get_session_folder(spark, shared)


def scratch_path(spark: SparkSession, prefix: str = "rows") -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return f"{_get_scratch_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a scratch directory that is deleted on block exit, for long-running applications."""
    folder = TemporaryFolder(spark, _get_scratch_folder(spark).path)
    token = _scratch_folder_override.set(folder)
    try:
        yield
    finally:
        _scratch_folder_override.reset(token)
        folder.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, using ``spark`` if provided.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning downstream and gives Spark accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize DataFrames in a single query plan, so Spark runs shared shuffles only once."""
    if len(dfs) == 1:
        return [materialize(*dfs)]
    names = [f"table_{index}" for index in range(len(dfs))]
    tagged_dfs = (
        df.select(F.lit(name).alias("table"), F.struct("*").alias(name))
        for name, df in zip(names, dfs)
    )
    union_df = materialize(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
    )
    return [
        union_df.filter(F.col("table") == name).select(f"{name}.*") for name in names
    ]
