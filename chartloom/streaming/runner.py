"""Helpers to read a directory as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartloom.session import STATE_STORE_SETTINGS, unless_set
from chartloom.sources.scratch import materialize, short_lived_scratch
from chartloom.sources.store import Store, Transaction


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, using a schema from ``sources.schemas``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_transactional_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch in a transaction on the store at ``output``.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is not
    applied again. ``every`` is the trigger interval, such as "5 minutes". Without it, the query
    processes all available data and stops. The checkpoint is kept inside the store because neither
    is valid without the other.
    """
    spark = stream_df.sparkSession
    store = Store(spark, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            # Materialize every batch once, even on replay, so that the state store is updated.
            materialized_df = materialize(batch_df, spark)
            if batch_id > store.properties.get("stream_batch", -1):
                with store.transaction(stream_batch=batch_id) as txn:
                    process_batch(txn, materialized_df)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with unless_set(spark, STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()
