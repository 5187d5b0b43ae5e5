"""Sessionize each encounter's document versions into bursts by filing time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import moment, seconds_between
from chartloom.operators.skew import lookup

BURST_GAP_HOURS = 24
BURSTS_SCHEMA = (
    "encounter_id string, first_filed_at timestamp_ntz, last_filed_at timestamp_ntz, "
    "versions bigint, documents bigint"
)


def find_filing_bursts(
    versions: DataFrame, gap_hours: int = BURST_GAP_HOURS
) -> DataFrame:
    """Return one row per run of distinct versions with no gap longer than ``gap_hours``.

    Filing times are bucketed into intervals of ``gap_hours``. A longer gap cannot fit in a bucket,
    so the window functions run on per-bucket aggregates instead of individual versions.
    """
    bucket_key = ["encounter_id", "slot"]
    bucket = F.floor(
        seconds_between(moment("1970-01-01"), F.col("filed_at")) / (gap_hours * 3600)
    )
    bucketed = versions.withColumn("slot", bucket)
    window = Window.partitionBy("encounter_id").orderBy("slot")
    is_new_burst = F.col("first") > F.timestamp_add(
        "HOUR", F.lit(gap_hours), F.lag("last").over(window)
    )
    bucket_bursts = (
        bucketed.groupBy(*bucket_key)
        .agg(F.min("filed_at").alias("first"), F.max("filed_at").alias("last"))
        .withColumn("pause", is_new_burst)
        .select(*bucket_key, F.count_if("pause").over(window).alias("burst"))
    )
    return (
        lookup(bucketed, bucket_bursts, bucket_key, "inner")
        .groupBy("encounter_id", "burst")
        .agg(
            F.min("filed_at").alias("first_filed_at"),
            F.max("filed_at").alias("last_filed_at"),
            F.count("*").alias("versions"),
            F.countDistinct("document_id").alias("documents"),
        )
        .drop("burst")
    )


def drop_superseded_bursts(bursts: DataFrame) -> DataFrame:
    """Deduplicate bursts from different runs, dropping those contained in a more recent one.

    Bursts only grow or merge, so a superseded burst always lies within one with more versions.
    """
    window = Window.partitionBy("encounter_id").orderBy(
        "first_filed_at", F.desc("versions")
    )
    max_previous_end = F.max("last_filed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current = F.col("reached").isNull() | (
        F.col("first_filed_at") > F.col("reached")
    )
    return (
        bursts.withColumn("reached", max_previous_end)
        .filter(is_current)
        .drop("reached")
    )
