"""Impute timestamps for undated documents from the dated documents filed around them.

An *anchor* is a document with a non-empty encounter ID and a timestamp at or before its filing
time. Its ``time`` is the latest such timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import seconds_between
from chartloom.functions.numbers import percentage
from chartloom.operators.as_of import ExtremeSpec, with_extremes
from chartloom.sources.scratch import materialize

# Lookback from the filing time, used as the lower bound when there is no preceding anchor.
LOOKBACK_DAYS = 30

PLACEMENT_COLUMNS = (
    "document_id",
    "encounter_id",
    "previous_document_id",
    "next_document_id",
    "earliest",
    "placed_at",
    "latest",
)

_FILING_ORDER = ("filed_at", "document_id")


def place_documents(
    records: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate each document's time from the other anchors in its encounter (leave-one-out).

    The bounds are ``earliest``, the minimum time of the anchors filed before it, and ``latest``,
    its own filing time. ``placed_at`` is the time of the previous anchor, falling back to the next
    anchor and then the filing time, clamped to those bounds. ``undated`` flags the documents that
    need an estimate, and ``time`` is an anchor's actual time.
    """
    is_valid_anchor = (F.col("timestamp") <= F.col("filed_at")) & (
        F.col("encounter_id") != ""
    )
    documents = records.groupBy("document_id", "encounter_id", "filed_at").agg(
        F.max(F.when(is_valid_anchor, F.col("timestamp"))).alias("time"),
        (F.count("timestamp") == 0).alias("undated"),
    )
    anchor = F.when(F.col("time").isNotNull(), F.struct(*_FILING_ORDER, "time"))
    extremes = {
        "previous": ExtremeSpec(anchor, greatest=True, before=True),
        "next": ExtremeSpec(anchor, greatest=False, before=False),
        "first_time": ExtremeSpec(F.col("time"), greatest=False, before=True),
    }
    earliest = F.coalesce(
        "first_time", F.timestamp_add("DAY", F.lit(-lookback_days), "filed_at")
    )
    estimated_time = F.coalesce("previous.time", "next.time", "filed_at")
    with_anchors = with_extremes(
        materialize(documents), ["encounter_id"], _FILING_ORDER, extremes
    )
    return with_anchors.withColumns(
        {
            "previous_document_id": F.col("previous.document_id"),
            "next_document_id": F.col("next.document_id"),
            "earliest": earliest,
            "placed_at": F.greatest(earliest, F.least(estimated_time, "filed_at")),
            "latest": F.col("filed_at"),
        }
    ).select(*PLACEMENT_COLUMNS, "undated", "time")


def evaluate_placement_accuracy(placements: DataFrame) -> DataFrame:
    """Compute interval coverage (``held``) and absolute error against the anchors' actual times.

    Returns one row per estimate ``basis`` (previous, next or filing), plus an overall row. The
    percentiles are approximate.
    """
    basis = (
        F.when(F.col("previous_document_id").isNotNull(), "previous")
        .when(F.col("next_document_id").isNotNull(), "next")
        .otherwise("filing")
    )
    anchors = placements.dropna(subset="time").select(
        F.explode(F.array(basis, F.lit("all"))).alias("basis"),
        F.col("time").between(F.col("earliest"), F.col("latest")).alias("held"),
        (F.abs(seconds_between(F.col("time"), F.col("placed_at"))) / 3600).alias(
            "hours"
        ),
    )

    def error_percentile(quantile: float) -> Column:
        return F.percentile_approx("hours", quantile)

    return anchors.groupBy("basis").agg(
        F.count("*").alias("anchors"),
        F.count_if("held").alias("held"),
        percentage(F.count_if("held"), F.count("*")).alias("held_pct"),
        F.avg("hours").alias("mean_hours_off"),
        error_percentile(0.5).alias("median_hours_off"),
        error_percentile(0.9).alias("p90_hours_off"),
    )
