"""Estimate distinct encounters per affirmed term using mergeable monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.terms import affirmed

# 2**14 registers give a standard error of 0.8%, in at most 16 kB per sketch.
_SKETCH_PRECISION = 14


def build_monthly_sketches(mentions: DataFrame) -> DataFrame:
    """Count affirmed mentions and build an HLL sketch of encounters per kind, term and month."""
    dated_mentions = affirmed(mentions).filter(F.col("day").isNotNull())
    month = F.substring(F.col("day").cast("string"), 1, 7)
    # Hash first so that the empty ID is counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("encounter_id"), _SKETCH_PRECISION)
    return dated_mentions.groupBy("kind", "term", month.alias("period")).agg(
        F.count("*").alias("mentions"), sketch.alias("sketch")
    )


def _estimate_encounter_counts(sketches: DataFrame) -> DataFrame:
    num_encounters = F.greatest(
        F.least(F.hll_sketch_estimate("sketch"), "mentions"), F.lit(1)
    )
    return sketches.select(
        "kind", "term", "period", "mentions", num_encounters.alias("encounters")
    )


def estimate_period_prevalence(
    sketches: DataFrame,
    period: str = "all",
    first: str = "0001-01",
    last: str = "9999-12",
) -> DataFrame:
    """Estimate the distinct encounters per term from month ``first`` to ``last`` (YYYY-MM)."""
    merged = (
        sketches.filter(F.col("period").between(first, last))
        .groupBy("kind", "term")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    return _estimate_encounter_counts(merged.withColumn("period", F.lit(period)))


def term_prevalence(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct encounters per term for every month and for all months together."""
    return _estimate_encounter_counts(sketches).unionByName(
        estimate_period_prevalence(sketches)
    )
