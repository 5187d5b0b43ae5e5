"""Curriculum data mixing, with source weights that change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to
its end (1), with linear interpolation between them. The area under the schedule sets the source's
share of the word budget, and the area up to a point sets its cumulative demand for words. Each
document is positioned where that demand reaches the document's word offset.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import or_empty
from chartloom.llm.rows import fetch_documents, with_row_key, row_key, whole_row_key
from chartloom.operators.skew import get_full_parallelism, lookup, number_within
from chartloom.sources.scratch import materialize

MAX_EPOCHS = 3
# Schedules with areas 1, 2 and 3: the mix starts near uniform and ends more skewed.
SHARPENING_SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.5, 2.5, 4.5))

_WORD = r"[^\x20\x09-\x0D]+"
_WORDS_PER_PARTITION = 20_000_000


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = SHARPENING_SCHEDULES
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("all", F.lit(True))
    ranked = number_within(sources, ["all"], [F.asc_nulls_last("source")], "rank")
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source", choices[(F.col("rank") - 1) % len(schedules)].alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return sanitized ``weights``, cumulative ``areas`` and the total ``area`` per ``group``."""
    sanitized_weights = F.transform(
        F.col("weights").cast("array<double>"),
        lambda weight: F.when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    by_source = schedules.filter(F.size("weights") > 0).groupBy(
        F.struct("source").alias("group")
    )
    weights = F.col("weights")
    steps = F.size(weights) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), steps),
        F.array(F.lit(0.0)),
        lambda acc, k: F.array_append(
            acc, acc[k - 1] + (weights[k - 1] + weights[k]) / (2 * steps)
        ),
    )
    return (
        by_source.agg(F.max(sanitized_weights).alias("weights"))
        .withColumn(
            "weights", F.when(steps > 0, weights).otherwise(F.concat(weights, weights))
        )
        .withColumn("areas", areas)
        .withColumn("area", F.element_at("areas", -1))
    )


def _inverse_demand_cdf(share: Column) -> Column:
    """Return the position where a source's piecewise quadratic demand CDF reaches ``share``."""
    weights = F.col("weights")
    areas = F.col("areas")
    target_area = share * F.col("area")
    steps = F.size(weights) - 1

    def solve_segment(step: Column) -> Column:
        remaining_area = (target_area - areas[step]) * steps
        start_weight = weights[step]
        slope = weights[step + 1] - weights[step]
        weight_at_target = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
            )
        )
        return (step + 2 * remaining_area / (start_weight + weight_at_target)) / steps

    return bind(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_segment
    )


def _solve_words_per_area(sources: DataFrame, budget: float, cap: Column) -> float:
    """Find the scale where ``least(cap, scale * area)`` sums to the budget or all are capped."""
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= scale * F.col("area")
        capped_count, capped_words, uncapped_area, total_words = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("area").cast("decimal(38, 18)"))),
            F.sum("source_size"),
        ).first()
        if capped_count == prev_capped_count or not uncapped_area:
            return scale
        scale = max(scale, (budget * total_words - capped_words) / float(uncapped_area))
        prev_capped_count = capped_count


def _compute_source_targets(
    buckets: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    sizes = buckets.groupBy("group").agg(F.sum("lane_size").alias("source_size"))
    sources = materialize(
        sizes.join(_integrate_schedules(schedules), "group", "left").fillna({"area": 0})
    )
    cap = F.col("source_size") * float(max_epochs)
    scale = _solve_words_per_area(sources, budget, cap)
    return (
        sources.withColumn("target", F.least(cap, scale * F.col("area")))
        .withColumn("epochs", F.floor(F.try_divide("target", "source_size")))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )


def _compute_bucket_offsets(df: DataFrame, size_col: str) -> DataFrame:
    """Return each bucket's total of ``size_col`` and its start offset within its ``group``.

    Buckets (the ``lane`` column) are ranges of the sampling order, so no single task has to sum
    an entire source.
    """
    running_total = F.sum("lane_size").over(Window.partitionBy("group").orderBy("lane"))
    buckets = df.groupBy("group", "lane").agg(F.sum(size_col).alias("lane_size"))
    return materialize(
        buckets.withColumn("before_lane", running_total - F.col("lane_size"))
    )


def _row_midpoint(size_col: str, *order_by: str) -> Column:
    """Return the offset of a row's midpoint within its source, given its bucket's start offset."""
    bucket_window = Window.partitionBy("group", "lane").orderBy(*order_by)
    running_total = F.sum(size_col).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col("before_lane") + running_total - F.col(size_col) / 2


def compute_swap_counts(
    gap: float, changes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return how many of the ``counts`` available documents to swap for each of the ``changes``.

    Greedily takes the step that minimizes the remaining gap, breaking ties by fewest documents,
    until no step reduces it.
    """
    swap_counts = np.zeros_like(counts)
    while True:
        steps = np.clip(
            np.rint(gap / changes).astype(np.int64), -swap_counts, counts - swap_counts
        )
        residuals = gap - steps * changes
        best = np.lexsort((changes, np.abs(steps), np.abs(residuals)))[0]
        if abs(residuals[best]) >= abs(gap):
            return swap_counts
        swap_counts[best] += steps[best]
        gap = residuals[best]


def _choose_swaps(kinds: pa.Table) -> pa.Table:
    gaps, changes, counts = (
        kinds[name].to_numpy() for name in ("gap", "change", "count")
    )
    swap_counts = compute_swap_counts(gaps[0], changes, counts)
    return (
        kinds.select(["group", "change"])
        .append_column("count", [swap_counts])
        .filter(swap_counts > 0)
    )


def _select_swap_documents(with_midpoints: DataFrame) -> DataFrame:
    """Select documents to swap into or out of a source's partial last epoch to approach its target.

    All non-empty documents are eligible and are counted by the ``change`` in words each would
    cause. Only a change smaller than twice the gap to the target can help, and the gap is at most
    half a document, which bounds the histogram per source. Among documents with the same change,
    those closest to the epoch's cutoff in sampling order are swapped first.
    """
    size = F.col("size")
    midpoint = F.col("middle")
    cutoff = F.col("rest")
    eligible = with_midpoints.filter(size > 0).withColumns(
        {
            "change": F.when(midpoint < cutoff, -size).otherwise(size),
            "distance": F.abs(midpoint - cutoff),
        }
    )
    histogram = materialize(eligible.groupBy("group", "rest", "change").count())
    gap = F.max(cutoff) + F.sum(F.least("change", F.lit(0)) * F.col("count"))
    swap_counts = materialize(
        histogram.join(histogram.groupBy("group").agg(gap.alias("gap")), "group")
        .filter(F.abs("change") < 2 * F.abs("gap"))
        .groupBy("group")
        .applyInArrow(_choose_swaps, histogram.drop("rest").schema)
    )
    keys = ["group", "change"]
    candidates = lookup(
        eligible.select(*keys, "lane", "middle", "distance"), swap_counts, keys, "inner"
    )
    ranked = number_within(candidates, keys, ["distance", "middle"], "rank").filter(
        "rank <= count"
    )
    return materialize(
        ranked.select("group", "lane", "middle", F.lit(True).alias("swapped"))
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which positions, each document appears in training.

    ``schedules`` has ``source`` and ``weights`` columns; a single weight is a constant schedule.
    Null, negative and infinite weights count as 0, as does a missing schedule. If a source has
    multiple schedules, the greatest array is used. The total budget is ``budget`` times the corpus
    word count. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources by weight.

    A source's documents are sampled in an order determined by ``seed`` and their content, and each
    is selected if its midpoint falls within the target. This misses the target by at most half a
    document; shorter documents are then added or removed until none would reduce the gap.
    Documents with no words, including null ones, are never selected, and long ones are never
    truncated. Duplicate rows are separate documents, and null is treated as a regular source. Extra
    columns only break ties between otherwise equal rows. Empty input returns no rows.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sizes are in words),
    ``source``, ``positions`` (one for each time the document is selected) and ``row_key``.
    """
    size = F.regexp_count(or_empty("text"), F.lit(_WORD)).cast("long")
    sampling_hash = F.xxhash64(F.lit(seed), row_key("source"))
    with_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            whole_row_key(),
            size.alias("size"),
            sampling_hash.alias("draw"),
        )
    )
    bucket = F.shiftright("draw", 62 - get_full_parallelism(with_sizes).bit_length())
    bucketed = with_sizes.withColumns({"group": F.struct("source"), "lane": bucket})
    buckets = _compute_bucket_offsets(bucketed, "size")
    sources = _compute_source_targets(buckets, schedules, budget, max_epochs)
    with_midpoints = materialize(
        bucketed.join(buckets.join(sources, "group"), ["group", "lane"]).select(
            *bucketed.drop("draw").columns,
            "rest",
            _row_midpoint("size", "draw", "row_key").alias("middle"),
        )
    )

    midpoint = F.col("middle")
    epochs = F.col("epochs")
    last_epoch_midpoint = F.col("last_middle")
    in_last_epoch = (midpoint < F.col("rest")) != F.col("swapped").isNotNull()
    with_swaps = (
        with_midpoints.join(
            _select_swap_documents(with_midpoints), ["group", "lane", "middle"], "left"
        )
        .withColumn("last_size", F.when(in_last_epoch, F.col("size")).otherwise(0))
        .drop("rest")
    )
    last_epoch_buckets = _compute_bucket_offsets(with_swaps, "last_size").join(
        sources, "group"
    )
    with_offsets = with_swaps.join(last_epoch_buckets, ["group", "lane"]).withColumn(
        "last_middle", _row_midpoint("last_size", "middle")
    )
    copies = F.when(
        F.col("size") > 0, epochs + F.signum("last_size").cast("long")
    ).otherwise(0)

    def compute_position(offset: Column, epoch: Column) -> Column:
        words = epoch * F.col("source_size") + F.when(epoch < epochs, offset).otherwise(
            last_epoch_midpoint
        )
        return bind(F.least(words / F.col("target"), F.lit(1.0)), _inverse_demand_cdf)

    positions = F.transform(
        F.array_repeat(midpoint, copies.cast("int")), compute_position
    )
    return with_offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        positions.alias("positions"),
        "row_key",
    )


def _position_order() -> tuple[Column, Column]:
    return F.asc_nulls_last("position"), F.asc("row_key")


def sort_by_position(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``position``, nulls last, so part files follow training order."""
    return df.repartitionByRange(*_position_order()).sortWithinPartitions(
        *_position_order()
    )


def apply_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in training order, each repeated as often as ``plan`` specifies.

    Range boundaries are computed on the narrow plan, since sampling the documents for them would
    scan all texts again.
    """
    occurrences = materialize(
        plan.select("row_key", "size", F.explode("positions").alias("position"))
    )
    (total_words,) = occurrences.agg(F.sum("size")).first()
    num_partitions = max(
        get_full_parallelism(occurrences), (total_words or 0) // _WORDS_PER_PARTITION
    )
    range_partitioned = occurrences.drop("size").repartitionByRange(
        num_partitions, *_position_order()
    )
    fetched = fetch_documents(
        with_row_key(docs, whole_row_key()),
        materialize(range_partitioned.withColumn("part", F.spark_partition_id())),
    )
    repartitioned = fetched.repartitionById(num_partitions, "part")
    return repartitioned.sortWithinPartitions(*_position_order()).select("document.*")
