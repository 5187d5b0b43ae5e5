"""Resolve ambiguous timestamps using the other timestamps in the same document.

In isolation, 3/5/2024 parses as May 3, and 1:00 AM inherits the preceding date. In context, the
first means March 5 if it appears between two early-March timestamps, and the second rolls over to
the next day if it follows 11:00 PM. Each document therefore uses the interpretation that minimizes
the gaps between its timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import microseconds_between, swap_day_and_month
from chartloom.functions.readings import min_cost_shifts
from chartloom.functions.segments import (
    DEFAULT_YEARS,
    Years,
    event_segments,
    apply_to_text_column,
)
from chartloom.functions.stamps import written_day

# Swap day and month only if that reduces the total gap between timestamps by more than this.
SWAP_DAYS = 14.0


def _build_timestamp_struct(segment: Column) -> Column:
    date = segment["timestamp"].cast("date")
    is_year_last = written_day(segment["raw"]).isNotNull()
    swap_offset_days = F.when(is_year_last, F.datediff(swap_day_and_month(date), date))
    return F.struct(
        microseconds_between(F.col("filed_at"), segment["timestamp"]).alias("time"),
        segment["date_source"].alias("source"),
        F.coalesce(swap_offset_days, F.lit(0)).alias("swap"),
    )


def _is_ambiguous(stamp: Column, index: Column) -> Column:
    is_out_of_order = stamp["time"] < F.get("stamps", index - 1)["time"]
    return (stamp["swap"] != 0) | ((stamp["source"] == "earlier") & is_out_of_order)


def _resolve_segment(segment: Column, index: Column) -> Column:
    shift, previous_shift = (
        F.coalesce(F.get("shifts", i), F.lit(0)) for i in (index, index - 1)
    )
    source = segment["date_source"]
    has_timestamp = segment["timestamp"].isNotNull()
    choice = (
        F.when(source == "own", F.when(shift == 0, "kept").otherwise("swapped"))
        .when((source == "earlier") & (shift != previous_shift), "rolled")
        .when(has_timestamp, "carried")
    )
    return F.struct(
        (index + 1).alias("segment_no"),
        F.timestamp_add("DAY", shift, segment["timestamp"]).alias("timestamp"),
        segment["content"].alias("content"),
        F.when(has_timestamp, segment["mention_no"]).alias("mention_no"),
        choice.alias("choice"),
        shift.alias("days_moved"),
        (shift != 0).alias("moved"),
    )


def resolve_record_timestamps(
    texts: DataFrame, years: Years = DEFAULT_YEARS, swap_days: float = SWAP_DAYS
) -> DataFrame:
    """Split texts like ``segment_texts``, using each document's minimum-cost timestamps.

    A dated record includes the ``mention_no`` that starts it and the resolution ``choice``: an
    explicit date is kept or swapped, and an inherited date is carried or rolled past midnight.
    ``moved`` flags records whose date changed. No shuffle is needed. Python workers receive only
    the timestamps of ambiguous documents, and no text.
    """
    has_ambiguity = F.size(F.filter("stamps", _is_ambiguous)) > 0
    return (
        texts.withColumn("segments", apply_to_text_column(event_segments, years))
        .withColumn("stamps", F.transform("segments", _build_timestamp_struct))
        .withColumn(
            "shifts", min_cost_shifts(F.when(has_ambiguity, F.col("stamps")), swap_days)
        )
        .select(
            *texts.drop("text").columns,
            F.inline_outer(F.transform("segments", _resolve_segment))
        )
    )
