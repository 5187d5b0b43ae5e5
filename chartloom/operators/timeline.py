"""Build the daily timeline of verbatim record sentences, deduplicated per encounter and day.

Each fact has a ``place``, its sort key in the timeline. Most jobs need only that ordering, so they
skip the sort and shuffle required to compute ``fact_no``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import sentences
from chartloom.operators.documents import find_large_encounters, with_encounter
from chartloom.operators.skew import aggregate_and_number, estimate_task_count

FACT_KEY = ("encounter_id", "day", "fact")
TIMELINE_COLUMNS = (
    "encounter_id",
    "fact_no",
    "day",
    "fact",
    "timestamp",
    "document_id",
    "segment_no",
)


def fact_copies(records: DataFrame) -> DataFrame:
    """Explode records that have an encounter into sentences, keeping duplicates. No shuffle."""
    sort_key = F.struct(
        F.col("timestamp").isNull().alias("undated"),
        "timestamp",
        "document_id",
        "segment_no",
        "sentence_no",
    )
    return (
        with_encounter(records)
        .select("*", F.posexplode(sentences("content")).alias("sentence_no", "fact"))
        .withColumns({"day": F.col("timestamp").cast("date"), "place": sort_key})
        .drop("content", "sentence_no")
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the first occurrence of each fact per encounter and day."""
    deduplicated = facts.groupBy(*FACT_KEY).agg(F.min("place").alias("place"))
    return deduplicated.select(
        "*", "place.timestamp", "place.document_id", "place.segment_no"
    )


def daily_timeline(records: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Return distinct facts numbered by ``fact_no`` within each encounter, undated ones last.

    A typical encounter's records are shuffled once, then split, deduplicated and numbered within
    the partition. Encounters with too much text for that are sorted across tasks. If ``records``
    is not materialized, pass the table it was segmented from as ``source_df``. Sizes are then
    estimated from that table, so that segmentation runs only once.
    """
    group_keys = ["encounter_id"]
    order_by = ["undated", "timestamp", "document_id", "segment_no", "sentence_no"]

    def extract_facts(df: DataFrame) -> DataFrame:
        return deduplicate_facts(fact_copies(df)).select(*FACT_KEY, "place.*")

    is_materialized = source_df is None
    sizing_df = records if is_materialized else source_df
    large_encounters = find_large_encounters(with_encounter(sizing_df))
    num_tasks = estimate_task_count(sizing_df)
    encounter_records = with_encounter(records)
    numbered = aggregate_and_number(
        encounter_records,
        extract_facts,
        group_keys,
        order_by,
        "fact_no",
        large_encounters,
        is_materialized,
        num_tasks,
    )
    return numbered.select(*TIMELINE_COLUMNS)


def placed(timeline: DataFrame) -> DataFrame:
    """Rename a timeline's ``fact_no`` to ``place`` so that it serves as the fact sort key."""
    return timeline.withColumnRenamed("fact_no", "place")


def count_facts_per_day(facts: DataFrame) -> DataFrame:
    """Count the distinct ``facts`` per encounter and day."""
    grouped = facts.select(*FACT_KEY).distinct().groupBy("encounter_id", "day")
    return grouped.agg(F.count("*").alias("facts"))


def find_unsupported_facts(timeline: DataFrame, records: DataFrame) -> DataFrame:
    """Return facts that do not appear in their cited record for the same encounter and day."""
    citation_hash = F.xxhash64(*FACT_KEY, "document_id", "segment_no")
    source_hashes = fact_copies(records).select(citation_hash.alias("stated"))
    return timeline.join(source_hashes, citation_hash == F.col("stated"), "left_anti")
