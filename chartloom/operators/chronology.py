"""Build chronologies by splitting documents at the timestamps in their text and sorting by time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.dates import seconds_between
from chartloom.functions.numbers import percentage
from chartloom.functions.segments import (
    DEFAULT_YEARS,
    Years,
    mentions,
    apply_to_text_column,
    segments,
    undated_segment,
)
from chartloom.functions.text import is_blank
from chartloom.operators.documents import (
    decode_content,
    find_large_encounters,
    with_text,
)
from chartloom.operators.skew import aggregate_and_number, number_within

RECORD_COLUMNS = (
    "document_id",
    "segment_no",
    "mrn",
    "encounter_id",
    "timestamp",
    "content",
)
PREVIEW_LENGTH = 200


def time_order() -> list[Column]:
    """Return the record sort keys: timestamp (nulls last), document id as text, segment number."""
    return [F.asc_nulls_last("timestamp"), F.asc("document_id"), F.asc("segment_no")]


def with_segments(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Replace ``text`` with ``segments``, an array of (timestamp, content) structs."""
    return texts.withColumn("segments", apply_to_text_column(segments, years)).drop(
        "text"
    )


def _explode_segments(segmented: DataFrame) -> DataFrame:
    # The segments array is never empty. posexplode_outer only stops Spark from inferring a
    # non-empty filter, which would compute the segments a second time.
    passthrough_cols = [column for column in segmented.columns if column != "segments"]
    exploded = segmented.select(
        *passthrough_cols, F.posexplode_outer("segments").alias("index", "segment")
    )
    return exploded.select(
        *passthrough_cols, (F.col("index") + 1).alias("segment_no"), "segment.*"
    )


def segment_texts(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Split each ``text`` into one record per segment, keeping other columns. Does not shuffle."""
    return _explode_segments(with_segments(texts, years))


def segment_documents(documents: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Apply ``segment_texts`` to documents whose ``content`` is a list of chunks."""
    return segment_texts(with_text(documents), years)


def segment_exports(exports: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Segment CSV export rows in the same way as ``segment_documents``.

    A cell that cannot be decoded becomes a single undated segment; see ``status``.
    """
    segments_col = F.when(
        F.col("status") == "ok", apply_to_text_column(segments, years)
    ).otherwise(undated_segment(F.col("text")))
    decoded = decode_content(exports)
    return _explode_segments(
        decoded.withColumn("segments", segments_col).drop("text", "chunks")
    )


def with_positions(records: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each record's chronological ``position`` within its encounter."""
    return number_within(
        records, ["encounter_id"], [*time_order(), *tie_breakers], "position"
    )


def with_positions_skew_aware(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Like ``with_positions``, in one shuffle unless an encounter's ``documents`` are too large.

    In that case the records are materialized first to avoid segmenting any text twice.
    """
    keys = ["encounter_id"]
    large_encounters = find_large_encounters(documents)
    return aggregate_and_number(
        records, lambda df: df, keys, time_order(), "position", large_encounters
    )


def build_export_chronology(
    exports: DataFrame, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Segment and number CSV export rows, which may contain duplicate ids or duplicate rows."""
    # A unique tie-breaker lets a large run of identical records be split across tasks.
    records = segment_exports(exports, years).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    return with_positions(records, "content", "mrn", "status", "serial").drop("serial")


def sort_chronology(chronology: DataFrame) -> DataFrame:
    """Sort by encounter and position; a large encounter spans several consecutive partitions."""
    return chronology.orderBy(F.asc_nulls_last("encounter_id"), "position")


def build_patient_chronology(current_documents: DataFrame) -> DataFrame:
    """Build one chronology per MRN across all encounters and years, with gaps between records."""
    documents_with_mrn = current_documents.filter(F.col("mrn") != "")
    records = segment_documents(documents_with_mrn, years=None).select(*RECORD_COLUMNS)
    numbered = number_within(
        records, ["mrn"], time_order(), "position", previous="timestamp"
    )
    gap = seconds_between(F.col("previous_timestamp"), F.col("timestamp"))
    return numbered.withColumn("gap_seconds", gap).drop("previous_timestamp")


def filter_dated_records(records: DataFrame, dated: bool = True) -> DataFrame:
    """Return the records with a timestamp, or those without one if ``dated`` is false."""
    return records.filter(F.col("timestamp").isNotNull() == dated)


def undated_documents(
    current_documents: DataFrame, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the documents with no usable timestamp, each with a ``reason`` and a ``preview``."""

    def get_undated_reasons(date_mentions: Column) -> Column:
        verdicts = date_mentions["verdict"]
        is_dated = F.exists(
            date_mentions,
            lambda m: (m["verdict"] == "event") & m["stated_date"].isNotNull(),
        )
        reason = (
            F.when(is_blank("text"), "empty")
            .when(F.array_contains(verdicts, "other_year"), "other_year")
            .when(F.array_contains(verdicts, "invalid"), "invalid")
            .when(F.array_contains(verdicts, "event"), "time_only")
            .when(F.array_contains(verdicts, "birth_date"), "birth_date")
            .otherwise("no_mention")
        )
        return F.when(~is_dated, F.array(reason))

    return (
        with_text(current_documents)
        .withColumn(
            "reason",
            F.explode(bind(apply_to_text_column(mentions, years), get_undated_reasons)),
        )
        .withColumn("preview", F.substring("text", 1, PREVIEW_LENGTH))
        .drop("text")
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")]


def compute_time_range(records: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest timestamp, overall or per group."""
    return records.groupBy(*group_by).agg(*_time_range_aggregates())


def _with_coverage_percentages(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    total, dated = F.col("total"), F.col("dated")
    return counts.select(
        *group_by,
        total,
        dated,
        (total - dated).alias("undated"),
        percentage(dated, total).alias("dated_pct"),
        percentage(total - dated, total).alias("undated_pct"),
        "earliest",
        "latest",
    )


def coverage(records: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return counts and percentages of dated and undated records, with their time range."""
    counts = [F.count("*").alias("total"), F.count("timestamp").alias("dated")]
    return _with_coverage_percentages(
        records.groupBy(*group_by).agg(*counts, *_time_range_aggregates()), group_by
    )


def compute_coverage_by_encounter(records: DataFrame) -> DataFrame:
    """Return ``coverage`` per encounter (``level`` "encounter") plus a grand total ("all")."""
    per_encounter = coverage(records, ["encounter_id"])
    totals = per_encounter.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("total", "dated")),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    return per_encounter.select(F.lit("encounter").alias("level"), "*").unionByName(
        _with_coverage_percentages(totals, ()).withColumn("level", F.lit("all")),
        allowMissingColumns=True,
    )


def compute_filing_lag(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate filing lag percentiles per document type.

    The lag is the number of seconds from a document's latest timestamp to its filing time.
    """
    lags = (
        filter_dated_records(records)
        .groupBy("document_id", "doc_type")
        .agg(seconds_between(F.max("timestamp"), F.max("filed_at")).alias("lag"))
    )
    estimates = lags.groupBy("doc_type").agg(
        F.count("*").alias("documents"),
        F.lit(list(percentiles)).alias("percent"),
        F.percentile_approx("lag", [percent / 100 for percent in percentiles]).alias(
            "lag_seconds"
        ),
    )
    return estimates.select(
        "doc_type", "documents", F.inline(F.arrays_zip("percent", "lag_seconds"))
    ).select("doc_type", "percent", "documents", "lag_seconds")
