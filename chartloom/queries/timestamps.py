"""Extract and normalize date and time mentions in the current documents."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import labs, layouts, mentions, resolution
from chartloom.operators.chronology import with_positions_skew_aware
from chartloom.plans.stages import Stages
from chartloom.queries import open_store

_MENTION_KEY = ("document_id", "mention_no")


def _load_mentions(
    spark: SparkSession, source: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    return mentions.find_mentions(Stages(spark, source).texts, years)


def extract_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Extract every date and time mention from each document, with its format and offsets."""
    return _load_mentions(spark, source).select(
        *_MENTION_KEY, "form", "start_offset", "end_offset", "raw"
    )


def order_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's mentions with the start offset of the next mention in text order."""
    ordered = mentions.with_next_offset(_load_mentions(spark, source))
    return ordered.select(*_MENTION_KEY, "raw", "start_offset", "next_offset")


def normalize_mentions(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return each mention's parsed date and time, and whether it is an encounter event."""
    mentions_df = _load_mentions(spark, source, years)
    return mentions_df.select(
        *_MENTION_KEY, "raw", "stated_date", "seconds_of_day", "verdict"
    )


def filter_event_mentions(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return event mentions, excluding invalid values, birth dates and out-of-range years."""
    return (
        normalize_mentions(spark, source, years=years)
        .filter("verdict = 'event'")
        .drop("verdict")
    )


def normalize_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw timestamp string with its occurrence count and parsed value."""
    raw_counts = (
        _load_mentions(spark, source)
        .groupBy("raw")
        .count()
        .withColumnRenamed("count", "mentions")
    )
    return mentions.normalize_timestamps(raw_counts, "raw")


def recover_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Return mentions that are unparseable or need lenient parsing, with any repair applied."""
    parsed = mentions.normalize_timestamps(
        _load_mentions(spark, source).select(*_MENTION_KEY, "raw"), "raw"
    )
    return parsed.filter("repair IS NOT NULL OR NOT valid")


def attach_date_context(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return a full timestamp per event; time-only mentions take a date from their document."""
    events = mentions.extract_event_times(Stages(spark, source).texts, years)
    return events.select(*_MENTION_KEY, "timestamp", "date_source", "steps_back")


def resolve_stamp_dates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    swap_days: float = resolution.SWAP_DAYS,
) -> DataFrame:
    """Resolve each event's time using all timestamps in its document, and save the chronology."""
    stages = Stages(spark, source)
    texts = stages.texts.select(
        "document_id", "mrn", "encounter_id", "filed_at", "text"
    )
    records = resolution.resolve_record_timestamps(texts, years, swap_days).drop(
        "filed_at"
    )
    chronology = open_store(spark, output).save(
        "chronology", with_positions_skew_aware(records, stages.documents)
    )
    return chronology.dropna(subset="mention_no").select(
        *_MENTION_KEY, "timestamp", "choice", "days_moved"
    )


def discover_stamp_layouts(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Find unrecognised date and time layouts, and the documents they could supply dates for."""
    return layouts.discover_layouts(Stages(spark, source).texts, years)


def learn_stamp_layouts(
    spark: SparkSession,
    source: str,
    *,
    recent_days: int = layouts.RECENT_DAYS,
    min_documents: int = layouts.MIN_DOCUMENTS,
    min_percent: int = layouts.MIN_CREDIBLE_PERCENT,
) -> DataFrame:
    """Infer each unknown layout's field order and whether it yields plausible document dates."""
    candidate_parses = layouts.layout_readings(Stages(spark, source).texts, recent_days)
    return layouts.learn_layouts(candidate_parses, min_documents, min_percent)


def timestamp_form_audit(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Count total, rejected and day/month-ambiguous mentions by document type and format."""
    return mentions.audit_forms(_load_mentions(spark, source, years))


def lab_turnaround(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Compute monthly lab turnaround times between order, collection, receipt and validation."""
    return labs.compute_lab_turnaround(Stages(spark, source).texts, years)
