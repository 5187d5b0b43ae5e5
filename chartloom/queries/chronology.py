"""Jobs that segment documents at timestamps, sort the records and report timestamp quality."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import chronology, layouts, patients, placement
from chartloom.operators.chronology import RECORD_COLUMNS
from chartloom.plans import chronology as plans
from chartloom.plans.close_reading import ReviewStages
from chartloom.plans.stages import Stages
from chartloom.queries import resolve_output_path, open_store
from chartloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def build_chronology(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Split current documents at their timestamps and write each encounter's segments in order."""
    return plans.build_chronology(
        Stages(spark, source).documents, resolve_output_path(spark, output), years
    )


def segment_documents(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return one row per current document, with an array of its timestamped segments."""
    return chronology.with_segments(Stages(spark, source).texts, years)


def chronology_records(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return one row per segment of each current document, unsorted and without positions."""
    return Stages(spark, source, years).records.select(*RECORD_COLUMNS)


def dated_records(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the records that have a timestamp."""
    return chronology.filter_dated_records(
        chronology_records(spark, source, years=years)
    )


def sort_chronology(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return records with their positions, sorted by encounter and timestamp (nulls last)."""
    records = chronology_records(spark, source, years=years)
    return chronology.sort_chronology(chronology.with_positions(records))


def write_chronology(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write the chronology as a time-ordered, five-column CSV and return the rows read back."""
    store = open_store(spark, output)
    records = chronology.with_positions(chronology_records(spark, source, years=years))
    with store.transaction() as txn:
        plans.write_chronology_csv(records, txn.new_folder("chronology.csv"))
    return plans.read_chronology_csv(spark, store.folder("chronology.csv"))


def keep_failed_rows(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Segment exported rows into records, keeping rows that fail to decode intact."""
    return chronology.segment_exports(Stages(spark, source).exports, years)


def undated_records(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return documents with no extracted timestamp, and the reason, for manual review."""
    undated = chronology.undated_documents(Stages(spark, source).current, years)
    return undated.select(
        "document_id", "encounter_id", "doc_type", "reason", "preview"
    )


def place_undated_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    lookback_days: int = placement.LOOKBACK_DAYS,
) -> DataFrame:
    """Write and return an imputed timestamp and interval for undated documents.

    Also writes the imputation accuracy, evaluated on dated documents.
    """
    records = Stages(spark, source, years).records
    imputed = materialize(placement.place_documents(records, lookback_days))
    undated = imputed.filter("undated").select(*placement.PLACEMENT_COLUMNS)
    with open_store(spark, output).transaction() as txn:
        placements = txn.replace("placements", undated)
        accuracy = txn.replace(
            "accuracy", placement.evaluate_placement_accuracy(imputed)
        )
    for row in accuracy.collect():
        log.info("Dated documents, placed as if they were not: %s", row.asDict())
    return placements


def complete_chronology(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    recent_days: int = layouts.RECENT_DAYS,
) -> DataFrame:
    """Write a chronology with every record timestamped from the best available evidence."""
    stages = ReviewStages(spark, source, years, recent_days).keep("current")
    with open_store(spark, output).transaction() as txn:
        stages.layouts = txn.replace("layouts", stages.layouts)
        return txn.replace(
            "chronology",
            chronology.with_positions_skew_aware(stages.records, stages.current),
        )


def timestamp_coverage(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the count and time range of dated records, per encounter and overall."""
    return chronology.compute_coverage_by_encounter(
        Stages(spark, source, years).records
    )


def timestamp_range(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the earliest and latest timestamp for each encounter."""
    return chronology.compute_time_range(
        Stages(spark, source, years).records, ["encounter_id"]
    )


def approx_filing_lag(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Estimate the lag from a document's last timestamp to its filing time, by document type."""
    return chronology.compute_filing_lag(Stages(spark, source, years).records)


def patient_chronology(spark: SparkSession, source: str) -> DataFrame:
    """Build one chronology per patient across all stays, without restricting the year range."""
    return chronology.build_patient_chronology(Stages(spark, source).current).select(
        "mrn",
        "position",
        "encounter_id",
        "document_id",
        "segment_no",
        "timestamp",
        "content",
        "gap_seconds",
    )


def link_patient_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Group MRNs that share encounters to detect duplicate registrations and misfiled documents."""
    linked = patients.link_patient_numbers(Stages(spark, source).current)
    return linked.select("mrn", "group_mrn", "group_size", "group_encounters")
