"""Queries for inspecting input tables, exporting documents and reading exports back."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.functions.text import join_chunks
from chartloom.operators import corrections, documents, profile
from chartloom.operators.requests import clean_requests
from chartloom.plans import exports
from chartloom.plans.stages import Stages
from chartloom.queries import resolve_output_path
from chartloom.sources.schemas import SUMMARY_KEY
from chartloom.sources.tables import Tables, read_table

log = logging.getLogger(__name__)

PROFILED_KEYS = {
    "encounter_documents": "encounter_id",
    "exported_documents": "encounter_id",
    "discharge_summaries": SUMMARY_KEY,
}


def scan_table(
    spark: SparkSession, source: str, *, table: str = "encounter_documents"
) -> DataFrame:
    """Return all rows and columns of an input table."""
    return read_table(spark, source, table)


def filter_encounters(
    spark: SparkSession, source: str, *, encounter_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return document rows for the given encounters, defaulting to all requested encounters."""
    tables = Tables(spark, source)
    if encounter_ids is not None:
        return documents.filter_encounters(tables.documents, encounter_ids)
    requests_df = clean_requests(tables.requests).filter("status != 'blank_id'")
    return documents.filter_encounters(
        tables.documents, documents.encounter_ids(requests_df)
    )


def flatten_content(spark: SparkSession, source: str) -> DataFrame:
    """Return each current document with its chunks concatenated into a single string."""
    return Stages(spark, source).texts


def decode_content(spark: SparkSession, source: str) -> DataFrame:
    """Decode exported content into chunks and text, flagging values that cannot be parsed."""
    decoded_df = documents.decode_content(Tables(spark, source).exports)
    return decoded_df.select("document_id", "encounter_id", "status", "chunks", "text")


def profile_table(spark: SparkSession, source: str) -> DataFrame:
    """Return a single-row profile of the document table, including a content preview."""
    documents_df = Tables(spark, source).documents
    return profile.profile_table(documents_df, "encounter_id", join_chunks("content"))


def profile_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return null counts, blank counts and previews for each column of the three main tables.

    Logs a warning for each table validation failure.
    """
    profiles = []
    for table_name, key_column in PROFILED_KEYS.items():
        df = read_table(spark, source, table_name)
        for issue in profile.validate_table(df, key_column):
            log.warning("Table %s %s", table_name, issue)
        profiles.append(profile.profile_columns(df, table_name, key_column))
    return reduce(DataFrame.union, profiles)


def export_encounter(
    spark: SparkSession, source: str, output: str | None = None, *, encounter_id: str
) -> DataFrame:
    """Export one encounter's document rows to CSV and return the rows read from the export."""
    df = Tables(spark, source).documents
    return exports.export_encounter(
        df, encounter_id, resolve_output_path(spark, output)
    ).rows


def export_all_encounters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all document rows to CSV for lookup by encounter and return the manifest."""
    return exports.export_all_encounters(
        Tables(spark, source).documents, resolve_output_path(spark, output)
    )


def export_encounters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all document rows to CSV and return the rows read from the export."""
    output = resolve_output_path(spark, output)
    export_all_encounters(spark, source, output)
    return exports.read_all_encounters(spark, output)


def reconcile_exports(spark: SparkSession, source: str) -> DataFrame:
    """Classify previously exported documents as unchanged, stale, damaged, moved or missing."""
    stages = Stages(spark, source)
    return documents.reconcile_exports(stages.exports, stages.current)


def amendment_changes(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the facts each amendment added or removed, so coders only review the changes."""
    return corrections.diff_document_versions(Tables(spark, source).documents, years)


def suggest_encounter_ids(spark: SparkSession, source: str) -> DataFrame:
    """Suggest corrections for mistyped encounter IDs that would otherwise get separate reports."""
    stages = Stages(spark, source)
    summary_keys_df = stages.summaries.select("row_id", SUMMARY_KEY).distinct()
    return corrections.suggest_encounter_ids(
        stages.current,
        summary_rows=summary_keys_df.withColumnRenamed(SUMMARY_KEY, "encounter_id"),
        requests=clean_requests(stages.requests),
    )
