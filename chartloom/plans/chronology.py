"""Build a stored chronology from the document table or CSV, and update it incrementally."""

import datetime
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import chronology
from chartloom.operators.chronology import RECORD_COLUMNS
from chartloom.operators.documents import (
    VERSION_KEY,
    get_current_documents,
    get_new_or_updated_documents,
)
from chartloom.operators.history import latest
from chartloom.plans.batches import Batches, apply_batches_in_order
from chartloom.sources.csv_files import read_csv, read_exports, write_csv
from chartloom.sources.schemas import DOCUMENT_COLUMNS, require_columns
from chartloom.sources.store import Store, Transaction

log = logging.getLogger(__name__)

RECORDS_SCHEMA = (
    "document_id string, segment_no int, mrn string, encounter_id string, "
    "timestamp timestamp_ntz, content string"
)
MERGED_RECORDS_SCHEMA = (
    f"{RECORDS_SCHEMA}, filed_at timestamp_ntz, first_batch date, writes int"
)
_CSV_SCHEMA = "document_id string, mrn string, encounter_id string, timestamp timestamp_ntz, content string"
_CSV_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def build_chronology(
    documents: DataFrame, output: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Store the chronology of the current documents, overwriting any existing one."""
    require_columns(documents, DOCUMENT_COLUMNS, "documents")
    records = chronology.segment_documents(
        get_current_documents(documents), years
    ).select(*RECORD_COLUMNS)
    store = Store(documents.sparkSession, output)
    return store.save(
        "chronology", chronology.with_positions_skew_aware(records, documents)
    )


def write_chronology_csv(chronology_df: DataFrame, path: str) -> None:
    """Write a chronology as CSV part files, sorted per encounter when read in filename order."""
    columns = ("document_id", "mrn", "encounter_id", "timestamp", "content")
    write_csv(
        chronology.sort_chronology(chronology_df).select(*columns),
        path,
        **_CSV_TIMESTAMP_OPTIONS,
    )


def read_chronology_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a chronology written by ``write_chronology_csv``."""
    return read_csv(spark, path, _CSV_SCHEMA, **_CSV_TIMESTAMP_OPTIONS).fillna(
        "", ["content"]
    )


def chronology_from_csv(
    spark: SparkSession,
    source: str,
    output: str,
    years: Years = DEFAULT_YEARS,
    crlf: bool = False,
) -> DataFrame:
    """Turn exported CSV files into a chronology, stored as a table and as ``chronology.csv``."""
    records = chronology.build_export_chronology(
        read_exports(spark, source, crlf), years
    )
    columns = ("document_id", "mrn", "timestamp", "content", "segment_no", "status")
    with Store(spark, output).transaction() as txn:
        stored = txn.replace(
            "chronology", records.select("encounter_id", "position", *columns)
        )
        write_chronology_csv(stored, txn.new_folder("chronology.csv"))
    log.info(
        "Chronology of %s: %s", source, chronology.coverage(stored).first().asDict()
    )
    return stored


def get_stored_versions(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document version in ``records``, without reading the text column."""
    return records.filter(F.col("segment_no") == 1).select(*VERSION_KEY, *extra_columns)


def stored_chronology(store: Store) -> DataFrame:
    """Return the ``records`` of each document's latest version, from batch or streaming loads."""
    records = store.read("records", MERGED_RECORDS_SCHEMA)
    return latest(records, ["document_id"], "filed_at", get_stored_versions(records))


def merge_documents(
    change: Transaction,
    batch: DataFrame,
    name: datetime.date,
    years: Years = DEFAULT_YEARS,
) -> None:
    """Append records for the batch's new document versions, superseding all earlier versions.

    Only new or updated documents are segmented; stale and duplicate versions are ignored. ``name``
    is the batch's start date. A reapplied batch counts only once towards a document's ``writes``.
    """
    require_columns(batch, DOCUMENT_COLUMNS, "documents")
    stored = change.read("records", MERGED_RECORDS_SCHEMA)
    write_increment = (F.col("stored.filed_at").cast("date") < name).cast("int")
    new_versions = get_new_or_updated_documents(
        batch, get_stored_versions(stored, "first_batch", "writes")
    ).select(
        *DOCUMENT_COLUMNS,
        F.coalesce("stored.first_batch", F.lit(name)).alias("first_batch"),
        F.coalesce(F.col("stored.writes") + write_increment, F.lit(1)).alias("writes"),
    )
    change.append(
        "records",
        chronology.segment_documents(new_versions, years).select(*stored.columns),
    )


def refresh_chronology(
    store: Store, batches: Batches, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Merge new batches and those with late-arriving rows, and return the updated chronology."""
    apply_batches_in_order(
        store, batches, VERSION_KEY, partial(merge_documents, years=years)
    )
    return stored_chronology(store)
