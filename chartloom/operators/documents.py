"""Select document versions, decode their content and reconcile exports."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.list_literals import decode_list
from chartloom.functions.text import join_chunks, or_empty
from chartloom.operators.skew import (
    first_per_group,
    large_group_rows,
    find_large_groups,
    lookup,
)

# Deduplication key: document rows that match on these columns are duplicates.
VERSION_KEY = ["document_id", "filed_at"]

# When estimating an encounter's size, this many bytes of text count as one extra row.
_BYTES_PER_ROW = 128


def get_current_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document: its most recently filed version."""
    return first_per_group(documents, ["document_id"], [F.desc("filed_at")])


def filter_to_batch_documents(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep the rows whose ``document_id`` occurs in the batch."""
    return rows.join(batch.select("document_id").distinct(), "document_id", "left_semi")


def get_new_or_updated_documents(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch's current documents that are new or newer than every ``stored`` version.

    The latest stored version is attached as the ``stored`` struct, which is null for a new document.
    """
    latest_stored = get_current_documents(filter_to_batch_documents(stored, batch))
    existing = latest_stored.select("document_id", F.struct("*").alias("stored"))
    return (
        get_current_documents(batch)
        .join(existing, "document_id", "left")
        .filter(
            F.col("stored").isNull() | (F.col("filed_at") > F.col("stored.filed_at"))
        )
    )


def with_text(documents: DataFrame) -> DataFrame:
    """Replace the ``content`` chunks with the document's concatenated ``text``."""
    return documents.withColumn("text", join_chunks("content")).drop("content")


def with_encounter(rows: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``encounter_id``."""
    return rows.filter(F.col("encounter_id").isNotNull())


def encounter_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null ``encounter_id`` values."""
    return with_encounter(rows).select("encounter_id").distinct()


def find_large_encounters(rows: DataFrame) -> DataFrame | None:
    """Return the encounters with too many rows or too much ``content`` for one task, or ``None``.

    The content may be text or chunks. It is scanned, but only a sum per encounter is shuffled.
    """
    weight = 1 + F.floor(F.octet_length(F.concat_ws("", "content")) / _BYTES_PER_ROW)
    return find_large_groups(rows, ["encounter_id"], large_group_rows(rows), weight)


def filter_encounters(
    rows: DataFrame, encounters: Iterable[str] | DataFrame
) -> DataFrame:
    """Keep the given encounters' rows. An ID list is pushed down; a DataFrame is semi-joined."""
    if isinstance(encounters, DataFrame):
        return lookup(rows, with_encounter(encounters), ["encounter_id"], "left_semi")
    id_type = rows.schema["encounter_id"].dataType
    return rows.filter(
        F.col("encounter_id").isin([F.lit(id_).try_cast(id_type) for id_ in encounters])
    )


def exclude_encounters(rows: DataFrame, encounters: DataFrame) -> DataFrame:
    """Drop the given encounters' rows; the complement of ``filter_encounters``."""
    return lookup(rows, with_encounter(encounters), ["encounter_id"], "left_anti")


@cache
def _decode_chunks() -> Column:
    cell = or_empty("content")
    is_bracketed = cell.startswith("[") & cell.endswith("]")
    return F.when(is_bracketed, decode_list(cell)).otherwise(F.array(cell))


def decode_content(exports: DataFrame) -> DataFrame:
    """Replace an export's ``content`` cell with ``status``, ``chunks`` and ``text``.

    A bracketed cell must be a list of strings; any other cell is a single chunk. Rows that fail
    to decode, or that the CSV reader marked as ``damaged``, are kept with status ``decode_error``
    and the raw cell as their text.
    """
    is_decoded = F.col("chunks").isNotNull()
    is_intact = ~F.col("damaged") if "damaged" in exports.columns else F.lit(True)
    return exports.withColumn("chunks", F.when(is_intact, _decode_chunks())).select(
        *(column for column in exports.columns if column not in ("content", "damaged")),
        F.when(is_decoded, "ok").otherwise("decode_error").alias("status"),
        "chunks",
        F.when(is_decoded, join_chunks("chunks"))
        .otherwise(F.col("content"))
        .alias("text"),
    )


def reconcile_exports(exports: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Compare the exported encounters with the current documents and return each document's state.

    Texts are compared by SHA-256, so the join shuffles digests instead of full texts.
    """
    key_cols = ["encounter_id", "document_id"]
    exports = exports.select(*key_cols, "content").dropna(subset=key_cols)
    digest = F.sha2("text", 256)
    digest_counts = (
        decode_content(exports)
        .groupBy(*key_cols, F.when(F.col("status") == "ok", digest).alias("digest"))
        .count()
    )
    current_digests = with_text(current_docs).select(
        "document_id",
        F.col("encounter_id").alias("encounter_now"),
        digest.alias("digest_now"),
    )
    state = (
        F.when(F.count("digest_now") == 0, "withdrawn")
        .when(
            ~F.bool_or(F.col("encounter_now").eqNullSafe(F.col("encounter_id"))),
            "moved",
        )
        .when(F.bool_or(F.col("digest") == F.col("digest_now")), "same")
        .when(F.count("digest") == 0, "unreadable")
        .otherwise("changed")
    )
    exported = (
        lookup(digest_counts, current_digests, ["document_id"])
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("export_rows"), state.alias("state"))
    )
    not_exported = (
        filter_encounters(current_docs.select(*key_cols), encounter_ids(exports))
        .join(exports.select(*key_cols).distinct(), key_cols, "left_anti")
        .withColumns(
            {"export_rows": F.lit(0).cast("long"), "state": F.lit("not_exported")}
        )
    )
    return exported.unionByName(not_exported)
