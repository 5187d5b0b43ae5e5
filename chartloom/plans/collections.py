"""Persistent vector collections for texts to embed and for passages with precomputed embeddings."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.vectors import PASSAGE_DIMENSION
from chartloom.models.embedders import DEFAULT_EMBEDDER, Embedder
from chartloom.operators import corpus
from chartloom.operators.documents import encounter_ids, filter_encounters
from chartloom.operators.history import latest, read_rows_by_keys
from chartloom.plans.batches import Batches, apply_batches_in_order
from chartloom.session import run_concurrently
from chartloom.sources.schemas import SUMMARY_KEY, require_rows
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Store, Transaction

log = logging.getLogger(__name__)

# Table of placeholder records, each used only until a regular record with the same id is added.
PLACEHOLDERS = "stand_ins"

_ENCOUNTER_KEY = ["encounter_id"]
_REVISED_RECORDS_SCHEMA = (
    "id string, encounter_id string, text string, revision int, last_batch date, "
    "embedding array<float>"
)


class Collection:
    """Records with an ``id``, ``encounter_id``, ``text`` and an ``embedding`` from one embedder.

    Opening an existing collection with a different embedder raises an error, because vectors from
    different embedders are not comparable.
    """

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = DEFAULT_EMBEDDER
    ):
        self.store = Store(spark, path)
        self.embedder = embedder
        self._identity = {"name": embedder.name, "dimension": embedder.dimension}
        stored_identity = self.store.properties.get("embedder", self._identity)
        if stored_identity != self._identity:
            raise ValueError(
                f"{path} was embedded with {stored_identity}, not with {self._identity}"
            )

    def records(self, of: DataFrame | None = None) -> DataFrame:
        """Return the current records, falling back to placeholders for missing ids.

        ``of`` restricts the result to the given encounters, skipping the files of all others.
        """

        def read_table(table: str) -> DataFrame:
            return (
                self.store.read(table)
                if of is None
                else read_rows_by_keys(self.store.read(table), of)
            )

        records = read_table("records")
        if "cells" in records.columns:
            records = latest(records, ["id"], "cells").drop("cells")
        if PLACEHOLDERS not in self.store:
            return records
        return records.unionByName(
            read_table(PLACEHOLDERS).join(records, "id", "left_anti")
        )

    def add(self, records: DataFrame) -> int:
        """Embed and insert records with new ids, and return the number inserted."""
        existing = self.store.read("records", "id string")
        new_records = records.join(existing, "id", "left_anti").select(*records.columns)
        with self.store.transaction() as txn:
            return self.append(txn, new_records).count()

    def append(self, txn: Transaction, records: DataFrame) -> DataFrame:
        """Embed the records and append them as part of ``txn``."""
        txn.properties["embedder"] = self._identity
        return txn.append(
            "records", self.embedder.embed(records, "text"), _ENCOUNTER_KEY
        )

    def mirror(self, records: DataFrame, table: str = "records") -> int:
        """Sync a table to exactly these records, and return the number of new or changed ones.

        Any difference causes a full overwrite, but stored embeddings are reused for records whose
        id and text are unchanged.
        """

        def overwrite_table(embedded: DataFrame) -> DataFrame:
            with self.store.transaction(embedder=self._identity) as txn:
                return txn.replace(
                    table, embedded.sortWithinPartitions(*_ENCOUNTER_KEY)
                )

        if table not in self.store:
            return overwrite_table(self.embedder.embed(records, "text")).count()
        hash_columns = {
            "wording": F.xxhash64("text"),
            "content": F.xxhash64(*records.columns),
        }
        incoming = materialize(records.withColumns(hash_columns))
        existing = self.store.read(table).withColumns(hash_columns)
        changed_count = incoming.join(existing, ["id", "content"], "left_anti").count()
        if changed_count or incoming.count() != existing.count():
            embeddings = existing.select("id", "wording", "embedding")
            to_embed = incoming.join(embeddings, ["id", "wording"], "left_anti").select(
                records.columns
            )
            already_embedded = incoming.join(embeddings, ["id", "wording"]).drop(
                *hash_columns
            )
            overwrite_table(
                self.embedder.embed(to_embed, "text").unionByName(already_embedded)
            )
        return changed_count


def index_summaries(
    summaries: DataFrame,
    collection: Collection,
    by_cell: bool = False,
    columns: Sequence[str] | None = None,
    key: str = SUMMARY_KEY,
    order: Sequence[str] = (),
) -> DataFrame:
    """Index one record per encounter or text cell, and return all records in the collection."""
    columns = corpus.infer_text_columns(summaries, key) if columns is None else columns
    summaries = corpus.with_row_ids(summaries, key, order)
    if "records" in collection.store:
        # Find encounters with new data from the keys alone, to avoid shuffling the others' text.
        join_keys = [*_ENCOUNTER_KEY, "row_id"] if by_cell else _ENCOUNTER_KEY
        summaries = summaries.withColumn("encounter_id", F.col(key).cast("string"))
        existing_keys = collection.store.read("records").select(*join_keys)
        new_keys = (
            summaries.select(*join_keys)
            .distinct()
            .join(existing_keys, join_keys, "left_anti")
        )
        summaries = filter_encounters(summaries, materialize(encounter_ids(new_keys)))
    if by_cell:
        records = corpus.build_cell_records(corpus.text_cells(summaries, columns, key))
    else:
        records = corpus.build_encounter_records(
            corpus.encounter_texts(summaries, columns, key)
        )
    added_count = collection.add(records)
    log.info(
        "Added %d records from columns %s to %s",
        added_count,
        columns,
        collection.store.path,
    )
    return (
        corpus.with_cell_numbers(collection.records())
        if by_cell
        else collection.records()
    )


def build_index(
    summaries: DataFrame,
    collection: Collection,
    key: str = SUMMARY_KEY,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run ``index_summaries`` as a standalone job, raising if the input table is empty."""
    require_rows(summaries, [key], "summaries")
    return index_summaries(summaries, collection, columns=columns, key=key, order=order)


def index_rows(
    df: DataFrame,
    collection: Collection,
    key: str,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Sync the collection to one record per row of any table, and return the numbered records.

    A rerun embeds only new rows and removes the records of deleted rows.
    """
    columns = (
        corpus.infer_text_columns(df, key, lists=True) if columns is None else columns
    )
    require_rows(df, [key, *columns, *order], "the table to index")
    added_count = collection.mirror(corpus.build_row_records(df, key, columns, order))
    log.info(
        "Added %d records from columns %s to %s",
        added_count,
        columns,
        collection.store.path,
    )
    return collection.records().select("encounter_id", "record_no", "text", "embedding")


def refresh_index(collection: Collection, batches: Batches) -> DataFrame:
    """Ingest new summary rows batch by batch, embedding only the texts that change.

    Cells are stored alongside the records because a late-arriving row may sort before existing
    text. Revised records are appended; the one with the most ``cells`` is current for its id.
    """

    def apply_batch(
        txn: Transaction, batch: DataFrame, batch_date: datetime.date
    ) -> None:
        cells = corpus.text_cells(batch).withColumn("batch", F.lit(batch_date))
        existing_cells = txn.read("cells", cells.schema)
        new_cells = cells.join(existing_cells, "row_id", "left_anti").select(
            cells.columns
        )
        appended = txn.append("cells", new_cells, _ENCOUNTER_KEY)
        affected_cells = appended.unionByName(
            read_rows_by_keys(existing_cells, encounter_ids(appended))
        )
        revisions = affected_cells.groupBy("encounter_id").agg(
            F.size(F.collect_set("batch")).alias("revision"),
            F.max("batch").alias("last_batch"),
            F.count("*").alias("cells"),
        )
        records = corpus.build_encounter_records(
            corpus.combine_cells(affected_cells)
        ).drop("origin")
        revised = records.join(revisions, "encounter_id")
        collection.append(txn, revised.select(*records.columns, *revisions.columns[1:]))

    apply_batches_in_order(collection.store, batches, ["row_id"], apply_batch)
    store = collection.store
    return (
        collection.records()
        if "records" in store
        else store.read("records", _REVISED_RECORDS_SCHEMA)
    )


def load_passages(
    store: Store, passages: DataFrame, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Insert passages with new record ids and return the collection.

    Invalid rows are written to the ``rejects`` table with a reason. The load is idempotent.
    """

    def append_new_rows(table: str, df: DataFrame, join_keys: list[str]) -> None:
        new_rows = df.join(txn.read(table, df.schema), join_keys, "left_anti")
        txn.append(table, new_rows.select(*df.columns))

    accepted = corpus.get_earliest_passages(passages, dimension)
    rejected = corpus.get_rejected_passages(passages, dimension).dropDuplicates(
        corpus.PASSAGE_VERSION_KEY
    )
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: append_new_rows("records", accepted, ["record_id"]),
            lambda: append_new_rows("rejects", rejected, corpus.PASSAGE_VERSION_KEY),
        )
    return store.read("records")
