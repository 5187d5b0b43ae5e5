"""Streaming jobs that ingest embedded passages and answer questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.vectors import PASSAGE_DIMENSION
from chartloom.models.generators import DEFAULT_GENERATOR, Generator
from chartloom.operators.answers import answer_requests
from chartloom.operators.corpus import (
    PASSAGE_VERSION_KEY,
    get_valid_passages,
    get_rejected_passages,
)
from chartloom.operators.documents import encounter_ids
from chartloom.operators.requests import clean_requests, validate_requests
from chartloom.operators.skew import lookup
from chartloom.plans.collections import Collection
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Store, Transaction
from chartloom.streaming.runner import start_transactional_stream


def maintain_passages(
    passages: DataFrame,
    output: str,
    dimension: int = PASSAGE_DIMENSION,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid passage versions to ``records`` and invalid ones to ``rejects``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append("rejects", get_rejected_passages(batch_df, dimension))
        txn.append("records", get_valid_passages(batch_df, dimension))

    return start_transactional_stream(
        passages.dropDuplicates(PASSAGE_VERSION_KEY), output, process_batch, every
    )


def stored_passages(store: Store) -> DataFrame:
    """Return the latest valid passage for each record ID, with its count of valid ``versions``."""
    records_df = store.read("records")
    multi_version_df = (
        records_df.groupBy("record_id")
        .agg(F.max("added_at").alias("newest"), F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    is_latest = F.col("added_at") == F.coalesce("newest", "added_at")
    with_counts_df = lookup(records_df, multi_version_df, ["record_id"]).fillna(
        {"versions": 1}
    )
    return with_counts_df.filter(is_latest).drop("newest")


def answer_arriving_questions(
    requests: DataFrame,
    collection: Collection,
    encounters: DataFrame,
    output: str,
    generator: Generator = DEFAULT_GENERATOR,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests by ID and append one result per request to the ``answers`` table.

    ``encounters`` lists the IDs that may be queried. Both it and the collection are snapshots
    as of the start of the stream.
    """
    known_encounters_df = materialize(encounters)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = materialize(
            validate_requests(clean_requests(batch_df, "asked_at"), known_encounters_df)
        )
        records_df = collection.records(of=encounter_ids(validated_df))
        txn.append(
            "answers",
            answer_requests(validated_df, records_df, collection.embedder, generator),
        )

    questions_df = requests.select("request_id", "encounter_id", "question", "asked_at")
    return start_transactional_stream(
        questions_df.dropDuplicates(["request_id"]), output, process_batch, every
    )
