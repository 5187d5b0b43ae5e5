"""Batch question answering, committed in chunks so that reruns do not repeat completed model calls.

Outcomes are appended to the ``attempts`` table with their ``run`` number. The latest attempt for a
request is its current answer, and later runs only process requests without a reusable answer.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.models.embedders import DEFAULT_EMBEDDER, Embedder
from chartloom.models.generators import DEFAULT_GENERATOR, Generator, identity
from chartloom.operators import answers, corpus
from chartloom.operators.history import latest
from chartloom.operators.requests import clean_requests, validate_requests
from chartloom.operators.skew import get_full_parallelism, lookup
from chartloom.plans.collections import PLACEHOLDERS, Collection, index_summaries
from chartloom.sources.fingerprints import checksum
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Store

# An interrupted job loses roughly this many model calls per running task.
CALLS_PER_TASK_SETTING = "spark.chartloom.callsPerTask"
CALLS_PER_TASK = 2000

_HASH_SPACE_SIZE = 1 << 32


def read_latest_answers(store: Store, key: str = "request_id") -> DataFrame:
    """Return the latest attempt for each key."""
    attempts = store.read("attempts")
    return (
        latest(attempts, [key], "run") if store.properties["run"] > 1 else attempts
    ).drop("run")


def _split_by_hash_range(
    pending: DataFrame, key: str, calls_per_row: Column
) -> tuple[DataFrame, Iterator[DataFrame]]:
    """Materialize the rows and split them by key hash into chunks sized by model call count."""
    calls_per_task = int(
        pending.sparkSession.conf.get(CALLS_PER_TASK_SETTING, str(CALLS_PER_TASK))
    )
    hashed = pending.withColumn(
        "_draw", F.pmod(F.xxhash64(key), F.lit(_HASH_SPACE_SIZE))
    )
    materialized = materialize(hashed.sortWithinPartitions("_draw"))
    total_calls = materialized.agg(F.sum(calls_per_row)).first()[0] or 1
    width = math.ceil(
        _HASH_SPACE_SIZE
        / math.ceil(total_calls / (calls_per_task * get_full_parallelism(materialized)))
    )
    predicates = (
        F.col("_draw").between(start, start + width - 1)
        for start in range(0, _HASH_SPACE_SIZE, width)
    )
    return materialized, (
        materialized.filter(predicate).drop("_draw") for predicate in predicates
    )


def _commit_outcomes(store: Store, outcomes: Iterable[DataFrame]) -> None:
    run_no = store.properties.get("run", 0) + 1
    for chunk in outcomes:
        with store.transaction(run=run_no) as txn:
            txn.append("attempts", chunk.withColumn("run", F.lit(run_no)))


def _answer_requests(
    store: Store, validated: DataFrame, collection: Collection, generator: Generator
) -> DataFrame:
    """Answer the requests, then store and return their outcomes.

    A previous outcome is reused unless it was an error or its ``basis`` has changed. The basis is a
    hash of the generator, the request and the encounter's records. Retrieval runs once for all
    pending requests; only the model calls are split into chunks.
    """
    records = collection.records()
    records_checksum = checksum(F.xxhash64("id", "text")).alias("held")
    input_hash = F.xxhash64(
        F.lit(identity(generator)), *validated.columns, "held"
    ).alias("basis")
    with_checksums = lookup(
        validated,
        records.groupBy("encounter_id").agg(records_checksum),
        ["encounter_id"],
    )
    pending = with_checksums.select(*validated.columns, input_hash)
    if is_resumed := "attempts" in store:
        completed = read_latest_answers(store).filter(F.col("status") != "error")
        pending = lookup(pending, completed, ["request_id", "basis"], "left_anti")
    pending = materialize(pending)

    retrieved = answers.retrieve_blocks(pending, records, collection.embedder)
    blocks, chunks = _split_by_hash_range(retrieved, "block_id", F.size("asked"))
    skipped = answers.unasked_outcomes(pending, blocks)
    answered = (
        answers.answer_blocks(chunk, generator).select(skipped.columns)
        for chunk in chunks
    )
    _commit_outcomes(store, itertools.chain([skipped], answered))
    outcomes = read_latest_answers(store).drop("basis")
    return (
        outcomes.join(validated, "request_id", "left_semi") if is_resumed else outcomes
    )


def answer_questions(
    summaries: DataFrame,
    requests: DataFrame,
    output: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
    generator: Generator = DEFAULT_GENERATOR,
    by_cell: bool = False,
) -> DataFrame:
    """Index the summaries in ``<output>/collection`` and store one outcome per request."""
    spark = summaries.sparkSession
    collection = Collection(spark, f"{output}/collection", embedder)
    index_summaries(summaries, collection, by_cell)
    validated = validate_requests(
        clean_requests(requests), corpus.get_summary_encounters(summaries)
    )
    return _answer_requests(Store(spark, output), validated, collection, generator)


def answer_with_generated_summaries(
    summaries: DataFrame,
    generated_summaries: DataFrame,
    requests: DataFrame,
    output: str,
    embedder: Embedder = DEFAULT_EMBEDDER,
    generator: Generator = DEFAULT_GENERATOR,
) -> DataFrame:
    """Like ``answer_questions``, but fall back to a generated summary if no written one has text.

    Each outcome includes the ``origin`` of its source: written or generated.
    """
    spark = summaries.sparkSession
    store = Store(spark, output)
    collection = Collection(spark, f"{output}/collection", embedder)
    texts = store.save("generated_summaries", generated_summaries).withColumnRenamed(
        "markdown", "text"
    )
    index_summaries(summaries, collection)
    collection.mirror(
        corpus.build_encounter_records(texts, origin="generated"), PLACEHOLDERS
    )

    known_encounters = (
        corpus.get_summary_encounters(summaries)
        .union(texts.select("encounter_id"))
        .distinct()
    )
    validated = validate_requests(clean_requests(requests), known_encounters)
    origins = collection.records().select(F.col("id").alias("source_id"), "origin")
    return lookup(
        _answer_requests(store, validated, collection, generator),
        origins,
        ["source_id"],
    )


def generate_answers(
    store: Store,
    prompts: DataFrame,
    generator: Generator,
    key: str = "request_id",
    retry_keys: DataFrame | None = None,
) -> DataFrame:
    """Send the ``messages`` that have no stored answer yet, and return all stored outcomes.

    Failed attempts are retried, as is every key in ``retry_keys``.
    """
    if "attempts" in store:
        completed = read_latest_answers(store, key).filter(F.col("status") == "ok")
        if retry_keys is not None:
            completed = completed.join(
                retry_keys.select(key).distinct(), key, "left_anti"
            )
        prompts = prompts.join(completed, key, "left_anti").select(prompts.columns)
    _, chunks = _split_by_hash_range(prompts, key, F.lit(1))
    _commit_outcomes(
        store, (answers.generate(chunk, generator, key) for chunk in chunks)
    )
    return read_latest_answers(store, key)
