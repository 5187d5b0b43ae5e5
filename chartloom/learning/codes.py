"""Code suggestions for encounters that were not fully coded before a cutoff."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.functions.text import join_chunks, sentences
from chartloom.learning import TRAINING_CUTOFF, context_votes, phrase_votes
from chartloom.operators.coding import final_codes
from chartloom.operators.documents import (
    encounter_ids,
    filter_encounters,
    with_encounter,
    exclude_encounters,
)
from chartloom.operators.skew import lookup, estimate_task_count, top_n_per_group
from chartloom.sources.scratch import materialize_all
from chartloom.sources.store import Store

log = logging.getLogger(__name__)

SUGGESTIONS = 5

# The most frequent codes get a small weight in every encounter, so each has enough suggestions.
_FALLBACK_SCALE = 0.01


@dataclass(frozen=True)
class _TrainTestSplit:
    """Features, training labels, encounters to score and held-out labels.

    Each training label includes ``share``, the fraction of training encounters with its code.
    """

    evidence: DataFrame
    known: DataFrame
    scored: DataFrame
    held_out: DataFrame


def _extract_sentences(current_docs: DataFrame) -> DataFrame:
    sentence = F.explode(sentences(join_chunks("content"))).alias("fact")
    return with_encounter(current_docs).select("encounter_id", sentence)


def _train_test_split(
    features: DataFrame,
    labels: DataFrame,
    current_docs: DataFrame,
    assignments: DataFrame,
    cutoff: str,
) -> _TrainTestSplit:
    train_encounters = (
        assignments.groupBy("encounter_id")
        .agg(F.max("coded_at").alias("last_coded_at"))
        .filter(F.col("last_coded_at") < moment(cutoff))
    )
    documented_encounters = encounter_ids(current_docs)
    features, labels, test_encounters = materialize_all(
        features,
        filter_encounters(
            labels.select("encounter_id", "code").distinct(), documented_encounters
        ),
        exclude_encounters(documented_encounters, train_encounters),
    )
    train_labels = exclude_encounters(labels, test_encounters)
    frequency = F.col("count") / encounter_ids(train_labels).agg(F.count("*")).scalar()
    code_frequencies = (
        train_labels.groupBy("code").count().select("code", frequency.alias("share"))
    )
    train_labels = lookup(train_labels, code_frequencies, ["code"], "inner")
    return _TrainTestSplit(
        features,
        train_labels,
        test_encounters,
        filter_encounters(labels, test_encounters),
    )


def suggest_codes(
    store: Store, features: DataFrame, encounters: DataFrame, count: int
) -> DataFrame:
    """Return each encounter's top codes from the saved model, with rank, score and confidence."""
    model = store.read("model")
    join_keys = [column for column in model.columns if column in features.columns]
    votes = lookup(filter_encounters(features, encounters), model, join_keys, "inner")
    fallback_vote = F.struct("code", (F.col("share") * _FALLBACK_SCALE).alias("weight"))
    fallbacks = encounters.withColumn(
        "votes", store.read("commonest").agg(F.collect_list(fallback_vote)).scalar()
    )
    # Sum as decimals so that scores do not depend on row order.
    scores = (
        votes.select("encounter_id", "code", "weight")
        .union(fallbacks.select("encounter_id", F.inline("votes")))
        .groupBy("encounter_id", "code")
        .agg(F.sum(F.col("weight").cast("decimal(8,7)")).alias("score"))
    )
    confidence = F.try_divide(
        "score", F.sum("score").over(Window.partitionBy("encounter_id"))
    )
    candidates = scores.withColumns(
        {
            "score": F.col("score").cast("double"),
            "confidence": F.zeroifnull(confidence).cast("double"),
        }
    )
    return top_n_per_group(
        candidates, ["encounter_id"], [F.desc("score"), "code"], count
    )


def _compute_holdout_metrics(
    suggestions: DataFrame, labels: DataFrame, frequent_codes: DataFrame
) -> dict:
    """Compute recall for the suggestions and for a baseline of the most frequent training codes."""
    joined = labels.join(suggestions, ["encounter_id", "code"], "left")
    metrics = joined.join(frequent_codes, "code", "left").agg(
        F.count("*").alias("labels"),
        F.try_divide(F.count("rank"), F.count("*")).alias("model"),
        F.try_divide(F.count("share"), F.count("*")).alias("baseline"),
    )
    return metrics.first().asDict()


def _train_and_score(
    store: Store,
    split: _TrainTestSplit,
    fit: Callable[[DataFrame, DataFrame], DataFrame],
    fallback_codes: DataFrame,
    count: int,
) -> DataFrame:
    """Fit and save a model and its suggestions. ``fallback_codes`` may pad short lists."""
    frequent_codes = (
        fallback_codes.select("code")
        .unionByName(split.known, allowMissingColumns=True)
        .groupBy("code")
        .agg(F.zeroifnull(F.max("share")).alias("share"))
        .orderBy(F.desc("share"), "code")
        .limit(count)
    )
    with store.transaction() as txn:
        txn.replace("model", fit(split.evidence, split.known))
        frequent_codes = txn.replace("commonest", frequent_codes)
    suggestions = store.save(
        "suggestions", suggest_codes(store, split.evidence, split.scored, count)
    )
    store.record(
        held_out=_compute_holdout_metrics(suggestions, split.held_out, frequent_codes)
    )
    log.info(
        "Held-out labels among the best %d codes: %s",
        count,
        store.properties["held_out"],
    )
    return suggestions


def train_principal_code_model(
    store: Store,
    current_docs: DataFrame,
    assignments: DataFrame,
    codes: DataFrame,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on text alone and predict a principal code per encounter; null if nothing is learned."""
    labels = final_codes(assignments, codes).filter(F.col("category") == "principal")
    features = phrase_votes.evidence(
        _extract_sentences(current_docs), estimate_task_count(current_docs)
    )
    split = _train_test_split(features, labels, current_docs, assignments, cutoff)
    suggestions = _train_and_score(store, split, phrase_votes.fit, split.known, 1)
    return split.scored.join(suggestions, "encounter_id", "left").drop("rank", "score")


def train_secondary_code_model(
    store: Store,
    current_docs: DataFrame,
    assignments: DataFrame,
    codes: DataFrame,
    cutoff: str = TRAINING_CUTOFF,
    count: int = SUGGESTIONS,
) -> DataFrame:
    """Train on text and code descriptions, then suggest secondary diagnosis and procedure codes."""
    labels = final_codes(assignments, codes).filter(F.col("category") != "principal")
    features = context_votes.evidence(_extract_sentences(current_docs), codes)
    split = _train_test_split(features, labels, current_docs, assignments, cutoff)
    suggestions = _train_and_score(store, split, context_votes.fit, codes, count)
    return suggestions.select("encounter_id", "rank", "code", "score")
