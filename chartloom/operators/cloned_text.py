"""Detect text cloned from another encounter, which may describe a different stay or patient.

All word windows of one encounter can be compared in a single task. Across a site that would shuffle
one row per word, so the windows are *winnowed* first, reducing each document to about one anchor
row per five words. Only windows whose anchor occurs in multiple encounters are fingerprinted.
Identical windows have identical anchors, so no matches are lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.spans import fingerprint, winnow
from chartloom.functions.text import words
from chartloom.operators.copied_text import chain_windows, extract_passage_text
from chartloom.operators.documents import with_encounter
from chartloom.operators.skew import salted_join, salts, with_salt
from chartloom.sources.scratch import materialize

# Unrelated encounters share boilerplate, so windows are longer than for within-encounter matching.
WINDOW_WORDS = 20
# Text found in more encounters than this is treated as a template rather than patient-specific.
MAX_ENCOUNTERS = 5

# A window's anchor is the minimum of this many hashes.
_ANCHOR_CHOICES = 9
_DOCUMENT_COLUMNS = ["filed_at", "document_id", "encounter_id", "mrn"]
_FINGERPRINT_COLUMNS = ["high", "low"]


def find_clone_candidates(
    texts: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return texts with ``suspects``: runs of windows whose anchor occurs in another encounter."""
    winnowed = winnow("words", window_words, max(window_words - _ANCHOR_CHOICES + 1, 1))
    tokenized = texts.withColumn("words", words("text"))
    anchors = materialize(
        tokenized.select("encounter_id", "document_id", F.inline(winnowed))
    )
    anchors = with_salt(anchors, "document_id")
    is_shared = F.min("encounter_id") != F.max("encounter_id")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(is_shared.alias("several"), salts())
        .filter("several")
    )
    candidates = (
        salted_join(anchors, shared_anchors, ["anchor"])
        .groupBy("document_id")
        .agg(F.collect_list(F.struct("word_no", "windows")).alias("suspects"))
    )
    return texts.join(candidates, "document_id")


def _explode_candidate_windows(candidates: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_window(word_no: Column) -> Column:
        window_hash = fingerprint(F.slice("words", word_no, window_words))
        return F.struct(word_no.alias("word_no"), window_hash.alias("fingerprint"))

    runs = F.transform(
        "suspects", lambda s: F.sequence(s.word_no, s.word_no + s.windows - 1)
    )
    return (
        candidates.withColumn("words", words("text"))
        .select(
            *_DOCUMENT_COLUMNS,
            F.inline(F.transform(F.flatten(runs), fingerprint_window)),
        )
        .select(*_DOCUMENT_COLUMNS, "word_no", "fingerprint.*")
    )


def _aggregate_origin(max_encounters: int) -> Column:
    """Return an aggregate expression that classifies a passage's origin from its windows."""
    mrn, source_mrn = (
        F.nullif(F.min(name), F.lit("")) for name in ("mrn", "source.mrn")
    )
    return (
        F.when(F.min("encounters") > max_encounters, "template")
        .when(mrn == source_mrn, "same_patient")
        .when(mrn != source_mrn, "other_patient")
        .otherwise("unknown_patient")
    )


def cloned_passages(
    texts: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_encounters: int = MAX_ENCOUNTERS,
) -> DataFrame:
    """Return every passage in the materialized ``texts`` that first appeared in another encounter.

    Documents and words are compared as in ``copied_passages``; documents without an encounter are
    excluded. ``encounters`` counts the encounters containing the passage's rarest window. Above
    ``max_encounters`` the ``origin`` is "template"; otherwise it depends on the two documents'
    MRNs. Documents are never compared pairwise, and salting spreads common text across tasks.
    """
    texts = with_encounter(texts).select(*_DOCUMENT_COLUMNS, "text")
    candidates = materialize(find_clone_candidates(texts, window_words))
    windows = with_salt(
        materialize(_explode_candidate_windows(candidates, window_words)), "document_id"
    )
    sources = windows.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min(F.struct(*_DOCUMENT_COLUMNS)).alias("source"),
        F.count_distinct("encounter_id").alias("encounters"),
        salts(),
    )
    matched_windows = salted_join(
        windows, sources.filter("encounters > 1"), _FINGERPRINT_COLUMNS
    )
    aggregates = {
        "source_encounter_id": F.min("source.encounter_id"),
        "encounters": F.min("encounters"),
        "origin": _aggregate_origin(max_encounters),
    }
    chains = chain_windows(
        matched_windows.filter("source.encounter_id != encounter_id"),
        window_words,
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return extract_passage_text(candidates, chains, *aggregates)
