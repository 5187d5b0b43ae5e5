"""Detect text copied forward within an encounter and identify its source document.

Each sliding *window* of words (a shingle) is fingerprinted, and a fingerprint's *source* is the
earliest document containing it. This is an aggregation, so there is no pairwise comparison: a
footer in a million documents costs a million rows. Copied windows are then merged into passages.

Only very large encounters are exploded into one row per window. The rest are compared in memory
as arrays, in the task that holds their text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chartloom.functions.arrays import bind
from chartloom.functions.spans import locate_matches, run_fingerprints, word_excerpts
from chartloom.functions.text import SENTENCE, WORD, words
from chartloom.operators.documents import (
    filter_encounters,
    with_encounter,
    exclude_encounters,
)
from chartloom.operators.skew import (
    first_per_group,
    repartition_for_tasks,
    large_group_rows,
    find_large_groups,
    lookup,
    estimate_task_count,
)
from chartloom.operators.whole_groups import (
    map_whole_groups,
    factorize,
    factorize_pairs,
)

WINDOW_WORDS = 10

_WINDOW_KEY = ["encounter_id", "high", "low"]
_BOUNDS_COLUMNS = ["document_id", "source_document_id", "word_no", "words"]
# Windows are small, so several count as a single row toward the per-task row limit.
_TEXT_BYTES_PER_ROW = 50
_LEADING_NON_WORD_PATTERN = r"^[^\p{L}\p{N}]*+"


def _fingerprint_windows(texts: DataFrame, window_words: int) -> DataFrame:
    id_columns = ["encounter_id", "filed_at", "document_id"]
    fingerprints = run_fingerprints("words", F.lit(window_words))
    return (
        texts.withColumn("words", words("text"))
        .select(*id_columns, F.posexplode(fingerprints).alias("index", "fingerprint"))
        .select(*id_columns, (F.col("index") + 1).alias("word_no"), "fingerprint.*")
    )


def _filing_order() -> Column:
    return F.struct("filed_at", "document_id")


def chain_windows(
    windows: DataFrame, window_words: int, *aggregates: Column
) -> DataFrame:
    """Merge consecutive windows with the same ``source`` into maximal runs, skipping self-matches."""
    run_key = ["encounter_id", "document_id", "source_document_id"]
    # Gaps and islands: position minus row number is constant within a run.
    run_id = F.col("word_no") - F.row_number().over(
        Window.partitionBy(*run_key).orderBy("word_no")
    )
    word_count = (F.count("*") + window_words - 1).cast("int")
    return (
        windows.withColumn("source_document_id", F.col("source.document_id"))
        .filter(F.col("source_document_id") != F.col("document_id"))
        .withColumn("lead", run_id)
        .groupBy(*run_key, "lead")
        .agg(F.min("word_no").alias("word_no"), word_count.alias("words"), *aggregates)
    )


def _chain_windows_in_memory(
    documents: pa.RecordBatch, window_words: int
) -> pa.RecordBatch:
    """Find copied passages in the ``words`` of complete encounters, sorted in filing order.

    Uses partition refinement: an encounter's windows start in one group, which is split on each
    successive word. A window in a singleton group cannot be a copy and is pruned.
    """
    token_ids = factorize(documents["words"].flatten())
    doc_sizes = documents["words"].value_lengths().to_numpy()
    doc_ends = np.cumsum(doc_sizes)
    token_docs = np.repeat(np.arange(len(doc_sizes)), doc_sizes)
    starts = np.flatnonzero(
        np.arange(len(token_ids)) + window_words <= doc_ends[token_docs]
    )
    groups = factorize(documents["encounter_id"])[token_docs[starts]]
    for offset in range(window_words):
        groups = factorize_pairs(groups, token_ids[starts + offset])
        is_duplicate = np.bincount(groups)[groups] > 1
        starts = starts[is_duplicate]
        groups = groups[is_duplicate]

    _, first_indices, groups = np.unique(groups, return_index=True, return_inverse=True)
    sources = token_docs[starts[first_indices]][groups]
    is_copied = sources != token_docs[starts]
    starts = starts[is_copied]
    sources = sources[is_copied]
    # Gaps and islands: position minus row number is constant within a run.
    run_keys = np.stack([token_docs[starts], sources, starts - np.arange(len(starts))])
    run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1).any(axis=0))
    target_docs, source_docs, _ = run_keys[:, run_starts]
    word_nos = starts[run_starts] - (doc_ends - doc_sizes)[target_docs] + 1
    lengths = np.diff(run_starts, append=len(starts)) + window_words - 1
    ids = (
        documents["document_id"].take(indices) for indices in (target_docs, source_docs)
    )
    return pa.record_batch(
        [*ids, word_nos.astype(np.int32), lengths.astype(np.int32)], _BOUNDS_COLUMNS
    )


def _find_bounds_in_memory(texts: DataFrame, window_words: int) -> DataFrame:
    sorted_documents = (
        texts.repartition("encounter_id")
        .sortWithinPartitions("encounter_id", "filed_at", "document_id")
        .select("encounter_id", "document_id", words("text").alias("words"))
    )
    types = [texts.schema["document_id"].dataType] * 2 + [IntegerType()] * 2
    schema = StructType(list(map(StructField, _BOUNDS_COLUMNS, types)))
    process_batch = partial(_chain_windows_in_memory, window_words=window_words)
    return map_whole_groups(sorted_documents, "encounter_id", process_batch, schema)


def _find_passage_bounds(texts: DataFrame, window_words: int) -> DataFrame:
    """Find passage bounds by shuffling text, or the far bulkier windows for large encounters only."""
    weight = F.octet_length("text") / _TEXT_BYTES_PER_ROW
    large_groups = find_large_groups(
        texts, ["encounter_id"], large_group_rows(texts), weight
    )
    small_group_texts = (
        texts if large_groups is None else exclude_encounters(texts, large_groups)
    )
    in_memory_bounds = _find_bounds_in_memory(small_group_texts, window_words)
    if large_groups is None:
        return in_memory_bounds
    windows = _fingerprint_windows(filter_encounters(texts, large_groups), window_words)
    shared_fingerprints = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(
            F.min(_filing_order()).alias("source"), F.max(_filing_order()).alias("last")
        )
        .filter(F.col("source") != F.col("last"))
    )
    with_source = lookup(windows, shared_fingerprints, _WINDOW_KEY, "inner")
    return in_memory_bounds.union(
        chain_windows(with_source, window_words).select(_BOUNDS_COLUMNS)
    )


def extract_passage_text(
    texts: DataFrame, passage_bounds: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add offsets and ``passage`` text to merged windows, tokenizing each document only once."""
    extra_columns = ("source_document_id", *extra_columns)

    def build_passage(bounds: Column, excerpt: Column) -> Column:
        return F.struct(
            bounds["word_no"].alias("word_no"),
            "encounter_id",
            bounds["words"].alias("words"),
            *(
                excerpt[name].alias(name)
                for name in ("start_offset", "end_offset", "passage")
            ),
            *(bounds[name].alias(name) for name in extra_columns),
        )

    per_document = passage_bounds.groupBy("document_id").agg(
        F.collect_list(F.struct("word_no", "words", *extra_columns)).alias("bounds")
    )
    excerpts = word_excerpts("text", F.col("bounds.word_no"), F.col("bounds.words"))
    return (
        texts.join(per_document, "document_id")
        .withColumn("excerpts", excerpts)
        .select(
            "document_id", F.inline(F.zip_with("bounds", "excerpts", build_passage))
        )
    )


def copied_passages(texts: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return every passage that also appears in an earlier document of the same encounter.

    Documents are ordered by ``filed_at``, then by id. Matching ignores case, punctuation and line
    breaks. Passages from different sources may overlap, and a document is never its own source.
    ``texts`` should be materialized.
    """
    texts = with_encounter(texts).select(
        "encounter_id", "filed_at", "document_id", "text"
    )
    return extract_passage_text(texts, _find_passage_bounds(texts, window_words))


def _find_sentence_bounds(records: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the offsets of each ``fact``'s first occurrence in a record, plus the passage offsets.

    Fact offsets exclude leading and trailing non-word characters. Both inputs are shuffled before
    sentence splitting. Passages have a null ``segment_no`` and sort first, so a running count
    identifies documents with no passages, whose records need not be split.
    """
    span_columns = ["start_offset", "end_offset", "source_document_id"]
    combined = records.select("document_id", "segment_no", "content").unionByName(
        passages.select("document_id", *span_columns), allowMissingColumns=True
    )
    doc_window = Window.partitionBy("document_id").orderBy("segment_no")
    record_start = F.sum(F.length("content")).over(doc_window) - F.length("content")
    sentences = bind(
        locate_matches("content", SENTENCE),
        lambda spans: F.arrays_zip(
            spans["matches"].alias("fact"), spans["ends"].alias("end")
        ),
    )
    directions = "fact", F.reverse("fact")
    left_trim, right_trim = (
        F.length(F.regexp_extract(c, _LEADING_NON_WORD_PATTERN, 0)) for c in directions
    )
    start = F.col("end") - F.length("fact") + left_trim
    return (
        repartition_for_tasks(combined, estimate_task_count(records), "document_id")
        .withColumns(
            {
                "record_start": record_start,
                "copies": F.count("end_offset").over(doc_window),
            }
        )
        .filter(F.col("copies") > 0)
        .select(
            "document_id",
            "segment_no",
            "record_start",
            *span_columns,
            F.inline_outer(sentences),
        )
        .filter(F.col("fact").rlike(WORD) | F.col("end_offset").isNotNull())
        .groupBy("document_id", "segment_no", "fact", *span_columns)
        .agg(F.min(F.col("record_start") + F.col("end")).alias("end"))
        .withColumn("start_offset", F.coalesce("start_offset", start))
        .withColumn("end_offset", F.coalesce("end_offset", F.col("end") - right_trim))
    )


def mark_copied_facts(
    timeline: DataFrame, records: DataFrame, passages: DataFrame
) -> DataFrame:
    """Flag a fact as ``copied`` if one passage contains all its words, and add the source document.

    Facts and passages are sorted together by start offset within each document. A fact is contained
    if the running maximum of passage end offsets is at or past its own end, and the passage with
    that maximum supplies the source. ``records`` should be materialized.
    """
    offset_window = Window.partitionBy("document_id").orderBy("start_offset")
    passage_end = F.when(
        F.col("fact").isNull(), F.struct("end_offset", "source_document_id")
    )
    copied_facts = (
        _find_sentence_bounds(records, passages)
        .withColumn("reach", F.max(passage_end).over(offset_window))
        .filter(
            F.col("fact").isNotNull()
            & (F.col("reach.end_offset") >= F.col("end_offset"))
        )
        .select("document_id", "segment_no", "fact", "reach.source_document_id")
    )
    is_copied = F.col("source_document_id").isNotNull().alias("copied")
    with_source = timeline.join(
        copied_facts, ["document_id", "segment_no", "fact"], "left"
    )
    return with_source.select(*timeline.columns, is_copied, "source_document_id")


def drop_copied_mentions(mentions: DataFrame) -> DataFrame:
    """Drop mentions in ``copied`` facts, since they add no evidence for a diagnosis.

    If an encounter has only copies of a mention, keep the first so that no finding is lost.
    """
    dedup_key = ["encounter_id", "kind", "term", "assertion"]
    originals = mentions.filter(~F.col("copied"))
    copied_only = lookup(
        mentions.filter("copied"),
        originals.select(dedup_key).distinct(),
        dedup_key,
        "left_anti",
    )
    return originals.unionByName(
        first_per_group(copied_only, dedup_key, ["place", "word_no"])
    )
