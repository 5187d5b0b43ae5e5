"""Audit vocabulary divergence between the sources of a language, using exact integer arithmetic.

A *group* is a (language, source) pair. A *term* is a run of ASCII letters and non-ASCII characters,
with A to Z lowercased. A group's *share* of a term is its smoothed relative frequency in parts per
billion, and the divergence of shares ``p`` and ``q`` is ``(p - q)^2 / (p + q)``, rounded down. This
depends only on the two counts, and most terms have the same few small counts. Terms with equal
counts are therefore aggregated into histogram *cells*. The cells are scored and ranked, and only
the top ones are joined back to their terms.
"""

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.text import or_empty
from chartloom.llm.tasks import to_utf8_bytes, iter_text_slices, iter_word_slices
from chartloom.operators.skew import lookup, top_n_per_group
from chartloom.sources.scratch import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_SCALE = 1_000_000_000
PSEUDO_COUNT = 2

_GROUP_KEY = ["lang", "source"]
_CELL_KEY = [*_GROUP_KEY, "count", "lang_count"]
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).islower() for byte in range(256)])
# A task aggregates and flushes its buffered counts once they reach this many rows.
_MAX_PENDING_ROWS = 1 << 20


def _count_chunk_terms(numbers: np.ndarray, texts: pa.Array) -> pa.Table:
    """Return one row per (text, term), with the text's ``number`` and the term's ``count``."""
    parts = to_utf8_bytes(texts)
    data = np.frombuffer(b" ".join([*parts, b""]).lower(), np.uint8)
    term_mask = _IS_TERM_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(term_mask, prepend=False)).reshape(-1, 2).T
    offsets = np.cumulative_sum(ends - starts, dtype=np.int32, include_initial=True)
    words = pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (offsets, data[term_mask]))
    )
    encoded = words.dictionary_encode()
    row_indices = np.searchsorted(
        np.cumsum([len(part) + 1 for part in parts]), starts, "right"
    )
    packed_keys, counts = np.unique(
        row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    terms = encoded.dictionary.take(packed_keys & 0xFFFFFFFF)
    return pa.table(
        {"number": numbers[packed_keys >> 32], "term": terms, "count": counts}
    )


def _count_document_terms(texts: pa.Array, group_ids: np.ndarray) -> pa.Table:
    """Count terms per text, tagged with its ``group``. Very long texts are counted in chunks."""
    terms, *extra_chunks = starmap(_count_chunk_terms, iter_word_slices(texts))
    if extra_chunks:
        grouped = pa.concat_tables([terms, *extra_chunks]).group_by(
            ["number", "term"], use_threads=False
        )
        terms = grouped.aggregate([("count", "sum")]).rename_columns(terms.column_names)
    return terms.set_column(0, "group", [group_ids[terms["number"].to_numpy()]])


def _aggregate_pending_counts(
    pending: list[pa.Table], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    terms = pa.concat_tables(pending).group_by(["group", "term"], use_threads=False)
    for sums in terms.aggregate([("count", "sum"), ([], "count_all")]).to_batches(
        1 << 15
    ):
        key_columns = (batch[name].take(sums["group"]) for name in _GROUP_KEY)
        columns = [*key_columns, sums["term"], sums["count_sum"], sums["count_all"]]
        yield pa.record_batch(columns, [*_GROUP_KEY, "term", "count", "documents"])


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Identify each group by the index of its first row in the batch.
        langs, sources = (
            pc.dictionary_encode(batch[name]).indices.to_numpy() for name in _GROUP_KEY
        )
        codes = langs.astype(np.int64) << 32 | sources
        _, first_indices, inverse = np.unique(
            codes, return_index=True, return_inverse=True
        )
        group_ids = first_indices[inverse].astype(np.int32)
        pending = []
        for texts in iter_text_slices(batch["text"]):
            pending.append(_count_document_terms(texts, group_ids))
            group_ids = group_ids[len(texts) :]
            if not len(group_ids) or sum(map(len, pending)) >= _MAX_PENDING_ROWS:
                yield from _aggregate_pending_counts(pending, batch)
                pending = []


def _select_group_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(*(or_empty(name).alias(name) for name in _GROUP_KEY), "text")


def count_frequent_terms(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Count each frequent term per group (``count``) and per language (``lang_count``).

    A term is frequent if it occurs in at least ``min_documents`` documents of the language. Tasks
    pre-aggregate their counts and the only shuffle is by language and term, so neither large
    sources nor common words cause skew.
    """
    schema = "lang string, source string, term string, count long, documents long"
    term_window = Window.partitionBy("lang", "term")
    return (
        _select_group_and_text(docs)
        .mapInArrow(_count_terms_in_batches, schema)
        .repartition("lang", "term")
        .groupBy(*_GROUP_KEY, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def smoothed_share(count: Column, total: Column, vocab_size: Column) -> Column:
    """Return a term's smoothed share of ``total`` in parts per billion (>= 1, overflow-safe)."""
    numerator = (count + PSEUDO_COUNT).cast("decimal(20)") * SHARE_SCALE
    denominator = F.greatest(total + PSEUDO_COUNT * vocab_size, F.lit(1))
    return 1 + F.call_function("div", numerator, denominator)


def divergence(p: Column | str, q: Column | str) -> Column:
    """Return the triangular discrimination of two shares, rounded down."""
    p, q = (F.col(share) if isinstance(share, str) else share for share in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def _group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the totals used to compute shares for every group, including groups with no terms.

    ``unseen`` is the group's smoothed share of a term with a count of zero.
    """
    totals = counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("total"))
    lang_totals = (
        counts.select("lang", "term", "lang_count")
        .distinct()
        .groupBy("lang")
        .agg(F.count("*").alias("vocabulary"), F.sum("lang_count").alias("lang_total"))
    )
    groups = _select_group_and_text(docs).select(*_GROUP_KEY).distinct()
    joined = (
        groups.join(totals, _GROUP_KEY, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )
    return joined.withColumn(
        "unseen", smoothed_share(F.lit(0), joined.total, joined.vocabulary)
    )


def _with_share(df: DataFrame, groups: DataFrame) -> DataFrame:
    share = smoothed_share(F.col("count"), F.col("total"), F.col("vocabulary"))
    return lookup(df, groups, _GROUP_KEY, "inner").withColumn("share", share)


def _distinctive_terms(counts: DataFrame, cells: DataFrame, top_n: int) -> DataFrame:
    """Return each group's ``top_n`` terms among those overrepresented relative to its language.

    Cells with the same score are merged into a tier. A tier is retained if fewer than ``top_n``
    terms score higher, and its terms are ranked after those, in byte order.
    """
    lang_share = smoothed_share(
        F.col("lang_count"), F.col("lang_total"), F.col("vocabulary")
    )
    scored = (
        cells.withColumn("lang_share", lang_share)
        .filter(F.col("share") > F.col("lang_share"))
        .select(*_CELL_KEY, "terms", divergence("share", "lang_share").alias("value"))
    )
    tiers = scored.groupBy(*_GROUP_KEY, "value").agg(F.sum("terms").alias("terms"))
    running_total = F.sum("terms").over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"))
    )
    top_tiers = (
        top_n_per_group(tiers, _GROUP_KEY, [F.desc("value")], top_n)
        .select(*_GROUP_KEY, "value", (running_total - F.col("terms")).alias("above"))
        .filter(F.col("above") < top_n)
    )
    candidates = lookup(
        counts,
        lookup(scored, top_tiers, [*_GROUP_KEY, "value"], "inner"),
        _CELL_KEY,
        "inner",
    )
    rank = (F.col("above") + F.col("place")).cast("int").alias("rank")
    return (
        top_n_per_group(candidates, [*_GROUP_KEY, "value"], ["term"], top_n, "place")
        .select(
            *_GROUP_KEY,
            F.lit("term").alias("part"),
            F.col("term").alias("item"),
            "value",
            rank,
        )
        .filter(F.col("rank") <= top_n)
    )


def _source_distances(
    counts: DataFrame, cells: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute the pairwise divergence of a language's sources, summed over its frequent terms.

    The base sum assumes that neither source uses any term. Each source's cells then add a
    correction that assumes the other source still uses none. Only terms used by both sources are
    joined individually, for the final correction.
    """

    def prefix_with_other(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"other_{name}" for name in ("source", *columns)}
        )

    def select_contributions(df: DataFrame, value: Column) -> DataFrame:
        sorted_pair = (func("source", "other_source") for func in (F.least, F.greatest))
        return df.select("lang", *sorted_pair, value).toDF(
            "lang", "first", "second", "value"
        )

    is_ordered_pair = F.col("source") < F.col("other_source")
    base_divergence = divergence("unseen", "other_unseen")
    single_correction = divergence("share", "other_unseen") - base_divergence
    overlap_correction = (
        divergence("share", "other_share")
        - divergence("unseen", "other_share")
        - single_correction
    )

    other_groups = prefix_with_other(groups.select(*_GROUP_KEY, "unseen"), "unseen")
    shares = cells.groupBy(*_GROUP_KEY, "share", "unseen").agg(
        F.sum("terms").alias("terms")
    )
    paired_shares = shares.join(other_groups, "lang").filter(
        F.col("source") != F.col("other_source")
    )
    term_shares = _with_share(counts, groups).select(
        *_GROUP_KEY, "term", "share", "unseen"
    )
    overlap = term_shares.join(
        prefix_with_other(term_shares, "share", "unseen").hint("merge"),
        ["lang", "term"],
    ).filter(is_ordered_pair)
    distances = (
        select_contributions(
            groups.join(other_groups, "lang").filter(is_ordered_pair),
            F.col("vocabulary") * base_divergence,
        )
        .union(select_contributions(paired_shares, F.col("terms") * single_correction))
        .union(select_contributions(overlap, overlap_correction))
        .groupBy("lang", "first", "second")
        .agg(F.sum("value").alias("value"))
    )
    both_directions = F.stack(F.lit(2), "first", "second", "second", "first").alias(
        "source", "item"
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return distances.select("lang", both_directions, "value").select(
        *_GROUP_KEY, F.lit("pair").alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Rank other sources by distance, and distinctive terms, for each ``lang`` and ``source``.

    ``part`` is "pair" when ``item`` is another source of the language, and "term" for the
    ``top_terms`` that distinguish the source from its language. ``rank`` starts at 1 and follows
    descending ``value``, with ties broken by item in UTF-8 byte order. Null texts, languages and
    sources are treated as empty strings, duplicate rows are separate documents, and texts are not
    truncated. If a language has no frequent terms, its sources are at distance 0. Like the output,
    the pairwise work is quadratic in a language's number of sources but does not grow with their
    size.
    """
    counts = materialize(count_frequent_terms(docs, min_documents))
    groups = materialize(_group_totals(docs, counts))
    histogram = counts.groupBy(*_CELL_KEY).agg(F.count("*").alias("terms"))
    cells = materialize(_with_share(histogram, groups))
    distances = _source_distances(counts, cells, groups)
    return distances.union(_distinctive_terms(counts, cells, top_terms))


def compare_sources_to_baseline(
    docs: DataFrame,
    baseline: str,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Compute the "term" part of ``audit_sources`` against a trusted source, not the language.

    A source that dominates a language biases the language's shares towards its own, which masks
    its distinctive terms. Languages with no ``baseline`` documents produce no rows.
    """

    def join_baseline(
        df: DataFrame, keys: list[str], column: str, how: str
    ) -> DataFrame:
        lang_col = f"lang_{column}"
        baseline_df = df.filter(F.col("source") == baseline).select(
            *keys, F.col(column).alias(lang_col)
        )
        return lookup(df.drop(lang_col), baseline_df, keys, how).fillna({lang_col: 0})

    counts = materialize(count_frequent_terms(docs, min_documents))
    groups = join_baseline(
        materialize(_group_totals(docs, counts)), ["lang"], "total", "inner"
    )
    counts = materialize(join_baseline(counts, ["lang", "term"], "count", "left"))
    histogram = counts.groupBy(*_CELL_KEY).agg(F.count("*").alias("terms"))
    return _distinctive_terms(
        counts, materialize(_with_share(histogram, groups)), top_terms
    )
