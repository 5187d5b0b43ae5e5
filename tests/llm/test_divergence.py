"""Tests for the source divergence audit against dense Python and SQL reference implementations."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm import queries
from chartloom.llm.divergence import (
    audit_sources,
    compare_sources_to_baseline,
    count_frequent_terms,
    smoothed_share,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    collect_sorted_tuples,
)

DOCUMENT_WITH_LANGUAGE_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))
LANGUAGES = ["aa", "aa", "bb", None, ""]
ROWS = [
    *(
        (*row, random.Random(n).choice(LANGUAGES))
        for n, row in enumerate(EDGE_CASE_ROWS)
    ),
    (300, "12 + 34", "figures", "aa"),
    (301, "rare words only", "one", "no terms"),
    (302, None, "two", "no terms"),
    *((310 + n, "alone ALONE again", "only", "one source") for n in range(10)),
]


def reference_audit(rows, min_documents, top_k, baseline=None):
    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    def compute_counts_and_shares(token_lists, vocabulary):
        counts = Counter(
            term for tokens in token_lists for term in tokens if term in vocabulary
        )
        smoothed_total = counts.total() + 2 * len(vocabulary)
        return counts, {
            term: 1 + 10**9 * (counts[term] + 2) // smoothed_total
            for term in vocabulary
        }

    for lang in {row[3] or "" for row in rows}:
        docs = [
            (row[2] or "", tokenize(row[1])) for row in rows if (row[3] or "") == lang
        ]
        doc_frequencies = Counter(term for _, tokens in docs for term in set(tokens))
        vocabulary = {
            term
            for term, doc_count in doc_frequencies.items()
            if doc_count >= min_documents
        }
        _, q = compute_counts_and_shares(
            [tokens for name, tokens in docs if baseline in (None, name)], vocabulary
        )
        source_stats = {
            source: compute_counts_and_shares(
                [tokens for name, tokens in docs if name == source], vocabulary
            )
            for source, _ in docs
        }
        for source, (counts, p) in source_stats.items():
            other_shares = {
                name: shares
                for name, (_, shares) in source_stats.items()
                if name != source
            }
            pair_scores = {
                name: sum(term_divergence(p[t], r[t]) for t in vocabulary)
                for name, r in other_shares.items()
            }
            term_scores = {
                term: term_divergence(p[term], q[term])
                for term in counts
                if p[term] > q[term]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_k),
            ):
                ranked_items = sorted(
                    (-value, item.encode()) for item, value in scores.items()
                )
                for rank, (value, item) in enumerate(ranked_items[:limit], 1):
                    yield lang, source, part, item.decode(), -value, rank


@pytest.mark.parametrize("min_documents, top", [(10, 10), (1, 25)])
def test_edge_case_rows_match_dense_reference(stored, min_documents, top):
    docs = stored(ROWS, DOCUMENT_WITH_LANGUAGE_SCHEMA).withColumns(
        dict.fromkeys(["term", "count"], F.lit(0))
    )
    actual = collect_sorted_tuples(audit_sources(docs, min_documents, top), "*")
    assert actual == sort_rows(reference_audit(ROWS, min_documents, top))
    assert min_documents == 1 or ("no terms", "one", "pair", "two", 0, 1) in actual


def test_baseline_comparison_covers_only_baseline_languages(stored):
    languages = {row[3] or "" for row in ROWS if row[2] == "s0"}
    reference_rows = [
        row for row in reference_audit(ROWS, 2, 5, "s0") if row[2] == "term"
    ]
    actual = collect_sorted_tuples(
        compare_sources_to_baseline(
            stored(ROWS, DOCUMENT_WITH_LANGUAGE_SCHEMA), "s0", 2, 5
        ),
        "*",
    )
    assert actual and actual == sort_rows(
        row for row in reference_rows if row[0] in languages
    )
    assert not set(actual) <= set(reference_audit(ROWS, 2, 5))


def test_ties_break_by_utf8_byte_order_within_and_across_cells(stored):
    # In UTF-16 the emoji would sort before the full-width letter.
    tied_text = "\U0001f600 ａ É é z"
    # These counts are so close that several cells of the first source score zero.
    near_tied_text = " ".join(
        f"{word} " * (400_000 + n) for n, word in enumerate("dcba")
    )
    rows = [
        (1, tied_text, "x", "one"),
        (2, "k " * 5, "y", "one"),
        (3, "k " * 5, "w", "one"),
    ]
    rows += [
        (4, near_tied_text + " e" * 400_000, "x", "two"),
        (5, near_tied_text + " e" * 400_040, "y", "two"),
    ]
    actual = collect_sorted_tuples(
        audit_sources(stored(rows, DOCUMENT_WITH_LANGUAGE_SCHEMA), 1, 4), "*"
    )
    assert actual == sort_rows(reference_audit(rows, 1, 4))
    ranked_terms = sorted(
        (row[0], row[5], row[3]) for row in actual if row[1:3] == ("x", "term")
    )
    assert [term for *_, term in ranked_terms] == [*"zÉéａ", *"abcd"]


def test_chunked_text_counts_once_toward_document_frequency(stored):
    rows = [(1, "often " * 300_000 + "shared", "x", "one"), (2, "shared", "y", "one")]
    actual = collect_sorted_tuples(
        count_frequent_terms(stored(rows, DOCUMENT_WITH_LANGUAGE_SCHEMA, files=1), 2),
        "term",
        "count",
    )
    assert actual == [("shared", 1)] * 2


def test_smoothed_share_is_exact_for_large_counts(spark):
    count = 3 * 10**13 + 1
    total = 9 * 10**13 + 7
    vocabulary_size = 10**9
    shares = spark.range(1).select(
        smoothed_share(*map(F.lit, (count, total, vocabulary_size)))
    )
    assert shares.first()[0] == 1 + 10**9 * (count + 2) // (total + 2 * vocabulary_size)


def test_empty_input(stored):
    result = audit_sources(stored([], DOCUMENT_WITH_LANGUAGE_SCHEMA, files=1))
    assert result.collect() == [] and result.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_source_divergence_job_matches_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample('sf0.01')}/documents.parquet'"
        )
        relation = connection.sql(queries.SOURCE_DIVERGENCE_SQL)
        columns = relation.columns
        expected = relation.fetchall()
    result = queries.rank_source_divergence(spark, sample("sf0.01"))
    assert result.columns == list(columns) and collect_sorted_tuples(
        result, "*"
    ) == sort_rows(expected)
