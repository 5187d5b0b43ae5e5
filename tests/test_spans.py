"""Tests for word span offsets, n-gram fingerprints and deletion variants."""

from itertools import accumulate, combinations

from pyspark.sql import functions as F

from chartloom.functions.arrays import running_totals
from chartloom.functions.spans import (
    deletion_variants,
    excerpt,
    locate_matches,
    run_fingerprints,
)
from tests.brute_force.close_reading import find_word_spans


def test_running_totals_across_block_sizes(spark):
    arrays = [[n * n % 7 for n in range(size)] for size in (*range(70), 20_000)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    totals = df.select(running_totals(F.col("numbers"))).collect()
    assert [actual for (actual,) in totals] == [
        list(accumulate(array)) for array in arrays
    ]


def test_offsets_count_code_points(spark):
    text = "\U0001f642 (İx) \U0001d518ber--end, 4.2 \n"
    spans = find_word_spans(text)
    df = spark.range(1, len(spans), 1, 1).select(F.col("id").cast("int").alias("first"))
    excerpts = df.select(
        *excerpt(locate_matches(F.lit(text)), F.col("first"), F.lit(2))
    ).collect()
    assert excerpts == [
        (a[0], b[1], text[a[0] : b[1]]) for a, b in zip(spans, spans[1:])
    ]


def test_only_equal_ngrams_have_equal_fingerprints(spark):
    df = spark.range(1).select(
        F.lit(["a", "bc", "ab", "c", "a", "bc", "a"]).alias("words")
    )
    bigram_hashes, oversized_ngram_hashes = df.select(
        *(run_fingerprints("words", F.lit(n)) for n in (2, 8))
    ).first()
    assert [bigram_hashes.index(h) for h in bigram_hashes] == [
        0,
        1,
        2,
        3,
        0,
        5,
    ] and oversized_ngram_hashes == []


def test_deletion_variants_include_all_subsequences_within_edit_limit(spark):
    text = "ab\U0001f642 a"
    (variants,) = spark.range(1).select(deletion_variants(F.lit(text), 2)).first()
    assert sorted(variants) == sorted(
        {"".join(c) for n in (3, 4, 5) for c in combinations(text, n)}
    )
