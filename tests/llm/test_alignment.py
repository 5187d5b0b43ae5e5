"""Test token alignment against a byte-level reference built on the tokenizer libraries."""

import hashlib
import os
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm import queries
from chartloom.llm.alignment import (
    LINKS_PER_CHUNK,
    Alignments,
    align_tokens,
    merge_in_lockstep,
    token_groups,
    token_links,
    serialize_groups,
)
from chartloom.llm.token_bytes import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    ByteAwareTokenizer,
)
from chartloom.llm.token_pairs import count_token_pairs, score_links
from chartloom.llm.token_values import transfer_token_values
from chartloom.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, collect_sorted_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    (200, "<s> </s> <unk> <0x41> <|endoftext|>", "s0"),
    (201, "a word▁mark cannot be told from a space", "s0"),
    (202, "   three blanks,\r\n\ttabs   and \U0001d518\U0001d52b rare bytes\n\n", "s0"),
    (203, " ", "s0"),
    (
        204,
        "".join(random.Random(1).choices(["a", " ", "  ", "\n", "'s", "é"], k=60_000)),
        "s0",
    ),
]


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")


@cache
def plain_alignment(text):
    """Align the whole text and return both token ID lists, links as index pairs, and groups."""
    a, b = libraries()
    b_ids = b.encode(text or "")
    pieces = [
        (
            bytes([int(b.id_to_piece(n)[1:-1], 16)])
            if b.is_byte(n)
            else b.id_to_piece(n).replace("▁", " ").encode()
        )
        for n in b_ids
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    encoded = a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (encoded.tokens, pieces)
    )
    byte_links = (
        (bisect_right(a_ends, offset), bisect_right(b_ends, offset))
        for offset in range(a_ends[-1])
    )
    shared_ends = sorted(set(a_ends) & set(b_ends))
    group_bounds = [
        (0, 0),
        *(
            (bisect_left(a_ends, end) + 1, bisect_left(b_ends, end) + 1)
            for end in shared_ends
        ),
    ]
    groups = [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(group_bounds)]
    return a_ids, b_ids, sorted(set(byte_links)), groups


def get_aligned_id_pairs(text):
    a_ids, b_ids, links, _ = plain_alignment(text)
    return [(a_ids[i], b_ids[j]) for i, j in links]


def reference_report(rows):
    counts = Counter(pair for row in rows for pair in set(get_aligned_id_pairs(row[1])))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    for doc_id, text, _ in rows:
        a_ids, b_ids, links, groups = plain_alignment(text)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *map(len, (a_ids, b_ids, groups, links)),
            sum(
                counts[pair] == max_counts[pair[0]]
                for pair in get_aligned_id_pairs(text)
            ),
            sum(counts[pair] for pair in get_aligned_id_pairs(text)),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@pytest.fixture(scope="module")
def aligned(stored):
    return materialize(
        align_tokens(stored(ROWS), ByteLevelTokenizer(), SentencePieceTokenizer())
    )


@given(
    st.lists(st.lists(st.integers(0, 3), max_size=30), max_size=6), st.integers(1, 40)
)
def test_lockstep_merge_returns_all_moves_for_any_lane_size(texts, lane_bytes):
    # Each bitmask marks which tokenizers end a token at that byte; both do at the end of a text.
    masks = np.array(
        [mask for text in texts for mask in (text and [*text[1:], 3])], int
    )
    a_ends, b_ends = (np.flatnonzero(masks & bit) + 1 for bit in (1, 2))
    text_ends = np.cumsum([len(text) for text in texts], dtype=int)
    assert list(merge_in_lockstep(a_ends, b_ends, text_ends, lane_bytes)) == list(
        masks[masks > 0]
    )


def test_links_and_groups_match_byte_level_reference(aligned):
    def build_expected_row(doc_id, text, _):
        *_, links, groups = plain_alignment(text)
        return doc_id, *(
            [{"a": a, "b": b} for a, b in pairs] for pairs in (links, groups)
        )

    actual = collect_sorted_tuples(
        aligned, "doc_id", token_links().alias("links"), token_groups().alias("groups")
    )
    assert actual == sort_rows(build_expected_row(*row) for row in ROWS)


def test_per_word_encoding_matches_full_text_encoding(stored):
    fragments = [*"ab1'.▁éя“ん😀", *"   \n\t\x1c\x85\xa0\u2003\u3000", "'s"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    docs = stored([(doc_id, text, "s0") for doc_id, text in enumerate(texts)], files=1)
    tokenizers = ByteLevelTokenizer(), SentencePieceTokenizer()
    for doc_id, groups in collect_sorted_tuples(
        align_tokens(docs, *tokenizers), "doc_id", token_groups()
    ):
        assert [(group["a"], group["b"]) for group in groups] == plain_alignment(
            texts[doc_id]
        )[3]
    assert all(tokenizer.stays_within_words for tokenizer in tokenizers)


def test_multiword_tokenizer_falls_back_to_full_text_encoding(stored):
    class PhraseTokenizer(ByteAwareTokenizer):
        def _spell(self):
            return [*(bytes([byte]) for byte in range(256)), b" of the"]

        def _encode(self, text):
            tokens = re.findall(b"(?s) of the|.", f" {text}".encode())
            return np.array([token[0] if len(token) == 1 else 256 for token in tokens])

    docs = stored([(1, "of", "s0"), (2, "the", "s0"), (3, "of the", "s0")], files=1)
    aligned = align_tokens(docs, PhraseTokenizer(), SentencePieceTokenizer())
    assert collect_sorted_tuples(aligned, "doc_id", "n_a", "n_b") == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 1, 2),
    ]


def test_empty_or_non_round_tripping_texts_have_no_tokens(aligned):
    empty_alignments = aligned.filter(
        "n_a + n_b + n_groups + n_links + length(a_ids || b_ids || moves) = 0"
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_tuples(empty_alignments, "doc_id")
    } == {100, 101, 201, None}


def test_alignment_job_matches_reference_for_every_row(spark, stored, output):
    stored(ROWS).write.parquet(f"{output}/documents.parquet")
    result = queries.build_token_alignments(spark, output)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    assert collect_sorted_tuples(result, "*") == sort_rows(reference_report(ROWS))


@pytest.mark.parametrize("links", [100, 5000])
def test_group_serialization_is_independent_of_chunk_size(aligned, links):
    (batch,) = (
        aligned.select("a_ids", "b_ids", "moves")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    for alignments in Alignments.read(*batch.columns):
        assert serialize_groups(alignments, links) == serialize_groups(alignments)


def test_multi_chunk_document_is_counted_once_per_pair(spark, stored, output):
    numeric_text = " ".join(map(str, range(10**8, 10**8 + LINKS_PER_CHUNK // 9)))
    rows = [(1, "100000001 short", "s0"), (2, numeric_text, "s0"), (3, None, "s0")]
    stored(rows, files=1).write.parquet(f"{output}/documents.parquet")
    actual = collect_sorted_tuples(queries.build_token_alignments(spark, output), "*")
    assert (
        actual == sort_rows(reference_report(rows)) and actual[1][4] > LINKS_PER_CHUNK
    )


@pytest.mark.parametrize("shared_pairs", [0, 300])
def test_join_fallback_above_shared_pair_limit_matches_reference(aligned, shared_pairs):
    counts = materialize(count_token_pairs(aligned))
    assert counts.count() > 300
    actual = collect_sorted_tuples(
        score_links(aligned, counts, shared_pairs), "doc_id", "n_best", "count_sum"
    )
    assert actual == sort_rows((row[0], *row[5:7]) for row in reference_report(ROWS))


def test_tied_pairs_are_all_marked_best(stored):
    docs = stored([(1, "123", "s0")], files=1)
    counts = count_token_pairs(
        align_tokens(docs, ByteLevelTokenizer(), SentencePieceTokenizer())
    )
    assert counts.select("a_id").distinct().count() == 1
    assert collect_sorted_tuples(counts, "documents", "best") == [(1, True)] * 4


def test_transferred_values_are_weighted_by_byte_overlap(stored):
    a = ByteLevelTokenizer()
    b = SentencePieceTokenizer()
    numeric_text = " ".join(map(str, range(10**8, 10**8 + LINKS_PER_CHUNK // 9)))
    texts = dict(enumerate([*(row[1] for row in ROWS), numeric_text]))
    aligned = align_tokens(stored([(*entry, "s0") for entry in texts.items()]), a, b)
    values = F.expr("transform(slice(sequence(0, n_a), 1, int(n_a)), n -> n % 7)")
    transferred = (
        transfer_token_values(values, a, b, additive) for additive in (True, False)
    )
    rows = aligned.select("doc_id", *transferred).collect()
    assert len(rows) == len(texts)
    for doc_id, summed, averaged in rows:
        a_ids, b_ids, _, _ = plain_alignment(texts[doc_id])
        byte_values = [
            (n % 7, size) for n, size in enumerate(a.sizes[a_ids]) for _ in range(size)
        ]
        offsets = accumulate(b.sizes[b_ids].tolist(), initial=0)
        tokens = [byte_values[start:end] for start, end in pairwise(offsets)]
        np.testing.assert_allclose(
            summed, [sum(v / size for v, size in token) for token in tokens]
        )
        np.testing.assert_allclose(
            averaged, [sum(v for v, _ in token) / len(token) for token in tokens]
        )


def test_invalid_values_do_not_affect_other_rows(stored):
    a = ByteLevelTokenizer()
    b = SentencePieceTokenizer()
    aligned = align_tokens(
        stored([(n, "the cat", "s0") for n in range(4)], files=1), a, b
    )
    values = F.expr("array(array(1), array(2, 3), NULL, array(NULL, 5))[int(doc_id)]")
    actual = dict(
        aligned.select("doc_id", transfer_token_values(values, a, b)).collect()
    )
    np.testing.assert_equal(actual, {0: None, 1: [2.0, 3.0], 2: None, 3: [np.nan, 5.0]})


def test_empty_input_returns_no_rows(spark, no_docs, output):
    no_docs.write.parquet(f"{output}/documents.parquet")
    assert queries.build_token_alignments(spark, output).collect() == []
