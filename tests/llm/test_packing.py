"""Tests that sequence packing preserves every token, respects capacity and keeps padding low."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartloom.llm.packing import (
    difference,
    file_shard,
    partition_into_windows,
    pack_documents,
    explode_sequence_pieces,
)
from chartloom.llm.tokens import DEFAULT_TOKENIZER, TextEncoder
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose, collect_sorted_tuples


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "'s", "'LL", "<|endoftext|>", "12"])
    )
)
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, parts):
    assert encoder("".join(parts)).tolist() == plain_ids("".join(parts))


def test_encoder_matches_reference_for_entire_vocabulary(encoder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = tokenizer.decode_batch([[n] for n in range(tokenizer.get_vocab_size())])
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [encoder(text).tolist() for text in texts] == [
        encoding.ids for encoding in expected
    ]


def test_encoder_handles_long_whitespace_and_alternate_tokenizer(encoder, plain_ids):
    padded_text = " " * 1_100_000 + "x"
    assert encoder(padded_text).tolist() == plain_ids(padded_text)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode(prose(0), add_special_tokens=False)
        .ids
    )
    assert TextEncoder(tokenizer_path)(prose(0)).tolist() == expected


def test_karmarkar_karp_differencing_matches_known_partitions():
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 3)] == [8, 11, 11]
    assert [load for load, _ in difference([5, 5, 5, 4, 4, 3, 3, 1], 3)] == [9, 10, 11]


@given(st.lists(st.integers(1, 50), max_size=60))
def test_windows_contain_each_item_once_within_capacity(lengths):
    windows = partition_into_windows(lengths, 50, most=len(lengths))
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[item] for item in window) <= 50 for window in windows)


def test_window_count_grows_until_items_fit_or_limit_is_reached():
    assert len(partition_into_windows([6, 6, 6], 10, most=9)) == 3
    assert partition_into_windows([6, 6, 6], 10, most=2) is None


def test_packing_preserves_all_tokens_of_edge_case_rows(odd_docs, plain_ids):
    sequences = pack_documents(odd_docs, TextEncoder(), capacity=128, pool_sequences=40)
    actual, layouts = Counter(), defaultdict(list)
    for piece in collect_rows(explode_sequence_pieces(sequences)):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert (len(ids), zlib.crc32(piece["ids"])) == (
            piece["length"],
            piece["ids_crc32"],
        )
        indexed_tokens = enumerate(ids, piece["start"])
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *indexed_token)
            for indexed_token in indexed_tokens
        )
        layouts[piece["sequence_id"]].append((piece["offset"], piece["length"]))

    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = [*plain_ids(text), 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    for layout in layouts.values():
        offsets, lengths = zip(*sorted(layout))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 128


def test_splits_documents_over_half_capacity_to_reduce_padding(stored):
    docs = stored([(n, " a" * 69, "s") for n in range(300)], files=1)
    sequences = pack_documents(docs, TextEncoder(), capacity=128)
    assert sequences.count() <= 300 * 70 / 128 + 2


def test_no_sequence_mixes_shards(stored):
    docs = stored([(n, prose(n, 5), "ab"[n // 10]) for n in range(20)], files=1)
    pieces = explode_sequence_pieces(
        pack_documents(docs, TextEncoder(), shard=F.col("source"))
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    pieces, "sequence_id", "shard", F.col("doc_id") >= 10
                )
            )
        )
        == 2
    )


def test_shards_follow_input_part_file_order(stored):
    docs = stored([(n, prose(n, 10 + 500 * n), "s") for n in range(3)])
    pieces = explode_sequence_pieces(
        pack_documents(docs, TextEncoder(), shard=file_shard(docs))
    )
    assert [
        doc_id
        for _, doc_id in sorted(set(collect_sorted_tuples(pieces, "shard", "doc_id")))
    ] == [0, 1, 2]
    for derived in (
        docs.distinct(),
        docs.join(stored([]).select("doc_id"), "doc_id", "left"),
    ):
        assert not pack_documents(
            derived, TextEncoder(), shard=file_shard(derived)
        ).isEmpty()


def test_empty_input(no_docs):
    assert explode_sequence_pieces(pack_documents(no_docs, TextEncoder())).isEmpty()
