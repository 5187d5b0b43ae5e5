"""Tests that SimHash components match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from chartloom.llm.simhash import (
    find_similarity_edges,
    fingerprint,
    choose_grid_masks,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    id_order,
    sort_rows,
    prose,
    collect_sorted_tuples,
    split_words,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in majority_bits))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_shingles_span_chunk_boundaries_in_long_text(stored):
    long_word = "g" * 600_000
    texts = [
        f"{long_word} {long_word}",
        f"a {long_word} B {long_word} {long_word} c",
        prose("pieces", 80_000),
    ]
    docs = stored([(doc_id, text, "s") for doc_id, text in enumerate(texts)])
    expected = list(enumerate(map(plain_fingerprint, texts)))
    assert collect_sorted_tuples(docs, "doc_id", fingerprint("text")) == expected


def test_components_match_reference_for_edge_cases_and_near_duplicates(stored):
    words = prose("original", 1500).split(" ")
    edited_texts = (
        " ".join([*words[:k], "edit", *words[k + 3 :]]) for k in range(0, 1400, 50)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *((500 - k, text, "s") for k, text in enumerate(edited_texts)),
    ]
    fingerprints = [plain_fingerprint(text) for _, text, _ in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert max(map(len, components.values())) > 5

    expected = []
    for (doc_id, _, _), doc_hash in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other_hash in zip(rows, fingerprints)
            if other_hash in components[doc_hash]
        ]
        expected.append(
            (doc_id, doc_hash, min(member_ids, key=id_order), len(member_ids))
        )
    columns = "doc_id", "fingerprint", "component_id", "component_size", "kept"
    actual = collect_sorted_tuples(find_near_duplicates(stored(rows)), *columns)
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    representatives = [row for row in actual if row[4]]
    assert len(representatives) == len(set(components.values())) and all(
        row[0] == row[2] for row in representatives
    )


@pytest.mark.parametrize(
    "distance, segment_bits, cell_points", [(3, 2, 1024), (3, 4, 16), (5, 8, 64)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    stored, distance, segment_bits, cell_points
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints[:40]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = stored(
        [(value,) for value in fingerprints], pa.schema({"fingerprint": pa.int64()})
    )
    edges = collect_sorted_tuples(
        find_similarity_edges(fingerprints_df, distance, segment_bits, cell_points),
        "source",
        "target",
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize(
    "points, grids", [(10, 4), (10**7, 10), (10**9, 20), (5 * 10**10, 56)]
)
def test_any_three_bit_flips_preserve_at_least_one_grid_key(points, grids):
    masks = choose_grid_masks(points, 3, 2, 256)
    assert len(masks) == grids
    for bits in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in bits)
        assert not all(mask & flip_mask for mask in masks)


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
