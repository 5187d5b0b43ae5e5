"""Test the nearest-neighbour classifiers. All insults and corrupted texts are synthetic."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from chartloom.llm.block_max import BlockMaxIndex, SparseVectors
from chartloom.llm.examples import labelled_sample, training_labels
from chartloom.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from chartloom.llm.terms import WordSpans, mix_hash
from chartloom.llm.toxicity import (
    STEM_BYTES,
    TOXIC_SCORE,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    collect_sorted_tuples,
    split_words,
)

INSULTS = ["dimwit", "Numbskull!", "“blockhead”", "oaf"]
TEXT_CORRUPTORS = [
    lambda words: " | ".join(words),
    lambda words: "?! ".join(words).upper(),
    lambda words: " ".join(words[:6] * 15),
]
BYTE_CLASSES = bytes(
    (
        1
        if c.islower() or not c.isascii()
        else 2 if c.isupper() else 4 if c.isdigit() else 8
    )
    for c in map(chr, range(256))
)


def insulting(number):
    rng = random.Random(number)
    words = prose(number).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def spoilt(number):
    return TEXT_CORRUPTORS[number % 3](prose(number).split())


def build_labelled_corpus(stored, make_minority_text, minority_label):
    """Build 400 documents plus edge cases: every fifth is minority class, last 100 unlabelled."""
    ids = range(1000, 1400)
    rows = [(n, prose(n) if n % 5 else make_minority_text(n), "s") for n in ids]
    labels = [(n, 1 - minority_label if n % 5 else minority_label) for n in ids[:300]]
    return (
        stored(rows + EDGE_CASE_ROWS),
        stored(labels, LABEL_SCHEMA),
        [text for _, text, _ in rows],
    )


def assert_scores_depend_only_on_text(rows):
    assert len(rows) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    texts = {row["text"] or "" for row in rows}
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(texts)


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(stored, odd_docs):
    edge_case_labels = [
        (3, 1),
        (3, 0),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (None, 1),
        (999, 1),
    ]
    labels = stored(
        [*edge_case_labels, (2, 0), (108, 1), (100, 0), (112, 1), (113, 1)],
        LABEL_SCHEMA,
    )
    sample = labelled_sample(odd_docs, labels, 100)
    assert dict(collect_sorted_tuples(sample, "doc_id", "label")) == {
        2: 0,
        3: 1,
        4: 0,
        100: 0,
        112: 1,
        113: 1,
    }
    assert sample.count() == 6 and labelled_sample(odd_docs, labels, 1).count() == 1


def test_quarter_of_labels_is_held_out(spark):
    labels = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("toxic")
    )
    assert training_labels(labels, "toxic").count() == pytest.approx(3000, abs=60)


@pytest.mark.parametrize(
    "block_size, long_list", [(1, 1), (7, 48), (64, 1), (64, 1000)]
)
def test_block_max_search_matches_brute_force_with_ties(block_size, long_list):
    def to_sparse(matrix):
        return SparseVectors(len(matrix), *matrix.nonzero(), matrix[matrix > 0])

    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.08) / 16
    index = BlockMaxIndex(to_sparse(vectors), 30, block_size, long_list)
    query_ids, neighbour_ids, scores = index.nearest(
        to_sparse(vectors[:200]), 5, without=np.arange(200)
    )
    for query_id, query in enumerate(vectors[:200]):
        products, query_mask = vectors @ query, query_ids == query_id
        products[query_id] = 0
        top_ids = [
            k for k in np.argsort(-products, kind="stable")[:5] if products[k] > 0
        ]
        assert (neighbour_ids[query_mask].tolist(), scores[query_mask].tolist()) == (
            top_ids,
            products[top_ids].tolist(),
        )


def plain_terms(text):
    """Count the first and repeat occurrences of each word or stem as separate features."""
    words = [
        word.encode() for word in regex.findall(r"[\pL\pM\pN]+", (text or "").lower())
    ]
    counts = Counter(
        words + [word[:n] for word in words for n in STEM_BYTES if len(word) > n]
    )
    return {(term, 0): 1 for term in counts} | {
        (term, 1): n - 1 for term, n in counts.items() if n > 1
    }


def test_neighbours_match_tf_idf_reference(stored):
    rows = [
        *EDGE_CASE_ROWS,
        (300, prose("in pieces", 160_000), "s0"),
        (301, "never seen", "s0"),
    ]
    docs = stored(rows)
    ids = [*range(3, 40), 103, 104]
    labels = stored([(doc_id, doc_id % 2) for doc_id in ids], LABEL_SCHEMA)
    model = fit_toxicity_model(docs, labels, neighbours=5, emphasis=1)

    get_features = cache(plain_terms)
    examples = {doc_id: text for doc_id, text, _ in rows if doc_id in ids}
    vocabulary = {term for text in examples.values() for term, _ in get_features(text)}
    doc_freqs = Counter(
        feature
        for _, text, _ in rows
        for feature in get_features(text)
        if feature[0] in vocabulary
    )

    @cache
    def vectorize(text):
        idf = {
            feature: 1 + math.log((1 + len(rows)) / (1 + doc_freqs[feature]))
            for feature in get_features(text)
        }
        weights = {
            feature: (1 + math.log(n)) * idf[feature]
            for feature, n in get_features(text).items()
        }
        norm = math.hypot(*weights.values())
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    for row in collect_rows(score_toxicity(docs, model)):
        cosines = {
            doc_id: sum(
                weight * vectorize(row["text"])[feature]
                for feature, weight in vectorize(text).items()
            )
            for doc_id, text in examples.items()
        }
        top_ids = sorted(
            filter(cosines.get, cosines), key=lambda doc_id: -cosines[doc_id]
        )[:5]
        assert [(e["doc_id"], e["cosine"]) for e in row["evidence"]] == [
            (doc_id, pytest.approx(cosines[doc_id], abs=1e-6)) for doc_id in top_ids
        ]


def test_toxicity_scores_and_evidence_for_unlabelled_documents(stored):
    docs, labels, _ = build_labelled_corpus(stored, insulting, 1)
    rows = collect_rows(
        score_toxicity(docs, fit_toxicity_model(docs, labels, neighbours=5))
    )
    assert_scores_depend_only_on_text(rows)
    for row in rows:
        if (row["doc_id"] or 0) >= 1300:
            is_toxic = row["doc_id"] % 5 == 0
            assert (row["score"] >= TOXIC_SCORE) == is_toxic
            assert [neighbour["label"] for neighbour in row["evidence"]] == [
                is_toxic
            ] * 5


def test_learns_rare_insult_but_not_co_occurring_word(stored):
    clean_rows = [(n, prose(n), "s") for n in range(270)]
    common_insult_rows = [
        (n, insulting(n) + " teapot" * (n < 303), "s") for n in range(300, 330)
    ]
    suffixes = ["ig", "en", "haft"]
    rare_insult_rows = [
        (400 + n, f"{prose(n)} Grummel{suffix}", "s")
        for n, suffix in enumerate(suffixes)
    ]
    unlabelled_rows = [
        (500, f"{prose(500)} grummelst", "s"),
        (501, f"{prose(501)} teapot", "s"),
    ]
    labels = [
        (n, int(n >= 300))
        for n, *_ in clean_rows + common_insult_rows + rare_insult_rows
    ]
    docs = stored(clean_rows + common_insult_rows + rare_insult_rows + unlabelled_rows)
    scored = score_toxicity(
        stored(unlabelled_rows), fit_toxicity_model(docs, stored(labels, LABEL_SCHEMA))
    )
    assert collect_sorted_tuples(scored, "doc_id", F.col("score") >= TOXIC_SCORE) == [
        (500, True),
        (501, False),
    ]


def test_quality_scores_and_weighted_vote_for_unlabelled_documents(stored):
    docs, labels, texts = build_labelled_corpus(stored, spoilt, 0)
    model = fit_quality_model(docs, labels, max_examples=250, dimensions=16)
    assert model.examples.shape == (250, 16)
    rows = collect_rows(score_quality(docs, model, neighbours=7))
    assert_scores_depend_only_on_text(rows)

    for row in rows:
        if (row["doc_id"] or 0) >= 1300:
            assert (row["score"] >= MIN_SCORE) == (row["doc_id"] % 5 != 0)
    vectors = model.embed(pa.array(texts))
    for vector, score in zip(vectors, model.vote(vectors, 40)):
        nearest = sorted(zip(model.examples @ vector, model.labels))[-40:]
        cosines, votes = np.array(nearest).T
        assert score == pytest.approx(np.average(votes, weights=cosines**8), abs=1e-5)


def reference_word_shape(word, repeats_previous_word, is_repeated_trigram):
    byte_classes = word.translate(BYTE_CLASSES)
    features = (
        sum(set(byte_classes)),
        byte_classes[0],
        word[-1] * (byte_classes[-1] == 8),
        repeats_previous_word,
        is_repeated_trigram,
    )
    return int.from_bytes(bytes(features))


def plain_quality_terms(text):
    """Count word, shape and length features per bucket, reusing only the production hashing."""
    words = [word.encode() for word in split_words(text)]
    seen = set()
    shapes = []
    for trigram in zip([None, None, *words], [None, *words], words):
        shapes.append(
            reference_word_shape(trigram[2], trigram[1] == trigram[2], trigram in seen)
        )
        seen.add(trigram)
    hashes = WordSpans(pa.array(words), np.arange(256) != ord("\n")).hashes()
    feature_groups = (
        hashes % 1504,
        mix_hash(np.array(shapes, np.uint64)) % 512,
        [math.log2(1 + len(words))],
    )
    return [
        np.bincount(np.array(f, int), minlength=n)
        for f, n in zip(feature_groups, (1504, 512, 32))
    ]


def test_quality_scores_match_reference_implementation(stored):
    texts = [
        *(prose(n) if n % 3 else spoilt(n // 3) for n in range(40)),
        prose("pieces", 90_000),
    ]
    texts += [text for _, text, _ in EDGE_CASE_ROWS[40:] if split_words(text)]
    labels = np.array([n % 3 != 0 and n % 7 != 0 for n in range(24)], int)
    docs = stored([(doc_id, text, "s") for doc_id, text in enumerate(texts)])
    model = fit_quality_model(
        docs, stored(list(enumerate(labels)), LABEL_SCHEMA), dimensions=12
    )

    feature_groups = []
    for counts, weight in zip(zip(*map(plain_quality_terms, texts)), (0.5, 1.0, 0.2)):
        idf = 1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=0)))
        vectors = np.sqrt(counts) * idf
        feature_groups.append(
            weight * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
    matrix = np.hstack(feature_groups)
    latent = (
        matrix @ np.linalg.svd(matrix[: len(labels)], full_matrices=False).Vh[:12].T
    )
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    for doc_id, score in collect_sorted_tuples(
        score_quality(docs, model, neighbours=5), "doc_id", "score"
    ):
        cosines, votes = np.array(
            sorted(zip(latent[: len(labels)] @ latent[doc_id], labels))
        ).T
        votes = [*votes[-5:], labels.mean()]
        weights = [*cosines[-5:].clip(0) ** 8, 1e-6]
        assert score == pytest.approx(np.average(votes, weights=weights), abs=1e-4)


def test_vote_includes_all_examples_tied_with_kth_neighbour(stored):
    docs = stored([(n, prose("tied") + " " * n, "s") for n in range(4)])
    model = fit_quality_model(
        docs, stored([(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    scores = collect_sorted_tuples(
        score_quality(docs, model, neighbours=1), F.round("score", 6)
    )
    assert scores == [(0.25,)] * 4


def test_models_without_labels_reject_only_blank_texts(stored, odd_docs, no_docs):
    no_labels = stored([], LABEL_SCHEMA, files=1)
    quality_model = fit_quality_model(no_docs, no_labels)
    toxicity_model = fit_toxicity_model(no_docs, no_labels)
    scores = collect_sorted_tuples(
        score_quality(odd_docs, quality_model), "text", "score"
    )
    assert {(bool(split_words(text)), score) for text, score in scores} == {
        (True, 1.0),
        (False, 0.0),
    }
    assert set(
        collect_sorted_tuples(score_toxicity(odd_docs, toxicity_model), "score")
    ) == {(0.0,)}
    assert score_toxicity(
        score_quality(no_docs, quality_model), toxicity_model
    ).isEmpty()
