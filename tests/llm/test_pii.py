"""Tests for PII detection and redaction. All names, numbers and secrets are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.boosting import fit_trees
from chartloom.llm.calibration import fit_calibration, sigmoid
from chartloom.llm.pii import detect_pii, fit_span_model
from chartloom.llm.pii_candidates import strict_spans
from chartloom.llm.pii_examples import generate_synthetic_passages
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, collect_sorted_tuples

REDACTION_CASES = {
    "😀 ann@mail.example.org, 10.0.0.255": "😀 [EMAIL], [IP]",
    "pay 4111 1111 1111 1111 or +1 (555) 010-0199.": "pay [CARD] or [PHONE].",
    "+4222222222222 is both a phone and a card": "[PHONE] is both a phone and a card",
    "write to anna [at] example [dot] org today": "write to [EMAIL] today",
    "please call 555-010-0199 now": "please call [PHONE] now",
    "my card: 4111111111111112, order 4111111111111112": "my card: [CARD], order 4111111111111112",
    "to DE89 3704 0044 0532 0130 00 now": "to [IBAN] now",
    "SSN 123-45-6789, born 3/4/1961": "SSN [ID_NUMBER], born [BIRTH_DATE]",
    f'token = "{"9f3a1c07be" * 4}"': 'token = "[SECRET]"',
    "Mrs Erika Sample lives at 12 Maple Street": "Mrs [NAME] lives at [ADDRESS]",
    "She was born on March 4, 1961.": "She was born on [BIRTH_DATE].",
    "use ftp://ann:tulip7@localhost/db": "use ftp://ann:[SECRET]@localhost/db",
    "a\n-----BEGIN RSA PRIVATE KEY-----\ndGVzdA==\n-----END RSA PRIVATE KEY-----": "a\n[SECRET]",
    "Kind regards, Erika Sample": "Kind regards, [NAME]",
}
NON_PII_TEXTS = [
    "published on March 4, 2021",
    f"see commit {'9f3a1c07be' * 4}",
    "published 3/4/2021, from 1990-2020, at 12:30:45",
    "version 300.1.2.3 of the thing",
    "password: <your_password>",
]


def digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def passes_luhn_check(value):
    doubled = (
        d * 2 - 9 * (d > 4) if k % 2 else d
        for k, d in enumerate(reversed(digits(value)))
    )
    return sum(doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn_check(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}
FRAGMENTS = [
    *"a@.+- (_é0٣",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4222222222222",
    "+4 9301234",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_strict_spans_match_reference_rules(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert strict_spans(pa.array([text])) == [expected]


def test_trees_learn_xor_and_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:3000], labels[:3000])
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.96
    scores = rng.normal(size=20_000)
    sampled_labels = rng.random(len(scores)) < sigmoid(2 * scores - 1)
    assert fit_calibration(scores, sampled_labels) == pytest.approx((2, -1), abs=0.1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_passages(spark))


def test_model_generalizes_to_held_out_passages(spark, model):
    held_out = generate_synthetic_passages(
        spark, 1000, first_seed=10**6
    ).withColumnRenamed("spans", "truth")
    rows = collect_rows(detect_pii(held_out, model))
    positives, negatives = (
        [row for row in rows if bool(row["truth"]) == has_pii] for has_pii in (1, 0)
    )
    assert np.mean([row["truth"][0] in row["spans"] for row in positives]) > 0.9
    assert np.mean([row["spans"] == row["strict_spans"] for row in negatives]) > 0.95


def test_redacts_pii_and_preserves_other_text(stored, model):
    expected = REDACTION_CASES | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))
    docs = stored([(0, text, "s") for text in expected])
    assert (
        dict(collect_sorted_tuples(detect_pii(docs, model), "text", "redacted_text"))
        == expected
    )


def test_edge_case_rows_pathological_texts_and_empty_input(stored, no_docs, model):
    pathological_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + " 1.1.1",
        "1 " * 9000,
        "+1" + "(" * 300_000,
    ]
    rows = [*EDGE_CASE_ROWS, *((0, text, "s") for text in pathological_texts)]
    actual = collect_sorted_tuples(
        detect_pii(stored(rows), model), "doc_id", "spans", "redacted_text"
    )
    assert actual == sort_rows((doc_id, [], text or "") for doc_id, text, _ in rows)
    assert detect_pii(no_docs, model).isEmpty()


def test_fit_rejects_empty_training_data(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_passages(spark, 0))
