"""Tests for out-of-vocabulary term discovery. All notes and diagnoses are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.queries.duckdb_sql import (
    OPEN_VOCABULARY_FINDINGS_SQL,
    UNLISTED_TERMS_SQL,
)
from chartloom.queries.vocabulary import open_vocabulary_findings, unlisted_terms
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.brute_force import ExpectedResults, discoveries, text
from tests.compare import assert_rows_equal, assert_matches_sql

DIAGNOSES = [
    "gout",
    "anaemia",
    "asthma",
    "nephritis",
    "heart failure",
    "heart failure with oedema",
]
PROCEDURES = ["biopsy", "dialysis", "bypass", "gastroscopy", "hip replacement"]
TERMS = [
    *((term, "diagnosis") for term in DIAGNOSES),
    *((term, "procedure") for term in PROCEDURES),
    *(
        (f"{grade}burn{letter}", "diagnosis")
        for letter in "abcdefghij"
        for grade in ("", "deep ")
    ),
]
CUES = [("no", "negated"), ("possible", "uncertain"), ("history of", "historical")]
SENTENCE_TEMPLATES = {
    "diagnosis": [
        "Diagnosed with {}.",
        "{} is worse.",
        "History of {}.",
        "History of {} in 2019.",
    ],
    "procedure": ["Underwent {}.", "{} went well."],
}
STAYS = {
    "new": ["Diagnosed with Flu.", "FLU is worse.", "Underwent knee washout."],
    "elsewhere": ["The family thinks that flu did it.", "Knee washout went well."],
    "denied": ["No flu.", "History of marsh fever in 2001.", "History of marsh fever."],
    "once": ["Diagnosed with great care.", "Diagnosed with great care!"],
    "slip": ["Diagnosed with nephrytis.", "Nephrytis is worse."],
    "cued": ["Diagnosed with possible gout.", "Possible gout is worse."],
    "list": ["Diagnosed with gout and asthma.", "Gout and asthma is worse."],
    "cut": ["Diagnosed with deep", "History of deep"],
    "finer": ["Diagnosed with brittle asthma.", "Brittle asthma is worse."],
    "odd": ["", "?!", "Diagnosed with", "gout " * 3000 + "diagnosed with flu"],
}


@pytest.fixture(scope="module")
def ward(site_of):
    templated_notes = [
        template.format(term)
        for term, kind in TERMS
        for template in SENTENCE_TEMPLATES[kind]
    ]
    visitors = "son niece priest friend lawyer neighbour".split()
    ambiguous_notes = [
        f"Talked about {subject}." for subject in (*DIAGNOSES, *visitors)
    ]
    stays = STAYS | {"usual": templated_notes, "loose": ambiguous_notes}
    documents = [
        row for stay, notes in stays.items() for row in make_document_rows(notes, stay)
    ]
    return site_of(
        encounter_documents=documents * 2, clinical_terms=TERMS, cue_phrases=CUES
    )


@pytest.fixture(scope="module")
def stored(spark, ward, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("output"))
    open_vocabulary_findings(spark, ward.folder, output)
    return Store(spark, output)


def test_only_new_terms_are_accepted(stored):
    assert set(stored.read("proposals")["term", "kind", "verdict"].collect()) == {
        ("flu", "diagnosis", "accepted"),
        ("marsh fever", "diagnosis", "accepted"),
        ("brittle asthma", "diagnosis", "accepted"),
        ("knee washout", "procedure", "accepted"),
        ("great care", "diagnosis", "doubtful"),
        ("nephrytis", "diagnosis", "slip"),
        ("possible gout", "diagnosis", "statement"),
        ("gout and asthma", "diagnosis", "statement"),
        ("deep", "diagnosis", "fragment"),
    }
    unreliable_df = stored.read("frames").filter("NOT reliable")
    assert unreliable_df["before", "fillers", "listed"].collect() == [
        ("talked about", 12, 6)
    ]


def test_accepted_terms_match_in_any_context_and_respect_cues(stored):
    changed_df = stored.read("findings").filter("NOT category <=> exact_category")
    assert set(changed_df["encounter_id", "term", "category", "listed"].collect()) == {
        ("new", "flu", "principal", False),
        ("new", "knee washout", "procedure", False),
        ("elsewhere", "flu", "principal", False),
        ("elsewhere", "knee washout", "procedure", False),
        ("denied", "marsh fever", "supplemental", False),
        ("slip", "nephritis", "principal", True),
        ("finer", "brittle asthma", "principal", False),
        ("finer", "asthma", None, True),
        ("odd", "flu", "additional", False),
    }


def test_results_match_python_and_sql_references(stored, ward):
    assert_rows_equal(stored.read("proposals"), discoveries.unlisted_terms(ward))
    assert_matches_sql(stored.read("proposals"), UNLISTED_TERMS_SQL, ward.folder)
    assert_matches_sql(
        stored.read("findings"), OPEN_VOCABULARY_FINDINGS_SQL, ward.folder
    )


def test_recovers_findings_for_held_out_terms(spark, sample, tmp_path, output):
    def is_held_out(term):
        return zlib.crc32(" ".join(text.words(term)).encode()) % 10 == 0

    full_site = ExpectedResults(sample("sf0.01"))
    retained_terms = [
        row for row in full_site.table("clinical_terms") if not is_held_out(row["term"])
    ]
    pq.write_table(
        pa.Table.from_pylist(retained_terms), tmp_path / "clinical_terms.parquet"
    )
    for name in ("encounter_documents.parquet", "cue_phrases.parquet"):
        (tmp_path / name).symlink_to(f"{full_site.folder}/{name}")
    findings_df = open_vocabulary_findings(spark, str(tmp_path), output).dropna(
        subset="category"
    )
    discovered = set(findings_df.filter("NOT listed")["encounter_id", "term"].collect())
    ground_truth = {
        (row["encounter_id"], row["term"]) for row in full_site.encounter_representation
    }
    held_out = {finding for finding in ground_truth if is_held_out(finding[1])}
    assert len(discovered & held_out) > 0.8 * len(held_out) > 20
    assert len(discovered & held_out) > 0.8 * len(discovered)
    expected_proposals = discoveries.unlisted_terms(ExpectedResults(str(tmp_path)))
    assert_rows_equal(Store(spark, output).read("proposals"), expected_proposals)


def test_empty_tables(spark, empty_site):
    assert unlisted_terms(spark, empty_site).isEmpty()
