"""Tests for fuzzy matching of misspelt terms. All notes and typos are synthetic."""

import random

import pytest

from chartloom.queries.cases import misspelt_term_mentions
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.compare import assert_rows_equal

TERMS = [
    *(
        (term, "diagnosis")
        for term in ("Heart failure", "acute heart failure", "type 2 diabetes")
    ),
    *(
        (term, "diagnosis")
        for term in ("nephritis", "neuritis", "neurosis", "flu", "a b c d e")
    ),
    *(("Sör bypass", kind) for kind in ("diagnosis", "procedure")),
]
CUES = [("no", "negated"), ("history of", "historical")]


def test_detects_each_misspelling_type_with_its_offset(spark, site_of, output):
    expected_by_note = {
        "\U0001f642 Nefrytis is too far; NEPHRYTIS is not.": (
            "nephritis",
            "NEPHRYTIS",
            23,
        ),
        "No heartfailure.": ("heart failure", "heartfailure", 3),
        "Acute heart fai-lure.": ("acute heart failure", "Acute heart fai-lure", 0),
        "Type 1 diabetes, history of type2 diabetes.": (
            "type 2 diabetes",
            "type2 diabetes",
            28,
        ),
        "A fly and neurisis.": ("neuritis", "neurisis", 10),
    }
    documents = make_document_rows([*expected_by_note, "Nephritis."])
    site = site_of(
        encounter_documents=documents, clinical_terms=TERMS, cue_phrases=CUES
    )
    mentions = (
        misspelt_term_mentions(spark, site.folder, output).orderBy("fact_no").collect()
    )
    assert [(row.term, row.written, row.start_offset) for row in mentions] == list(
        expected_by_note.values()
    )
    assert [row.is_new for row in mentions] == [False, True, True, True, True]
    assert [row.assertion[0] for row in mentions] == list("anaha")
    assert (
        Store(spark, output).read("misspellings").filter("term = 'nephritis'").count()
        == 1
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_random_misspellings_match_brute_force_search(spark, site_of, max_edits):
    rng = random.Random(max_edits)

    def make_misspelling():
        letters = list(rng.choice([*TERMS, *CUES])[0])
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(letters) + 1)
            letters[index : index + rng.randrange(2)] = rng.choice(
                ["", "", " ", " ", *"aeö2"]
            )
        return "".join(letters)

    notes = [
        ", ".join(make_misspelling() for _ in range(count))
        for count in [*[1, 2, 3] * 150, 300]
    ]
    documents = make_document_rows(notes)
    site = site_of(
        encounter_documents=documents, clinical_terms=TERMS, cue_phrases=CUES
    )
    expected_rows = site.misspelt_mentions(max_edits)
    assert {row["edits"] for row in expected_rows} == set(range(1, max_edits + 1))
    assert_rows_equal(
        misspelt_term_mentions(spark, site.folder, max_edits=max_edits), expected_rows
    )
