"""Tests for findings that include misspelt mentions. All notes and typos are synthetic."""

import random

from chartloom.queries.cases import tolerant_findings
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.compare import assert_rows_equal

DIAGNOSES = [
    "neuritis",
    "neurosis",
    "dysphagia",
    "heart failure",
    "acute heart failure",
]
TERMS = [*((term, "diagnosis") for term in DIAGNOSES), ("neurosis", "procedure")]
CUES = [("no", "negated"), ("history of", "historical")]


def build_site_from_stays(site_of, stays):
    documents = [
        row for stay, notes in stays.items() for row in make_document_rows(notes, stay)
    ]
    return site_of(
        encounter_documents=documents, clinical_terms=TERMS, cue_phrases=CUES
    )


def test_misspellings_are_disambiguated_by_encounter_then_site_usage(
    spark, site_of, output
):
    stays = {
        "own": ["No neurosis at first.", "Neurisis now."],
        "site": ["Neurisis."],
        "usual": ["Neuritis.", "Still neuritis."],
        "speech": ["Dysphasia.", "Mild dysphasia.", "Dysphasia again."],
        "longer": ["Acte heart failure."],
    }
    findings_df = tolerant_findings(
        spark, build_site_from_stays(site_of, stays).folder, output
    )
    diagnoses_df = findings_df.filter("kind = 'diagnosis'")
    assert set(
        diagnoses_df["encounter_id", "term", "exact_category", "category"].collect()
    ) == {
        ("own", "neurosis", None, "principal"),
        ("site", "neuritis", None, "principal"),
        ("usual", "neuritis", "principal", "principal"),
        ("longer", "heart failure", "principal", None),
        ("longer", "acute heart failure", None, "principal"),
    }
    valid_spellings_df = Store(spark, output).read("spellings").filter("NOT is_slip")
    assert valid_spellings_df.select("phrase", "term", "uses").collect() == [
        ("dysphasia", "dysphagia", 3)
    ]


def test_random_misspellings_match_reference(spark, site_of, output):
    rng = random.Random(0)

    def make_misspelling():
        letters = list(
            rng.choice([*DIAGNOSES, "neurisis", "neurotis", "no", "history of"])
        )
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            index = rng.randrange(len(letters) + 1)
            letters[index : index + rng.randrange(2)] = rng.choice(["", " ", *"aos"])
        return "".join(letters)

    def make_note():
        return ", ".join(make_misspelling() for _ in range(rng.randint(1, 3)))

    stays = {f"E{n}-": [make_note() for _ in range(1 + n % 5)] for n in range(120)}
    site = build_site_from_stays(
        site_of, stays | {"habit": [f"Neurotis on day {n}" for n in range(90)]}
    )
    assert {row["is_slip"] for row in site.spellings} == {True, False}
    assert_rows_equal(
        tolerant_findings(spark, site.folder, output), site.tolerant_findings
    )
    assert_rows_equal(Store(spark, output).read("spellings"), site.spellings)
