"""Tests for daily state changes and key fact selection. All notes are synthetic."""

import datetime
import random
from itertools import combinations

from chartloom.operators.reports import compute_report_sizes
from chartloom.plans.case_reports import iter_report_chunks
from chartloom.queries.cases import daily_developments, daily_key_facts
from chartloom.queries.duckdb_sql import DAILY_DEVELOPMENTS_SQL
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.brute_force import discoveries
from tests.brute_force.documents import group_rows
from tests.compare import assert_rows_equal, assert_matches_sql, collect_rows

DIAGNOSES = ["sepsis", "gout", "asthma", "anaemia", "heart failure", "pneumonia"]
TERMS = [(term, "diagnosis") for term in DIAGNOSES]
CUES = [("no", "negated"), ("possible", "uncertain"), ("history of", "historical")]
DEVELOPMENT_COLUMNS = ("encounter_id", "day", "kind", "subject", "state")


def build_site_from_stays(site_of, notes_by_stay):
    documents = [
        row
        for stay, notes in notes_by_stay.items()
        for row in make_document_rows(notes, stay)
    ]
    return site_of(
        encounter_documents=documents, clinical_terms=TERMS, cue_phrases=CUES
    )


def test_course_report_contains_only_state_changes(spark, site_of, output):
    uncertain_fact = (
        "Possible sepsis in view of the fever and the low pressure overnight."
    )
    notes = [
        f"1/3/2024\n{uncertain_fact} No gout. History of asthma.\nSodium = 150 mmol/L (135-145)",
        "2/3/2024\nSepsis, we thought. No sepsis after all.\nSodium = 149 mmol/L (135-145)",
        f"3/3/2024\n{uncertain_fact}\nUrea = 5 mmol/L (2-7)\nLactate = 9 mmol/L",
        "4/3/2024\nSodium = 140 mmol/L (135-145)",
        "Anaemia on an unknown day.",
    ]
    site = build_site_from_stays(site_of, {"E": notes})
    daily_key_facts(spark, site.folder, output, budget=40)
    store = Store(spark, output)
    changes = store.read("developments")
    assert set(changes["subject", "day", "previous_state", "state"].collect()) == {
        ("sepsis", datetime.date(2024, 3, 1), None, "uncertain"),
        ("sepsis", datetime.date(2024, 3, 2), "uncertain", "negated"),
        ("sodium (mmol/L)", datetime.date(2024, 3, 1), None, "high"),
        ("sodium (mmol/L)", datetime.date(2024, 3, 4), "high", "normal"),
    }
    assert_matches_sql(changes, DAILY_DEVELOPMENTS_SQL, site.folder)
    assert "".join(iter_report_chunks(store.read("reports"), "E", "course")).split(
        "\n\n"
    ) == [
        "# Course of the stay: encounter E",
        "## 2024-03-01",
        "- Sodium = 150 mmol/L (135-145)",
        "_Also:_ Diagnosis uncertain: sepsis",
        "## 2024-03-02",
        "- No sepsis after all.",
        "## 2024-03-04",
        "- Sodium = 140 mmol/L (135-145)",
        "",
    ]
    assert compute_report_sizes(store.read("reports")).first().entries == 3


def test_daily_key_facts_maximize_coverage_within_budget(spark, site_of, output):
    rng, budget = random.Random(0), 45

    def generate_sentence():
        terms = rng.sample(DIAGNOSES, rng.randint(1, 3))
        return ", ".join(
            rng.choice(["", "", "", "no ", "possible "]) + term for term in terms
        )

    def generate_note(day):
        return "\n".join(
            [f"{day}/3/2024", *(generate_sentence() for _ in range(rng.randint(1, 7)))]
        )

    site = build_site_from_stays(
        site_of, {f"E{n}-": list(map(generate_note, range(1, 9))) for n in range(12)}
    )
    changes = list(discoveries.iter_daily_state_changes(site))
    change_keys = group_rows(changes, *DEVELOPMENT_COLUMNS).keys()
    changes_by_day = group_rows(changes, "encounter_id", "day")
    observations_by_day = group_rows(
        discoveries.iter_observations(site), "encounter_id", "day"
    )
    result = collect_rows(daily_key_facts(spark, site.folder, output, budget=budget))
    assert_rows_equal(Store(spark, output).read("developments"), changes)
    assert len(result) == len(changes_by_day) and any(
        row["uncovered"] for row in result
    )
    for key, [row] in group_rows(result, "encounter_id", "day").items():
        facts = group_rows(observations_by_day[key], "fact_no")
        coverage = {
            subset: change_keys
            & group_rows(
                [obs for n in subset for obs in facts[n]], *DEVELOPMENT_COLUMNS
            ).keys()
            for size in range(len(facts) + 1)
            for subset in combinations(facts, size)
            if sum(len(facts[n][0]["fact"]) for n in subset) <= budget
        }
        assert (
            row["covered"]
            == len(coverage[tuple(row["fact_nos"])])
            == max(map(len, coverage.values()))
        )
        assert (
            row["points"]
            == len(changes_by_day[key])
            == row["covered"] + len(row["uncovered"])
        )
        assert row["summary"] == "\n".join(facts[n][0]["fact"] for n in row["fact_nos"])


def test_state_changes_match_brute_force_on_edge_case_data(
    spark, expected, small_tasks
):
    expected_rows = list(discoveries.iter_daily_state_changes(expected))
    assert {row["kind"] for row in expected_rows} == {
        "diagnosis",
        "procedure",
        "result",
    }
    assert_rows_equal(daily_developments(spark, expected.folder), expected_rows)


def test_empty_tables_yield_no_key_facts(spark, empty_site):
    assert daily_key_facts(spark, empty_site).isEmpty()
