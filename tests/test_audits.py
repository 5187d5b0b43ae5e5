"""Tests that verification and audit jobs detect and store injected errors. All data is synthetic."""

import datetime

import pytest
from pyspark.sql import functions as F

from chartloom.operators.reports import render_timeline_reports
from chartloom.plans.stages import Stages
from chartloom.queries import coding, verification
from chartloom.sources.store import Store
from tests import awkward

FILED_AT = datetime.datetime(2024, 4, 1)
TEXTS = [
    "5/3/2024\nHas viral pneumonia. No sepsis. History of asthma.",
    "6/3/2024\nHas anaemia. Slept well.",
    "7/3/2024\nWent home.",
]
TERMS = dict(
    J1="pneumonia", J12="viral pneumonia", D6="anaemia", A4="sepsis", J4="asthma"
)


@pytest.fixture(scope="module")
def case(tmp_path_factory):
    parent_codes = {"J12": "J1", "D61": "D6"}
    terms_by_code = TERMS | {"D61": "aplastic marrow", "M1": "gout"}
    draft_terms = [
        "pneumonia, viral",
        "Anaemia",
        "asthma",
        "sepsis",
        "gout",
        "viral pneumonia",
    ]
    tables = {
        "encounter_documents": [
            (str(n), "P", "E", [t], None, FILED_AT) for n, t in enumerate(TEXTS)
        ],
        "clinical_terms": [(term, "diagnosis") for term in (*TERMS.values(), "gout")],
        "cue_phrases": [("no", "negated"), ("history of", "historical")],
        "code_list": [
            (code, "icd", term, parent_codes.get(code))
            for code, term in terms_by_code.items()
        ],
        "coder_assignments": [
            (n, "E", "additional", code, FILED_AT)
            for n, code in enumerate(terms_by_code)
        ],
        "draft_findings": [
            (n, "E", "principal", term) for n, term in enumerate(draft_terms)
        ],
        "draft_statements": [
            (n, "E", datetime.date(2024, 3, 6), claim)
            for n, claim in enumerate(["slept", "ran"])
        ],
    }
    return awkward.write_site(tmp_path_factory.mktemp("case"), tables)


def stored(spark, output, table, *columns):
    return sorted(Store(spark, output).read(table).select(*columns).collect())


def test_timeline_audit_detects_injected_errors(spark, case, output):
    stages = Stages(spark, case)
    report_chunks = render_timeline_reports(
        stages.timeline, stages.encounters, facts_per_piece=3
    )
    assert verification.audit_written_timelines(
        spark, case, output, table=report_chunks
    ).isEmpty()

    corrupted_markdown = F.regexp_replace("markdown", "- (7/3/2024|Went home.)\n", "")
    for original, replacement in (
        ("No sepsis.", "Slept well!"),
        ("Has anaemia.", "Has gout."),
    ):
        corrupted_markdown = F.replace(
            corrupted_markdown, F.lit(original), F.lit(replacement)
        )
    corrupted_df = report_chunks.withColumn("markdown", corrupted_markdown)
    verification.audit_written_timelines(spark, case, output, table=corrupted_df)
    assert stored(spark, output, "problems", "problem", "text", F.day("found_day")) == [
        ("omitted_day", "7/3/2024", None),
        ("omitted_day", "Went home.", None),
        ("omitted_fact", "Has anaemia.", None),
        ("omitted_fact", "No sepsis.", None),
        ("unsupported", "Has gout.", None),
        ("wrong_day", "Slept well!", 6),
    ]


def test_summary_audit_detects_injected_errors_in_free_text(spark, case, output):
    rows = [("E", "Viral pneumonia and sepsis. Also gout.\nHistory of asthma")]
    summaries = spark.createDataFrame(rows, "stay string, markdown string")
    verification.audit_written_summaries(
        spark, case, output, table=summaries, key="stay"
    )
    assert stored(spark, output, "claims", "term", "verdict", "evidence") == [
        ("anaemia", "omitted", "Has anaemia."),
        ("asthma", "supported", "History of asthma."),
        ("gout", "unsupported", None),
        ("sepsis", "differs", "No sepsis."),
        ("viral pneumonia", "supported", "Has viral pneumonia."),
    ]


def test_code_audit_flags_questionable_codes_for_review(spark, case, output):
    assert verification.audit_final_codes(spark, case, output).count() == 7
    assert stored(spark, output, "review", "code", "verdict", "documented_code") == [
        ("A4", "not_affirmed", "A4"),
        ("D61", "too_specific", "D6"),
        ("J1", "too_broad", "J12"),
        ("J4", "not_affirmed", "J4"),
        ("M1", "undocumented", None),
    ]


def test_only_verified_findings_are_coded(spark, case, output):
    coding.code_verified_findings(spark, case, output)
    assert stored(spark, output, "code_sheet", "finding_id", "category", "code") == [
        (0, "principal", "J12"),
        (1, "additional", "D6"),
        (2, "supplemental", "J4"),
    ]
    assert len(stored(spark, output, "corrected", "term")) == 3
    assert stored(spark, output, "set_aside", "finding_id", "verdict") == [
        (3, "not_affirmed"),
        (4, "absent"),
    ]


@pytest.mark.parametrize(
    "job, column, checked, set_aside",
    [
        (verification.verify_timeline, "statement_id", [0], [1]),
        (verification.verify_findings, "finding_id", [0, 1, 2, 5], [3, 4]),
    ],
)
def test_drafts_are_split_into_accepted_and_rejected(
    spark, case, output, job, column, checked, set_aside
):
    job(spark, case, output)
    for table, expected_ids in (("checked", checked), ("set_aside", set_aside)):
        assert [row[0] for row in stored(spark, output, table, column)] == expected_ids
