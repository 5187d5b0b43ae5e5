"""Tests for the reviewed case reports pipeline. All notes are synthetic."""

import datetime

import pytest

from chartloom.operators import completion, slips
from chartloom.plans.case_reports import iter_report_chunks
from chartloom.queries.cases import reviewed_case_reports
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.brute_force import ExpectedResults
from tests.compare import assert_rows_equal

REPEATED_SENTENCE = "The patient has a mild cough that does not keep anyone awake."
NOTES = [
    f"Name: Ann Example\nMRN: 1\n4/3/2024 9:00\n{REPEATED_SENTENCE}\n11:30 PM Pneumonya seen.\n1:00 AM Slept.",
    f"Name: Ann Example\nMRN: 1\n3/5/2024 9:00\nBrought in with pneumonia.\n{REPEATED_SENTENCE}",
    f"6/3/2024 9:00\n{REPEATED_SENTENCE}",
    "Name: Bob Misfiled\nMRN: 2\nA consent form.",
]
TABLES = {
    "encounter_documents": make_document_rows(
        NOTES, start=datetime.datetime(2024, 3, 7)
    ),
    "clinical_terms": [("pneumonia", "diagnosis"), ("cough", "diagnosis")],
    "cue_phrases": [("brought in", "history")],
    "code_list": [("J1", "icd", "Pneumonia", None)],
}


def stop(*arguments):
    raise InterruptedError


def test_reports_reflect_every_review_step(spark, site_of, output):
    site = site_of(**TABLES)
    (baseline_summary,) = site.discharge_summary
    assert (baseline_summary["name"], baseline_summary["main_problem"]) == (
        "Bob Misfiled",
        "cough",
    )

    judgements_df = reviewed_case_reports(spark, site.folder, output)
    assert judgements_df.collect() == [("E", "pneumonia", "J1", 2, 1, 2, 1, 2, 0)]
    reports_df = Store(spark, output).read("reports")
    assert reports_df.select("kind").distinct().count() == reports_df.count() == 7
    timeline, summary, key_facts = (
        "".join(iter_report_chunks(reports_df, "E", kind))
        for kind in ("timeline", "discharge_summary", "key_facts")
    )
    _, march_4, march_5, march_6 = timeline.split("\n## 2024-03-0")
    assert (
        f"- {REPEATED_SENTENCE}\n" in march_4
        and f"- {REPEATED_SENTENCE} _(copied from document E0)_\n" in march_6
    )
    assert "- 1:00 AM Slept. _(taken to be past midnight)_\n" in march_5
    assert (
        f"- {REPEATED_SENTENCE} _(day and month exchanged; copied from document E0)_\n"
        in march_5
    )
    assert "- A consent form. _(day estimated)_\n" in march_6
    assert "Ann Example" in summary and "diagnosis)\n\npneumonia (J1)\n" in summary
    assert f"- {REPEATED_SENTENCE}\n- Brought in with pneumonia.\n" in key_facts


def test_interrupted_run_resumes_only_if_input_is_unchanged(
    spark, site_of, output, monkeypatch
):
    site = site_of(**TABLES).folder
    expected_rows = [("E", "pneumonia", "J1", 2, 1, 2, 1, 2, 0)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(slips, "judge_spellings", stop)
        reviewed_case_reports(spark, site, output)
    assert "timeline" in Store(spark, output) and "reports" not in Store(spark, output)

    # Within this block, fail any run that splits the documents into records again.
    with monkeypatch.context() as patch:
        patch.setattr(completion, "complete_records", stop)
        assert reviewed_case_reports(spark, site, output).collect() == expected_rows
        previous_version = Store(spark, output).version
        assert reviewed_case_reports(spark, site, output).collect() == expected_rows
        assert Store(spark, output).version == previous_version

        reviewed_case_reports(spark, site, output, budget=30)
        store = Store(spark, output)
        assert store.version == previous_version + 1
        assert REPEATED_SENTENCE not in "".join(
            iter_report_chunks(store.read("reports"), "E", "key_facts")
        )

    recoded_site = site_of(
        **TABLES | {"code_list": [("J2", "icd", "Pneumonia", None)]}
    ).folder
    rebuilt_rows = reviewed_case_reports(
        spark, recoded_site, output, budget=30
    ).collect()
    assert [row["principal_code"] for row in rebuilt_rows] == ["J2"]

    monkeypatch.setattr(completion, "complete_records", stop)
    with pytest.raises(InterruptedError):
        reviewed_case_reports(spark, recoded_site, output, years=(2023,), budget=30)
    assert Store(spark, output).read("judgements").collect() == rebuilt_rows


def test_stage_outputs_match_reference_on_sample_data(spark, sample, output):
    site = ExpectedResults(sample("sf0.001"))
    assert_rows_equal(
        reviewed_case_reports(spark, site.folder, output), site.reviewed_case_reports
    )
    store = Store(spark, output)
    assert_rows_equal(
        store.read("timeline"), site.reviewed.daily_timeline, ignore=["basis"]
    )
    assert_rows_equal(store.read("header"), site.reviewed.case_header)
    assert_rows_equal(store.read("findings"), site.reviewed.encounter_representation)
