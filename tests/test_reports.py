"""Tests for the Markdown reports and the pipeline that writes them."""

import dataclasses
import datetime
import pathlib

import pytest
from pyspark.sql import functions as F

from chartloom.operators import reports, timeline
from chartloom.operators.findings import CATEGORIES, find_unsupported_findings
from chartloom.operators.summary import SUMMARY_HEADINGS
from chartloom.plans import case_reports
from chartloom.plans.case_reports import Knowledge, export_reports, iter_report_chunks
from chartloom.plans.stages import Stages
from chartloom.queries.cases import (
    discharge_packet,
    refresh_case_reports,
    write_reports,
)
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.brute_force.documents import group_rows
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def folder(spark, site, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    write_reports(spark, site, path)
    return path


def stage(spark, folder, name):
    return Store(spark, f"{folder}/{name}").read(name)


@pytest.fixture(scope="module")
def markdown(spark, folder):
    report_rows = collect_rows(stage(spark, folder, "reports"))
    return {(row["encounter_id"], row["kind"]): row["markdown"] for row in report_rows}


def test_timeline_has_heading_per_day_and_bullet_per_fact(markdown, expected):
    for encounter_id, facts in group_rows(
        expected.daily_timeline, "encounter_id"
    ).items():
        day_sections = (
            f"\n## {day or 'Day unclear'}\n\n"
            + "".join(f"- {fact['fact']}\n" for fact in day_facts)
            for day, day_facts in group_rows(facts, "day").items()
        )
        title = f"# Medical timeline: encounter {encounter_id}\n"
        assert markdown[encounter_id, "timeline"] == title + "".join(day_sections)


def test_timeline_chunks_concatenate_to_full_report(spark, folder, markdown, output):
    encounters_df = stage(spark, folder, "header").select("encounter_id")
    reports_df = reports.render_timeline_reports(
        stage(spark, folder, "timeline"), encounters_df, 7
    )
    chunks = list(iter_report_chunks(reports_df, "4000017", "timeline"))
    assert len(chunks) > 10 and "".join(chunks) == markdown["4000017", "timeline"]

    export_reports(reports_df, ["4000017", "7"], output)
    files = sorted(
        pathlib.Path(output).glob("encounter_id=4000017/kind=timeline/part-*")
    )
    assert b"".join(file.read_bytes() for file in files).decode() == "".join(chunks)


def test_reports_include_every_finding_code_and_rule(markdown, expected):
    for row in expected.code_sheet:
        for kind in ("representation", "codes"):
            section = markdown[row["encounter_id"], kind].split(
                CATEGORIES[row["category"]]
            )[1]
            section = section.split("\n## ")[0]
            assert f"- {row['term']}" in section and f'"{row["evidence"]}"' in section
        assert (row["code"] or "no code found") in section
    for candidate in expected.candidate_codes:
        assert (candidate["code"] or "no code") in markdown[
            candidate["encounter_id"], "code_facts"
        ]
    for rule in expected.relevant_rules:
        rules_report = markdown[rule["encounter_id"], "rules"]
        assert f"{rule['rank']}. Rule {rule['rule_id']}\n" in rules_report


def test_summary_renders_all_fields_in_order(markdown, expected):
    for summary in expected.discharge_summary:
        sections = markdown[summary["encounter_id"], "discharge_summary"].split(
            "\n## "
        )[1:]
        for (field, heading), section in zip(
            SUMMARY_HEADINGS.items(), sections, strict=True
        ):
            value = "_Unclear_" if summary[field] is None else str(summary[field])
            assert section.startswith(heading) and all(
                line in section for line in value.split("\n")
            )


def test_encounter_without_text_has_all_six_reports(markdown):
    assert (
        len([kind for encounter_id, kind in markdown if encounter_id == "silent"]) == 6
    )


def test_validation_detects_tampered_facts_and_evidence(spark, folder):
    facts_df = stage(spark, folder, "timeline")
    records_df = stage(spark, folder, "chronology")
    assert timeline.find_unsupported_facts(facts_df, records_df).isEmpty()
    for overrides in (
        {"fact": F.lit("made up")},
        {"day": F.lit(datetime.date(1999, 1, 1))},
    ):
        unsupported_df = timeline.find_unsupported_facts(
            facts_df.withColumns(overrides), records_df
        )
        assert unsupported_df.count() == facts_df.count()

    findings_df = stage(spark, folder, "representation")
    assert find_unsupported_findings(findings_df, facts_df).isEmpty()
    tampered_df = findings_df.withColumn("evidence", F.lit("made up"))
    assert (
        find_unsupported_findings(tampered_df, facts_df).count() == findings_df.count()
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, site, folder, output, monkeypatch
):
    def fail_during_write(findings_df, _):
        return findings_df.withColumn("score", F.raise_error("stopped").cast("double"))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(case_reports, "relevant_rules", fail_during_write)
        write_reports(spark, site, output)
    assert "representation" in Store(spark, f"{output}/representation")
    assert "rules" not in Store(spark, f"{output}/rules")

    assert_rows_equal(
        write_reports(spark, site, output),
        collect_rows(stage(spark, folder, "reports")),
    )
    assert {
        Store(spark, path).version for path in pathlib.Path(output).glob("[a-z]*")
    } == {1}
    with pytest.raises(ValueError, match="years"):
        write_reports(spark, site, output, years=(2023,))


def test_output_is_rebuilt_when_input_documents_change(spark, site, folder, output):
    stages = Stages(spark, site)
    case_reports.write_case_reports(
        stages.documents.limit(9), Knowledge.of(stages), output
    )
    assert_rows_equal(
        write_reports(spark, site, output),
        collect_rows(stage(spark, folder, "reports")),
    )


def test_discharge_packet_renders_summary_and_all_list_entries(spark, site, expected):
    summaries = {row["encounter_id"]: row for row in expected.discharge_summary}
    for packet in collect_rows(discharge_packet(spark, site)):
        *summary_sections, codes_section, rules_section = packet["markdown"].split(
            "\n## "
        )[1:]
        extra_lines = {
            "results": [f"{lab['test']} ({lab['unit']})" for lab in packet["labs"]],
            "recommendations": packet["medications"],
        }
        for (field, heading), section in zip(
            SUMMARY_HEADINGS.items(), summary_sections, strict=True
        ):
            value = summaries[packet["encounter_id"]][field]
            lines = [
                *([] if value is None else str(value).split("\n")),
                *extra_lines.get(field, ()),
            ]
            assert section.startswith(heading) and all(
                line in section for line in lines
            )
            assert ("_Unclear_" in section) == (not lines)
        out_of_range_count = sum(lab["out_of_range"] > 0 for lab in packet["labs"])
        assert packet["markdown"].count("**out of range") == out_of_range_count
        assert all(
            (entry["code"] or "no code") in codes_section for entry in packet["codes"]
        )
        for rule in packet["rules"]:
            assert (
                f"{rule['sentence']} ({', '.join(rule['rule_ids'])})" in rules_section
            )


def test_missing_columns_fail_before_pipeline_starts(spark, site):
    stages = Stages(spark, site)
    with pytest.raises(ValueError, match="rule_text"):
        Knowledge(
            stages.terms, stages.cues, stages.codes, stages.rules.drop("rule_text")
        )


def test_incremental_refresh_matches_full_run(spark, site, expected, folder, output):
    changes_df = refresh_case_reports(spark, site, output)
    expected_changes = expected.report_changes(datetime.datetime(2024, 10, 1))
    assert {row["change"] for row in expected_changes} == {
        "added",
        "removed",
        "rebuilt",
        "untouched",
    }
    assert_rows_equal(changes_df, expected_changes)
    store = Store(spark, output)
    assert_rows_equal(
        case_reports.read_latest_reports(store),
        collect_rows(stage(spark, folder, "reports")),
    )
    assert (
        store.read("reports")
        .filter("batch_no = 2 AND encounter_id = 'silent'")
        .isEmpty()
    )

    assert_rows_equal(refresh_case_reports(spark, site, output), expected_changes)
    assert (
        Store(spark, output).version == store.version
    ), "a second run should rebuild nothing"
    for message, overrides in {
        "documents": {"since": "2024-07-02"},
        "years": {"years": None},
    }.items():
        with pytest.raises(ValueError, match=message):
            refresh_case_reports(spark, site, output, **overrides)


def test_changed_reference_data_fails_replay_and_rebuilds_all_on_refresh(
    spark, site, table, output
):
    old_knowledge = Knowledge.of(Stages(spark, site))
    new_knowledge = dataclasses.replace(
        old_knowledge, codes=old_knowledge.codes.withColumn("code", F.lower("code"))
    )
    first_batch_df, second_batch_df = (
        table("encounter_documents", make_document_rows(["Flu."], encounter_id))
        for encounter_id in "AB"
    )
    store = Store(spark, output)
    case_reports.refresh_case_reports(store, first_batch_df, old_knowledge)
    with pytest.raises(ValueError, match="knowledge"):
        case_reports.replay_batches(
            store, [first_batch_df, second_batch_df], new_knowledge
        )
    changes_df = case_reports.refresh_case_reports(
        store, second_batch_df, new_knowledge
    )
    assert sorted(changes_df.collect()) == [
        ("A", "rebuilt", "F", "f", 1, 1),
        ("B", "added", None, "f", 0, 1),
    ]
