"""Tests for document amendments and mistyped encounter IDs. All notes are synthetic."""

import datetime
from itertools import pairwise

from chartloom.queries import documents
from tests import awkward
from tests.brute_force import text
from tests.brute_force.cases import get_record_date
from tests.brute_force.documents import group_rows
from tests.compare import assert_rows_equal

NOON = datetime.datetime(2024, 3, 5, 12)


def extract_version_facts(version):
    return {
        (version["encounter_id"], get_record_date(segment), fact)
        for segment in text.segments(version["text"])
        for fact in text.sentences(segment["content"])
        if version["encounter_id"] is not None
    }


def test_amendments_match_diff_of_consecutive_versions(spark, site, expected):
    expected_rows = []
    sorted_versions = sorted(expected.versions, key=lambda version: version["filed_at"])
    for versions in group_rows(sorted_versions, "document_id").values():
        for version_no, (old, new) in enumerate(pairwise(versions), 2):
            before = extract_version_facts(old)
            after = extract_version_facts(new)
            for change, facts in (
                ("added", after - before),
                ("withdrew", before - after),
            ):
                row = new | {"version_no": version_no, "change": change}
                expected_rows += [
                    row | dict(zip(("encounter_id", "day", "fact"), fact))
                    for fact in facts
                ]
    assert expected_rows
    assert_rows_equal(documents.amendment_changes(spark, site), expected_rows)


def test_mistyped_ids_map_to_variant_with_most_documents(spark, tmp_path):
    encounter_ids = [
        "0501",
        "0501",
        "501",
        "0501/2",
        "7.0",
        "7",
        "70",
        "0",
        "",
        " ",
        None,
    ]
    tables = {
        "encounter_documents": [
            (str(n), "P", raw_id, [], None, NOON)
            for n, raw_id in enumerate(encounter_ids)
        ],
        "discharge_summaries": 2 * [(1, "7_v2", None, None, None, None, 1, NOON)],
        "question_requests": [
            (n, raw_id, "Why?", None, NOON)
            for n, raw_id in enumerate([" 7 ", "501", "9", "9.0", None])
        ],
    }
    suggestions = documents.suggest_encounter_ids(
        spark, awkward.write_site(tmp_path, tables)
    )
    assert suggestions.columns == [
        "encounter_id",
        "suggested_id",
        "documents",
        "summary_rows",
        "requests",
    ]
    assert sorted(suggestions.collect()) == [
        ("0501/2", "0501", 1, 0, 0),
        ("501", "0501", 1, 0, 1),
        ("7.0", "7", 1, 0, 0),
        ("7_v2", "7", 0, 1, 0),
    ]
