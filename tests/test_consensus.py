"""Tests for resolving header fields by consensus. All names and numbers are synthetic."""

import random

import pytest

from chartloom.operators.skew import LARGE_GROUP_SETTING
from chartloom.queries.cases import header_consensus
from tests.awkward import make_document_rows
from tests.compare import assert_rows_equal, collect_rows


def test_tie_breaks_against_document_that_disagrees_on_other_fields(spark, site_of):
    notes = [
        "Name: Ann | MRN: 1",
        "Name: Ann",
        "Name: Bob | MRN: 2",
        "Gender: F",
        "Gender: M",
    ]
    site = site_of(encounter_documents=make_document_rows(notes))
    fields = header_consensus(spark, site.folder).select(
        "field", "value", "unclear", "overrules"
    )
    assert sorted(fields.collect()) == [
        ("gender", "M", True, False),
        ("mrn", "1", False, True),
        ("name", "Ann", False, True),
    ]


def test_consensus_has_fewer_errors_than_majority_vote_or_latest_document(
    spark, site_of
):
    rng = random.Random(0)

    def generate_note():
        is_misfiled = rng.random() < 0.2
        return "\n".join(
            f"{label}: {rng.random() if is_misfiled or rng.random() < 0.05 else 'true'}"
            for label in rng.sample(
                ["Name", "MRN", "Gender", "ID No", "Nationality"], 3
            )
        )

    encounters = (
        make_document_rows([generate_note() for _ in range(7)], f"{n}-")
        for n in range(200)
    )
    site = site_of(
        encounter_documents=[row for encounter in encounters for row in encounter]
    )
    rows = collect_rows(header_consensus(spark, site.folder))
    consensus_errors = sum(row["value"] != "true" for row in rows)
    majority_errors = sum(row["value"] != "true" for row in site.consensus(1))
    latest_errors = sum(
        site.chosen_value(row["encounter_id"], row["field"]) != "true" for row in rows
    )
    assert consensus_errors < majority_errors and consensus_errors < latest_errors / 4


@pytest.mark.parametrize("large_group_rows", [50_000, 0])
def test_single_task_and_distributed_rounds_match_reference(
    spark, expected, configure, large_group_rows
):
    configure({LARGE_GROUP_SETTING: str(large_group_rows)})
    assert_rows_equal(
        header_consensus(spark, expected.folder, rounds=3), expected.consensus(3)
    )


def test_zero_rounds_raises(spark, site):
    with pytest.raises(ValueError, match="round"):
        header_consensus(spark, site, rounds=0)
