"""Tests for detecting copy-forward text. All notes are synthetic."""

import datetime
import random

import pytest

from chartloom.operators.skew import LARGE_GROUP_SETTING
from chartloom.queries.cases import copied_passages
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.compare import assert_rows_equal


def test_copied_passage_is_attributed_to_earliest_source_document(
    spark, site_of, output
):
    notes = [
        "Cough for three days. No fever at home.",
        "5/3/2024\nCOUGH, for three\ndays - no fever at home. Eats well today.",
        "6/3/2024\nCough for three days. No fever at home. Eats well today.",
    ]
    site = site_of(
        encounter_documents=make_document_rows(notes)
        + make_document_rows(notes[:1], "other")
    )
    passages = copied_passages(spark, site.folder, output, window_words=4)
    assert sorted(
        passages.select("document_id", "passage", "source_document_id").collect()
    ) == [
        ("E1", "COUGH, for three\ndays - no fever at home", "E0"),
        ("E2", "3/2024\nCough for three", "E1"),
        ("E2", "Cough for three days. No fever at home", "E0"),
        ("E2", "fever at home. Eats well today", "E1"),
    ]
    facts = (
        Store(spark, output)
        .read("timeline")
        .filter("document_id = 'E2'")
        .orderBy("fact_no")
    )
    assert [fact.source_document_id for fact in facts.collect()] == [
        None,
        "E0",
        "E0",
        "E1",
    ]


@pytest.mark.parametrize("large_group_rows", [50_000, 40])
def test_random_notes_match_brute_force_for_regular_and_skewed_encounters(
    spark, site_of, configure, output, large_group_rows
):
    configure({LARGE_GROUP_SETTING: str(large_group_rows)})
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A. ",
        "é\n",
        "(b) ",
        "\U0001f642. ",
        "x5/3/2024 ",
        "6/3/2024 ",
    ]

    def generate_document(index):
        encounter_id = rng.choice([None, "", "short", *["long"] * 6])
        note = "".join(rng.choices(fragments, k=index % 40))
        return (
            str(index),
            "P",
            encounter_id,
            [note],
            None,
            datetime.datetime(2024, 4, index % 3 + 1),
        )

    site = site_of(
        encounter_documents=[generate_document(index) for index in range(200)]
    )
    expected_passages = site.passages(5)
    assert_rows_equal(
        copied_passages(spark, site.folder, output, window_words=5), expected_passages
    )
    expected_facts = list(site.marked_facts(expected_passages))
    assert (
        0.1 < sum(fact["copied"] for fact in expected_facts) / len(expected_facts) < 0.9
    )
    assert_rows_equal(Store(spark, output).read("timeline"), expected_facts)


def test_high_frequency_footer_yields_one_row_per_copy(spark, site_of, small_tasks):
    footer = "This note is confidential and meant for its addressee only"
    site = site_of(
        encounter_documents=make_document_rows(f"{n}. {footer}" for n in range(20_000))
    )
    copy_counts = (
        copied_passages(spark, site.folder)
        .groupBy("passage", "source_document_id")
        .count()
    )
    assert copy_counts.collect() == [(footer, "E0", 19_999)]
