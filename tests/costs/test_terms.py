"""Shuffle cost of term matching in a timeline. All facts are synthetic."""

import pytest
from pyspark.sql import functions as F

from chartloom.operators import terms
from tests.costs.conftest import PlanMetrics

FACTS = [
    "",
    "?!",
    "No HEART-failure; possible heart failure with oedema, no gout",
    "Heart",
    "failure with gout",
    "İstanbul fever – 39 °C, Sjögren’s disease\U0001f912gout",
    "Quiet night.",
    "history of gout " * 100,
]
TERMS = [
    "heart",
    "heart failure",
    "heart failure with oedema",
    "gout",
    "İstanbul fever",
]
CUES = [
    ("no", "negated"),
    ("possible", "uncertain"),
    ("history of", "history"),
    ("no", "results"),
]


def timeline(spark, texts):
    rows = [("E", None, text, position, None) for position, text in enumerate(texts)]
    schema = "encounter_id string, day date, fact string, place long, timestamp timestamp_ntz"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def lexicon(spark):
    diagnosis_rows = [
        (term, "diagnosis") for term in [*TERMS, "Sjögren's disease", "GOUT"]
    ]
    return terms.lexicon(
        spark.createDataFrame(
            [*diagnosis_rows, ("gout", "procedure")], "term string, kind string"
        ),
        spark.createDataFrame(CUES, "cue string, meaning string"),
    )


def test_annotating_distinct_facts_does_not_shuffle(spark, lexicon):
    facts = timeline(spark, [f"Gout in {i} joints." for i in range(100)])
    cost = PlanMetrics([terms.annotate_facts(facts, lexicon, distinct=True)])
    assert len(cost.rows) == 100
    assert cost.shuffled_bytes == 0


@pytest.mark.parametrize("listed_phrases", [2, 100])
def test_distinct_option_matches_default_annotations(
    spark, lexicon, monkeypatch, listed_phrases
):
    def collect_annotations(**options):
        annotated = terms.annotate_facts(timeline(spark, FACTS), lexicon, **options)
        return (
            annotated.withColumn("meanings", F.sort_array("meanings"))
            .orderBy("place")
            .collect()
        )

    monkeypatch.setattr(terms, "_LISTED_PHRASES", listed_phrases)
    actual = collect_annotations(distinct=True)
    assert [row.place for row in actual] == [2, 3, 4, 5, 7]
    assert actual == collect_annotations()


def test_empty_lexicon_returns_no_annotations(spark, lexicon):
    assert terms.annotate_facts(
        timeline(spark, FACTS), lexicon.limit(0), distinct=True
    ).isEmpty()
