"""Detect daily state changes within an encounter and select the key facts that summarize them.

A *subject* is a diagnosis, a procedure or a laboratory test. Its daily *state* comes from the day's
last fact about it: affirmed, uncertain or negated; high, low or normal. A *development* is a change
from the previous daily state. Notes repeat most known information every day, so developments are a
small subset of the timeline that captures the clinical course.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.key_facts import (
    DEFAULT_BUDGET,
    choose_facts,
    build_key_fact_summaries,
)
from chartloom.operators.labs import parse_lab_results, filter_result_facts
from chartloom.operators.skew import salted_join, salts, with_salt
from chartloom.operators.terms import annotate_facts, term_mentions
from chartloom.sources.scratch import materialize

# Baseline states, reported only when a subject changes to them from another state.
UNREMARKABLE_STATES = ("negated", "normal")

_SUBJECT_KEY = ["encounter_id", "kind", "subject"]
_DEVELOPMENT_KEY = [*_SUBJECT_KEY, "day", "state"]


def extract_observations(facts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extract each ``subject``, ``state`` and ``quote`` from the facts of a materialized timeline.

    Undated facts, historical mentions and results without a reference range give no daily state and
    are excluded. So are ``copied`` facts: a pasted old note must not reinstate a finding that has
    since been ruled out.
    """
    facts = facts.filter("day IS NOT NULL AND NOT copied")
    annotated = annotate_facts(facts, lexicon, distinct=True)
    mentions = term_mentions(annotated).filter("assertion != 'historical'")
    term_observations = mentions.withColumnsRenamed(
        {"term": "subject", "assertion": "state"}
    )
    lab_state = (
        F.when(F.col("above"), "high").when(F.col("outside"), "low").otherwise("normal")
    )
    lab_results = parse_lab_results(filter_result_facts(facts)).dropna(subset="outside")
    lab_observations = lab_results.withColumns(
        {
            "kind": F.lit("result"),
            "subject": F.format_string("%s (%s)", "test", "unit"),
            "state": lab_state,
            "word_no": F.lit(1),
            "quote": F.col("fact"),
        }
    )
    columns = [*_DEVELOPMENT_KEY, "place", "word_no", "quote"]
    return term_observations.select(columns).union(lab_observations.select(columns))


def developments(observations: DataFrame) -> DataFrame:
    """Return each subject's state changes, with the previous state and day and the source fact.

    Observations are aggregated by day first, limiting each window partition to one row per day.
    """
    daily = observations.groupBy(*_SUBJECT_KEY, "day").agg(
        F.max_by("state", F.struct("place", "word_no")).alias("state"),
        F.max(F.struct("place", "quote")).alias("last"),
    )
    subject_window = Window.partitionBy(_SUBJECT_KEY).orderBy("day")
    has_changed = F.coalesce(
        F.col("state") != F.col("previous_state"),
        ~daily.state.isin(*UNREMARKABLE_STATES),
    )
    return daily.select(
        *_DEVELOPMENT_KEY,
        *(
            F.lag(name).over(subject_window).alias(f"previous_{name}")
            for name in ("state", "day")
        ),
        F.col("last.place").alias("fact_no"),
        F.col("last.quote").alias("fact"),
    ).filter(has_changed)


def select_daily_key_facts(
    observations: DataFrame, changes: DataFrame, budget: int = DEFAULT_BUDGET
) -> DataFrame:
    """For each day with developments, select the facts that cover the most within ``budget``.

    A development is covered by any fact from that day that reports the subject's new state. Both
    inputs should be materialized. The output schema matches ``build_key_fact_summaries``.
    """
    salted = with_salt(observations, "place")
    change_salts = (
        salted.groupBy(_DEVELOPMENT_KEY)
        .agg(salts())
        .join(changes, _DEVELOPMENT_KEY, "left_semi")
    )
    with_text = salted.withColumn(
        "text", F.when(F.length("quote") <= budget, F.col("quote"))
    )
    point = F.format_string("%s %s: %s", F.initcap("kind"), "state", "subject").alias(
        "point"
    )
    candidate_facts = salted_join(with_text, change_salts, _DEVELOPMENT_KEY)
    points = materialize(
        candidate_facts.select("encounter_id", "day", point, "place", "text")
    )
    days = changes.select("encounter_id", "day").distinct()
    return build_key_fact_summaries(
        days, points, choose_facts(points, budget, within=["day"]), ["day"]
    )
