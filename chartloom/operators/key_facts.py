"""Extractive summaries: select the facts that maximize coverage of a case within a length budget.

A case's *key points* are its findings, its laboratory tests with an out-of-range result, and the
summary sections that it has facts for. Among facts that cover the same points only the shortest is
a candidate, so the search space stays small regardless of the length of stay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_ordered, join_ordered
from chartloom.functions.coverage import max_coverage_indexes
from chartloom.operators.findings import CATEGORIES, category_kind, categorize_findings
from chartloom.operators.labs import parse_lab_results, filter_result_facts
from chartloom.operators.skew import find_large_groups, lookup, with_blocks
from chartloom.operators.summary import FACT_SECTIONS, SUMMARY_HEADINGS
from chartloom.operators.terms import term_mentions
from chartloom.sources.scratch import materialize

DEFAULT_BUDGET = 300
# An encounter with more candidates than this is first split into buckets and reduced per bucket.
MAX_BUCKET_CANDIDATES = 5000
# Sections that describe the whole stay. The others describe its outcome and need its latest facts.
COVERED_SECTIONS = ("history", "results")

_ENCOUNTER_KEY = ["encounter_id"]
_SECTION_POINT_PREFIX = "Section: "


def _lookup_heading(headings: dict[str, str], column: str) -> Column:
    return F.create_map(*(F.lit(text) for pair in headings.items() for text in pair))[
        F.col(column)
    ]


def key_points(
    facts: DataFrame,
    annotated: DataFrame,
    budget: int = DEFAULT_BUDGET,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Return rows pairing each key ``point`` name with the ``place`` of each fact that covers it.

    ``text`` is the fact, or null if the fact alone exceeds the budget. Findings come from
    ``mentions``, which defaults to the mentions in the annotated facts.
    """

    def with_text(df: DataFrame) -> DataFrame:
        return df.withColumn("text", F.when(F.length("fact") <= budget, F.col("fact")))

    def to_points(df: DataFrame, template: str, *args: Column | str) -> DataFrame:
        point = F.format_string(template, *args).alias("point")
        return df.select("encounter_id", point, "place", "text")

    mentions = term_mentions(annotated) if mentions is None else mentions
    assertion = F.when(F.col("category") == "supplemental", "historical").otherwise(
        "affirmed"
    )
    match_cols = {"kind": category_kind(), "assertion": assertion}
    findings = categorize_findings(mentions).withColumns(match_cols)
    mention_facts = with_text(mentions.withColumnRenamed("quote", "fact"))
    supporting_facts = lookup(
        mention_facts, findings, ["encounter_id", "term", *match_cols], "inner"
    )
    abnormal_results = parse_lab_results(filter_result_facts(with_text(facts))).filter(
        "outside"
    )
    sections = F.array_intersect("meanings", F.lit(list(FACT_SECTIONS)))
    section_facts = with_text(annotated).withColumn("section", F.explode(sections))
    return (
        to_points(
            supporting_facts, "%s: %s", _lookup_heading(CATEGORIES, "category"), "term"
        )
        .union(
            to_points(abnormal_results, "Result out of range: %s (%s)", "test", "unit")
        )
        .union(
            to_points(
                section_facts,
                f"{_SECTION_POINT_PREFIX}%s",
                _lookup_heading(SUMMARY_HEADINGS, "section"),
            )
        )
    )


def _select_candidates(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the shortest fact for each distinct set of covered points; ties take the earliest."""
    return (
        points.dropna(subset="text")
        .groupBy(*keys, "place", "text")
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
        .groupBy(*keys, "points")
        .agg(
            F.min(F.struct(F.length("text").alias("chars"), "place", "text")).alias(
                "fact"
            )
        )
        .select(*keys, "fact.place", "fact.chars", "fact.text", "points")
    )


def _select_best_candidates(
    candidates: DataFrame, keys: Sequence[str], budget: int, *bucket_cols: str
) -> DataFrame:
    """Select the maximum-coverage candidates per group, or per bucket of each group."""
    entries = collect_ordered(F.struct("place", "chars", "text", "points"), "place")
    chosen_indexes = max_coverage_indexes(
        F.col("entries.points"), F.col("entries.chars"), budget
    )
    return (
        candidates.groupBy(*keys, *bucket_cols)
        .agg(entries.alias("entries"))
        .withColumn("chosen", chosen_indexes)
        .select(*keys, F.inline(F.transform("chosen", lambda i: F.col("entries")[i])))
    )


def _unproven(
    candidates: DataFrame, chosen: DataFrame, keys: list[str], budget: int
) -> DataFrame:
    """Return the groups whose selection might cover less than two thirds of the optimum.

    The upper bound on coverage is a fractional knapsack relaxation: each point is selected
    independently, at the lowest length per point of any fact that covers it.
    """
    cost_histogram = (
        candidates.withColumn("price", F.col("chars") / F.size("points"))
        .withColumn("point", F.explode("points"))
        .groupBy(*keys, "point")
        .agg(F.min("price").alias("price"))
        .groupBy(*keys, "price")
        .count()
    )
    cost = F.col("price") * F.col("count")
    remaining_budget = (
        budget + cost - F.sum(cost).over(Window.partitionBy(*keys).orderBy("price"))
    )
    coverable = F.greatest(
        F.least("count", remaining_budget / F.col("price") + 1e-9), F.lit(0)
    )
    bounds = (
        cost_histogram.withColumn("bought", coverable)
        .groupBy(*keys)
        .agg(F.sum("bought").alias("bound"))
    )
    coverage = chosen.groupBy(*keys).agg(F.size(_covered_points()).alias("covered"))
    min_coverage = F.floor(2 * F.floor("bound") / 3)
    return (
        bounds.join(coverage, keys).filter(F.col("covered") < min_coverage).select(keys)
    )


def _covered_points() -> Column:
    return F.array_distinct(F.flatten(F.collect_list("points")))


def choose_facts(
    points: DataFrame,
    budget: int = DEFAULT_BUDGET,
    heat_candidates: int = MAX_BUCKET_CANDIDATES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the facts that maximize each case's key point coverage within ``budget`` code points.

    Each value of the ``within`` columns gets its own selection and budget.

    A skewed encounter's candidates are split into buckets across tasks, and each bucket's selection
    feeds the next round. The result is compared with an upper bound, and a search over all candidates
    runs only if it cannot be shown to reach two thirds of the optimum.
    """
    keys = [*_ENCOUNTER_KEY, *within]
    # A bucket selects at most one fact per code point, so this size at least halves the candidates.
    bucket_size = max(heat_candidates, 4 * budget)
    remaining = candidates = materialize(_select_candidates(points, keys))
    large_groups = remaining_large_groups = find_large_groups(
        remaining, keys, bucket_size
    )
    while remaining_large_groups is not None:
        bucketed = with_blocks(remaining, keys, "place", F.lit(bucket_size))
        remaining = materialize(
            _select_best_candidates(bucketed, keys, budget, "block")
        )
        remaining_large_groups = find_large_groups(remaining, keys, bucket_size)
    if large_groups is None:
        return _select_best_candidates(remaining, keys, budget)
    chosen = materialize(_select_best_candidates(remaining, keys, budget))
    large_group_candidates = lookup(candidates, large_groups, keys, "left_semi")
    unproven_groups = materialize(
        _unproven(large_group_candidates, chosen, keys, budget)
    )
    fallback = _select_best_candidates(
        lookup(candidates, unproven_groups, keys, "left_semi"), keys, budget
    )
    return lookup(chosen, unproven_groups, keys, "left_anti").union(fallback)


def _fill_remaining_budget(chosen: Column, usual: Column, budget: int) -> Column:
    """Append the ``usual`` lines that fit to the chosen facts, falling back to ``usual`` if empty."""

    def append_if_fits(acc: Column, fact: Column) -> Column:
        fits = F.length(F.concat_ws("", acc, fact)) <= budget
        return F.when(fits, F.array_union(acc, F.array(fact))).otherwise(acc)

    initial = F.coalesce(chosen, F.array()).cast("array<string>")
    lines = F.array_join(
        F.aggregate(F.split(usual, "\n"), initial, append_if_fits), "\n"
    )
    return F.coalesce(F.nullif(lines, F.lit("")), usual)


def covering_sections(
    sections: DataFrame,
    annotated: DataFrame,
    points: DataFrame,
    budget: int = DEFAULT_BUDGET,
) -> DataFrame:
    """Rebuild the history and results of ``build_summary_sections`` to maximize key point coverage.

    Each section first takes its facts that cover the most findings and abnormal results, then fills
    the remaining budget with its default facts. It exceeds the budget only if every default fact
    exceeds it individually.
    """
    section = F.explode(F.array_intersect("meanings", F.lit(list(COVERED_SECTIONS))))
    section_facts = annotated.select("encounter_id", "place", section.alias("section"))
    clinical_points = points.filter(
        ~F.col("point").startswith(_SECTION_POINT_PREFIX)
    ).join(section_facts, section_facts.columns[:2])
    chosen = (
        choose_facts(clinical_points, budget, within=["section"])
        .groupBy("encounter_id", "section")
        .agg(collect_ordered("text", "place").alias("facts"))
        .groupBy("encounter_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("section", "facts"))).alias(
                "chosen"
            )
        )
    )
    section_cols = {
        name: _fill_remaining_budget(F.col("chosen")[name], F.col(name), budget)
        for name in COVERED_SECTIONS
    }
    return (
        sections.join(chosen, "encounter_id", "left")
        .withColumns(section_cols)
        .drop("chosen")
    )


def build_key_fact_summaries(
    encounters: DataFrame,
    points: DataFrame,
    chosen: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each encounter's chosen facts, coverage counts and ``uncovered`` points."""
    keys = [*_ENCOUNTER_KEY, *within]
    point_sets = points.groupBy(keys).agg(
        F.sort_array(F.collect_set("point")).alias("all")
    )
    summaries = chosen.groupBy(keys).agg(
        _covered_points().alias("held"),
        F.sort_array(F.collect_list("place")).alias("fact_nos"),
        join_ordered("text", "\n", "place").alias("summary"),
    )
    all_points, covered_points, fact_nos = (
        F.coalesce(name, F.array()) for name in ("all", "held", "fact_nos")
    )
    return (
        encounters.select(keys)
        .join(point_sets, keys, "left")
        .join(summaries, keys, "left")
        .select(
            *keys,
            F.size(all_points).alias("points"),
            F.size(covered_points).alias("covered"),
            fact_nos.alias("fact_nos"),
            F.coalesce("summary", F.lit("")).alias("summary"),
            F.array_except(all_points, covered_points).alias("uncovered"),
        )
    )
