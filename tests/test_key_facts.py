"""Tests for maximum-coverage summaries, checked against the brute-force optimum."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.functions.coverage import solve_max_coverage
from chartloom.operators import key_facts
from chartloom.queries.cases import key_fact_summary, succinct_summary
from chartloom.sources.store import Store
from tests.brute_force import ExpectedResults
from tests.brute_force.documents import group_rows
from tests.compare import assert_result_schema, assert_rows_equal, collect_rows

CANDIDATE_SETS_STRATEGY = st.lists(
    st.tuples(st.frozensets(st.integers(0, 11)), st.integers(1, 12)), max_size=12
)


def compute_optimal_coverage(candidates, budget):
    """Return the maximum coverage within budget by tracking the minimum cost of each union."""
    min_costs = {frozenset(): 0}
    for members, cost in set(candidates):
        for union, union_cost in list(min_costs.items()):
            if union_cost + cost <= min(budget, min_costs.get(union | members, budget)):
                min_costs[union | members] = union_cost + cost
    return max(map(len, min_costs))


def coverage(sets):
    return len(frozenset().union(*sets))


def has_no_redundant_sets(sets):
    return not sets or max(map(coverage, combinations(sets, len(sets) - 1))) < coverage(
        sets
    )


@settings(max_examples=300, deadline=None)
@given(CANDIDATE_SETS_STRATEGY, st.integers(0, 30), st.sampled_from([0, 10**6]))
def test_coverage_is_optimal_with_search_and_at_least_two_thirds_without(
    candidates, budget, search_limit
):
    sets, costs = ([candidate[i] for candidate in candidates] for i in (0, 1))
    selected = solve_max_coverage(sets, costs, budget, search_limit)
    optimum = compute_optimal_coverage(candidates, budget)
    assert sum(costs[n] for n in selected) <= budget and has_no_redundant_sets(
        [sets[n] for n in selected]
    )
    assert coverage(sets[n] for n in selected) >= (
        optimum if search_limit else 2 * optimum // 3
    )


@pytest.mark.parametrize("scale, budget", [(None, 60), ("sf0.001", 300)])
def test_summaries_maximize_coverage_and_list_uncovered_points(
    spark, expected, sample, output, scale, budget
):
    site = ExpectedResults(sample(scale)) if scale else expected
    result_df = key_fact_summary(spark, site.folder, output, budget=budget)
    assert_result_schema(result_df, "key_fact_summary")
    reports = group_rows(
        collect_rows(Store(spark, output).read("reports")), "encounter_id"
    )
    timelines = group_rows(site.daily_timeline, "encounter_id")
    rows = collect_rows(result_df)
    assert len(rows) == len(reports) == len(site.case_header)

    baseline_coverage = 0
    for row in rows:
        texts = {
            fact["fact_no"]: fact["fact"]
            for fact in timelines.get(row["encounter_id"], ())
        }
        points_by_fact = {
            n: frozenset(site.key_points[row["encounter_id"], n]) for n in texts
        }
        selected = [points_by_fact[n] for n in row["fact_nos"]]
        assert row["summary"] == "\n".join(texts[n] for n in sorted(row["fact_nos"]))
        assert sum(
            len(texts[n]) for n in row["fact_nos"]
        ) <= budget and has_no_redundant_sets(selected)
        assert (row["points"], row["covered"]) == (
            coverage(points_by_fact.values()),
            coverage(selected),
        )
        if row["points"] <= 16:
            assert row["covered"] == compute_optimal_coverage(
                [(points_by_fact[n], len(texts[n])) for n in texts], budget
            )

        _, facts_section, uncovered_section = reports[row["encounter_id"]][0][
            "markdown"
        ].split("\n## ")[1:]
        uncovered = frozenset().union(*points_by_fact.values()).difference(*selected)
        assert all(f"- {texts[n]}" in facts_section for n in row["fact_nos"])
        assert uncovered_section.count("\n- ") == len(uncovered) and all(
            name in uncovered_section for _, name in uncovered
        )

        remaining_budget, baseline_sets = budget, []
        for fact_no in texts:
            if points_by_fact[fact_no] and len(texts[fact_no]) <= remaining_budget:
                remaining_budget = remaining_budget - len(texts[fact_no])
                baseline_sets = [*baseline_sets, points_by_fact[fact_no]]
        baseline_coverage += coverage(baseline_sets)
    assert sum(row["covered"] for row in rows) > 1.2 * baseline_coverage


@pytest.mark.parametrize("scale, budget", [(None, 60), ("sf0.001", 300)])
def test_succinct_summary_sections_have_optimal_coverage(
    spark, expected, sample, scale, budget
):
    site = ExpectedResults(sample(scale)) if scale else expected
    result_df = succinct_summary(spark, site.folder, budget=budget)
    assert_result_schema(result_df, "succinct_summary")
    assert_rows_equal(
        result_df,
        site.discharge_summary,
        ignore=["markdown", *key_facts.COVERED_SECTIONS],
    )
    timelines = group_rows(site.daily_timeline, "encounter_id")
    default_summaries = {
        summary["encounter_id"]: summary for summary in site.discharge_summary
    }

    for row, section in product(collect_rows(result_df), key_facts.COVERED_SECTIONS):
        points_by_fact = {}
        for fact in timelines.get(row["encounter_id"], ()):
            if (section, "") in (
                points := site.key_points[row["encounter_id"], fact["fact_no"]]
            ):
                points_by_fact[fact["fact"]] = frozenset(
                    point for point in points if point[1]
                )
        selected_facts = row[section].split("\n") if points_by_fact else []
        optimum = compute_optimal_coverage(
            [(points, len(fact)) for fact, points in points_by_fact.items()], budget
        )
        assert all(f"- {fact}" in row["markdown"] for fact in selected_facts)
        if sum(map(len, selected_facts)) > budget or not points_by_fact:
            assert (
                not optimum
                and row[section] == default_summaries[row["encounter_id"]][section]
            )
        else:
            assert coverage(map(points_by_fact.__getitem__, selected_facts)) == optimum


def compute_distributed_coverage(spark, candidates, budget):
    rows = [
        ("E", str(point), position, "x" * cost)
        for position, (members, cost) in enumerate(candidates)
        for point in members
    ]
    points_df = spark.createDataFrame(rows, ["encounter_id", "point", "place", "text"])
    selected = key_facts.choose_facts(points_df, budget, heat_candidates=0).collect()
    assert sum(row.chars for row in selected) <= budget
    return coverage(row.points for row in selected)


def test_large_encounter_is_solved_in_buckets_without_fallback(spark, monkeypatch):
    def spy_unproven(*args, original=key_facts._unproven):
        unproven_dfs.append(original(*args))
        return unproven_dfs[-1]

    rng, unproven_dfs = random.Random(0), []
    monkeypatch.setattr(key_facts, "_unproven", spy_unproven)
    candidates = [(rng.sample(range(40), 3), rng.randint(2, 6)) for _ in range(300)]
    assert (
        compute_distributed_coverage(spark, candidates, 12) == 18
        and unproven_dfs[0].isEmpty()
    )


def test_falls_back_to_full_search_when_bucketing_loses_too_much_coverage(spark):
    # Each of the five cheap candidates is pruned within its own bucket, although together
    # they cover more than twice as many points as a decoy.
    decoys = [(range(100 + 6 * n, 106 + 6 * n), 5) for n in range(150)]
    cheap_candidates = [(range(3 * n, 3 * n + 3), 1) for n in range(5)]
    assert compute_distributed_coverage(spark, decoys + cheap_candidates, 5) == 15
