"""Budgeted maximum coverage: select sets that maximize the size of their union within a budget."""

import math
from collections.abc import Hashable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# After evaluating this many candidates, the search falls back to a 2/3 approximation guarantee.
MAX_SEARCH_COST = 2_000_000


class _CandidateSet(NamedTuple):
    """A set that can still be selected. ``members`` is a bitmask of the elements it would add."""

    price: float
    index: int
    cost: int
    members: int


def _remaining_candidates(
    candidates: Sequence[_CandidateSet], covered: int, budget: int
) -> list[_CandidateSet]:
    """Return the candidates that fit the budget and add coverage, sorted by cost per new element."""
    return sorted(
        _CandidateSet(cost / uncovered.bit_count(), index, cost, uncovered)
        for _, index, cost, members in candidates
        if cost <= budget and (uncovered := members & ~covered)
    )


def _gain_upper_bound(candidates: Sequence[_CandidateSet], budget: float) -> int:
    """Bound the coverage gain by letting each element be selected alone at its lowest unit cost."""
    seen = 0
    for candidate in candidates:
        gain = (candidate.members & ~seen).bit_count()
        if gain * candidate.price > budget:
            return seen.bit_count() + math.floor(budget / candidate.price + 1e-9)
        seen = seen | candidate.members
        budget = budget - gain * candidate.price
    return seen.bit_count()


def solve_max_coverage(
    sets: Sequence[Sequence[Hashable]],
    costs: Sequence[int],
    budget: int,
    search_limit: int = MAX_SEARCH_COST,
) -> list[int]:
    """Return the sorted indexes of non-redundant sets that maximize coverage within the budget.

    Uses branch and bound, visiting the greedy solution first. The result is optimal unless the
    search exceeds ``search_limit``; it then covers at least two thirds of the optimum, rounded down.
    """
    bit_positions: dict[Hashable, int] = {}
    masks = [
        sum(
            1 << bit_positions.setdefault(member, len(bit_positions))
            for member in set(s)
        )
        for s in sets
    ]
    all_candidates = [
        _CandidateSet(0.0, index, *pair) for index, pair in enumerate(zip(costs, masks))
    ]
    best_coverage, best_selection = -1, ()
    stack = [(all_candidates, (), 0, budget)]
    while stack:
        candidates, selected, covered, budget_left = stack.pop()
        if improved := covered.bit_count() > best_coverage:
            best_coverage = covered.bit_count()
            best_selection = selected
        candidates = _remaining_candidates(candidates, covered, budget_left)
        search_limit -= len(candidates)
        bound = covered.bit_count() + _gain_upper_bound(candidates, budget_left)
        if (bound if search_limit > 0 or improved else 2 * bound // 3) > best_coverage:
            first, *rest = candidates
            # When excluding the first set, also prune its subsets that cost at least as much.
            non_dominated = [
                c for c in rest if c.cost < first.cost or c.members & ~first.members
            ]
            include_branch = (
                rest,
                (*selected, first.index),
                covered | first.members,
                budget_left - first.cost,
            )
            stack += [(non_dominated, selected, covered, budget_left), include_branch]

    required = set(best_selection)
    for index in best_selection:
        if (
            reduce(or_, (masks[other] for other in required - {index}), 0).bit_count()
            == best_coverage
        ):
            required.remove(index)
    return sorted(required)


def max_coverage_indexes(sets: Column, costs: Column, budget: int) -> Column:
    """Apply ``solve_max_coverage`` to each row's arrays of sets and costs."""

    @F.arrow_udf("array<int>")
    def solve(sets: pa.Array, costs: pa.Array) -> pa.Array:
        selections = [
            solve_max_coverage(s.as_py(), c.as_py(), budget)
            for s, c in zip(sets, costs)
        ]
        return pa.array(selections, pa.list_(pa.int32()))

    return solve(sets, costs)
