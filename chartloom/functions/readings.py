"""Minimum-cost date correction for a document's timestamps, using the Viterbi algorithm.

A solution assigns each timestamp a *shift*: the number of days to add to it.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400_000_000


class Stamp(NamedTuple):
    """An uncorrected timestamp. ``time`` is microseconds since filing, so it is usually negative.

    ``source`` is the origin of its date (own, earlier or first). ``swap`` is the shift that swaps
    its day and month, or 0 if they cannot be swapped.
    """

    time: int
    source: str
    swap: int


def find_min_cost_shifts(stamps: Sequence[Stamp], swap_days: float) -> list[int]:
    """Return the shifts that minimize the total gap between successive timestamps and filing time.

    A day/month swap adds a penalty of ``swap_days``, and no timestamp is moved past the filing
    time. Ties go to the solution that is earlier at the first difference, so costs are accumulated
    in a backward pass and shifts are then selected in a forward pass.
    """
    path = [stamp for stamp in stamps if stamp.source != "first"]

    def get_transitions(index: int, prev_shift: int) -> Iterator[tuple[int, int]]:
        """Yield the cost and shift of each candidate for a timestamp, given the previous shift."""
        stamp = path[index]
        prev_time = path[index - 1].time
        if stamp.source == "own":
            base_shift = 0
            alt_shift = stamp.swap
            penalty = round(swap_days * DAY)
        else:
            base_shift = prev_shift
            alt_shift = prev_shift + (stamp.time < prev_time)
            penalty = 0
        is_alt_allowed = alt_shift != base_shift and stamp.time + alt_shift * DAY <= 0
        for shift, cost in [(base_shift, 0), (alt_shift, penalty)][
            : 1 + is_alt_allowed
        ]:
            gap = (
                abs(stamp.time - prev_time + (shift - prev_shift) * DAY) if index else 0
            )
            yield cost + gap, shift

    reachable = [{0}]
    for index in range(len(path)):
        reachable.append(
            {
                shift
                for prev in reachable[-1]
                for _, shift in get_transitions(index, prev)
            }
        )
    cost_to_end = {shift: abs(path[-1].time + shift * DAY) for shift in reachable.pop()}
    backpointers = []
    for index, shifts in reversed(list(enumerate(reachable))):
        best = {
            prev: min(
                (c + cost_to_end[shift], shift)
                for c, shift in get_transitions(index, prev)
            )
            for prev in shifts
        }
        cost_to_end = {prev: cost for prev, (cost, _) in best.items()}
        backpointers.append({prev: shift for prev, (_, shift) in best.items()})

    best_shifts = [0]
    for next_shifts in reversed(backpointers):
        best_shifts.append(next_shifts[best_shifts[-1]])
    return best_shifts[1:2] * (len(stamps) - len(path)) + best_shifts[1:]


def min_cost_shifts(stamps: Column, swap_days: float) -> Column:
    """Apply ``find_min_cost_shifts`` to arrays of ``Stamp`` structs. Null input returns null."""

    @F.arrow_udf("array<int>")
    def decode(documents: pa.Array) -> pa.Array:
        shifts = [
            doc_stamps
            and find_min_cost_shifts(
                [Stamp(**stamp) for stamp in doc_stamps], swap_days
            )
            for doc_stamps in documents.to_pylist()
        ]
        return pa.array(shifts, pa.list_(pa.int32()))

    return decode(stamps)
