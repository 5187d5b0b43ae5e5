"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``running_totals`` processes arrays up to this length as a single block.
_SHORT_ARRAY_LENGTH = 32


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so an expression used within
    ``transform`` would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def runs(starts: Column, total: Column) -> Column:
    """Split the indexes ``0 .. total - 1`` into one run per element of the ascending ``starts``.

    Each run ends before the next start. The first run also includes the indexes before its start.
    """
    return F.transform(
        starts,
        lambda start, k: F.sequence(
            F.when(k == 0, 0).otherwise(start),
            F.coalesce(F.get(starts, k + 1), total) - 1,
        ),
    )


def running_totals(values: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it each time, so the sums are computed in short blocks, and each
    block is then offset by the total of the preceding blocks.
    """

    def prefix_sums(numbers: Column, start: Column) -> Column:
        return F.aggregate(
            numbers, F.array(start), lambda acc, n: F.array_append(acc, last(acc) + n)
        )

    def last(numbers: Column) -> Column:
        return F.element_at(numbers, -1)

    def merge_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(F.transform(blocks, last), F.lit(0)), 1, F.size(blocks)
        )
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.transform(block, lambda n: n + offset),
            )
        )

    def block_prefix_sums(numbers: Column) -> Column:
        width = F.cbrt(F.size(numbers)).cast("int") + 1
        starts = F.array_remove(
            F.sequence(1 - width, F.size(numbers), width), 1 - width
        )
        return F.transform(
            starts,
            lambda start: F.slice(
                prefix_sums(F.slice(numbers, start, width), F.lit(0)), 2, width
            ),
        )

    def compute_totals(numbers: Column) -> Column:
        single_block = F.slice(prefix_sums(numbers, F.lit(0)), 2, _SHORT_ARRAY_LENGTH)
        blockwise = bind(block_prefix_sums(numbers), merge_blocks)
        return F.when(F.size(numbers) <= _SHORT_ARRAY_LENGTH, single_block).otherwise(
            blockwise
        )

    return bind(values, compute_totals)


def collect_ordered(value: Column | str, *order: Column | str) -> Column:
    """Aggregate a group's non-null values into an array sorted by ``order``.

    The whole group is collected into one row, so the caller must ensure its size is bounded.
    """
    value = F.col(value) if isinstance(value, str) else value
    entry = F.when(value.isNotNull(), F.struct(*order, value.alias("_value")))
    return F.sort_array(F.collect_list(entry))["_value"]


def join_ordered(value: Column | str, separator: str, *order: Column | str) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order``; empty if there are none."""
    return F.array_join(collect_ordered(value, *order), separator)
