"""Skew-aware as-of lookups within ordered groups.

If a value is a struct that starts with the ordering columns, the nearest preceding non-null value
is the maximum over the preceding rows. Minima and maxima can be computed per range of a large group
and then propagated across ranges, so no task needs the whole group, whatever the lookup distance.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.skew import (
    sort_by_range,
    large_group_rows,
    find_large_groups,
    lookup,
)


class ExtremeSpec(NamedTuple):
    """The max (if ``greatest``) or min non-null ``value`` in the rows ``before`` or after a row."""

    value: Column
    greatest: bool
    before: bool

    def of(self, value: Column) -> Column:
        """Return the max or min aggregate of ``value``."""
        return F.max(value) if self.greatest else F.min(value)

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the window aggregate over the preceding or following rows.

        Following rows use a reversed sort, because Spark evaluates a running frame in linear time
        only when it starts at the beginning of the partition.
        """
        window = Window.partitionBy(*keys).orderBy(
            *map(F.asc if self.before else F.desc, order_by)
        )
        return self.of(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_extremes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: Mapping[str, ExtremeSpec],
) -> DataFrame:
    """Add a running min or max column for each entry in ``specs``.

    ``df`` must be materialized and ``order_by`` must be unique within each group. The current row
    is always excluded. Null keys are grouped like any other value.
    """

    def apply_windows(subset: DataFrame, *partition_keys: str) -> DataFrame:
        return subset.withColumns(
            {n: s.over(s.value, partition_keys, order_by) for n, s in specs.items()}
        )

    skewed_keys = find_large_groups(df, keys, large_group_rows(df))
    if skewed_keys is None:
        return apply_windows(df, *keys)

    partitioned = sort_by_range(
        lookup(df, skewed_keys, keys, "left_semi"), keys, order_by
    )
    range_extremes = partitioned.groupBy(*keys, "_range").agg(
        *(spec.of(spec.value).alias(name) for name, spec in specs.items())
    )
    cross_range_cols = (
        s.over(F.col(n), keys, ["_range"]).alias(f"_{n}") for n, s in specs.items()
    )
    propagated = range_extremes.select(*keys, "_range", *cross_range_cols)
    merged_cols = (
        (F.greatest if spec.greatest else F.least)(name, f"_{name}").alias(name)
        for name, spec in specs.items()
    )
    skewed = lookup(
        apply_windows(partitioned, *keys, "_range"),
        propagated,
        [*keys, "_range"],
        "inner",
    )
    non_skewed = apply_windows(lookup(df, skewed_keys, keys, "left_anti"), *keys)
    return non_skewed.unionByName(skewed.select(*df.columns, *merged_cols))
