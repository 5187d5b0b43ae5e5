"""Joins, ranking and row numbering that tolerate heavily skewed keys."""

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.sources.scratch import materialize

# A group with more rows than this setting is split across multiple tasks.
LARGE_GROUP_SETTING = "spark.chartloom.largeGroupRows"
LARGE_GROUP_ROWS = 50_000
# Target number of documents or records per task for steps that fan out rows.
TASK_ROWS = 50_000

Order = Sequence[Column | str]

# Up to this many large groups are inlined in the query plan; more are written to scratch space.
_MAX_COLLECTED_GROUPS = 10_000
_lookup_counter = itertools.count()


def large_group_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task sorts or writes."""
    return int(rows.sparkSession.conf.get(LARGE_GROUP_SETTING, str(LARGE_GROUP_ROWS)))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no later step relies on their partitioning. Every lookup therefore also joins on a uniquely
    seeded hash of the join keys, which requires the key types to match on both sides.
    """
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (rows, table)
        )
        if left_type != right_type:
            raise TypeError(
                f"{key} is {left_type} on one side of a lookup and {right_type} on the other"
            )
    key_aliases = {key: f"_other_{key}" for key in keys}
    seed = F.lit(next(_lookup_counter))
    conditions = [
        F.hash(seed, *key_aliases) == F.hash(seed, *key_aliases.values()),
        *(F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int, rank: str = "rank"
) -> DataFrame:
    """Return each group's top ``count`` rows, ranked from 1. Tasks prune before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def get_full_parallelism(rows: DataFrame) -> int:
    """Return a partition count that uses all cores; Spark does not coalesce an explicit count."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores, for steps whose cost Spark cannot infer from input size."""
    # Without the hash, Spark would reuse an earlier shuffle on the keys that it has coalesced.
    return rows.repartition(get_full_parallelism(rows), F.hash(*keys))


def estimate_task_count(rows: DataFrame) -> int:
    """Return the task count at ``TASK_ROWS`` rows per task. ``rows`` should be materialized."""
    return math.ceil(rows.count() / TASK_ROWS)


def repartition_for_tasks(rows: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition by key into ``num_tasks``, or let Spark choose if that many cores are available.

    Spark sizes tasks by their compressed input bytes, regardless of how much the data expands.
    """
    if num_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_tasks, *keys)


def with_salt(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a ``salt`` column that splits each group into one bucket per shuffle partition."""
    return rows.withColumn(
        "salt", F.pmod(F.hash(F.xxhash64(id_col)), F.lit(get_full_parallelism(rows)))
    )


def salts() -> Column:
    """Collect the distinct salts in a group; there is at most one per shuffle partition."""
    return F.collect_set("salt").alias("salts")


def salted_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their groups, which were aggregated with ``salts``, on non-null keys.

    A group is replicated only for the salts it contains, so small groups add no overhead and a
    skewed group is distributed across all tasks, regardless of the session configuration.
    """
    replicated_groups = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return rows.join(replicated_groups, [*keys, "salt"], how)


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], threshold: int, weight: Column | None = None
) -> DataFrame | None:
    """Return keys with over ``threshold`` rows and their ``group_rows``, or ``None`` if none exist.

    ``weight`` is the number of output rows each input row expands to, and defaults to one.
    """
    size = F.count("*") if weight is None else F.sum(weight)
    group_sizes = rows.groupBy(*keys).agg(size.alias("group_rows"))
    large_groups = group_sizes.filter(F.col("group_rows") > threshold)
    collected = large_groups.limit(_MAX_COLLECTED_GROUPS + 1).toArrow()
    if collected.num_rows > _MAX_COLLECTED_GROUPS:
        return materialize(large_groups)
    return (
        rows.sparkSession.createDataFrame(collected, large_groups.schema)
        if collected.num_rows
        else None
    )


def with_blocks(
    rows: DataFrame, keys: Sequence[str], id_col: str, size: Column
) -> DataFrame:
    """Add a ``block`` column that splits each group into blocks of about ``size`` rows.

    ``size`` may depend on the keys. Blocks are assigned by hashing ``id_col``, so they are
    deterministic across task retries.
    """
    block_counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("blocks"))
    block = F.pmod(F.xxhash64(id_col), F.coalesce("blocks", F.lit(1)))
    with_counts = lookup(rows, block_counts.filter(F.col("blocks") > 1), keys)
    return with_counts.withColumn("block", block).drop("blocks")


def number_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    previous: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, without sorting a large group in a single task.

    If ``previous`` names a column, its value in the prior row is added as ``previous_<column>``.
    """
    rows = materialize(rows)
    large_groups = find_large_groups(rows, keys, large_group_rows(rows))
    unskewed_rows = (
        rows if large_groups is None else lookup(rows, large_groups, keys, "left_anti")
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    numbered = unskewed_rows.withColumn(name, F.row_number().over(window).cast("long"))
    if previous:
        numbered = numbered.withColumn(
            f"previous_{previous}", F.lag(previous).over(window)
        )
    if large_groups is None:
        return numbered

    numbered_large = _number_by_ranges(
        lookup(rows, large_groups, keys, "left_semi"), keys, order, name
    )
    if previous:
        lagged = numbered_large.select(
            *keys,
            (F.col(name) + 1).alias(name),
            F.col(previous).alias(f"previous_{previous}"),
        )
        numbered_large = lookup(numbered_large, lagged, [*keys, name])
    return numbered.unionByName(numbered_large)


def aggregate_and_number(
    rows: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Order,
    name: str,
    large_groups: DataFrame | None,
    is_materialized: bool = False,
    num_tasks: int = 1,
) -> DataFrame:
    """Apply ``agg_fn``, then number the result as ``number_within`` does.

    ``agg_fn`` must aggregate only within groups. Both steps share one shuffle, except for
    ``large_groups``, which are split across tasks. If there are any, the input is read twice, so it
    is materialized first unless ``is_materialized`` is set. The remaining groups are shuffled with
    ``repartition_for_tasks``.
    """

    def process_unskewed(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return agg_fn(repartition_for_tasks(df, num_tasks, *keys)).withColumn(
            name, row_number.cast("long")
        )

    if large_groups is None:
        return process_unskewed(rows)
    rows = rows if is_materialized else materialize(rows)
    numbered_large = number_within(
        agg_fn(lookup(rows, large_groups, keys, "left_semi")), keys, order, name
    )
    return numbered_large.unionByName(
        process_unskewed(lookup(rows, large_groups, keys, "left_anti"))
    )


def sort_by_range(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and sort, adding a partition ID ``_range`` and a ``_row`` sequence within it.

    Range boundaries are sampled, so the sorted rows are materialized before use.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _number_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Number rows per sorted range partition, offset by the group's rows in earlier partitions."""
    sorted_rows = sort_by_range(rows, keys, order)
    range_stats = sorted_rows.groupBy(*keys, "_range").agg(
        F.max("_row").alias("last"), F.count("*").alias("rows")
    )
    running_total = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = range_stats.select(
        *keys, "_range", (running_total - F.col("last")).alias("_shift")
    )
    return (
        lookup(sorted_rows, offsets, [*keys, "_range"], "inner")
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .drop("_range", "_row", "_shift")
    )
