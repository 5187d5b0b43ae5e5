"""Build the corpus of texts and passages used for question answering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from chartloom.functions.arrays import collect_ordered, join_ordered
from chartloom.functions.text import strip
from chartloom.functions.vectors import PASSAGE_DIMENSION, vector_validation_error
from chartloom.operators.skew import (
    first_per_group,
    large_group_rows,
    find_large_groups,
    aggregate_and_number,
    number_within,
)
from chartloom.sources.schemas import SUMMARY_KEY, require_columns

# A column whose name contains one of these is treated as metadata, not searchable text.
METADATA_NAME_HINTS = (
    "id",
    "encounter",
    "filename",
    "date",
    "time",
    "created",
    "updated",
)
# Deduplication key for passage rows.
PASSAGE_VERSION_KEY = ["record_id", "added_at"]

# Row ids are bucketed into runs of up to 2**14 consecutive values.
_RUN_BITS = 14
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def infer_text_columns(
    summaries: DataFrame, key: str = SUMMARY_KEY, lists: bool = False
) -> list[str]:
    """Return the non-metadata string columns, including string arrays if ``lists`` is set.

    Metadata names are matched by substring, which also excludes ``provider_notes``; specify the
    columns explicitly to keep it.
    """

    def is_text(data_type: DataType) -> bool:
        is_list = lists and isinstance(data_type, ArrayType)
        return isinstance(data_type.elementType if is_list else data_type, StringType)

    return [
        field.name
        for field in summaries.schema
        if is_text(field.dataType)
        and field.name != key
        and not any(hint in field.name.lower() for hint in METADATA_NAME_HINTS)
    ]


def _encounter_id(key: str) -> Column:
    return F.col(key).cast("string").alias("encounter_id")


def _row_digest() -> Column:
    return F.md5(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS))


def _validate_text_columns(
    table: DataFrame, key: str, columns: Sequence[str], *extra_columns: str
) -> None:
    require_columns(table, [key, *columns, *extra_columns], "summaries")
    if not columns:
        raise ValueError(f"summaries: no text column among {table.columns}")


def with_row_ids(
    table: DataFrame, key: str = SUMMARY_KEY, order: Sequence[str] = ()
) -> DataFrame:
    """Add a ``row_id`` that defines the row order within each key.

    An existing ``row_id`` is kept unless ``order`` is given. To generate ids, rows are deduplicated
    and numbered by the ``order`` columns, with a content hash as a deterministic tiebreaker.
    """
    if "row_id" in table.columns and not order:
        return table
    require_columns(table, [key, *order], "summaries")
    deduplicated = table.withColumn("_digest", _row_digest()).dropDuplicates(
        ["_digest"]
    )
    return number_within(deduplicated, [key], [*order, "_digest"], "row_id").drop(
        "_digest"
    )


def build_row_records(
    table: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Build a collection record for each distinct row with a non-null key and non-blank text.

    Each string or array element is a cell; ``text`` concatenates the stripped, non-blank cells.
    The id is derived from the row's content hash, and ``record_no`` numbers the records within an
    encounter by the ``order`` columns, then by text. The texts are shuffled once.
    """
    _validate_text_columns(table, key, columns, *order)
    cell_arrays = (
        (
            F.col(name)
            if isinstance(table.schema[name].dataType, ArrayType)
            else F.array(name)
        )
        for name in columns
    )
    cells = F.transform(F.flatten(F.array_compact(F.array(*cell_arrays))), strip)
    group_key = ["encounter_id"]
    sort_aliases = [f"place_{index}" for index in range(len(order))]
    rows = table.filter(F.col(key).isNotNull()).select(
        _encounter_id(key),
        _row_digest().alias("digest"),
        F.array_join(F.array_remove(cells, ""), " ").alias("text"),
        *(F.col(name).alias(alias) for name, alias in zip(order, sort_aliases)),
    )

    def clean_rows(df: DataFrame) -> DataFrame:
        return df.filter(F.col("text") != "").distinct()

    large_groups = find_large_groups(rows, group_key, large_group_rows(rows))
    sort_key = [*sort_aliases, "text", "digest"]
    numbered = aggregate_and_number(
        rows, clean_rows, group_key, sort_key, "record_no", large_groups
    )
    return numbered.select(
        _record_id(*group_key, "digest"), *group_key, "record_no", "text"
    )


def _select_text_rows(
    summaries: DataFrame,
    columns: Sequence[str] | None,
    key: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select rows with a non-null key, packing their text columns into a ``cells`` array."""
    columns = infer_text_columns(summaries, key) if columns is None else columns
    _validate_text_columns(summaries, key, columns)
    summaries = with_row_ids(summaries, key)
    cells = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(name).alias("column_name"),
            strip(name).alias("text"),
        )
        for column_no, name in enumerate(columns, start=1)
    ]
    rows = summaries.select(
        _encounter_id(key), "row_id", *carry, F.array(*cells).alias("cells")
    )
    return rows.dropna(subset="encounter_id")


def _explode_nonblank_cells(rows: DataFrame) -> DataFrame:
    return (
        rows.select("*", F.inline_outer("cells"))
        .drop("cells")
        .filter(F.col("text") != "")
    )


def text_cells(
    summaries: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = SUMMARY_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the stripped, non-blank text cells of the distinct rows with a non-null key."""
    return _explode_nonblank_cells(
        _select_text_rows(summaries, columns, key, carry).distinct()
    )


def combine_cells(cells: DataFrame) -> DataFrame:
    """Concatenate each encounter's distinct cells into one ``text``, in row and column order.

    Cells are separated by spaces. Buckets of consecutive row ids are first sorted and concatenated
    in parallel, so the final aggregation only merges prebuilt strings. The result is still a single
    value per encounter. If that could exceed the row size limit, index the output of
    ``build_cell_records`` instead, which never aggregates a whole encounter.
    """
    sorted_cells = F.sort_array(F.collect_set(F.struct("row_id", "column_no", "text")))
    return (
        cells.groupBy("encounter_id", F.shiftright("row_id", _RUN_BITS).alias("run"))
        .agg(F.array_join(sorted_cells["text"], " ").alias("text"))
        .groupBy("encounter_id")
        .agg(join_ordered("text", " ", "run").alias("text"))
    )


def encounter_texts(
    summaries: DataFrame, columns: Sequence[str] | None = None, key: str = SUMMARY_KEY
) -> DataFrame:
    """Apply ``combine_cells`` to the summaries' text cells, with no extra deduplication shuffle."""
    return combine_cells(
        _explode_nonblank_cells(_select_text_rows(summaries, columns, key))
    )


def _record_id(*parts: str) -> Column:
    return F.concat_ws("_", F.lit("doc"), *parts).alias("id")


def build_encounter_records(texts: DataFrame, origin: str = "written") -> DataFrame:
    """Build one collection record per encounter text."""
    return texts.select(
        _record_id("encounter_id"),
        "encounter_id",
        "text",
        F.lit(origin).alias("origin"),
    )


def build_cell_records(cells: DataFrame) -> DataFrame:
    """Build one collection record per cell."""
    record_id = _record_id("encounter_id", "row_id", "column_name")
    return cells.select(
        "row_id", "column_name", record_id, "encounter_id", "column_no", "text"
    )


def with_cell_numbers(records: DataFrame) -> DataFrame:
    """Add a per-encounter ``cell_no`` to stored cell records; late-arriving rows can shift it."""
    group_key = ["encounter_id"]
    sort_key = ["row_id", "column_no"]
    large_groups = find_large_groups(records, group_key, large_group_rows(records))
    numbered = aggregate_and_number(
        records, lambda df: df, group_key, sort_key, "cell_no", large_groups, True
    )
    return numbered.select(
        *("cell_no" if n == "column_no" else n for n in records.columns)
    )


def get_summary_encounters(summaries: DataFrame, key: str = SUMMARY_KEY) -> DataFrame:
    """Return the summary table's distinct keys, including null, as ``encounter_id``."""
    require_columns(summaries, [key], "summaries")
    return summaries.select(_encounter_id(key)).distinct()


def get_first_encounters(encounters: DataFrame, count: int = 10) -> DataFrame:
    """Return the first page of distinct ``encounters``, with ``total`` and ``remaining`` counts."""
    sort_key = [F.col("encounter_id").isNull().alias("missing"), F.col("encounter_id")]
    page = collect_ordered(F.struct("encounter_id"), *sort_key)
    return (
        encounters.orderBy(*sort_key)
        .limit(count)
        .agg(page.alias("page"))
        .withColumn("total", encounters.agg(F.count("*")).scalar())
        .select("*", F.posexplode("page").alias("index", "entry"))
        .select(
            (F.col("index") + 1).alias("position"),
            "entry.encounter_id",
            "total",
            (F.col("total") - F.size("page")).alias("remaining"),
        )
    )


def _passage_rejection_reason(dimension: int) -> Column:
    return (
        F.when(F.col("encounter_id").isNull(), "null_encounter")
        .when(F.col("passage").isNull(), "null_passage")
        .otherwise(vector_validation_error(F.col("embedding"), dimension))
    )


def get_valid_passages(
    passages: DataFrame, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Return the passages with a non-null encounter id, non-null text and a valid embedding."""
    return passages.filter(_passage_rejection_reason(dimension).isNull())


def get_rejected_passages(
    passages: DataFrame, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Return the passages that fail validation, each with its rejection ``reason``."""
    return passages.withColumn("reason", _passage_rejection_reason(dimension)).dropna(
        subset="reason"
    )


def get_earliest_passages(
    passages: DataFrame, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Return the earliest valid row per record id, matching an insert-only collection."""
    return first_per_group(
        get_valid_passages(passages, dimension), ["record_id"], ["added_at"]
    )
