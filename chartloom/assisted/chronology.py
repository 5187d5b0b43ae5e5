"""Build a chronology using an LLM to assign a timestamp to each passage."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.assisted.consult import NOT_ASKED, consult
from chartloom.functions.arrays import collect_ordered, join_ordered
from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.functions.text import find_all, or_empty
from chartloom.models.generators import Generator
from chartloom.operators.chronology import segment_texts
from chartloom.operators.documents import decode_content
from chartloom.operators.header import extract_header_pieces
from chartloom.operators.skew import lookup
from chartloom.sources.scratch import materialize

PROMPT_CHARS = 8000

INSTRUCTIONS = (
    "You read one hospital document, or a part of a long one, as a list of passages. Give each "
    "passage the time that it is about, as YYYY-MM-DD HH:MM:SS, in the same order. A time at the "
    "top often holds for all that follows, birth dates are never the time of a passage, and a "
    "night shift runs on into the next day. Use null only if the document gives no time at all. "
    "A part comes with the last time before it, and with an outline of its whole document: the "
    "header fields, and the first and last time that is stated for each day."
)

# Matches a line or sentence with its trailing whitespace, or 1,000 characters of a longer one.
_PASSAGE = r"(?s).{1,1000}?(?:(?<=[\r\n])|(?<=[.!?])(?=\s)|\z)\s{0,1000}+|.{1000}"


def _try_cast_timestamp(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _part_order_window() -> WindowSpec:
    return Window.partitionBy("text_id").orderBy("part_no")


def _build_text_outlines(texts: DataFrame, years: Years) -> DataFrame:
    """Return each text's distinct header ``fields`` and per-day timestamp ranges (``days``)."""
    timestamp_str = F.col("timestamp").cast("string")
    daily_ranges = (
        segment_texts(texts.select("text_id", "text"), years)
        .dropna(subset="timestamp")
        .groupBy("text_id", F.col("timestamp").cast("date"))
        .agg(
            F.struct(
                F.min(timestamp_str).alias("first"), F.max(timestamp_str).alias("last")
            ).alias("span")
        )
        .groupBy("text_id")
        .agg(collect_ordered("span").alias("days"))
    )
    header_fields = texts.withColumnRenamed("chunks", "content").select(
        "text_id", F.array_distinct(extract_header_pieces()).alias("fields")
    )
    outline = F.struct("fields", F.coalesce("days", F.array()).alias("days")).alias(
        "outline"
    )
    return header_fields.join(daily_ranges, "text_id", "left").select(
        "text_id", outline
    )


def _split_into_parts(texts: DataFrame, years: Years, prompt_chars: int) -> DataFrame:
    """Split each text into consecutive parts, with rule-based passage timestamps in ``by_rule``."""
    order_cols = ["segment_no", "passage_no"]
    running_chars = F.sum(F.length("passage")).over(
        Window.partitionBy("text_id").orderBy(*order_cols)
    )
    passage = F.struct("passage", F.col("timestamp").cast("string").alias("time"))
    parts = (
        segment_texts(texts.select("text_id", "text"), years)
        .select(
            "*",
            F.posexplode(find_all("content", _PASSAGE)).alias("passage_no", "passage"),
        )
        .withColumn("part_no", F.ceil(running_chars / prompt_chars))
        .groupBy("text_id", "part_no")
        .agg(collect_ordered(passage, *order_cols).alias("passages"))
    )
    long_texts = texts.filter(F.length("text") > prompt_chars)
    return lookup(parts, _build_text_outlines(long_texts, years), ["text_id"]).select(
        *("text_id", "part_no", "outline"),
        F.col("passages.passage").alias("passages"),
        F.struct(F.col("passages.time").alias("times")).alias("by_rule"),
    )


def _assign_passage_times(
    parts: DataFrame, query_llm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Query the LLM for all parts in parallel, then requery those whose ``time_before`` changed.

    On convergence, every part has been prompted with the model's own preceding timestamp, as in a
    sequential run. Each pass finalizes at least one more part per text; most texts need only one.
    """
    last_time = F.try_element_at(F.array_compact("result.times"), F.lit(-1))
    preceding_window = _part_order_window().rowsBetween(Window.unboundedPreceding, -1)
    initial_cols = {"result": F.col("by_rule"), "outcome": F.lit(None).cast("string")}
    state = parts.withColumns(initial_cols | {"told": F.lit(None).cast("string")})
    converged_dfs = []
    is_stale = F.col("outcome").isNull() | ~F.col("time_before").eqNullSafe(
        F.col("told")
    )
    prompt_cols = {
        "told": F.col("time_before"),
        "material": F.struct("outline", "time_before", "passages"),
        "draft": F.col("by_rule"),
    }
    while True:
        current = state.withColumn(
            "time_before", F.last(last_time, ignorenulls=True).over(preceding_window)
        )
        current = current.withColumn(
            "open", F.bool_or(is_stale).over(Window.partitionBy("text_id"))
        )
        current = materialize(current)
        converged_dfs.append(current.filter("NOT open"))
        if current.filter("open").isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        updated = query_llm(
            current.filter(is_stale).drop("result", "outcome").withColumns(prompt_cols)
        )
        unchanged = current.filter(F.col("open") & ~is_stale)
        state = updated.select(state.columns).union(unchanged.select(state.columns))


def _has_one_time_per_passage(reply: Column) -> Column:
    all_parseable = F.forall(
        reply["times"], lambda t: t.isNull() | _try_cast_timestamp(t).isNotNull()
    )
    return (F.size(reply["times"]) == F.size("material.passages")) & all_parseable


def _merge_adjacent_passages(parts: DataFrame) -> DataFrame:
    """Merge consecutive passages with the same timestamp and outcome into one record."""
    order_cols = ["part_no", "index"]
    text_window = Window.partitionBy("text_id").orderBy(*order_cols)
    segment_key = F.struct("timestamp", "outcome")
    timed_passages = F.arrays_zip("passages", "times")
    return (
        parts.withColumn("times", F.transform("result.times", _try_cast_timestamp))
        .select(
            "text_id",
            "part_no",
            "outcome",
            F.posexplode(timed_passages).alias("index", "passage"),
        )
        .withColumn("timestamp", F.col("passage.times"))
        .withColumn(
            "starts", ~segment_key.eqNullSafe(F.lag(segment_key).over(text_window))
        )
        .withColumn("segment_no", F.count_if("starts").over(text_window).cast("int"))
        .groupBy("text_id", "segment_no", "timestamp", "outcome")
        .agg(join_ordered("passage.passages", "", *order_cols).alias("content"))
    )


def build_chronology_with_llm(
    exports: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
    years: Years = DEFAULT_YEARS,
    prompt_chars: int = PROMPT_CHARS,
) -> DataFrame:
    """Split each exported row into segments by the timestamps the LLM assigns to its passages.

    The model only assigns timestamps, so a row's segments always concatenate to its text. Content
    that cannot be decoded is treated as raw text, and duplicate content is processed only once.
    """
    keyed_exports = exports.withColumn("text_id", F.sha2(or_empty("content"), 256))
    distinct_content = keyed_exports.select(
        "text_id", or_empty("content").alias("content")
    ).distinct()
    parts = _assign_passage_times(
        _split_into_parts(decode_content(distinct_content), years, prompt_chars),
        lambda tasks: consult(
            tasks, INSTRUCTIONS, _has_one_time_per_passage, generator, replies_path
        ),
    )
    return (
        lookup(
            keyed_exports.drop("content"), _merge_adjacent_passages(parts), ["text_id"]
        )
        .fillna({"segment_no": 1, "content": "", "outcome": NOT_ASKED})
        .select(
            "document_id",
            "mrn",
            "encounter_id",
            "segment_no",
            "timestamp",
            "content",
            "outcome",
        )
    )
