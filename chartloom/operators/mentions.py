"""Extract and audit date and time mentions in documents, one row per mention.

The input has one row per ``document_id`` with its ``text``; other columns are passed through.
Windows are partitioned by document, so they reuse the shuffle that selected its current version.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.functions import segments, stamps
from chartloom.functions.segments import DEFAULT_YEARS, Years


def _text_order_window() -> WindowSpec:
    return Window.partitionBy("document_id").orderBy("mention_no")


def find_mentions(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Return each timestamp mention with its format, code point offsets, value and verdict."""
    cumulative_window = _text_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = (
        F.sum(F.length("text_before") + F.length("raw"))
        .over(cumulative_window)
        .cast("int")
    )
    return (
        texts.select(
            "*", F.inline(segments.apply_to_text_column(segments.mentions, years))
        )
        .withColumns(
            {"form": stamps.detect_stamp_format(F.col("raw")), "end_offset": end}
        )
        .withColumn("start_offset", F.col("end_offset") - F.length("raw"))
        .drop("text", "text_before")
    )


def with_next_offset(mentions: DataFrame) -> DataFrame:
    """Add ``next_offset``, the start of the document's next mention, or null for the last one."""
    return mentions.withColumn(
        "next_offset", F.lead("start_offset").over(_text_order_window())
    )


def extract_event_times(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Resolve each event's ``timestamp`` and set ``steps_back`` if it predates the previous one."""
    mentions = segments.apply_to_text_column(segments.mentions, years)
    is_out_of_order = F.col("timestamp") < F.lag("timestamp").over(_text_order_window())
    return (
        texts.select("*", F.inline(segments.resolve_event_timestamps(mentions)))
        .drop("text")
        .withColumn("form", stamps.detect_stamp_format(F.col("raw")))
        .withColumn("steps_back", F.coalesce(is_out_of_order, F.lit(False)))
    )


def normalize_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Parse a column of single, optionally labelled timestamps, with no restriction on the year.

    Adds ``valid``, ``timestamp`` (null for a time without a date), ``seconds_of_day`` and
    ``repair``, which names the correction applied to a non-standard timestamp.
    """
    raw, parsed = F.col(column), F.col("_reading")
    valid = F.coalesce(stamps.is_valid_stamp(parsed), F.lit(False))
    return (
        df.withColumn("_reading", F.when(stamps.is_stamp(raw), stamps.parse_stamp(raw)))
        .withColumns(
            {
                "valid": valid,
                "timestamp": F.when(
                    valid,
                    stamps.combine_date_and_time(parsed["date"], parsed["seconds"]),
                ),
                "seconds_of_day": F.when(valid, parsed["seconds"]),
                "repair": F.when(valid, stamps.repair(raw, parsed["date"])),
            }
        )
        .drop("_reading")
    )


def audit_forms(mentions: DataFrame) -> DataFrame:
    """Count verdicts, month-first dates and ambiguous dates per document type and format."""
    verdict = F.col("verdict")
    date = F.col("stated_date")
    day = F.dayofmonth(date)
    written_day = F.col("written_day")
    is_ambiguous = written_day.isNotNull() & (day <= 12) & (day != F.month(date))
    counts = {
        "events": verdict == "event",
        "invalid": verdict == "invalid",
        "birth_dates": verdict == "birth_date",
        "other_years": verdict == "other_year",
        "month_first": written_day != day,
        "ambiguous": is_ambiguous,
    }
    per_document = (
        mentions.withColumn(
            "written_day", F.when(verdict == "event", stamps.written_day(F.col("raw")))
        )
        .groupBy("document_id", "doc_type", "form")
        .agg(
            F.count("*").alias("mentions"),
            *(F.count_if(c).alias(n) for n, c in counts.items()),
        )
    )
    return per_document.groupBy("doc_type", "form").agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("documents"),
        *(F.sum(name).alias(name) for name in counts),
    )
