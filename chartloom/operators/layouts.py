"""Discover date and time layouts that the chronology parser does not recognise.

A *token* is a run of digits or a month name, and a *chain* is two or more tokens close together
on a line. Masking a chain's tokens gives its *layout*, such as ``N MON YYYY``, and the preceding
word is its *lead*. Counts per lead and layout show which formats the parser should support next.

Layouts can be learned without labels because documents are filed soon after the events they record.
A parsed date is *credible* if it falls shortly before the filing time. That nearly always holds for
a document's own date parsed in the correct field order, and rarely for other orders or birth dates.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.dates import calendar_date
from chartloom.functions.segments import (
    DEFAULT_YEARS,
    Years,
    is_recent,
    apply_to_text_column,
    unstamped,
    strip_timestamps,
)
from chartloom.functions.stamps import combine_date_and_time
from chartloom.functions.text import find_all
from chartloom.operators.skew import lookup

# English month names. Three-letter abbreviations are also matched.
MONTHS = """january february march april may june july august september october november
    december""".split()
MAX_GAP = 3
FIELD_ORDERS = ("DMY", "MDY", "YMD")
# Lookback window: a document's events are assumed to be at most this many days before filing.
RECENT_DAYS = 90
# A trusted layout must appear in this many documents and be credible in this percentage of them.
MIN_DOCUMENTS = 5
MIN_CREDIBLE_PERCENT = 80

_FORM_KEY = ["lead", "layout"]
_TIME_PATTERN = "(?<![0-9])([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?(?![0-9])"
_MONTH_NAMES = [*MONTHS, *(month[:3] for month in MONTHS)]
_YEAR_PATTERN = "(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"
# Java lookbehind only steps by whole code points if the pattern contains a non-BMP character.
_NO_LETTER_BEFORE = "(?<![\\p{L}\U00010000])"


def _month_pattern(names: Iterable[str]) -> str:
    """Build a whole-word regex for the names, guarded by a cheap three-letter lookahead."""
    names = list(names)
    guard = "".join(
        f"[{''.join(sorted({name[n] for name in names}))}]" for n in range(3)
    )
    return rf"(?=(?i:{guard})){_NO_LETTER_BEFORE}(?i:{'|'.join(names)})(?!\p{{L}})"


def _is_datetime_like(chain: Column) -> Column:
    return chain.rlike(f"[0-9]:[0-9]|{_YEAR_PATTERN}|{_month_pattern(_MONTH_NAMES)}")


def _extract_chains(text: Column) -> Column:
    """Extract each ``chain`` and its ``lead`` from the text, both as reversed strings.

    The text is reversed so that a simple lookahead captures the word before a chain. This keeps
    matching linear, even on a line with thousands of chains. Extracting leads needs a second regex
    pass, which is skipped if no chain in the text could be a date or time.
    """
    token = (
        f"(?:(?<![0-9])[0-9]++|{_month_pattern(name[::-1] for name in _MONTH_NAMES)})"
    )
    chain = rf"{token}(?:[^\r\n]{{0,{MAX_GAP}}}?{token})++"
    pattern = rf"{chain}(?=[^\p{{L}}\p{{N}}\r\n]*+([\p{{L}}\p{{N}}]*+))"

    def find_chains(reversed_text: Column) -> Column:
        def with_leads(chains: Column) -> Column:
            leads = find_all(reversed_text, pattern, 1)
            pairs = F.arrays_zip(chains.alias("chain"), leads.alias("lead"))
            return F.when(
                _is_datetime_like(F.reverse(F.array_join(chains, "\n"))), pairs
            )

        return bind(find_all(reversed_text, pattern), with_leads)

    return bind(F.reverse(text), find_chains)


def layout(chain: Column | str) -> Column:
    """Mask a chain with MON for months, YYYY for years 1900 to 2099 and N for other numbers."""
    for pattern, mask in (
        (_month_pattern(_MONTH_NAMES), "MON"),
        (_YEAR_PATTERN, "YYYY"),
        ("[0-9]+", "N"),
    ):
        chain = F.regexp_replace(chain, pattern, mask)
    return chain


def _extract_unknown_chains(
    documents: DataFrame, remaining_text: Column, *passthrough_cols: str
) -> DataFrame:
    """Return one row per chain in the text that remains after removing known timestamps."""
    return (
        documents.select(
            "document_id", *passthrough_cols, F.inline(_extract_chains(remaining_text))
        )
        .withColumns({"chain": F.reverse("chain"), "lead": F.lower(F.reverse("lead"))})
        .filter(_is_datetime_like(F.col("chain")))
        .withColumn("layout", layout("chain"))
    )


def discover_layouts(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Return counts and the minimum ``example`` for every ``lead`` and ``layout``, however rare.

    Known timestamps are removed first. A chain needs a month, a year or a colon between digits.
    ``undated_documents`` counts the matching documents that have no timestamp yet.
    """
    parsed = texts.withColumn("read", apply_to_text_column(unstamped, years))
    per_document = (
        _extract_unknown_chains(parsed, F.col("read.rest"), "read.dated")
        .groupBy("document_id", "dated", *_FORM_KEY)
        .agg(F.count("*").alias("occurrences"), F.min("chain").alias("example"))
    )
    return per_document.groupBy(*_FORM_KEY).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("documents"),
        F.count_if(~F.col("dated")).alias("undated_documents"),
        F.min("example").alias("example"),
    )


def _parse_date(tokens: Column, order: str) -> Column:
    """Parse three tokens as a date in the given field order. Two-digit years map to 20xx."""

    def parse_int(token: Column, digits: str) -> Column:
        return F.regexp_extract(token, f"^[0-9]{{{digits}}}$", 0).try_cast("int")

    day, month, year = (tokens[order.index(field)] for field in "DMY")
    month_from_name = F.array_position(
        F.lit([name[:3] for name in MONTHS]), F.lower(month).substr(1, 3)
    )
    return calendar_date(
        F.coalesce(parse_int(year, "4"), parse_int(year, "2") + 2000),
        F.coalesce(parse_int(month, "1,2"), month_from_name.cast("int")),
        parse_int(day, "1,2"),
    )


def layout_readings(texts: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Return the latest credible ``timestamp`` per document, lead, layout and ``field_order``.

    The timestamp is null if none is credible. A chain is parsed only if it has exactly three tokens
    apart from its times of day. If it contains several times, the first is used.
    """
    hour, minute, second = (
        F.regexp_extract("chain", _TIME_PATTERN, n).try_cast("int") for n in (1, 2, 3)
    )
    tokens = find_all(
        F.regexp_replace("chain", _TIME_PATTERN, " "),
        f"[0-9]+|{_month_pattern(_MONTH_NAMES)}",
    )
    dates = (
        F.struct(F.lit(order), _parse_date(F.col("atoms"), order))
        for order in FIELD_ORDERS
    )
    timestamp = combine_date_and_time(
        F.col("date"), hour * 3600 + minute * 60 + F.zeroifnull(second)
    )
    is_credible = is_recent(F.col("date"), recent_days) & (
        timestamp <= F.col("filed_at")
    )
    return (
        _extract_unknown_chains(texts, strip_timestamps(F.col("text")), "filed_at")
        .withColumn("atoms", tokens)
        .filter(F.size("atoms") == 3)
        .select("*", F.inline(F.array(*dates)).alias("field_order", "date"))
        .groupBy("document_id", *_FORM_KEY, "field_order")
        .agg(F.max(F.when(is_credible, timestamp)).alias("timestamp"))
    )


def learn_layouts(
    readings: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_percent: int = MIN_CREDIBLE_PERCENT,
) -> DataFrame:
    """Select the field order that is ``credible`` in the most documents per lead and layout.

    It is ``trusted`` if it meets both thresholds and beats the ``runner_up``; a tie is ambiguous.
    """
    rank_window = Window.partitionBy(*_FORM_KEY).orderBy(
        F.desc("credible"), "field_order"
    )
    documents = F.col("documents")
    credible = F.col("credible")
    meets_thresholds = (documents >= min_documents) & (
        100 * credible >= min_percent * documents
    )
    return (
        readings.groupBy(*_FORM_KEY, "field_order")
        .agg(F.count("*").alias("documents"), F.count("timestamp").alias("credible"))
        .withColumn("runner_up", F.lead("credible").over(rank_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .withColumn("trusted", meets_thresholds & (credible > F.col("runner_up")))
        .drop("rank")
    )


def infer_layout_timestamps(
    readings: DataFrame, learned_layouts: DataFrame
) -> DataFrame:
    """Return the latest credible ``timestamp`` in a trusted layout for each document with one."""
    trusted = learned_layouts.filter("trusted").select(*_FORM_KEY, "field_order")
    matched = lookup(
        readings.dropna(subset="timestamp"), trusted, trusted.columns, "left_semi"
    )
    return matched.groupBy("document_id").agg(F.max("timestamp").alias("timestamp"))
