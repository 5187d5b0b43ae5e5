"""Extract results and turnaround times from laboratory reports.

Both start with a cheap prefilter on the full text, so most documents skip the expensive parsing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import seconds_between
from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.functions.text import SPACE
from chartloom.operators.chronology import segment_texts
from chartloom.operators.mentions import extract_event_times
from chartloom.operators.timeline import deduplicate_facts, fact_copies

# Laboratory stage -> the ``form`` values of its start and end timestamps.
LAB_STAGES = {
    "to_collection": ("order", "collection"),
    "transport": ("collection", "receiving"),
    "analysis": ("receiving", "validation"),
    "overall": ("order", "validation"),
}

_STAGE_PREFILTER_PATTERN = "(?i)Collection|Validation"
_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_RESULT_PATTERN = rf"^([^=]+) = ({_NUMBER_PATTERN}) ([^{SPACE}]++)(?: \(({_NUMBER_PATTERN})-({_NUMBER_PATTERN})\))?\z"


def filter_result_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts that match ``TEST = VALUE UNIT``, optionally followed by ``(LOW-HIGH)``."""
    return facts.filter(
        F.col("fact").contains(" = ") & F.col("fact").rlike(_RESULT_PATTERN)
    )


def parse_lab_results(result_facts: DataFrame) -> DataFrame:
    """Add the parsed ``test``, ``unit`` and ``value``, and range flags ``outside`` and ``above``."""
    test, value, unit, low, high = (
        F.regexp_extract("fact", _RESULT_PATTERN, n) for n in range(1, 6)
    )
    value, low, high = (
        F.nullif(text, F.lit("")).cast("double") for text in (value, low, high)
    )
    range_flags = {"outside": (value < low) | (value > high), "above": value > high}
    return result_facts.withColumns(
        {"test": F.lower(test), "unit": unit, "value": value} | range_flags
    )


def summarize_lab_results(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Aggregate the deduplicated ``filter_result_facts`` output by encounter, test and unit."""
    raw_facts = fact_copies(
        segment_texts(texts.filter(F.col("text").contains(" = ")), years)
    )
    results = parse_lab_results(deduplicate_facts(filter_result_facts(raw_facts)))
    return results.groupBy("encounter_id", "test", "unit").agg(
        F.count("*").alias("results"),
        F.count_if("outside").alias("out_of_range"),
        F.min_by("value", "place").alias("first_result"),
        F.max_by("value", "place").alias("last_result"),
        F.max_by("timestamp", "place").alias("last_at"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _first_timestamp(form: str) -> Column:
    return F.min_by(
        "timestamp", F.when(F.col("form") == form, F.col("mention_no"))
    ).alias(form)


def compute_lab_turnaround(texts: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Compute each laboratory stage's exact median, 90th percentile and maximum duration by month.

    The percentiles come from a histogram of whole seconds, whose size depends on the range
    of the durations rather than the number of reports.
    """
    events = extract_event_times(
        texts.filter(F.col("text").rlike(_STAGE_PREFILTER_PATTERN)), years
    )
    forms = sorted({form for endpoints in LAB_STAGES.values() for form in endpoints})
    reports = events.filter(F.col("form").isin(forms)).groupBy("document_id")
    first_timestamps = reports.agg(*map(_first_timestamp, forms))
    stages = [
        F.struct(
            F.trunc(F.col(start).cast("date"), "month").alias("month"),
            F.lit(stage).alias("stage"),
            seconds_between(F.col(start), F.col(end)).alias("seconds"),
        )
        for stage, (start, end) in LAB_STAGES.items()
    ]
    durations = first_timestamps.select(F.inline(F.array(*stages))).dropna(
        subset="seconds"
    )
    histogram = durations.groupBy("month", "stage", "seconds").count()

    valid_seconds = F.when(F.col("seconds") >= 0, F.col("seconds"))
    valid_count = F.sum(F.when(valid_seconds.isNotNull(), F.col("count")).otherwise(0))
    window = Window.partitionBy("month", "stage")
    cumulative = histogram.withColumns(
        {
            "place": valid_count.over(window.orderBy("seconds")),
            "places": valid_count.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("place") * 100 >= F.col("places") * percent, valid_seconds)
        )

    return cumulative.groupBy("month", "stage").agg(
        F.sum("count").alias("reports"),
        (F.sum("count") - valid_count).alias("reversed"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
        F.max(valid_seconds).alias("max_seconds"),
    )
