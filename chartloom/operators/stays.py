"""Validate stay dates and derive daily calendars, out-of-range records and case mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import swap_day_and_month
from chartloom.operators.skew import lookup

MAX_STAY_DAYS = 366
READMISSION_DAYS = 30


def filter_valid_stays(header: DataFrame, max_days: int = MAX_STAY_DAYS) -> DataFrame:
    """Add the length of stay as ``days`` and keep headers where it is 0 to ``max_days``."""
    with_days = header.withColumn(
        "days", F.datediff("discharge_date", "admission_date")
    )
    return with_days.filter(F.col("days").between(0, max_days))


def build_stay_calendar(stays: DataFrame, facts_per_day: DataFrame) -> DataFrame:
    """Return one row per stay day, with fact counts and the current streak of days without facts."""
    days = stays.withColumn("offset", F.explode(F.sequence(F.lit(0), "days"))).select(
        "encounter_id",
        F.date_add("admission_date", "offset").alias("day"),
        (F.col("offset") + 1).alias("stay_day"),
    )
    running_window = Window.partitionBy("encounter_id").orderBy("stay_day")
    last_documented_day = F.max(
        F.when(F.col("facts") > 0, F.col("stay_day")).otherwise(0)
    )
    return (
        days.join(facts_per_day, ["encounter_id", "day"], "left")
        .fillna({"facts": 0})
        .withColumns(
            {
                "facts_so_far": F.sum("facts").over(running_window),
                "silent_days": F.col("stay_day")
                - last_documented_day.over(running_window),
            }
        )
    )


def find_records_outside_stay(records: DataFrame, stays: DataFrame) -> DataFrame:
    """Return records dated before admission or after discharge.

    ``swapped_date`` is set if swapping the day and month gives a date within the stay.
    """
    date = F.col("timestamp").cast("date")
    admission = F.col("admission_date")
    discharge = F.col("discharge_date")
    swapped = swap_day_and_month(date)
    stay_ranges = stays.select("encounter_id", admission, discharge)
    return (
        lookup(records, stay_ranges, ["encounter_id"], "inner")
        .filter(~date.between(admission, discharge))
        .select(
            "document_id",
            "segment_no",
            "encounter_id",
            "timestamp",
            F.datediff(date, F.least(F.greatest(date, admission), discharge)).alias(
                "days_off"
            ),
            F.when(swapped.between(admission, discharge), swapped).alias(
                "swapped_date"
            ),
        )
    )


def _flag_readmissions(stays: DataFrame, within_days: int) -> DataFrame:
    """Flag, per patient and day, whether an admission follows in the next ``within_days`` days.

    Stays are aggregated by day first, so window size depends on the number of days, not stays.
    """
    events = F.stack(
        F.lit(2), "admission_date", F.lit(True), "discharge_date", F.lit(False)
    )
    patient_days = (
        stays.dropna(subset="mrn")
        .select("mrn", events.alias("day", "admitted"))
        .groupBy("mrn", "day")
        .agg(F.bool_or("admitted").alias("admitted"))
    )
    readmission_window = (
        Window.partitionBy("mrn")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1, within_days)
    )
    return patient_days.select(
        "mrn",
        F.col("day").alias("discharge_date"),
        F.bool_or("admitted").over(readmission_window).alias("returns"),
    )


def case_mix(
    stays: DataFrame, coded_findings: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Roll up stays, length of stay, procedures and readmissions by unit and principal code."""
    cases = coded_findings.groupBy("encounter_id").agg(
        F.max(F.when(F.col("category") == "principal", F.col("code"))).alias("code"),
        F.bool_or(F.col("category") == "procedure").alias("operated"),
    )
    level = F.lit(["code", "unit", "all"])[
        (F.grouping("unit") + F.grouping("code")).cast("int")
    ]
    totals = (
        lookup(stays, _flag_readmissions(stays, within_days), ["mrn", "discharge_date"])
        .join(cases, "encounter_id", "left")
        .rollup("unit", "code")
        .agg(
            level.alias("level"),
            F.count("*").alias("stays"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
            F.count_if("operated").alias("with_procedure"),
            F.count_if("returns").alias("readmitted"),
        )
    )
    return totals.select("level", *totals.drop("level").columns)
