"""Assign a timestamp to every chronology record, with a ``basis`` recording how it was derived.

Each document uses the best available source, in order of precedence:

- ``kept``, ``carried``, ``swapped`` or ``rolled``: its own timestamps, resolved together;
- ``layout``: a date parsed with a layout learned from the site's documents;
- ``placed``: an estimate from the documents filed around it, between ``earliest`` and ``latest``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.segments import YearsOrRecent, Years
from chartloom.operators.chronology import RECORD_COLUMNS, filter_dated_records
from chartloom.operators.layouts import RECENT_DAYS
from chartloom.operators.placement import place_documents
from chartloom.operators.resolution import resolve_record_timestamps
from chartloom.sources.scratch import materialize

# User-facing notes for the basis values that indicate a corrected or inferred timestamp.
BASIS_NOTES = {
    "swapped": "day and month exchanged",
    "rolled": "taken to be past midnight",
    "layout": "dated by a learned layout",
    "placed": "day estimated",
}


def complete_records(
    texts: DataFrame,
    layout_timestamps: DataFrame,
    years: Years,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the records of all documents, imputing any missing ``timestamp``.

    A date outside ``years`` is accepted if it falls in the ``recent_days`` before filing, e.g. when
    a stay spans New Year. Documents dated by a layout also inform the estimates for the rest. Text
    is shuffled only for documents without a timestamp of their own.
    """
    valid_years = None if years is None else YearsOrRecent(tuple(years), recent_days)
    texts = texts.select("document_id", "mrn", "encounter_id", "filed_at", "text")
    records = materialize(
        resolve_record_timestamps(texts, valid_years).withColumnRenamed(
            "choice", "basis"
        )
    )
    dated_records = filter_dated_records(records).select(
        *RECORD_COLUMNS, "filed_at", "basis"
    )
    fallback_records = materialize(
        filter_dated_records(records, dated=False)
        .drop("timestamp")
        .join(layout_timestamps, "document_id", "left")
        .withColumn(
            "basis", F.when(F.col("timestamp").isNull(), "placed").otherwise("layout")
        )
        .select(dated_records.columns)
    )
    estimates = place_documents(dated_records.union(fallback_records)).filter("undated")
    imputed = fallback_records.join(
        estimates.select("document_id", "placed_at", "earliest", "latest"),
        "document_id",
        "left",
    ).withColumn("timestamp", F.coalesce("timestamp", "placed_at"))
    return dated_records.unionByName(imputed, allowMissingColumns=True).drop(
        "filed_at", "placed_at"
    )
