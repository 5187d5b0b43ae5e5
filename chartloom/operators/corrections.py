"""Diff amended documents and suggest corrections for malformed encounter ids."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.functions.text import strip
from chartloom.operators.chronology import segment_documents
from chartloom.operators.documents import VERSION_KEY
from chartloom.operators.skew import first_per_group, lookup, number_within
from chartloom.operators.timeline import FACT_KEY, fact_copies
from chartloom.sources.scratch import materialize

# Affixes that forms and spreadsheets add to ids: leading zeros, or a suffix such as /2, .0 or _v2.
_ID_AFFIX_PATTERN = r"^0+(?=[0-9])|(?:/[0-9]+|\.0+|_v[0-9]+)\z"


def diff_document_versions(
    documents: DataFrame, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the facts each document version ``added`` or ``withdrew`` since the previous version.

    A fact that moves to another day or encounter appears as both a withdrawal and an addition.
    Only documents with multiple versions are segmented.
    """
    version_keys = documents.select(*VERSION_KEY).distinct()
    amended = version_keys.groupBy("document_id").count().filter(F.col("count") > 1)
    versions = number_within(
        lookup(version_keys, amended, ["document_id"], "left_semi"),
        ["document_id"],
        ["filed_at"],
        "version_no",
    )
    # Emit each fact as added in its version and withdrawn in the next; unchanged facts cancel out.
    version_no = F.col("version_no")
    changes = F.stack(
        F.lit(2), version_no, F.lit("added"), version_no + 1, F.lit("withdrew")
    )
    return (
        fact_copies(segment_documents(documents.join(versions, VERSION_KEY), years))
        .select("document_id", *FACT_KEY, changes.alias("version_no", "change"))
        .filter(version_no > 1)
        .groupBy("document_id", "version_no", *FACT_KEY)
        .agg(F.collect_set("change").alias("changes"))
        .filter(F.size("changes") == 1)
        .join(versions, ["document_id", "version_no"])
        .select(*versions.columns, F.col("changes")[0].alias("change"), *FACT_KEY)
    )


def _normalize_encounter_id() -> Column:
    return F.regexp_replace(strip("encounter_id"), _ID_AFFIX_PATTERN, "")


def suggest_encounter_ids(
    current_documents: DataFrame, **other_tables: DataFrame
) -> DataFrame:
    """Return encounter ids that look like malformed variants of another, with a ``suggested_id``.

    Ids that match after stripping whitespace and affixes are variants, and the one with the most
    documents is canonical. The result has a row count column for ``documents`` and for each of the
    ``other_tables``. Nothing is merged: the suggestions are for manual review.
    """
    tables = {"documents": current_documents, **other_tables}
    id_references = (
        df.select("encounter_id", F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    variants = materialize(
        reduce(DataFrame.union, id_references)
        .groupBy("encounter_id")
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in tables))
        .withColumn("bare_id", _normalize_encounter_id())
        .filter(F.col("bare_id") != "")
    )
    sort_key = [F.desc("documents"), F.length("encounter_id"), "encounter_id"]
    canonical_ids = first_per_group(
        variants.filter(F.col("documents") > 0), ["bare_id"], sort_key
    )
    suggestions = canonical_ids.select(
        "bare_id", F.col("encounter_id").alias("suggested_id")
    )
    return (
        lookup(variants, suggestions, ["bare_id"], "inner")
        .filter(F.col("encounter_id") != F.col("suggested_id"))
        .select("encounter_id", "suggested_id", *tables)
    )
