"""Incrementally maintain results from a stream of new, duplicate, late and amended documents.

Each ``maintain_`` job appends the output of each micro-batch, and a ``stored_`` function reads the
current result. Jobs that track the latest version compare each batch with the stored versions.
Jobs that count every version deduplicate using the state store. Neither kind reads stored text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.numbers import percentage
from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import chronology, terms
from chartloom.operators.bursts import (
    BURST_GAP_HOURS,
    BURSTS_SCHEMA,
    find_filing_bursts,
    drop_superseded_bursts,
)
from chartloom.operators.documents import (
    VERSION_KEY,
    filter_encounters,
    get_new_or_updated_documents,
    with_encounter,
    with_text,
)
from chartloom.operators.history import latest
from chartloom.operators.skew import lookup
from chartloom.operators.timeline import FACT_KEY, fact_copies
from chartloom.plans.chronology import RECORDS_SCHEMA, get_stored_versions
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Store, Transaction
from chartloom.streaming.runner import start_transactional_stream

_FINDING_KEY_COLUMNS = ["encounter_id", "kind", "term"]
_EXPORT_COUNT_COLUMNS = ("source_rows", "records", "dated", "decode_errors")


def maintain_chronology(
    documents: DataFrame,
    output: str,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Append the ``records`` of each new version, for ``plans.chronology.stored_chronology``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stored_df = txn.read("records", f"{RECORDS_SCHEMA}, filed_at timestamp_ntz")
        records_df = chronology.segment_documents(
            get_new_or_updated_documents(batch_df, get_stored_versions(stored_df)),
            years,
        )
        txn.append("records", records_df.select(*stored_df.columns))

    return start_transactional_stream(documents, output, process_batch, every)


def maintain_daily_facts(
    documents: DataFrame,
    output: str,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Append new document versions to ``versions`` and their distinct facts to ``statements``.

    Facts are stored per version so that an amendment retracts the facts it no longer contains.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_versions_df = get_new_or_updated_documents(
            batch_df, txn.read("versions", batch_df.select(VERSION_KEY).schema)
        )
        statements_df = (
            fact_copies(chronology.segment_documents(new_versions_df, years))
            .groupBy(*VERSION_KEY, *FACT_KEY)
            .agg(F.min("timestamp").alias("first_seen"))
        )
        txn.append("versions", new_versions_df.select(VERSION_KEY))
        txn.append("statements", statements_df, sort_by=["encounter_id"])

    return start_transactional_stream(documents, output, process_batch, every)


def stored_daily_facts(store: Store) -> DataFrame:
    """Return each day's distinct facts with the number of current documents containing them."""
    current_df = latest(
        store.read("statements"), ["document_id"], "filed_at", store.read("versions")
    )
    return current_df.groupBy(*FACT_KEY).agg(
        F.count("*").alias("documents"), F.min("first_seen").alias("first_seen")
    )


def _aggregate_findings(findings_df: DataFrame) -> DataFrame:
    first_version = F.min(F.struct("first_filed_at", "first_document_id")).alias(
        "first"
    )
    totals_df = findings_df.groupBy(*_FINDING_KEY_COLUMNS).agg(
        first_version, F.sum("versions").alias("versions")
    )
    return totals_df.select(*_FINDING_KEY_COLUMNS, "first.*", "versions")


def maintain_first_findings(
    documents: DataFrame,
    lexicon: DataFrame,
    output: str,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's affirmed terms to ``findings``, aggregated per encounter."""
    lexicon_df = materialize(lexicon)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        facts_df = fact_copies(chronology.segment_documents(batch_df, years))
        annotated_df = terms.annotate_facts(
            facts_df, lexicon_df, [*VERSION_KEY, "encounter_id", "fact"]
        )
        affirmed_df = terms.affirmed(terms.term_mentions(annotated_df)).select(
            *_FINDING_KEY_COLUMNS,
            F.col("filed_at").alias("first_filed_at"),
            F.col("document_id").alias("first_document_id"),
            F.lit(1).alias("versions"),
        )
        txn.append(
            "findings",
            _aggregate_findings(affirmed_df.distinct()),
            sort_by=_FINDING_KEY_COLUMNS,
        )

    versions_df = with_encounter(documents).dropDuplicates(VERSION_KEY)
    return start_transactional_stream(versions_df, output, process_batch, every)


def stored_first_findings(store: Store) -> DataFrame:
    """Return the first affirming version and the affirming version count per encounter and term."""
    return _aggregate_findings(store.read("findings"))


def maintain_daily_coverage(
    documents: DataFrame,
    output: str,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Append updated metrics to ``coverage`` for each filing day and document type in a batch."""
    versions_df = chronology.with_segments(with_text(documents), years).select(
        *VERSION_KEY,
        "doc_type",
        F.size("segments").alias("records"),
        F.col("segments")[0]["timestamp"].isNull().alias("undated"),
    )
    coverage_df = (
        versions_df.dropDuplicates(VERSION_KEY)
        .groupBy(F.col("filed_at").cast("date").alias("filing_day"), "doc_type")
        .agg(
            F.count("*").alias("versions"),
            F.sum("records").alias("records"),
            F.count_if("undated").alias("undated"),
        )
        .withColumn("undated_pct", percentage(F.col("undated"), F.col("versions")))
    )
    return start_transactional_stream(
        coverage_df,
        output,
        lambda txn, batch_df: txn.append("coverage", batch_df),
        every,
    )


def stored_daily_coverage(store: Store) -> DataFrame:
    """Return the latest timestamp coverage metrics per filing day and document type."""
    return latest(store.read("coverage"), ["filing_day", "doc_type"], "versions")


def maintain_filing_bursts(
    documents: DataFrame,
    output: str,
    gap_hours: int = BURST_GAP_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append new ``versions`` and the ``bursts`` that they start, extend or merge.

    An encounter's bursts are recomputed from the earliest one its new versions could affect.
    """
    encounter_key = ["encounter_id"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lookback_start = F.timestamp_add(
            "HOUR", F.lit(-gap_hours), F.min("filed_at")
        ).alias("reach")
        lookback_df = batch_df.groupBy(*encounter_key).agg(lookback_start)
        stored_df = txn.read("bursts", BURSTS_SCHEMA)
        affected_bursts_df = lookup(
            stored_df, lookback_df, encounter_key, "inner"
        ).filter(F.col("last_filed_at") >= F.col("reach"))
        start_times_df = (
            lookback_df.union(
                affected_bursts_df.select(*encounter_key, "first_filed_at")
            )
            .groupBy(*encounter_key)
            .agg(F.min("reach").alias("start"))
        )
        txn.append("versions", batch_df, sort_by=encounter_key)
        versions_df = lookup(
            txn.read("versions"), start_times_df, encounter_key, "inner"
        )
        recomputed_df = find_filing_bursts(
            versions_df.filter(F.col("filed_at") >= F.col("start")), gap_hours
        )
        existing_bursts_df = filter_encounters(
            stored_df, lookback_df.select(*encounter_key)
        )
        txn.append(
            "bursts",
            recomputed_df.join(existing_bursts_df, recomputed_df.columns, "left_anti"),
        )

    incoming_df = with_encounter(documents).select("encounter_id", *VERSION_KEY)
    return start_transactional_stream(
        incoming_df.dropDuplicates(VERSION_KEY), output, process_batch, every
    )


def stored_filing_bursts(store: Store) -> DataFrame:
    """Return the current filing bursts for each encounter."""
    return drop_superseded_bursts(store.read("bursts"))


def maintain_exported_chronology(
    exports: DataFrame,
    output: str,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Append records from incoming CSV rows to ``chronology`` and their counts to ``runs``."""
    count_exprs = (
        F.count_if(F.col("segment_no") == 1),
        F.count("*"),
        F.count("timestamp"),
        F.count_if(F.col("status") == "decode_error"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append("chronology", batch_df)
        run_stats_df = batch_df.groupBy("encounter_id").agg(
            *(
                expr.alias(name)
                for name, expr in zip(_EXPORT_COUNT_COLUMNS, count_exprs)
            ),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
        txn.append("runs", run_stats_df)

    return start_transactional_stream(
        chronology.segment_exports(exports, years), output, process_batch, every
    )


def stored_export_summary(store: Store) -> DataFrame:
    """Return the cumulative counts and time range of the exported rows for each encounter."""
    return (
        store.read("runs")
        .groupBy("encounter_id")
        .agg(
            *(F.sum(name).alias(name) for name in _EXPORT_COUNT_COLUMNS),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
