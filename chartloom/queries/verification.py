"""Validate drafts, written reports and assigned codes against the medical record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import audits, coding, corpus, findings, statement_sources
from chartloom.operators.documents import encounter_ids
from chartloom.operators.reports import (
    render_timeline_reports,
    parse_timeline_statements,
)
from chartloom.operators.statements import verify_statements
from chartloom.plans.stages import Stages
from chartloom.queries import open_store
from chartloom.session import run_concurrently
from chartloom.sources.schemas import SUMMARY_KEY
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Store
from chartloom.sources.tables import read_table


def _store_validation_results(
    store: Store, results: DataFrame, is_valid: Column
) -> DataFrame:
    """Write valid rows to ``checked`` and invalid rows to ``set_aside``; return all rows."""
    results = materialize(results)
    with store.transaction() as txn:
        txn.replace("checked", results.filter(is_valid))
        txn.replace("set_aside", results.filter(~is_valid))
    return results


def verify_timeline(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Validate each draft statement and return its verdict and supporting record."""
    stages = Stages(spark, source, years)
    stages.only(stages.draft_statements)
    results = verify_statements(stages.draft_statements, stages.records)
    stored = _store_validation_results(
        open_store(spark, output), results, F.col("verdict") == "supported"
    )
    return stored.select(
        "statement_id", "encounter_id", "verdict", "document_id", "segment_no"
    )


def correct_written_timelines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    tokens_per_edit: int = statement_sources.TOKENS_PER_EDIT,
) -> DataFrame:
    """Return each failed statement's source and error type, and save the corrected timelines."""
    stages = Stages(spark, source, years)
    stages.only(stages.draft_statements).keep("records")
    results = materialize(verify_statements(stages.draft_statements, stages.records))
    failed = results.filter(F.col("verdict").isin(*statement_sources.FAILED_VERDICTS))
    with open_store(spark, output).transaction() as txn:
        diagnostics = txn.replace(
            "faults",
            statement_sources.diagnose_failed_statements(
                failed, stages.timeline, tokens_per_edit
            ),
        )
        statements = statement_sources.correct_statements(results, diagnostics)
        txn.replace(
            "set_aside", statements.filter(F.col("fact").isNull()).drop("day", "fact")
        )
        corrected = txn.replace("corrected", statements.dropna(subset="fact"))
        facts = statement_sources.build_corrected_timeline(corrected)
        txn.replace("reports", render_timeline_reports(facts, encounter_ids(results)))
    return diagnostics


def verify_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Validate each draft diagnosis and procedure; return its verdict, category and position."""
    stages = Stages(spark, source, years)
    stages.only(stages.draft_findings)
    results = findings.verify_findings(stages.draft_findings, stages.numbered_mentions)
    stored = _store_validation_results(
        open_store(spark, output),
        results.withColumnRenamed("place", "fact_no"),
        F.col("corrected_category").isNotNull(),
    )
    return stored.select(
        "finding_id", "encounter_id", "verdict", "corrected_category", "fact_no"
    )


def missed_findings(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return findings that are supported by the timeline but missing from the draft list."""
    stages = Stages(spark, source, years)
    stages.only(stages.draft_findings)
    return findings.find_missed_findings(stages.draft_findings, stages.findings).drop(
        "first_seen"
    )


def audit_written_timelines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    table: str | DataFrame = "draft_statements",
) -> DataFrame:
    """Save omitted, misdated and unsupported events found in statement or Markdown timelines."""
    input_df = read_table(spark, source, table) if isinstance(table, str) else table
    statements = (
        parse_timeline_statements(input_df)
        if "markdown" in input_df.columns
        else input_df
    )
    stages = Stages(spark, source, years).only(statements).keep("records")
    problems = audits.audit_timeline_statements(
        statements, stages.records, stages.timeline
    )
    return open_store(spark, output).save("problems", problems)


def audit_written_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    table: str | DataFrame = "discharge_summaries",
    key: str = SUMMARY_KEY,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Classify report findings as correct, mismatched, unsupported or omitted; save the results."""
    input_df = read_table(spark, source, table) if isinstance(table, str) else table
    cells = materialize(
        corpus.text_cells(corpus.with_row_ids(input_df, key, order), columns, key)
    )
    stages = Stages(spark, source, years).only(cells).numbered().keep("mentions")
    results = audits.verify_summary_claims(
        cells, stages.lexicon, stages.timeline, stages.mentions, stages.findings
    )
    return open_store(spark, output).save("claims", results)


def audit_final_codes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Return a verdict for each coder-assigned code, and save questionable codes for review."""
    stages = Stages(spark, source, years)
    final_codes = materialize(coding.final_codes(stages.assignments, stages.codes))
    _, ancestry = run_concurrently(
        spark,
        lambda: stages.only(final_codes).keep("numbered_mentions", "coded_terms"),
        lambda: coding.build_code_ancestry(stages.codes),
    )
    results = materialize(
        audits.code_verdicts(
            final_codes,
            stages.numbered_mentions,
            stages.coded_terms,
            ancestry,
            stages.encounters,
        )
    )
    open_store(spark, output).save(
        "review", results.filter(F.col("verdict") != "documented")
    )
    return results
