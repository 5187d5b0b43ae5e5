"""Incremental and streaming jobs. They resume from the state in ``output``, so it is required.

A ``follow_`` job streams its source table, which must be a folder of Parquet files. It processes
new files and returns the stored result, or keeps running if ``every`` sets a trigger interval.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.models.embedders import DEFAULT_EMBEDDER, Embedder
from chartloom.models.generators import DEFAULT_GENERATOR, Generator
from chartloom.operators.bursts import BURST_GAP_HOURS
from chartloom.operators.corpus import get_summary_encounters
from chartloom.plans import case_reports, chronology, collections
from chartloom.plans.batches import split_by_quarter
from chartloom.plans.stages import Stages
from chartloom.sources import schemas
from chartloom.sources.csv_files import read_exports_stream
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables
from chartloom.streaming import documents, retrieval
from chartloom.streaming.runner import read_parquet_stream

FILES_PER_BATCH = 1000


def convert_exports(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    years: Years = DEFAULT_YEARS,
    crlf: bool = False,
) -> DataFrame:
    """Convert the CSV exports at ``source`` to a chronology table and CSV."""
    return chronology.chronology_from_csv(spark, source, output, years, crlf)


def backfill_chronology(
    spark: SparkSession, source: str, output: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Backfill the chronology one quarter at a time, skipping unchanged quarters."""
    batches = split_by_quarter(Tables(spark, source).documents, "filed_at")
    return chronology.refresh_chronology(Store(spark, output), batches, years)


def update_case_reports(
    spark: SparkSession, source: str, output: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Ingest the documents at ``source`` as one batch and rebuild the affected reports."""
    tables = Tables(spark, source)
    reference_data = case_reports.Knowledge.of(tables)
    store = Store(spark, output)
    return case_reports.refresh_case_reports(
        store, tables.documents, reference_data, years
    )


def _read_table_stream(
    spark: SparkSession, source: str, table: str, schema: str
) -> DataFrame:
    return read_parquet_stream(
        spark, f"{source}/{table}.parquet", schema, FILES_PER_BATCH
    )


def _read_document_stream(spark: SparkSession, source: str) -> DataFrame:
    return _read_table_stream(spark, source, "encounter_documents", schemas.DOCUMENTS)


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    stream: DataFrame,
    read_result: Callable[[Store], DataFrame],
    output: str,
    **job_kwargs,
) -> DataFrame:
    job(stream, output=output, **job_kwargs).awaitTermination()
    return read_result(Store(stream.sparkSession, output))


def follow_chronology(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> DataFrame:
    """Update the chronology incrementally as documents arrive."""
    job = documents.maintain_chronology
    stream = _read_document_stream(spark, source)
    return _run_streaming_job(
        job, stream, chronology.stored_chronology, output, years=years, every=every
    )


def follow_daily_facts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> DataFrame:
    """Update each day's distinct facts incrementally, retracting those removed by amendments."""
    job = documents.maintain_daily_facts
    stream = _read_document_stream(spark, source)
    return _run_streaming_job(
        job, stream, documents.stored_daily_facts, output, years=years, every=every
    )


def follow_findings(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> DataFrame:
    """Track when each diagnosis and procedure was first affirmed in any document version."""
    job = documents.maintain_first_findings
    stream = _read_document_stream(spark, source)
    lexicon = Stages(spark, source).lexicon
    read_result = documents.stored_first_findings
    return _run_streaming_job(
        job, stream, read_result, output, lexicon=lexicon, years=years, every=every
    )


def follow_coverage(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    years: Years = DEFAULT_YEARS,
    every: str | None = None,
) -> DataFrame:
    """Count incoming documents with no extracted timestamp, by filing day and document type."""
    job = documents.maintain_daily_coverage
    stream = _read_document_stream(spark, source)
    return _run_streaming_job(
        job, stream, documents.stored_daily_coverage, output, years=years, every=every
    )


def follow_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap_hours: int = BURST_GAP_HOURS,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each encounter's incoming documents into filing bursts."""
    job = documents.maintain_filing_bursts
    stream = _read_document_stream(spark, source)
    read_result = documents.stored_filing_bursts
    return _run_streaming_job(
        job, stream, read_result, output, gap_hours=gap_hours, every=every
    )


def follow_exports(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    years: Years = DEFAULT_YEARS,
    crlf: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Append records from CSV files as they land in the ``source`` folder and return a summary."""
    job = documents.maintain_exported_chronology
    stream = read_exports_stream(spark, source, FILES_PER_BATCH, crlf=crlf)
    return _run_streaming_job(
        job, stream, documents.stored_export_summary, output, years=years, every=every
    )


def follow_passages(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Upsert passages into a vector collection, keeping the latest valid version of each ID."""
    stream = _read_table_stream(spark, source, "passage_vectors", schemas.PASSAGES)
    job = retrieval.maintain_passages
    return _run_streaming_job(
        job, stream, retrieval.stored_passages, output, every=every
    )


def follow_questions(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
    generator: Generator = DEFAULT_GENERATOR,
    every: str | None = None,
) -> DataFrame:
    """Index the summaries, then answer each incoming request exactly once."""
    summaries = Tables(spark, source).summaries
    collection = collections.Collection(spark, f"{output}/collection", embedder)
    collections.index_summaries(summaries, collection)
    return _run_streaming_job(
        retrieval.answer_arriving_questions,
        _read_table_stream(spark, source, "question_requests", schemas.REQUESTS),
        lambda store: store.read("answers"),
        output,
        collection=collection,
        encounters=get_summary_encounters(summaries),
        generator=generator,
        every=every,
    )
