"""End-to-end pipeline from documents to six Markdown reports per encounter."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import chronology, coding, reports, summary, terms, timeline
from chartloom.operators.documents import (
    VERSION_KEY,
    get_current_documents,
    encounter_ids,
    filter_encounters,
    get_new_or_updated_documents,
    filter_to_batch_documents,
)
from chartloom.operators.findings import categorize_findings
from chartloom.operators.header import case_header, extract_header_pieces
from chartloom.operators.history import latest, read_rows_by_keys
from chartloom.operators.rules import relevant_rules
from chartloom.session import run_concurrently
from chartloom.sources import schemas
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.scratch import materialize, materialize_all, scratch_path
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables


@dataclass(frozen=True)
class Knowledge:
    """Site-specific reference data for coding: vocabulary, cue phrases, code list and rules."""

    terms: DataFrame
    cues: DataFrame
    codes: DataFrame
    rules: DataFrame

    def __post_init__(self):
        schemas.require_columns(self.terms, schemas.TERM_COLUMNS, "terms")
        schemas.require_columns(self.cues, schemas.CUE_COLUMNS, "cues")
        schemas.require_columns(self.codes, schemas.CODE_COLUMNS, "codes")
        schemas.require_columns(self.rules, schemas.RULE_COLUMNS, "rules")

    def used_columns(self) -> list[DataFrame]:
        """Return the four tables, projected to the columns that reports depend on."""
        return [
            self.terms.select(*schemas.TERM_COLUMNS),
            self.cues.select(*schemas.CUE_COLUMNS),
            self.codes.select(*schemas.CODE_COLUMNS),
            self.rules.select(*schemas.RULE_COLUMNS),
        ]

    @classmethod
    def of(cls, tables: Tables) -> "Knowledge":
        """Load the four reference tables by their standard names."""
        return cls(tables.terms, tables.cues, tables.codes, tables.rules)


@dataclass(frozen=True)
class _PipelineRun:
    """A run directory with one store per stage, plus the fingerprints of the run's inputs."""

    spark: SparkSession
    root: str
    inputs: list[str]

    def has(self, name: str) -> bool:
        """Return whether the stage is already committed for the current inputs."""
        return (
            Store(self.spark, f"{self.root}/{name}").properties.get("inputs")
            == self.inputs
        )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's table, building it first if it is missing or stale."""
        store = Store(self.spark, f"{self.root}/{name}")
        if not self.has(name):
            with store.transaction(inputs=self.inputs) as txn:
                txn.replace(name, build())
        return store.read(name)


def _run_stages(
    run: _PipelineRun, records: DataFrame, header: DataFrame, knowledge: Knowledge
) -> tuple[DataFrame, DataFrame]:
    """Persist the stages downstream of the stored records; return the code sheet and reports."""
    stage = run.stage

    def build_concurrently(**builders: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(
            run.spark, *(partial(stage, *item) for item in builders.items())
        )

    facts, coded_terms = build_concurrently(
        timeline=lambda: timeline.daily_timeline(records),
        term_codes=lambda: coding.match_terms_to_codes(
            knowledge.terms, knowledge.codes
        ),
    )
    lexicon = terms.lexicon(knowledge.terms, knowledge.cues)
    positioned_facts = timeline.placed(facts)
    annotated = stage(
        "annotated",
        lambda: terms.annotate_facts(positioned_facts, lexicon, distinct=True),
    )
    findings, sections = build_concurrently(
        representation=lambda: categorize_findings(terms.term_mentions(annotated)),
        sections=lambda: summary.build_summary_sections(annotated),
    )
    matched_rules, candidates = build_concurrently(
        rules=lambda: relevant_rules(findings, knowledge.rules),
        candidates=lambda: coding.candidate_codes(findings, coded_terms),
    )
    top_candidates = candidates.filter(F.col("rank") == 1)
    code_sheet, summaries = build_concurrently(
        code_sheet=lambda: coding.code_sheet(top_candidates, header),
        discharge_summary=lambda: summary.discharge_summary(
            header, sections, top_candidates
        ),
    )
    encounters = header.select("encounter_id")
    report_dfs = [
        reports.render_timeline_reports(facts, encounters),
        reports.render_representation_reports(findings, encounters),
        reports.render_rule_reports(matched_rules, knowledge.rules, encounters),
        reports.render_candidate_reports(candidates, encounters),
        reports.render_code_sheet_reports(code_sheet, header),
        reports.render_summary_reports(summaries),
    ]
    # Clustering by kind and encounter id lets a single-report lookup skip most row groups.
    sorted_dfs = (
        df.sortWithinPartitions("encounter_id", "piece_no") for df in report_dfs
    )
    return code_sheet, reduce(DataFrame.union, sorted_dfs)


def _pin_years(store: Store, years: Years) -> None:
    """Record ``years`` on first use, and raise if the store was built with different years."""
    sorted_years = None if years is None else sorted(years)
    if "years" not in store.properties:
        store.record(years=sorted_years)
    if store.properties["years"] != sorted_years:
        raise ValueError(
            f"{store.path} was started with the years {store.properties['years']}"
        )


def write_case_reports(
    documents: DataFrame,
    knowledge: Knowledge,
    output: str,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Store every stage under ``output`` and return the reports.

    A rerun on the same directory reuses committed stages and builds the rest. Any change to the
    documents or reference data triggers a full rebuild; ``refresh_case_reports`` is the cheaper,
    incremental way to process document changes.
    """
    spark = documents.sparkSession
    schemas.require_columns(documents, schemas.DOCUMENT_COLUMNS, "documents")
    _pin_years(Store(spark, output), years)
    documents = documents.select(*schemas.DOCUMENT_COLUMNS)
    run = _PipelineRun(
        spark, output, compute_fingerprints(documents, *knowledge.used_columns())
    )

    def build_positioned_records() -> DataFrame:
        current_docs = get_current_documents(documents).withColumn(
            "fields", extract_header_pieces()
        )
        first_segment_fields = F.when(F.col("segment_no") == 1, F.col("fields")).alias(
            "fields"
        )
        segments = chronology.segment_documents(current_docs, years)
        records = segments.select(
            *chronology.RECORD_COLUMNS, "filed_at", first_segment_fields
        )
        return chronology.with_positions_skew_aware(records, documents)

    # Each document's first record carries its header fields, so later stages never reread the source.
    records = run.stage("chronology", build_positioned_records)
    first_segments = records.filter(F.col("segment_no") == 1).withColumn(
        "content", F.col("fields")
    )
    header = run.stage("header", lambda: case_header(first_segments))
    return run.stage("reports", lambda: _run_stages(run, records, header, knowledge)[1])


def _fingerprint_batches(
    batches: Sequence[DataFrame], knowledge: Knowledge
) -> list[list[str]]:
    """Return, for each batch, its fingerprint followed by those of the reference tables."""
    for batch in batches:
        schemas.require_columns(batch, schemas.DOCUMENT_COLUMNS, "documents")
    tables = [batch.select(*schemas.DOCUMENT_COLUMNS) for batch in batches]
    fingerprints = compute_fingerprints(*tables, *knowledge.used_columns())
    return [
        [fingerprint, *fingerprints[len(tables) :]]
        for fingerprint in fingerprints[: len(tables)]
    ]


def _apply_batch(
    store: Store,
    batch: DataFrame,
    fingerprints: list[str],
    knowledge: Knowledge,
    years: Years,
) -> None:
    """Append the new ``documents``, and the ``reports`` and ``cases`` of affected encounters."""
    applied = store.properties.get("applied", [])
    batch = batch.select(*schemas.DOCUMENT_COLUMNS)
    batch_no = F.lit(len(applied) + 1)
    key_columns = ["encounter_id", *VERSION_KEY]
    with store.transaction(applied=[*applied, fingerprints]) as txn:
        existing = txn.read("documents", batch.schema).select(*key_columns)
        new_docs = get_new_or_updated_documents(batch, existing).select(batch.columns)
        appended = txn.append("documents", new_docs, sort_by=["encounter_id"])
        same_knowledge = not applied or applied[-1][1:] == fingerprints[1:]
        previous = get_current_documents(
            filter_to_batch_documents(existing, batch) if same_knowledge else existing
        )
        affected = materialize(
            encounter_ids(appended.select(*key_columns).unionByName(previous))
        )
        stored_docs = txn.read("documents")
        current_docs = latest(
            read_rows_by_keys(stored_docs, affected),
            ["document_id"],
            "filed_at",
            stored_docs,
        )
        current_docs = materialize(current_docs)

        records = chronology.segment_documents(current_docs, years).select(
            *chronology.RECORD_COLUMNS
        )
        records, header = materialize_all(records, case_header(current_docs))
        run = _PipelineRun(store.spark, scratch_path(store.spark), inputs=[])
        code_sheet, rebuilt_reports = _run_stages(run, records, header, knowledge)
        written = txn.append(
            "reports", rebuilt_reports.withColumn("batch_no", batch_no)
        )
        cases = affected.join(
            _summarize_cases(written, code_sheet), "encounter_id", "left"
        )
        txn.append("cases", cases.withColumn("batch_no", batch_no))


def refresh_case_reports(
    store: Store, batch: DataFrame, knowledge: Knowledge, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Ingest a batch of documents and rebuild the reports of the affected encounters.

    An encounter is affected if a document in the batch belongs to it before or after the update.
    A change to the reference data affects all encounters. Returns each encounter's ``change``,
    with its principal code and fact count before and after. Resubmitting the latest batch returns
    the same result without reapplying it.
    """
    (fingerprints,) = _fingerprint_batches([batch], knowledge)
    _pin_years(store, years)
    if store.properties.get("applied", [])[-1:] != [fingerprints]:
        _apply_batch(store, batch, fingerprints, knowledge, years)
    return _get_last_batch_changes(store)


def replay_batches(
    store: Store,
    batches: Sequence[DataFrame],
    knowledge: Knowledge,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Like ``refresh_case_reports`` for a full batch history, resuming after the last applied batch.

    Raises if the store has a different history, as its intermediate states cannot be reconstructed.
    """
    batch_fingerprints = _fingerprint_batches(batches, knowledge)
    _pin_years(store, years)
    applied = store.properties.get("applied", [])
    if applied != batch_fingerprints[: len(applied)]:
        raise ValueError(
            f"{store.path} was built from other documents or knowledge; "
            "use a new folder, or update_case_reports to go on in this one"
        )
    for batch, fingerprints in list(zip(batches, batch_fingerprints))[len(applied) :]:
        _apply_batch(store, batch, fingerprints, knowledge, years)
    return _get_last_batch_changes(store)


def read_latest_reports(store: Store) -> DataFrame:
    """Return each encounter's reports from the latest batch that affected it.

    Encounters left empty by that batch are omitted.
    """
    latest_reports = latest(
        store.read("reports"), ["encounter_id"], "batch_no", store.read("cases")
    )
    return latest_reports.drop("batch_no")


def _summarize_cases(written: DataFrame, code_sheet: DataFrame) -> DataFrame:
    timeline_sizes = reports.compute_report_sizes(
        written.filter(F.col("kind") == "timeline")
    )
    principal_codes = code_sheet.filter(F.col("category") == "principal")
    return timeline_sizes.join(principal_codes, "encounter_id", "left").select(
        "encounter_id", "code", F.col("entries").alias("facts")
    )


def _get_last_batch_changes(store: Store) -> DataFrame:
    cases = store.read("cases")
    is_last_batch = F.col("batch_no") == len(store.properties["applied"])

    def get_snapshot(df: DataFrame, suffix: str) -> DataFrame:
        latest_cases = latest(df, ["encounter_id"], "batch_no").dropna(subset="facts")
        return latest_cases.drop("batch_no").toDF(
            "encounter_id", f"code_{suffix}", f"facts_{suffix}"
        )

    before = get_snapshot(cases.filter(~is_last_batch), "before")
    after = get_snapshot(cases, "after")
    affected = cases.filter(is_last_batch).select("encounter_id")
    change_type = (
        F.when(F.col("facts_before").isNull(), "added")
        .when(F.col("facts_after").isNull(), "removed")
        .when(F.col("affected"), "rebuilt")
        .otherwise("untouched")
    )
    return (
        before.join(after, "encounter_id", "full")
        .join(affected.withColumn("affected", F.lit(True)), "encounter_id", "left")
        .withColumn("change", change_type)
        .select(
            "encounter_id",
            "change",
            "code_before",
            "code_after",
            "facts_before",
            "facts_after",
        )
        .fillna(0)
    )


def iter_report_chunks(
    stored_reports: DataFrame, encounter_id: str, kind: str
) -> Iterator[str]:
    """Iterate over the Markdown chunks of one stored report, in display order."""
    chunks = filter_encounters(stored_reports, [encounter_id]).filter(
        F.col("kind") == kind
    )
    return (chunk.markdown for chunk in chunks.orderBy("piece_no").toLocalIterator())


def export_reports(
    stored_reports: DataFrame, encounters: Iterable[str] | DataFrame, path: str
) -> None:
    """Export the given encounters' reports as text, partitioned by encounter and kind."""
    partition_columns = ["encounter_id", "kind"]
    # Strip the trailing newline, since the text writer appends one to every chunk.
    text = F.regexp_replace("markdown", r"\n\z", "")
    chunks = filter_encounters(stored_reports, encounters).orderBy(
        *partition_columns, "piece_no"
    )
    chunks.select(*partition_columns, text).write.partitionBy(*partition_columns).text(
        path
    )
