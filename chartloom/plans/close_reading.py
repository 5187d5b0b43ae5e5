"""Document-to-report pipeline with data quality corrections at every stage.

Timestamps are resolved jointly and missing document dates are imputed. Copied-forward facts are
flagged and add no weight, misspelt terms are matched, header fields are chosen by consensus across
documents, and summaries cover the key points.
"""

from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import (
    coding,
    completion,
    consensus,
    copied_text,
    key_facts,
    layouts,
    misspellings,
    reports,
    slips,
    summary,
    terms,
    timeline,
)
from chartloom.operators.rules import relevant_rules
from chartloom.plans.case_reports import Knowledge
from chartloom.plans.stages import Stages
from chartloom.session import run_concurrently
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.schemas import DOCUMENT_COLUMNS, require_columns
from chartloom.sources.scratch import materialize, materialize_all
from chartloom.sources.store import Store, Transaction

# Persisted stages in execution order. Stages within a group are independent of each other.
_STAGE_GROUPS = (
    ("layouts", "passages", "consensus", "coded_terms"),
    ("records", "header"),
    ("timeline",),
    ("spellings",),
    ("annotated",),
    ("mentions",),
    ("findings",),
    ("coded",),
)


class ReviewStages(Stages):
    """``Stages`` with data quality corrections.

    Several stages scan their input more than once, so materialize it with ``keep``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        years: Years = DEFAULT_YEARS,
        recent_days: int = layouts.RECENT_DAYS,
    ):
        super().__init__(spark, source, years)
        self.recent_days = recent_days

    @cached_property
    def readings(self) -> DataFrame:
        """All candidate parses of dates in unrecognized layouts."""
        return materialize(layouts.layout_readings(self.texts, self.recent_days))

    @cached_property
    def layouts(self) -> DataFrame:
        """The inferred date format of each unrecognized layout, and whether it is reliable."""
        return layouts.learn_layouts(self.readings)

    @cached_property
    def records(self) -> DataFrame:
        """The records, each with a timestamp and its ``basis``."""
        timestamps = layouts.infer_layout_timestamps(self.readings, self.layouts)
        return completion.complete_records(
            self.texts, timestamps, self.years, self.recent_days
        )

    @cached_property
    def passages(self) -> DataFrame:
        """The text that was copied forward."""
        return copied_text.copied_passages(self.texts)

    @cached_property
    def consensus(self) -> DataFrame:
        """The consensus value of each header field."""
        return consensus.header_consensus(self.current)

    @cached_property
    def header(self) -> DataFrame:
        """The consensus header values, as one row per encounter."""
        return consensus.build_consensus_header(self.consensus, self.encounters)

    @cached_property
    def timeline(self) -> DataFrame:
        """The facts, with a ``copied`` flag and the timestamp ``basis`` where it needs a note."""
        facts = timeline.daily_timeline(self.records)
        flagged_records = self.records.filter(
            F.col("basis").isin(*completion.BASIS_NOTES)
        )
        join_keys = ["document_id", "segment_no"]
        marked_facts = copied_text.mark_copied_facts(facts, self.records, self.passages)
        return marked_facts.join(
            flagged_records.select(*join_keys, "basis"), join_keys, "left"
        )

    @cached_property
    def copies(self) -> DataFrame:
        """The timeline facts, with their sequence number in ``place``."""
        return timeline.placed(self.timeline)

    @cached_property
    def spellings(self) -> DataFrame:
        """Phrases that fuzzy-match a term, and whether each is a misspelling."""
        return slips.judge_spellings(
            misspellings.find_nearest_terms(self.copies, self.terms)
        )

    @cached_property
    def annotated(self) -> DataFrame:
        """The facts that contain a term, a misspelt term or a cue."""
        lexicon = terms.lexicon(self.terms, self.cues)
        return slips.annotate_with_misspellings(
            self.copies, lexicon, self.spellings, ["copied"], distinct=True
        )

    @cached_property
    def mentions(self) -> DataFrame:
        """The term mentions that count towards the findings, including corrected misspellings."""
        corrected = slips.righted_mentions(self.annotated, self.spellings, self.terms)
        return copied_text.drop_copied_mentions(materialize(corrected))


def _fingerprint_inputs(stages: ReviewStages) -> dict:
    """Return the pipeline settings and a fingerprint of each input table."""
    require_columns(stages.documents, DOCUMENT_COLUMNS, "documents")
    documents = stages.documents.select(*DOCUMENT_COLUMNS)
    return {
        "years": None if stages.years is None else sorted(stages.years),
        "recent_days": stages.recent_days,
        "tables": compute_fingerprints(documents, *Knowledge.of(stages).used_columns()),
    }


def _store_stages(stages: ReviewStages, txn: Transaction, names: Sequence[str]) -> None:
    """Write independent stages concurrently."""

    def write_stage(name: str) -> None:
        txn.replace(name, getattr(stages, name))

    run_concurrently(stages.spark, *(partial(write_stage, name) for name in names))


def _format_fact_with_notes() -> Column:
    """Return the verbatim fact followed by any notes on its date and source document."""
    date_notes = (
        F.when(F.col("basis") == name, note)
        for name, note in completion.BASIS_NOTES.items()
    )
    source_note = F.concat(F.lit("copied from document "), "source_document_id")
    notes = F.nullif(F.concat_ws("; ", *date_notes, source_note), F.lit(""))
    return F.concat_ws(" ", "fact", F.concat(F.lit("_("), notes, F.lit(")_")))


def _build_reports(stages: ReviewStages, budget: int) -> DataFrame:
    header = stages.header
    findings = stages.findings
    annotated = stages.annotated
    encounters = header.select("encounter_id")
    key_points, candidates, base_sections = materialize_all(
        key_facts.key_points(stages.copies, annotated, budget, stages.mentions),
        coding.candidate_codes(findings, stages.coded_terms),
        summary.build_summary_sections(annotated),
    )
    selected_facts, sections, matched_rules = run_concurrently(
        stages.spark,
        partial(key_facts.choose_facts, key_points, budget),
        partial(
            key_facts.covering_sections, base_sections, annotated, key_points, budget
        ),
        partial(relevant_rules, findings, stages.rules),
    )
    report_dfs = [
        reports.render_timeline_reports(
            stages.timeline.withColumn("fact", _format_fact_with_notes()), encounters
        ),
        reports.render_representation_reports(findings, encounters),
        reports.render_rule_reports(matched_rules, stages.rules, encounters),
        reports.render_candidate_reports(candidates, encounters),
        reports.render_code_sheet_reports(
            coding.code_sheet(stages.coded, header), header
        ),
        reports.render_summary_reports(
            summary.discharge_summary(header, sections, stages.coded)
        ),
        reports.render_key_fact_reports(
            key_facts.build_key_fact_summaries(header, key_points, selected_facts),
            header,
        ),
    ]
    sorted_dfs = (
        df.sortWithinPartitions("encounter_id", "piece_no") for df in report_dfs
    )
    return reduce(DataFrame.union, sorted_dfs)


def _summarize_judgements(stages: ReviewStages) -> DataFrame:
    """Return each encounter's principal diagnosis and its counts of corrections and flags."""

    def count_by_encounter(df: DataFrame, **conditions: str) -> DataFrame:
        count_exprs = (
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
        return df.groupBy("encounter_id").agg(*count_exprs)

    principal_codes = stages.coded.filter("category = 'principal'")
    summary_dfs = [
        stages.header.select("encounter_id"),
        principal_codes.selectExpr(
            "encounter_id", "term AS principal_term", "code AS principal_code"
        ),
        count_by_encounter(
            stages.records,
            redated_records="basis IN ('swapped', 'rolled')",
            estimated_records="basis IN ('layout', 'placed')",
        ),
        count_by_encounter(stages.timeline, copied_facts="copied"),
        count_by_encounter(stages.mentions, misspelt_mentions="misspelt"),
        count_by_encounter(
            stages.consensus, overruled_fields="overrules", unclear_fields="unclear"
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "encounter_id", "left"), summary_dfs
    ).fillna(0)


def write_reviewed_reports(
    stages: ReviewStages, store: Store, budget: int = key_facts.DEFAULT_BUDGET
) -> DataFrame:
    """Store the stages and seven ``reports`` per encounter; return the ``judgements``.

    Each stage group is committed separately, so a rerun with the same inputs resumes after the last
    commit. Changing ``budget`` reuses the stored stages; any other change triggers a full rebuild.
    Reports and judgements are committed atomically, and the previous ones stay readable until then.
    """
    inputs = _fingerprint_inputs(stages)
    completed = (
        store.properties["done"] if store.properties.get("inputs") == inputs else []
    )
    if "records" not in completed:
        stages.keep("current")
    for names in _STAGE_GROUPS:
        if not set(names) <= set(completed):
            completed = [*completed, *names]
            with store.transaction(inputs=inputs, done=completed, budget=None) as txn:
                _store_stages(stages, txn, names)
        vars(stages).update({name: store.read(name) for name in names})
    if store.properties["budget"] != budget:
        with store.transaction(budget=budget) as txn:
            run_concurrently(
                stages.spark,
                lambda: txn.replace("reports", _build_reports(stages, budget)),
                lambda: txn.replace("judgements", _summarize_judgements(stages)),
            )
    return store.read("judgements")
