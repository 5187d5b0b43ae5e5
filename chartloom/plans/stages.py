"""Pipeline stages that transform a site's source tables into coded cases."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import (
    chronology,
    coding,
    documents,
    findings,
    header,
    labs,
    terms,
    timeline,
)
from chartloom.operators.summary import (
    FACTS_PER_SECTION,
    discharge_summary,
    build_summary_sections,
)
from chartloom.session import run_concurrently
from chartloom.sources.schemas import DOCUMENT_COLUMNS, require_columns
from chartloom.sources.scratch import materialize_together
from chartloom.sources.tables import Tables

_NON_TEXT_STAGES = ("encounters", "coded_terms")


class Stages(Tables):
    """Pipeline stages exposed as chained DataFrames, so Spark optimizes them as one plan.

    Stages are evaluated lazily, except for timeline numbering, which runs eagerly. Stages that
    only need fact order therefore bypass the timeline. ``only`` and ``keep`` affect stages that
    have not been accessed yet, so call them first.
    """

    def __init__(self, spark: SparkSession, source: str, years: Years = DEFAULT_YEARS):
        super().__init__(spark, source)
        self.years = years
        self._kept: set[str] = set()

    def only(self, encounters: DataFrame) -> "Stages":
        """Filter all stages to the IDs in ``encounters`` before any text is segmented.

        Filtering uses only key columns, so the text stays partitioned by document.
        """
        ids = self.current.select("document_id", "encounter_id")
        matched_ids = documents.filter_encounters(
            ids, documents.encounter_ids(encounters)
        )
        self.current = self.current.join(
            matched_ids.hint("merge"), "document_id", "left_semi"
        )
        return self

    def keep(self, *stages: str) -> "Stages":
        """Materialize the given stages once, concurrently, for reuse by downstream stages.

        Stages that read the document text share a single shuffle of it.
        """

        def materialize_group(names: list[str]) -> None:
            tables = materialize_together(*(getattr(self, name) for name in names))
            vars(self).update(zip(names, tables))

        pending = [stage for stage in stages if stage not in self._kept]
        text_stages = [stage for stage in pending if stage not in _NON_TEXT_STAGES]
        groups = [
            text_stages,
            *([stage] for stage in pending if stage in _NON_TEXT_STAGES),
        ]
        run_concurrently(
            self.spark,
            *(partial(materialize_group, group) for group in groups if group)
        )
        self._kept.update(pending)
        return self

    def numbered(self) -> "Stages":
        """Materialize the timeline and build later stages on it, so ``place`` is ``fact_no``."""
        self.copies = timeline.placed(self.keep("timeline").timeline)
        return self

    @cached_property
    def current(self) -> DataFrame:
        """The latest version of each document."""
        require_columns(self.documents, DOCUMENT_COLUMNS, "documents")
        return documents.get_current_documents(self.documents)

    @cached_property
    def encounters(self) -> DataFrame:
        """The IDs of encounters that have a current document."""
        return documents.encounter_ids(self.current)

    @cached_property
    def texts(self) -> DataFrame:
        """The current documents with their content chunks concatenated."""
        return documents.with_text(self.current)

    @cached_property
    def header(self) -> DataFrame:
        """Patient and stay details per encounter."""
        return header.case_header(self.current)

    @cached_property
    def labs(self) -> DataFrame:
        """Each encounter's lab results, aggregated by test and unit."""
        return labs.summarize_lab_results(self.texts, self.years)

    @cached_property
    def medications(self) -> DataFrame:
        """The medications in each encounter's latest discharge document."""
        return header.discharge_medications(self.current)

    @cached_property
    def records(self) -> DataFrame:
        """The current documents, segmented at their timestamps."""
        return chronology.segment_documents(self.current, self.years)

    @cached_property
    def copies(self) -> DataFrame:
        """All sentences in the records, including duplicates."""
        return timeline.fact_copies(self.records)

    @cached_property
    def timeline(self) -> DataFrame:
        """Numbered facts, deduplicated within each day."""
        source_documents = None if "records" in self._kept else self.documents
        return timeline.daily_timeline(self.records, source_documents)

    @cached_property
    def lexicon(self) -> DataFrame:
        """The vocabulary terms to match and their qualifier cues."""
        return terms.lexicon(self.terms, terms.filter_qualifier_cues(self.cues))

    @cached_property
    def annotated(self) -> DataFrame:
        """The distinct facts that contain a term or any cue, including summary section cues."""
        return terms.annotate_facts(self.copies, terms.lexicon(self.terms, self.cues))

    @cached_property
    def mentions(self) -> DataFrame:
        """Term mentions in the facts, with their assertion status."""
        if "annotated" in self._kept:
            return terms.term_mentions(self.annotated)
        return terms.term_mentions(terms.annotate_facts(self.copies, self.lexicon))

    @cached_property
    def numbered_mentions(self) -> DataFrame:
        """Term mentions with ``place`` set to the fact number."""
        facts = timeline.placed(self.timeline)
        return terms.term_mentions(terms.annotate_facts(facts, self.lexicon))

    @cached_property
    def findings(self) -> DataFrame:
        """Each encounter's diagnoses and procedures."""
        return findings.categorize_findings(self.mentions)

    @cached_property
    def coded_terms(self) -> DataFrame:
        """The candidate codes for each term."""
        return coding.match_terms_to_codes(self.terms, self.codes)

    @cached_property
    def coded(self) -> DataFrame:
        """The findings with their best-matching code."""
        return coding.with_best_codes(self.findings, self.coded_terms)

    def discharge_summaries(
        self, facts_per_section: int = FACTS_PER_SECTION
    ) -> DataFrame:
        """Build the discharge summary for each encounter."""
        self.keep("annotated", "header", "coded_terms")
        sections = build_summary_sections(self.annotated, facts_per_section)
        return discharge_summary(self.header, sections, self.coded)
