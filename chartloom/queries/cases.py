"""Jobs that build each encounter's timeline, header, findings, lab results and summary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import (
    cloned_text,
    consensus,
    copied_text,
    developments,
    findings,
    header,
    key_facts,
    misspellings,
    packets,
    prevalence,
    reports,
    rules,
    slips,
    stays,
    summary,
    terms,
    timeline,
)
from chartloom.plans import case_reports, close_reading
from chartloom.plans.stages import Stages
from chartloom.queries import resolve_output_path, open_store
from chartloom.session import run_concurrently
from chartloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def daily_timeline(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write and return each encounter's daily facts; also write Markdown and unsupported facts."""
    stages = Stages(spark, source, years).keep("records")
    with open_store(spark, output).transaction() as txn:
        facts = txn.replace("timeline", stages.timeline)
        timeline_reports = reports.render_timeline_reports(facts, stages.encounters)
        unsupported_facts = timeline.find_unsupported_facts(facts, stages.records)
        unsupported_count, _ = run_concurrently(
            spark,
            lambda: txn.replace("unsupported", unsupported_facts).count(),
            lambda: txn.replace("reports", timeline_reports),
        )
    log.info("%d bullets are not supported by the chronology", unsupported_count)
    return facts


def copied_passages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    window_words: int = copied_text.WINDOW_WORDS,
) -> DataFrame:
    """Write and return copied-forward passages with their original document.

    Also writes a timeline with the copied facts flagged.
    """
    stages = Stages(spark, source, years).keep("current").keep("records")
    with open_store(spark, output).transaction() as txn:
        passages = txn.replace(
            "passages", copied_text.copied_passages(stages.texts, window_words)
        )
        flagged_facts = copied_text.mark_copied_facts(
            stages.timeline, stages.records, passages
        )
        txn.replace("timeline", flagged_facts)
    return passages


def cloned_passages(
    spark: SparkSession,
    source: str,
    *,
    window_words: int = cloned_text.WINDOW_WORDS,
    max_encounters: int = cloned_text.MAX_ENCOUNTERS,
) -> DataFrame:
    """Find text that first appeared in another encounter, flagging cross-patient copies."""
    texts = Stages(spark, source).keep("current").texts
    return cloned_text.cloned_passages(texts, window_words, max_encounters)


def case_header(spark: SparkSession, source: str) -> DataFrame:
    """Extract each encounter's patient and stay details from labelled document fields."""
    return Stages(spark, source).header


def header_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return header fields that conflict across an encounter's documents, with all their values."""
    return header.find_header_conflicts(Stages(spark, source).current)


def header_consensus(
    spark: SparkSession, source: str, *, rounds: int = consensus.ROUNDS
) -> DataFrame:
    """Resolve each header field in favour of more reliable documents, with a confidence score."""
    return consensus.header_consensus(Stages(spark, source).current, rounds)


def term_mentions(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return term mentions in facts, labelled as affirmed, negated, uncertain or historical."""
    mentions = Stages(spark, source, years).numbered_mentions.withColumnRenamed(
        "place", "fact_no"
    )
    return mentions.select(
        "encounter_id", "fact_no", "word_no", "kind", "term", "assertion", "day"
    )


def misspelt_term_mentions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    max_edits: int = misspellings.MAX_EDITS,
) -> DataFrame:
    """Write and return misspelt term mentions with their position and edit distance.

    Also writes the site's misspellings table.
    """
    stages = Stages(spark, source, years).numbered()
    with open_store(spark, output).transaction() as txn:
        spellings = txn.replace(
            "misspellings",
            misspellings.find_misspellings(stages.copies, stages.terms, max_edits),
        )
        annotated = materialize(
            misspellings.annotate_facts_fuzzy(stages.copies, stages.lexicon, spellings)
        )
        mentions = misspellings.misspelt_mentions(annotated).withColumnRenamed(
            "place", "fact_no"
        )
        return txn.replace("mentions", mentions)


def tolerant_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    max_edits: int = misspellings.MAX_EDITS,
    min_own_uses: int = slips.MIN_TERM_OCCURRENCES,
) -> DataFrame:
    """Write each encounter's findings after typo correction, alongside the exact-match results."""
    stages = Stages(spark, source, years).numbered()
    nearest_terms = misspellings.find_nearest_terms(
        stages.copies, stages.terms, max_edits
    )
    with open_store(spark, output).transaction() as txn:
        spellings = txn.replace(
            "spellings", slips.judge_spellings(nearest_terms, min_own_uses)
        )
        annotated = materialize(
            slips.annotate_with_misspellings(stages.copies, stages.lexicon, spellings)
        )
        corrected = slips.righted_mentions(annotated, spellings, stages.terms)
        return txn.replace(
            "findings", slips.compare_with_exact_findings(annotated, corrected)
        )


def conflicting_assertions(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Find terms that are both affirmed and negated or uncertain in a case, for coder review."""
    return terms.find_conflicting_assertions(Stages(spark, source, years).mentions)


def approx_term_prevalence(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Estimate how many encounters affirm each term, by month and overall; write the sketches."""
    sketches = prevalence.build_monthly_sketches(Stages(spark, source, years).mentions)
    return prevalence.term_prevalence(
        open_store(spark, output).save("sketches", sketches)
    )


def encounter_findings(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return each encounter's diagnoses and procedures with evidence, without writing output."""
    return Stages(spark, source, years).findings


def encounter_representation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write and return each encounter's findings; also write Markdown and unsupported findings."""
    stages = Stages(spark, source, years).keep("records")
    with open_store(spark, output).transaction() as txn:
        stored_findings = txn.replace("findings", stages.findings)
        finding_reports = reports.render_representation_reports(
            stored_findings, stages.encounters
        )
        unsupported_findings = findings.find_unsupported_findings(
            stored_findings, stages.copies
        )
        unsupported_count, _ = run_concurrently(
            spark,
            lambda: txn.replace("unsupported", unsupported_findings).count(),
            lambda: txn.replace("reports", finding_reports),
        )
    log.info("%d findings have evidence that is not in the timeline", unsupported_count)
    return stored_findings


def lab_result_summary(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Summarize each encounter's lab results as first, last, min, max and out-of-range counts."""
    return Stages(spark, source, years).labs


def discharge_medications(spark: SparkSession, source: str) -> DataFrame:
    """Return the medications in each encounter's latest discharge document."""
    return Stages(spark, source).medications


def stay_day_calendar(
    spark: SparkSession,
    source: str,
    *,
    years: Years = DEFAULT_YEARS,
    max_days: int = stays.MAX_STAY_DAYS,
) -> DataFrame:
    """Return the fact count for every day of each stay, including undocumented days."""
    stages = Stages(spark, source, years)
    valid_stays = stays.filter_valid_stays(stages.header, max_days)
    return stays.build_stay_calendar(
        valid_stays, timeline.count_facts_per_day(stages.copies)
    )


def records_outside_stay(
    spark: SparkSession,
    source: str,
    *,
    years: Years = DEFAULT_YEARS,
    max_days: int = stays.MAX_STAY_DAYS,
) -> DataFrame:
    """Find records dated outside their stay, flagging those explained by a day/month swap."""
    stages = Stages(spark, source, years)
    return stays.find_records_outside_stay(
        stages.records, stays.filter_valid_stays(stages.header, max_days)
    )


def discharge_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    facts_per_section: int = summary.FACTS_PER_SECTION,
) -> DataFrame:
    """Write one concise summary per encounter, with eighteen fields and a Markdown rendering."""
    summaries = Stages(spark, source, years).discharge_summaries(facts_per_section)
    return open_store(spark, output).save("discharge_summaries", summaries)


def key_fact_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    budget: int = key_facts.DEFAULT_BUDGET,
) -> DataFrame:
    """Write and return the facts that best cover each case's key points within the budget.

    Also writes Markdown reports that list the uncovered points.
    """
    stages = (
        Stages(spark, source, years)
        .keep("timeline", "header")
        .numbered()
        .keep("annotated")
    )
    key_points = materialize(
        key_facts.key_points(stages.copies, stages.annotated, budget)
    )
    selected_facts = key_facts.choose_facts(key_points, budget)
    with open_store(spark, output).transaction() as txn:
        summaries = txn.replace(
            "summaries",
            key_facts.build_key_fact_summaries(
                stages.header, key_points, selected_facts
            ),
        )
        txn.replace(
            "reports", reports.render_key_fact_reports(summaries, stages.header)
        )
    return summaries.drop("uncovered")


def _build_observations(stages: Stages) -> DataFrame:
    stages.keep("current").keep("records")
    passages = copied_text.copied_passages(stages.texts)
    flagged_facts = copied_text.mark_copied_facts(
        stages.timeline, stages.records, passages
    )
    return developments.extract_observations(
        timeline.placed(materialize(flagged_facts)), stages.lexicon
    )


def daily_developments(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return daily changes in diagnoses, procedures and test results, with the supporting fact."""
    return developments.developments(_build_observations(Stages(spark, source, years)))


def daily_key_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    budget: int = key_facts.DEFAULT_BUDGET,
) -> DataFrame:
    """Write and return key facts on each day's changes; also write the changes and Markdown."""
    observations = materialize(_build_observations(Stages(spark, source, years)))
    with open_store(spark, output).transaction() as txn:
        changes = txn.replace("developments", developments.developments(observations))
        daily_facts = txn.replace(
            "days", developments.select_daily_key_facts(observations, changes, budget)
        )
        txn.replace("reports", reports.render_course_reports(daily_facts))
    return daily_facts


def succinct_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    budget: int = key_facts.DEFAULT_BUDGET,
) -> DataFrame:
    """Write discharge summaries whose history and results each maximize coverage within budget."""
    stages = Stages(spark, source, years).keep("timeline", "header", "coded_terms")
    annotated = stages.numbered().keep("annotated").annotated
    key_points = key_facts.key_points(stages.copies, annotated, budget)
    default_sections = summary.build_summary_sections(annotated)
    sections = key_facts.covering_sections(
        default_sections, annotated, key_points, budget
    )
    summaries = summary.discharge_summary(stages.header, sections, stages.coded)
    return open_store(spark, output).save("discharge_summaries", summaries)


def discharge_packet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write each encounter's summary with its lab results, medications, codes and rules."""
    stages = Stages(spark, source, years)
    reference_data = case_reports.Knowledge.of(stages)
    stages.keep("annotated", "header", "labs", "medications", "coded_terms").keep(
        "coded"
    )
    rule_sentences = rules.find_relevant_sentences(
        stages.coded, reference_data.rules, stages.lexicon
    )
    discharge_packets = packets.build_discharge_packets(
        stages.discharge_summaries(),
        stages.labs,
        stages.medications,
        stages.coded,
        rule_sentences,
    )
    return open_store(spark, output).save("packets", discharge_packets)


def case_bundle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write one nested record per encounter with its chronology, days, findings and codes."""
    stages = Stages(spark, source, years).keep("records")
    cases = summary.build_case_bundle(
        stages.records, timeline.count_facts_per_day(stages.copies), stages.coded
    )
    return open_store(spark, output).save("cases", cases)


def write_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Run the full pipeline, resuming any interrupted run, and return all Markdown reports."""
    tables = Stages(spark, source)
    reference_data = case_reports.Knowledge.of(tables)
    output_path = resolve_output_path(spark, output)
    return case_reports.write_case_reports(
        tables.documents, reference_data, output_path, years
    )


def write_case_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Run the full pipeline and return the sizes of each encounter's six stored reports."""
    return reports.compute_report_sizes(
        write_reports(spark, source, output, years=years)
    )


def reviewed_case_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    budget: int = key_facts.DEFAULT_BUDGET,
) -> DataFrame:
    """Run the full pipeline with ``ReviewStages`` and report the inferences made for each case."""
    stages = close_reading.ReviewStages(spark, source, years)
    return close_reading.write_reviewed_reports(
        stages, open_store(spark, output), budget
    )


def refresh_case_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    since: str = "2024-10-01",
) -> DataFrame:
    """Write reports as of ``since``, apply later documents, and show which cases' codes changed."""
    tables = Stages(spark, source)
    store = open_store(spark, output)
    reference_data = case_reports.Knowledge.of(tables)
    is_recent = F.col("filed_at") >= moment(since)
    batches = tables.documents.filter(~is_recent), tables.documents.filter(is_recent)
    return case_reports.replay_batches(store, batches, reference_data, years)
