"""Jobs that match coding rules and codes to each case and compute metrics over coded cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import coding, findings, reports, rules, stays
from chartloom.plans.stages import Stages
from chartloom.queries import open_store
from chartloom.session import run_concurrently
from chartloom.sources.scratch import materialize


def relevant_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    count: int = rules.RULES_PER_CASE,
) -> DataFrame:
    """Write and return the coding rules relevant to each case; also write a Markdown digest."""
    stages = Stages(spark, source, years).keep("findings", "encounters")
    with open_store(spark, output).transaction() as txn:
        case_rules = txn.replace(
            "rules", rules.relevant_rules(stages.findings, stages.rules, count)
        )
        txn.replace(
            "reports",
            reports.render_rule_reports(case_rules, stages.rules, stages.encounters),
        )
    return case_rules


def case_rule_closure(
    spark: SparkSession,
    source: str,
    *,
    years: Years = DEFAULT_YEARS,
    count: int = rules.RULES_PER_CASE,
) -> DataFrame:
    """Return each case's relevant rules and the transitive closure of their citations."""
    stages = Stages(spark, source, years)
    case_rules, citations = run_concurrently(
        spark,
        lambda: rules.relevant_rules(
            stages.keep("findings").findings, stages.rules, count
        ),
        lambda: rules.resolve_rule_citations(stages.rules),
    )
    return rules.compute_rule_closure(case_rules, citations)


def condense_case_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write and return the rule sentences relevant to each case; also write a Markdown digest."""
    stages = Stages(spark, source, years)
    rule_sentences = rules.find_relevant_sentences(
        stages.findings, stages.rules, stages.lexicon
    )
    with open_store(spark, output).transaction() as txn:
        stored_sentences = txn.replace("sentences", rule_sentences)
        txn.replace("reports", reports.render_rule_digests(stored_sentences))
    return stored_sentences


def match_codes(
    spark: SparkSession,
    source: str,
    *,
    years: Years = DEFAULT_YEARS,
    count: int = coding.CODES_PER_FINDING,
    min_score: float = coding.MIN_CODE_SCORE,
) -> DataFrame:
    """Return candidate codes for each finding, ranked best first, without writing output."""
    stages = Stages(spark, source, years)
    coded_terms = coding.match_terms_to_codes(
        stages.terms, stages.codes, count, min_score
    )
    return coding.candidate_codes(stages.findings, coded_terms).select(
        "encounter_id",
        "category",
        "term",
        "rank",
        "code_system",
        "code",
        "description",
        "score",
    )


def candidate_codes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    count: int = coding.CODES_PER_FINDING,
    min_score: float = coding.MIN_CODE_SCORE,
) -> DataFrame:
    """Write and return the candidate codes for each finding; also write a Markdown digest."""
    matched = match_codes(spark, source, years=years, count=count, min_score=min_score)
    encounters = Stages(spark, source).encounters
    with open_store(spark, output).transaction() as txn:
        candidates = txn.replace("candidates", matched)
        txn.replace("reports", reports.render_candidate_reports(candidates, encounters))
    return candidates


def code_sheet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Write and return each finding's code and justification; also write Markdown code sheets."""
    stages = Stages(spark, source, years).keep("header", "findings", "coded_terms")
    with open_store(spark, output).transaction() as txn:
        lines = txn.replace(
            "code_sheet", coding.code_sheet(stages.coded, stages.header)
        )
        txn.replace("reports", reports.render_code_sheet_reports(lines, stages.header))
    return lines


def code_verified_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
) -> DataFrame:
    """Verify and correct draft findings, then write code sheets for those not rejected."""
    stages = Stages(spark, source, years)
    stages.only(stages.draft_findings).keep("records", "header", "coded_terms")
    verdicts = materialize(
        findings.verify_findings(stages.draft_findings, stages.numbered_mentions)
    )
    rejected = verdicts.filter(F.col("corrected_category").isNull())
    with open_store(spark, output).transaction() as txn:
        txn.replace(
            "set_aside", rejected.select(*stages.draft_findings.columns, "verdict")
        )
        corrected = txn.replace(
            "corrected", findings.build_corrected_findings(verdicts)
        )
        coded = coding.with_best_codes(corrected, stages.coded_terms)
        sheet = coding.code_sheet(coded, stages.header, "finding_id", "evidence")
        lines = txn.replace("code_sheet", sheet)
        txn.replace("reports", reports.render_code_sheet_reports(lines, stages.header))
    return lines.select(
        *("encounter_id", "line_no", "finding_id", "category", "term", "evidence"),
        *("code_system", "code", "description", "justification"),
    )


def code_draft_findings(
    spark: SparkSession, source: str, *, max_edits: int = coding.MAX_EDITS
) -> DataFrame:
    """Fuzzy-match each free-text, possibly misspelt, draft finding to its nearest code."""
    tables = Stages(spark, source)
    return coding.find_nearest_codes(tables.draft_findings, tables.codes, max_edits)


def coding_agreement(
    spark: SparkSession, source: str, *, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Measure agreement between proposed and human-assigned codes, by category and code."""
    stages = Stages(spark, source, years)
    final_codes = materialize(coding.final_codes(stages.assignments, stages.codes))
    return coding.compute_coding_agreement(
        stages.only(final_codes).coded, final_codes, stages.encounters
    )


def code_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count coded encounters at every level of the code hierarchies."""
    tables = Stages(spark, source)
    return coding.roll_up_code_hierarchy(
        coding.final_codes(tables.assignments, tables.codes), tables.codes
    )


def case_mix(
    spark: SparkSession,
    source: str,
    *,
    years: Years = DEFAULT_YEARS,
    max_days: int = stays.MAX_STAY_DAYS,
) -> DataFrame:
    """Aggregate stays, length of stay, procedures and 30-day readmissions.

    Results are grouped by unit and principal code.
    """
    stages = Stages(spark, source, years).keep("header", "findings", "coded_terms")
    return stays.case_mix(
        stays.filter_valid_stays(stages.header, max_days), stages.coded
    )
