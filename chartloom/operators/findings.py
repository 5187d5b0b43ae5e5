"""Derive and verify findings: the diagnoses and procedures that an encounter's facts support."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.text import signature
from chartloom.operators.documents import encounter_ids, filter_encounters
from chartloom.operators.skew import first_per_group, lookup

# Finding category -> heading, in the order used by every report.
CATEGORIES = {
    "principal": "Principal diagnosis",
    "additional": "Additional diagnoses",
    "supplemental": "Supplemental diagnoses",
    "procedure": "Procedures",
}


def category_order() -> Column:
    """Return the position of the row's ``category`` in report order."""
    return F.array_position(F.lit(list(CATEGORIES)), F.col("category"))


def category_kind() -> Column:
    """Map the row's ``category`` to a term kind, defaulting to diagnosis for unknown categories."""
    return F.when(F.col("category") == "procedure", "procedure").otherwise("diagnosis")


def categorize_findings(mentions: DataFrame) -> DataFrame:
    """Categorize each encounter's terms, with the first supporting fact as evidence.

    The most frequently affirmed diagnosis is principal, other affirmed ones are additional, and
    history-only ones are supplemental. The window runs over one row per term, not per mention.
    """
    is_affirmed = F.col("assertion") == "affirmed"
    is_diagnosis = F.col("kind") == "diagnosis"
    supporting_mentions = mentions.filter(
        F.when(
            is_diagnosis, F.col("assertion").isin("affirmed", "historical")
        ).otherwise(is_affirmed & (F.col("kind") == "procedure"))
    )
    mention = F.struct(
        (~is_affirmed).alias("recalled"), "place", "word_no", "timestamp", "quote"
    )
    term_stats = supporting_mentions.groupBy("encounter_id", "kind", "term").agg(
        F.count_if(is_affirmed).alias("affirmed"),
        F.count("*").alias("supporting"),
        F.min(mention).alias("first"),
    )
    rank_window = Window.partitionBy("encounter_id").orderBy(
        is_diagnosis.desc(), F.desc("affirmed"), "first.place", "first.word_no"
    )
    is_history_only = F.col("affirmed") == 0
    category = (
        F.when(~is_diagnosis, "procedure")
        .when(is_history_only, "supplemental")
        .when(F.row_number().over(rank_window) == 1, "principal")
        .otherwise("additional")
    )
    return term_stats.select(
        "encounter_id",
        category.alias("category"),
        "term",
        F.when(is_history_only, F.col("supporting"))
        .otherwise(F.col("affirmed"))
        .alias("mentions"),
        F.col("first.timestamp").alias("first_seen"),
        F.col("first.quote").alias("evidence"),
    )


def find_unsupported_findings(findings: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the findings whose evidence is not among their encounter's facts, compared by hash."""
    fact_hashes = facts.select(
        F.xxhash64("encounter_id", "fact").alias("stated")
    ).distinct()
    evidence_hash = F.xxhash64("encounter_id", "evidence")
    return findings.join(fact_hashes, evidence_hash == F.col("stated"), "left_anti")


def _term_signature() -> Column:
    """Compute ``signature`` for a term, whose words are already space-separated and lower-cased."""
    return F.array_join(F.sort_array(F.array_distinct(F.split("term", " "))), " ")


def _with_term_key(drafts: DataFrame) -> DataFrame:
    return drafts.withColumns(
        {"kind": category_kind(), "words": signature("description")}
    )


def verify_findings(drafts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add a ``verdict`` and a ``corrected_category`` to each draft finding.

    The corrected category is null for findings that must be removed. The others also get the
    ``place``, ``term`` and ``evidence`` of their first supporting mention.
    """
    join_keys = ["encounter_id", "kind", "words"]
    mention = F.struct("place", "word_no", "term", F.col("quote").alias("evidence"))
    evidence = mentions.groupBy(
        "encounter_id", "kind", _term_signature().alias("words")
    ).agg(
        F.count("*").alias("mentions"),
        *(
            F.min(F.when(F.col("assertion") == assertion, mention)).alias(assertion)
            for assertion in ("affirmed", "historical")
        ),
    )
    category = F.col("category")
    is_well_formed = (
        F.col("encounter_id").isNotNull()
        & (F.col("words") != "")
        & category.isin(*CATEGORIES)
    )
    supporting_mention = F.least(
        "affirmed", F.when(category == "supplemental", F.col("historical"))
    )
    is_historical = (
        category.isin("principal", "additional") & F.col("historical").isNotNull()
    )
    verdict = (
        F.when(~F.coalesce(is_well_formed, F.lit(False)), "malformed")
        .when(supporting_mention.isNotNull(), "supported")
        .when(is_historical, "history_only")
        .when(F.col("mentions").isNotNull(), "not_affirmed")
        .otherwise("absent")
    )
    verified = lookup(
        _with_term_key(drafts.distinct()), evidence, join_keys
    ).withColumn("verdict", verdict)

    def select_by_verdict(supported: Column, history_only: Column) -> Column:
        return F.when(F.col("verdict") == "supported", supported).when(
            F.col("verdict") == "history_only", history_only
        )

    first_mention = select_by_verdict(supporting_mention, F.col("historical"))
    return verified.select(
        *drafts.columns,
        "verdict",
        select_by_verdict(category, F.lit("supplemental")).alias("corrected_category"),
        *(first_mention[name].alias(name) for name in ("place", "term", "evidence")),
    )


def build_corrected_findings(verified: DataFrame) -> DataFrame:
    """Return the findings that ``verify_findings`` retains, deduplicated by term.

    An encounter's first drafted principal diagnosis stays principal; any others become additional.
    """
    retained = (
        verified.withColumn("category", F.col("corrected_category"))
        .dropna(subset="category")
        .select("encounter_id", "finding_id", "category", "term", "evidence")
    )
    is_principal = F.col("category") == "principal"
    principal_ids = (
        retained.filter(is_principal)
        .groupBy("encounter_id")
        .agg(F.min("finding_id").alias("lead"))
    )
    is_extra_principal = is_principal & (F.col("finding_id") != F.col("lead"))
    category = F.when(is_extra_principal, "additional").otherwise(F.col("category"))
    corrected = lookup(retained, principal_ids, ["encounter_id"]).withColumns(
        {"category": category, "kind": category_kind()}
    )
    dedup_keys = ["encounter_id", "kind", "term"]
    return first_per_group(
        corrected, dedup_keys, [category_order(), "finding_id"]
    ).select(retained.columns)


def find_missed_findings(drafts: DataFrame, findings: DataFrame) -> DataFrame:
    """For encounters with a draft, return the findings that it does not list in any category."""
    join_keys = ["encounter_id", "kind", "words"]
    drafted_terms = _with_term_key(drafts).select(*join_keys).distinct()
    return (
        filter_encounters(findings, encounter_ids(drafts))
        .withColumns({"kind": category_kind(), "words": _term_signature()})
        .join(drafted_terms, join_keys, "left_anti")
        .select(*findings.columns)
    )
