"""Audit written timelines, summaries and final codes against the medical record.

``mentions`` always come from the numbered timeline, so their ``place`` is a ``fact_no``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import normalize_text, sentences
from chartloom.operators.coding import code_system
from chartloom.operators.documents import encounter_ids, with_encounter
from chartloom.operators.findings import category_kind
from chartloom.operators.requests import flag_known_encounters
from chartloom.operators.skew import lookup, top_n_per_group
from chartloom.operators.statements import (
    DIRECT_CLAIMS,
    first_containing,
    verify_statements,
)
from chartloom.operators.terms import annotate_facts, term_mentions
from chartloom.sources.scratch import materialize

# Possible relations between a final code and a mention, best match first.
CODE_VERDICTS = ("documented", "too_broad", "too_specific", "not_affirmed")

_DAY_KEY = ["encounter_id", "day"]
_TERM_KEY = ["encounter_id", "kind", "term"]


def _normalize_sentence(column: str) -> Column:
    """Normalize case and whitespace, and strip the sentence-ending punctuation mark."""
    return F.regexp_replace(normalize_text(column), r"[.!?]\z", "")


def _prefilter_facts(timeline: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return facts with their normalized text as ``claim``, or null if no statement can contain it.

    For an encounter with few statements, these are concatenated and searched as one string. This
    resolves nearly all of its facts and sets ``told``: whether their day has a supported statement.
    """
    day = F.concat_ws("", "day")
    small_encounters = (
        top_n_per_group(verdicts, ["encounter_id"], ["statement_id"], DIRECT_CLAIMS + 1)
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("statements"),
            F.concat_ws("\n", F.collect_set("claim")).alias("written"),
            F.collect_set(F.when(F.col("verdict") == "supported", day)).alias("days"),
        )
        .filter(F.col("statements") <= DIRECT_CLAIMS)
    )
    may_match = F.col("written").isNull() | F.col("written").contains(F.col("claim"))
    claim = F.when(may_match, F.col("claim"))
    is_day_covered = F.array_contains("days", day)
    return (
        lookup(timeline, small_encounters, ["encounter_id"])
        .withColumn("claim", _normalize_sentence("fact"))
        .select(
            *_DAY_KEY,
            "fact_no",
            "fact",
            claim.alias("claim"),
            is_day_covered.alias("told"),
        )
    )


def audit_timeline_statements(
    statements: DataFrame, records: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Return one row per omitted fact and one per incorrect statement.

    A fact is flagged ``omitted_day`` if its day has no supported statement, and ``omitted_fact``
    if none of that day's supported statements contains it. An unsupported statement is flagged
    ``wrong_day`` if it matches another day's fact, which is cited, and ``unsupported`` otherwise.
    """
    verified = verify_statements(with_encounter(statements), records)
    verdicts = materialize(
        verified.withColumns(
            {"day": F.col("stated_day"), "claim": _normalize_sentence("statement_text")}
        )
    )
    prefiltered = materialize(_prefilter_facts(timeline, verdicts))
    facts = prefiltered.filter(F.col("claim") != "").drop("told")
    statement_key = F.struct("encounter_id", "day", "statement_id")
    supported = materialize(
        verdicts.filter(F.col("verdict") == "supported")
        .groupBy(*_DAY_KEY, F.col("claim").alias("text"))
        .agg(F.min(statement_key).alias("record"))
    )
    covered = first_containing(facts.select(*_DAY_KEY, "claim"), supported)
    covered_days = supported.select(*_DAY_KEY, F.lit(True).alias("told")).distinct()
    uncovered = lookup(
        lookup(facts, covered, [*_DAY_KEY, "claim"], "left_anti"),
        covered_days,
        _DAY_KEY,
    )
    omitted_facts = uncovered.unionByName(prefiltered.filter(F.col("claim").isNull()))
    omissions = omitted_facts.select(
        "encounter_id",
        F.when(F.col("told"), "omitted_fact").otherwise("omitted_day").alias("problem"),
        F.col("fact_no").alias("item_no"),
        "day",
        F.col("fact").alias("text"),
    )

    # The first two days per claim are enough: at least one of them differs from the stated day.
    claim_key = ["encounter_id", "claim"]
    unsupported = verdicts.filter(F.col("verdict").isin("unsupported", "no_records"))
    claim_days = lookup(
        facts, unsupported.select(*claim_key).distinct(), claim_key, "left_semi"
    )
    claim_days = claim_days.groupBy(*claim_key, "day").agg(
        F.min("fact_no").alias("fact_no")
    )
    first_two_days = F.slice(
        F.sort_array(F.collect_list(F.struct("fact_no", "day"))), 1, 2
    )
    other_day_fact = F.get(
        F.filter("firsts", lambda fact: ~fact["day"].eqNullSafe(F.col("day"))), 0
    )
    errors = lookup(
        unsupported,
        claim_days.groupBy(*claim_key).agg(first_two_days.alias("firsts")),
        claim_key,
    ).select(
        "encounter_id",
        F.when(other_day_fact.isNull(), "unsupported")
        .otherwise("wrong_day")
        .alias("problem"),
        F.col("statement_id").alias("item_no"),
        "day",
        F.col("statement_text").alias("text"),
        other_day_fact["fact_no"].alias("found_fact_no"),
        other_day_fact["day"].alias("found_day"),
    )
    return omissions.unionByName(errors, allowMissingColumns=True)


def _get_first_mentions(mentions: DataFrame, output_col: str) -> DataFrame:
    """Return the first mention's ``place``, ``word_no`` and ``quote`` per term and assertion."""
    first_mention = F.min(F.struct("place", "word_no", "quote"))
    return mentions.groupBy(*_TERM_KEY, "assertion").agg(
        first_mention.alias(output_col)
    )


def verify_summary_claims(
    cells: DataFrame,
    lexicon: DataFrame,
    timeline: DataFrame,
    mentions: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Return a ``verdict`` for each term assertion in the text cells and each omitted finding.

    The verdict is ``supported`` if the timeline has the same assertion, ``differs`` if it has a
    different assertion for the term, ``unsupported`` if it lacks the term, and ``no_timeline`` if
    the encounter has no timeline.
    """
    cell_sentences = cells.select(
        "*", F.posexplode(sentences("text")).alias("sentence_no", "fact")
    )
    cell_sentences = cell_sentences.withColumn(
        "place", F.struct("row_id", "column_no", "sentence_no")
    )
    annotated = annotate_facts(
        cell_sentences, lexicon, by=["encounter_id", "fact"], least=["place"]
    )
    expected_claims = findings.select(
        "encounter_id",
        category_kind().alias("kind"),
        "term",
        F.when(F.col("category") == "supplemental", "historical")
        .otherwise("affirmed")
        .alias("assertion"),
    )
    claims = _get_first_mentions(term_mentions(annotated), "made").join(
        expected_claims, expected_claims.columns, "full"
    )
    by_assertion = F.map_from_entries(F.collect_list(F.struct("assertion", "source")))
    sources = (
        _get_first_mentions(mentions, "source")
        .groupBy(*_TERM_KEY)
        .agg(by_assertion.alias("sources"))
    )
    matching_source = F.try_element_at("sources", "assertion")
    source = F.coalesce(matching_source, F.array_min(F.map_values("sources")))
    verdict = (
        F.when(F.col("made").isNull(), "omitted")
        .when(~F.col("known"), "no_timeline")
        .when(matching_source.isNotNull(), "supported")
        .when(F.col("sources").isNotNull(), "differs")
        .otherwise("unsupported")
    )
    return flag_known_encounters(
        claims.join(sources, _TERM_KEY, "left"), encounter_ids(timeline)
    ).select(
        *expected_claims.columns,
        verdict.alias("verdict"),
        "made.place.row_id",
        F.col("made.quote").alias("sentence"),
        source["place"].alias("fact_no"),
        source["quote"].alias("evidence"),
    )


def code_verdicts(
    final_codes: DataFrame,
    mentions: DataFrame,
    coded_terms: DataFrame,
    ancestry: DataFrame,
    encounters: DataFrame,
) -> DataFrame:
    """Return each final code's best verdict from ``CODE_VERDICTS`` and the mention behind it.

    Each mention maps to its term's top-ranked code. It is eligible if it is affirmed, or if it is
    historical and the final code is supplemental. Unmatched codes get ``undocumented`` or
    ``no_documents``. Codes are joined on their few ancestors to avoid a per-encounter cross join.
    """
    code_key = ["encounter_id", "category", "code"]
    top_codes = coded_terms.filter(F.col("rank") == 1).select(
        "code_system", "term", "code"
    )
    first_mentions = _get_first_mentions(mentions, "first").withColumn(
        "code_system", code_system("kind")
    )
    mention = F.struct(
        "first.place", "first.word_no", "kind", "first.quote", "code", "assertion"
    )
    documented = materialize(
        lookup(first_mentions, top_codes, ["code_system", "term"], "inner").select(
            "encounter_id", "code", mention.alias("mention")
        )
    )

    def join_ancestors(df: DataFrame) -> DataFrame:
        return lookup(
            df, ancestry.withColumnRenamed("source", "code"), ["code"], "inner"
        )

    assertion = F.col("mention.assertion")
    is_eligible = (assertion == "affirmed") | (
        (assertion == "historical") & (F.col("category") == "supplemental")
    )
    implied_codes = (
        join_ancestors(documented).drop("code").withColumnRenamed("target", "code")
    )
    exact_or_descendant_matches = final_codes.join(
        implied_codes, ["encounter_id", "code"]
    )
    ancestor_matches = join_ancestors(final_codes).join(
        documented.withColumnRenamed("code", "target"), ["encounter_id", "target"]
    )
    depth = F.col("depth")
    relation = (
        F.when(is_eligible & (depth == 0), 0)
        .when(is_eligible & (depth > 0), 1)
        .when(is_eligible, 2)
        .when(depth == 0, 3)
    )
    best_matches = (
        exact_or_descendant_matches.unionByName(
            ancestor_matches.withColumn("depth", -depth).drop("target")
        )
        .filter(relation.isNotNull())
        .groupBy(*code_key)
        .agg(F.min(F.struct(relation.alias("relation"), "mention")).alias("closest"))
    )
    verdict = F.when(~F.col("known"), "no_documents").otherwise(
        F.coalesce(
            F.get(F.lit(list(CODE_VERDICTS)), "closest.relation"), F.lit("undocumented")
        )
    )
    return flag_known_encounters(
        final_codes.join(best_matches, code_key, "left"), encounters
    ).select(
        *code_key,
        verdict.alias("verdict"),
        F.col("closest.mention.code").alias("documented_code"),
        F.col("closest.mention.place").alias("fact_no"),
        F.col("closest.mention.quote").alias("evidence"),
    )
