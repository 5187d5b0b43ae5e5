"""Resolve misspellings to vocabulary terms so that they count towards an encounter's findings.

An edit distance of one is not enough to identify a misspelling. The phrase may be a valid word (a
site may often write "dysphasia" but list only "dysphagia") or ambiguous ("neurisis" is equally
close to neuritis and neurosis). Site-wide frequencies resolve the first case, and the encounter's
other mentions resolve the second.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.findings import category_kind, categorize_findings
from chartloom.operators.skew import first_per_group, lookup
from chartloom.operators.terms import annotate_facts, term_mentions, vocabulary
from chartloom.sources.scratch import materialize

# Minimum number of occurrences for a spelling to be treated as a valid word.
MIN_TERM_OCCURRENCES = 3

_ENCOUNTER_TERM_KEY = ["encounter_id", "term"]


def judge_spellings(
    nearest_terms: DataFrame, min_occurrences: int = MIN_TERM_OCCURRENCES
) -> DataFrame:
    """Add the misspelling flag ``is_slip`` to the output of ``find_nearest_terms``.

    It is false if a spelling occurs at least ``min_occurrences`` times and more often than the term.
    """
    is_established = (F.col("uses") >= min_occurrences) & (
        F.col("uses") > F.col("term_uses")
    )
    return nearest_terms.withColumn("is_slip", ~is_established)


def annotate_with_misspellings(
    facts: DataFrame,
    lexicon: DataFrame,
    spellings: DataFrame,
    extra_columns: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Run ``annotate_facts`` with misspellings added to the lexicon, leaving them uncorrected."""
    misspellings = spellings.filter("is_slip").select(
        "phrase", "is_slip", F.lit("slip").alias("kind")
    )
    phrases = lexicon.unionByName(misspellings.distinct(), allowMissingColumns=True)
    return annotate_facts(
        facts, phrases, least=("place", "timestamp", *extra_columns), distinct=distinct
    )


def _resolve_misspellings(
    mentions: DataFrame, spellings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Map each encounter's misspelled ``term`` to its correction, ``meant``, one row per kind."""
    kind_counts = mentions.groupBy(*_ENCOUNTER_TERM_KEY, "kind").count()
    term_counts = materialize(
        kind_counts.groupBy(*_ENCOUNTER_TERM_KEY).agg(F.max("count").alias("own_uses"))
    )
    phrases = term_counts.select(*_ENCOUNTER_TERM_KEY).toDF("encounter_id", "phrase")
    candidates = lookup(
        lookup(phrases, spellings.filter("is_slip"), ["phrase"], "inner"),
        term_counts,
        _ENCOUNTER_TERM_KEY,
    )
    rank_order = [F.desc_nulls_last("own_uses"), F.desc("term_uses"), "term"]
    return (
        first_per_group(candidates, ["encounter_id", "phrase"], rank_order)
        .transform(lookup, vocabulary(terms), ["term"], "inner")
        .select("encounter_id", "phrase", F.struct("kind", "term"))
        .toDF(*_ENCOUNTER_TERM_KEY, "meant")
    )


def righted_mentions(
    annotated: DataFrame, spellings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return ``term_mentions`` with misspellings corrected and flagged as ``misspelt``.

    ``annotated`` is the materialized output of ``annotate_with_misspellings``. Ties between equally
    close terms are broken by the number of correctly spelled occurrences in the encounter, then
    across the site, then alphabetically.
    """
    mentions = materialize(term_mentions(annotated))
    corrected_columns = {
        name: F.coalesce(f"meant.{name}", name) for name in ("kind", "term")
    }
    return (
        lookup(
            mentions,
            _resolve_misspellings(mentions, spellings, terms),
            _ENCOUNTER_TERM_KEY,
        )
        .withColumns(corrected_columns | {"misspelt": F.col("meant").isNotNull()})
        .drop("meant")
    )


def compare_with_exact_findings(
    annotated: DataFrame, corrected_mentions: DataFrame
) -> DataFrame:
    """Return the findings of ``corrected_mentions`` with their exact-match ``exact_category``.

    ``exact_category`` is null for findings that exact matching misses. ``category`` and subsequent
    columns are null for those that only exact matching finds, as part of a longer, misspelled term.
    """
    join_keys = ["encounter_id", "kind", "term"]
    exact_annotated = annotated.withColumn(
        "hits", F.filter("hits", lambda hit: hit.is_slip.isNull())
    )
    exact, fuzzy = (
        categorize_findings(mentions).withColumn("kind", category_kind())
        for mentions in (term_mentions(exact_annotated), corrected_mentions)
    )
    return exact.select(*join_keys, F.col("category").alias("exact_category")).join(
        fuzzy, join_keys, "full"
    )
