"""Match failed statements to their source facts, classify the errors and correct the timeline.

A *claim* is a tokenized statement, deduplicated per encounter and day. It matches a contiguous span
of a fact's tokens either exactly, on any day, or on the stated day with edits to at most a third of
its tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.spans import fingerprint
from chartloom.functions.word_alignment import (
    best_alignments,
    trim_common_affixes,
    tokens,
)
from chartloom.operators.documents import (
    encounter_ids,
    filter_encounters,
    with_encounter,
    exclude_encounters,
)
from chartloom.operators.skew import (
    find_large_groups,
    lookup,
    number_within,
    repartition_across_cores,
)
from chartloom.operators.statements import DIRECT_CLAIMS
from chartloom.operators.terms import prefilter_by_hash
from chartloom.sources.scratch import materialize, materialize_all

TOKENS_PER_EDIT = 3
FAILED_VERDICTS = ("unsupported", "no_records")

_DAY_KEY = ["encounter_id", "day"]
_FACT_KEY = ["encounter_id", "fact_no"]
_POSTING_KEY = [*_DAY_KEY, "token"]
_FACTS_PER_BLOCK = 1000


def _repartition_facts(facts: DataFrame) -> DataFrame:
    """Repartition facts across all cores, since long stays skew a join on encounter."""
    return repartition_across_cores(
        facts, "encounter_id", F.ceil(F.col("fact_no") / _FACTS_PER_BLOCK)
    )


def _runs(facts: DataFrame) -> DataFrame:
    """Fingerprint each fact's token n-grams as ``wording``, for every n in its ``lengths``."""
    last_start = F.size("tokens") - F.col("length") + 1
    ngram_fingerprint = fingerprint(F.slice("tokens", "start", "length"))
    return (
        facts.withColumn("length", F.explode("lengths"))
        .filter(last_start > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(*_DAY_KEY, "fact_no", ngram_fingerprint.alias("wording"))
    )


def _find_exact_matches(claims: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the ``fact_no`` of the first fact containing each claim, preferring the stated day.

    This is an equi-join on n-gram fingerprints, limited to the lengths of an encounter's claims.
    Encounters with many claims have many lengths, so their n-grams are generated and prefiltered
    across all cores.
    """
    join_keys = ["encounter_id", "wording"]
    hashed_claims = claims.withColumn("wording", fingerprint("claim"))
    lengths = claims.groupBy("encounter_id").agg(
        F.collect_set("length").alias("lengths")
    )

    def with_lengths(df: DataFrame) -> DataFrame:
        return lookup(df, lengths, ["encounter_id"], "inner")

    large_encounters = find_large_groups(claims, ["encounter_id"], DIRECT_CLAIMS)
    ngrams = _runs(
        with_lengths(
            facts
            if large_encounters is None
            else exclude_encounters(facts, large_encounters)
        )
    )
    if large_encounters is not None:
        skewed_ngrams = _runs(
            _repartition_facts(with_lengths(filter_encounters(facts, large_encounters)))
        )
        ngrams = ngrams.union(
            prefilter_by_hash(
                skewed_ngrams,
                filter_encounters(hashed_claims, large_encounters),
                *join_keys,
            )
        )
    first_per_day = materialize(
        lookup(
            ngrams, hashed_claims.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys, "day")
        .agg(F.min("fact_no").alias("on_the_day"))
    )
    first_overall = first_per_day.groupBy(*join_keys).agg(
        F.min("on_the_day").alias("on_any_day")
    )
    joined = lookup(
        lookup(hashed_claims, first_per_day, [*join_keys, "day"]),
        first_overall,
        join_keys,
    )
    return joined.select(
        *claims.columns, F.coalesce("on_the_day", "on_any_day").alias("fact_no")
    )


def _explode_claim_tokens(claims: DataFrame) -> DataFrame:
    return claims.select("*", F.posexplode("claim").alias("index", "token")).drop(
        "claim"
    )


def _postings(claims: DataFrame, facts: DataFrame) -> DataFrame:
    """Build an inverted index from each claim ``token`` to its positions in that day's facts."""
    fact_tokens = facts.select(
        *_DAY_KEY, "fact_no", F.posexplode("tokens").alias("position", "token")
    )
    return lookup(
        fact_tokens,
        _explode_claim_tokens(claims).select(*_POSTING_KEY).distinct(),
        _POSTING_KEY,
        "left_semi",
    )


def _find_candidate_spans(claims: DataFrame, postings: DataFrame) -> DataFrame:
    """Find the spans of same-day facts that could contain a match for each claim.

    With ``k`` edits, at least one of any ``k + 1`` tokens is unchanged. The day's rarest tokens are
    used as seeds, and a match lies within ``k`` tokens of the position that a seed implies,
    regardless of the fact's length.
    """
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "index", "token")))
    seeds = (
        lookup(
            _explode_claim_tokens(claims),
            postings.groupBy(*_POSTING_KEY).count(),
            _POSTING_KEY,
        )
        .groupBy("claim_id", *_DAY_KEY, "length", "allowed")
        .agg(F.slice(by_rarity, 1, F.col("allowed") + 1).alias("seeds"))
        .select("claim_id", *_DAY_KEY, "length", "allowed", F.inline("seeds"))
    )
    start = F.col("position") - F.col("index")
    max_edits = F.col("allowed")
    return (
        lookup(postings, seeds, _POSTING_KEY, "inner")
        .groupBy(
            "claim_id",
            *_FACT_KEY,
            "length",
            "allowed",
            F.round(start / F.col("length")),
        )
        .agg(
            F.greatest(F.min(start) - max_edits, F.lit(0)).alias("from"),
            (F.max(start) + F.col("length") + max_edits).alias("until"),
        )
        .select("claim_id", *_FACT_KEY, "from", "until")
    )


def _find_best_alignments(
    claims: DataFrame, facts: DataFrame, postings: DataFrame
) -> DataFrame:
    """Find each claim's best alignment within its edit limit. Duplicate spans are aligned once."""
    span_tokens = F.slice("tokens", F.col("from") + 1, F.col("until") - F.col("from"))
    missing_token_count = F.size(F.array_except("claim", "stretch"))
    candidates = (
        lookup(_find_candidate_spans(claims, postings), facts, _FACT_KEY, "inner")
        .groupBy("claim_id", span_tokens.alias("stretch"))
        .agg(F.min(F.struct("fact_no", "from")).alias("first"))
        .transform(lookup, claims, ["claim_id"], "inner")
        .filter(missing_token_count <= F.col("allowed"))
    )
    alignment = F.col("run")
    sort_key = F.struct(
        alignment["edits"].alias("edits"),
        "first.fact_no",
        (-alignment["length"]).alias("longest_first"),
        (F.col("first.from") + alignment["start"]).alias("start"),
        F.slice("stretch", alignment["start"] + 1, alignment["length"]).alias("found"),
    )
    return (
        repartition_across_cores(candidates, "claim_id", "first")
        .withColumn("run", best_alignments("claim", "stretch"))
        .groupBy("claim_id", "allowed")
        .agg(F.min(sort_key).alias("best"))
        .filter(F.col("best.edits") <= F.col("allowed"))
        .select("claim_id", "best.fact_no", "best.edits", "best.found")
    )


def _find_fuzzy_matches(claims: DataFrame, facts: DataFrame) -> DataFrame:
    """Run ``_find_best_alignments`` with one edit, then retry unmatched claims at their full limit.

    One edit needs only two seeds, which are rare tokens. With more seeds, template boilerplate is
    included, and the claim would be aligned with every same-day fact that uses that template.
    """
    days = claims.select(*_DAY_KEY).distinct()
    facts = materialize(lookup(facts.drop("fact"), days, _DAY_KEY, "left_semi"))
    postings = materialize(_postings(claims, facts))
    one_edit_claims = claims.filter(F.col("allowed") > 0).withColumn(
        "allowed", F.lit(1)
    )
    one_edit_matches = materialize(
        _find_best_alignments(one_edit_claims, facts, postings)
    )
    unmatched = materialize(
        claims.filter(F.col("allowed") > 1).join(
            one_edit_matches, "claim_id", "left_anti"
        )
    )
    return one_edit_matches.union(_find_best_alignments(unmatched, facts, postings))


def _verdict() -> Column:
    stated_masked, documented_masked = (
        F.regexp_replace(name, "[0-9.]+", "#") for name in ("stated", "documented")
    )
    return (
        F.when(F.col("edits").isNull(), "no_match")
        .when(~F.col("day").eqNullSafe(F.col("stated_day")), "wrong_day")
        .when(F.col("edits") == 0, "punctuation")
        .when(stated_masked == documented_masked, "wrong_figure")
        .otherwise("wrong_words")
    )


def diagnose_failed_statements(
    failed: DataFrame, timeline: DataFrame, tokens_per_edit: int = TOKENS_PER_EDIT
) -> DataFrame:
    """Return each failed statement's best matching ``fact`` and its error type as ``verdict``.

    ``failed`` should be materialized. Matches are ranked by fewest edits, then stated day, first
    fact, longest span and earliest start. ``stated`` and ``documented`` hold the tokens that differ
    between the statement and the matched span.
    """
    if tokens_per_edit < 2:
        raise ValueError("tokens_per_edit must be 2 or more, or anything would fit")
    tokenized = failed.select(
        "statement_id",
        "encounter_id",
        "stated_day",
        tokens("statement_text").alias("claim"),
    ).withColumn("day", F.col("stated_day"))
    length = F.size("claim")
    claims, facts = materialize_all(
        with_encounter(tokenized)
        .filter(length > 0)
        .groupBy(*_DAY_KEY, "claim")
        .agg(F.min("statement_id").alias("claim_id"))
        .withColumns(
            {"length": length, "allowed": (length / tokens_per_edit).cast("int")}
        ),
        _repartition_facts(filter_encounters(timeline, encounter_ids(failed))).select(
            *_DAY_KEY, "fact_no", "fact", tokens("fact").alias("tokens")
        ),
    )
    exact_results = materialize(_find_exact_matches(claims, facts))
    exact_matches = exact_results.dropna(subset="fact_no").select(
        "claim_id", "fact_no", F.lit(0), "claim"
    )
    fuzzy_matches = _find_fuzzy_matches(
        exact_results.filter(F.col("fact_no").isNull()).drop("fact_no"), facts
    )
    matched_claims = claims.join(fuzzy_matches.union(exact_matches), "claim_id")
    token_diff = F.when(
        F.col("found").isNotNull(), trim_common_affixes(F.col("claim"), F.col("found"))
    )
    return (
        lookup(tokenized, matched_claims, [*_DAY_KEY, "claim"])
        .drop("day")
        .transform(lookup, facts, _FACT_KEY)
        .withColumns({"stated": token_diff[0], "documented": token_diff[1]})
        .select(
            *("statement_id", "encounter_id", _verdict().alias("verdict"), "edits"),
            *("stated", "documented", "fact_no", "day", "fact"),
        )
    )


def correct_statements(verified: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Return every verified statement with its final ``verdict``, ``day`` and ``fact``.

    Supported statements are unchanged, and matched ones are replaced by their source fact. Blank
    and unmatched statements have a null ``fact``.
    """
    is_supported = F.col("verdict") == "supported"
    corrections = diagnosed.select(
        "statement_id", F.col("verdict").alias("explanation"), "day", "fact"
    )
    return verified.join(corrections, "statement_id", "left").select(
        *("statement_id", "encounter_id", "stated_day", "statement_text"),
        F.coalesce("explanation", "verdict").alias("verdict"),
        F.when(is_supported, F.col("stated_day")).otherwise(F.col("day")).alias("day"),
        F.when(is_supported, F.col("statement_text"))
        .otherwise(F.col("fact"))
        .alias("fact"),
    )


def build_corrected_timeline(corrected: DataFrame) -> DataFrame:
    """Deduplicate facts per encounter and day, and assign ``fact_no`` by day, then draft order."""
    facts = corrected.groupBy(*_DAY_KEY, "fact").agg(
        F.min("statement_id").alias("statement_id")
    )
    order_by = [F.asc_nulls_last("day"), "statement_id"]
    return number_within(facts, ["encounter_id"], order_by, "fact_no")
