"""Discover out-of-vocabulary diagnoses and procedures from their context.

Edit distance cannot link a known term to a new illness or a site-specific name, but a site uses
both in the same contexts, such as "diagnosed with ...". A fact is tokenized into *units*: its terms
and its remaining words. A *frame* is two units of left context and one unit of right context.

1. Collect the frames that occur around several distinct terms.
2. Extract the *fillers*, the spans inside them. A frame is reliable if most fillers are terms.
3. Propose the unknown fillers of reliable frames, and accept those that occur in several frames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import words
from chartloom.operators.skew import (
    first_per_group,
    lookup,
    salted_join,
    salts,
    with_salt,
)
from chartloom.operators.terms import (
    annotate_facts,
    select_longest_matches,
    slot,
    vocabulary,
)
from chartloom.sources.scratch import materialize

# Minimum distinct terms per frame, and their minimum percentage of its distinct fillers.
MIN_FRAME_TERMS = 5
MIN_LISTED_PERCENT = 60
# A proposal must occur in at least this many reliable frames to be accepted.
MIN_FRAMES = 2
# A prefix of at least this many known terms, such as "severe", indicates a truncated sentence.
FRAGMENT_TERMS = 10
# Maximum number of units between a frame's left and right context.
FRAME_WIDTH = 7

FRAME_KEY = ["before", "behind"]

_FACT_KEY = ["encounter_id", "place"]
# Frame placeholders for terms, numbers and fact boundaries. No word contains these characters.
_TERM, _NUMBER, _START, _END = "*", "#", "^", "$"


def _with_units(facts: DataFrame) -> DataFrame:
    """Tokenize facts into ``units`` with terms marked, and masked, boundary-padded ``shapes``."""
    matches = F.col("matches")

    def build_units(tokens: Column) -> Column:
        def slice_unmatched(index: Column, stop: Column) -> Column:
            start = F.coalesce(F.get(matches, index - 1)["end"], F.lit(1))
            return F.slice(tokens, start, stop - start)

        def build_match_units(match: Column, index: Column) -> Column:
            marked_term = F.concat(F.lit(_TERM), match["phrase"])
            return F.array_append(slice_unmatched(index, match["word_no"]), marked_term)

        trailing_tokens = slice_unmatched(F.size(matches), F.size(tokens) + 1)
        marked_units = F.concat(
            F.flatten(F.transform(matches, build_match_units)), trailing_tokens
        )
        return F.when(matches.isNull(), tokens).otherwise(marked_units)

    # Mask a fact's units as a single string, which is far cheaper than masking each unit.
    line = F.concat_ws("\t", F.lit(_START), F.lit(_START), "units", F.lit(_END))
    masked = F.when(matches.isNull(), line).otherwise(
        F.regexp_replace(line, r"\*[^\t]*", _TERM)
    )
    shapes = F.split(F.regexp_replace(masked, "[0-9]+", _NUMBER), "\t")
    tokenized = facts.withColumn("units", bind(words("fact"), build_units))
    return tokenized.select(*_FACT_KEY, "units", shapes.alias("shapes"))


def _explode_units(facts: DataFrame) -> DataFrame:
    """Explode facts to one row per ``unit``, with its ``index`` and left context (``before``)."""
    left_context = F.concat_ws(
        " ", *(F.get("shapes", F.col("index") + n) for n in range(2))
    )
    exploded = _with_units(facts).select(
        "*", F.posexplode_outer("units").alias("index", "unit")
    )
    return exploded.withColumn("before", left_context)


def _right_context(length: Column | int) -> Column:
    return F.get("shapes", F.col("index") + 2 + length).alias("behind")


def _find_term_frames(matched_facts: DataFrame, min_terms: int) -> DataFrame:
    terms = _explode_units(matched_facts).filter(F.col("unit").startswith(_TERM))
    term_counts = (
        terms.select("before", _right_context(1), "unit")
        .distinct()
        .groupBy(FRAME_KEY)
        .count()
    )
    return term_counts.filter(F.col("count") >= min_terms).select(FRAME_KEY)


def _match_frames(facts: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the unit spans that fill a frame, prefiltered by two bounded broadcast slot tables."""

    def prefilter(df: DataFrame, *context_cols: str) -> DataFrame:
        context_slot = slot(F.struct(*context_cols))
        slots = frames.select(context_slot.alias("slot")).distinct()
        return df.join(F.broadcast(slots), context_slot == F.col("slot"), "left_semi")

    length = F.col("length")
    spans = (
        prefilter(_explode_units(facts), "before")
        .withColumn("length", F.explode(F.lit(list(range(1, FRAME_WIDTH + 1)))))
        .withColumn("behind", _right_context(length))
    )
    filler = F.array_join(F.slice("units", F.col("index") + 1, length), " ")
    candidates = prefilter(spans, *FRAME_KEY).select(
        *_FACT_KEY,
        *FRAME_KEY,
        "index",
        (F.col("index") + length).alias("end"),
        F.replace(filler, F.lit(_TERM)).alias("term"),
        ((length == 1) & F.col("unit").startswith(_TERM)).alias("listed"),
    )
    return lookup(candidates, frames, FRAME_KEY, "left_semi")


def extract_frame_fillers(
    facts: DataFrame, terms: DataFrame, min_terms: int = MIN_FRAME_TERMS
) -> DataFrame:
    """Extract a materialized timeline's frame fillers as ``term``, flagged ``listed`` if known.

    Only the innermost frame counts, so "history of gout since 2019" yields "gout" even though
    other facts end right after the term. The facts are shuffled once, on a unique key.
    """
    phrases = vocabulary(terms).selectExpr(
        "term AS phrase", "'term' AS kind", "'' AS meaning"
    )
    annotated = annotate_facts(
        facts, phrases.distinct(), least=["place"], distinct=True
    )
    matched_facts = materialize(
        annotated.filter(F.size("hits") > 0).select(
            *_FACT_KEY, "fact", select_longest_matches(F.col("hits")).alias("matches")
        )
    )
    frames = materialize(_find_term_frames(matched_facts, min_terms))
    all_facts = facts.select(*_FACT_KEY, "fact").join(
        matched_facts.drop("fact"), _FACT_KEY, "left"
    )
    span_window = Window.partitionBy(_FACT_KEY).orderBy(F.desc("index"), "end")
    nearest_end = F.min("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _match_frames(all_facts, frames)
        .withColumn("nearest_end", nearest_end)
        .filter("nearest_end IS NULL OR nearest_end > end")
        .select(*_FACT_KEY, *FRAME_KEY, "term", "listed")
    )


def evaluate_frames(
    fillers: DataFrame, terms: DataFrame, min_percent: int = MIN_LISTED_PERCENT
) -> DataFrame:
    """Count each frame's distinct ``fillers`` and ``listed`` terms, and flag it if ``reliable``.

    A frame's ``kind`` is the most common kind among its terms, with ties broken alphabetically.
    """
    distinct_fillers = fillers.select(*FRAME_KEY, "term", "listed").distinct()
    filler_counts = distinct_fillers.groupBy(FRAME_KEY).agg(
        F.count("*").alias("fillers"), F.count_if("listed").alias("listed")
    )
    kind_counts = (
        lookup(distinct_fillers, vocabulary(terms), ["term"], "inner")
        .groupBy(*FRAME_KEY, "kind")
        .count()
    )
    kinds = first_per_group(kind_counts, FRAME_KEY, [F.desc("count"), "kind"]).drop(
        "count"
    )
    is_reliable = 100 * F.col("listed") >= min_percent * F.col("fillers")
    return kinds.join(filler_counts, FRAME_KEY).withColumn("reliable", is_reliable)


def propose_terms(fillers: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the unlisted fillers of reliable frames, with support counts and first occurrence.

    A proposal takes its frames' most common ``kind``, with ties broken alphabetically. A repeated
    sentence adds ``mentions`` but no ``frames``, so duplicate text cannot get a proposal accepted.
    """
    unlisted = with_salt(fillers.filter("NOT listed"), "place")
    frame_salts = unlisted.groupBy(FRAME_KEY).agg(salts())
    reliable_frames = (
        frames.filter("reliable")
        .select(*FRAME_KEY, "kind")
        .join(frame_salts, FRAME_KEY)
    )
    proposed = salted_join(unlisted, reliable_frames, FRAME_KEY)
    support = proposed.groupBy("term").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.min(F.struct(*_FACT_KEY)).alias("first"),
    )
    kind_counts = (
        proposed.select("term", "kind", *FRAME_KEY)
        .distinct()
        .groupBy("term", "kind")
        .count()
    )
    kinds = kind_counts.groupBy("term").agg(
        F.min_by("kind", F.struct(-F.col("count"), "kind")).alias("kind"),
        F.sum("count").alias("frames"),
    )
    return kinds.join(support, "term").select("*", "first.*").drop("first")


def _find_term_fragments(lexicon: DataFrame) -> DataFrame:
    phrases = lexicon.dropna(subset="kind").select("phrase").distinct()
    lengths = F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " "))))
    prefix = F.array_join(F.slice(F.split("phrase", " "), 1, "length"), " ").alias(
        "term"
    )
    prefix_counts = phrases.withColumn("length", lengths).groupBy(prefix).count()
    return prefix_counts.filter(F.col("count") >= FRAGMENT_TERMS).selectExpr(
        "term", "true AS is_fragment"
    )


def classify_proposals(
    proposals: DataFrame,
    lexicon: DataFrame,
    spellings: DataFrame,
    min_frames: int = MIN_FRAMES,
) -> DataFrame:
    """Add a ``verdict`` to the materialized proposals, and ``slip_for`` to the misspellings.

    A "slip" is a misspelling of a known term; ``slip_for`` is the alphabetically first such term.
    A "fragment" is a prefix of many terms. A "statement", such as "possible gout" or "gout and
    anaemia", contains a cue or several terms, which it would mask if it became a term itself.
    The rest are "accepted" if they occur in at least ``min_frames`` frames, otherwise "doubtful".
    """
    annotated = annotate_facts(
        proposals.selectExpr("term AS fact"), lexicon, ["fact"], []
    )
    has_multiple_terms = (
        F.size(F.array_distinct(select_longest_matches(F.col("hits"))["word_no"])) > 1
    )
    statements = annotated.select(
        "fact", has_multiple_terms | (F.size("meanings") > 0)
    ).toDF("term", "states")
    misspellings = (
        spellings.filter("is_slip")
        .groupBy("phrase")
        .agg(F.min("term"))
        .toDF("term", "slip_for")
    )
    verdict = (
        F.when(F.col("slip_for").isNotNull(), "slip")
        .when(F.col("is_fragment"), "fragment")
        .when(F.col("states"), "statement")
        .when(F.col("frames") >= min_frames, "accepted")
        .otherwise("doubtful")
    )
    return (
        proposals.join(misspellings, "term", "left")
        .join(_find_term_fragments(lexicon), "term", "left")
        .join(statements, "term", "left")
        .select(*proposals.columns, verdict.alias("verdict"), "slip_for")
    )


def extend_lexicon(lexicon: DataFrame, classified_proposals: DataFrame) -> DataFrame:
    """Append the accepted proposals to the lexicon, setting ``is_slip`` to false only on them."""
    accepted = classified_proposals.filter("verdict = 'accepted'")
    new_entries = accepted.selectExpr("term AS phrase", "kind", "false AS is_slip")
    return lexicon.unionByName(new_entries, allowMissingColumns=True)
