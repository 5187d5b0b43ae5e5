"""Fuzzy matching of misspelt terms in free text, including split or merged words.

Comparing every word sequence with every term would cost far more than scanning the text. Instead,
the site's distinct spellings are collected first:

1. A deletion index identifies the distinct words that could start or end a term.
2. Only word sequences in the facts that start and end with such words become candidate *spans*.
3. The same index finds candidate terms for each distinct span, and edit distances are computed.

The spellings are then added to the vocabulary, and facts are matched against both as usual.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.spans import deletion_variants, excerpt, locate_matches
from chartloom.functions.text import words
from chartloom.functions.word_arrays import spelled, split_words
from chartloom.operators import terms as exact
from chartloom.operators.skew import first_per_group, lookup
from chartloom.sources.scratch import materialize

MAX_EDITS = 1
# Shorter terms require an exact match because they are too close to ordinary words.
MIN_TERM_LENGTH = 8


def _fuzzy_join(
    found_df: DataFrame, known_df: DataFrame, max_edits: int, *keys: str
) -> DataFrame:
    """Join ``found`` to ``known`` strings within ``max_edits``. May return duplicate pairs."""
    sides = (
        df.withColumn("residue", F.explode(deletion_variants(column, max_edits)))
        for df, column in ((found_df, "found"), (known_df, "known"))
    )
    pairs = lookup(*sides, [*keys, "residue"], "inner")
    return pairs.withColumn("edits", F.levenshtein("found", "known")).filter(
        f"edits <= {max_edits}"
    )


def _explode_both_directions(column: str) -> Column:
    """Emit the text (``opens`` true) and its reverse (false) as rows, each ending in a space."""
    forwards, backwards = (
        F.concat(text, F.lit(" ")) for text in (column, F.reverse(column))
    )
    return F.stack(F.lit(2), F.lit(True), forwards, F.lit(False), backwards)


def _extract_fact_words(facts: DataFrame) -> DataFrame:
    """Return each ``word`` in the facts, deduplicated within each Arrow batch only."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distinct_words = split_words(batch["text"]).flatten().unique()
            yield pa.record_batch({"word": distinct_words.cast(pa.string())})

    return facts.select(spelled("fact").alias("text")).mapInArrow(
        extract_distinct_words, "word string"
    )


def _match_boundary_words(
    distinct_words: DataFrame, terms: DataFrame, max_edits: int
) -> DataFrame:
    """Return the minimum ``edits`` to start or end a span, per word ``slot`` and span ``length``.

    The edit distance from a span's first word and trailing space to the closest prefix of a term is
    a lower bound on the distance from the span to the term. Each edit can add or remove one space.
    """
    prefixes = (
        terms.select(
            _explode_both_directions("term").alias("opens", "text"),
            F.size(F.split("term", " ")).alias("words"),
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumn("known", F.left("text", "cut"))
        .filter(F.regexp_count("known", F.lit(" ")) <= max_edits + 1)
        .groupBy("opens", "known")
        .agg(F.min("words").alias("fewest"), F.max("words").alias("most"))
    )
    min_length = F.greatest(F.col("fewest") - max_edits, F.lit(1))
    candidates = distinct_words.select(
        "word", _explode_both_directions("word").alias("opens", "found")
    )
    return (
        _fuzzy_join(candidates, prefixes, max_edits, "opens")
        .withColumn(
            "length", F.explode(F.sequence(min_length, F.col("most") + max_edits))
        )
        .groupBy("opens", exact.slot("word").alias("slot"), "length")
        .agg(F.min("edits").alias("edits"))
    )


def _spans(fact_words: DataFrame, boundaries: DataFrame, max_edits: int) -> DataFrame:
    """Return candidate spans whose first and last words could match a term.

    ``boundaries`` is safe to broadcast because the number of slots bounds its size.
    """
    starts, ends = (
        F.broadcast(
            boundaries.filter(condition).select(
                "slot", "length", F.col("edits").alias(name)
            )
        )
        for condition, name in (("opens", "opening"), ("NOT opens", "closing"))
    )
    length = F.col("length")
    # In a span of one or two words, the same edit may be counted at both ends.
    within_edit_limit = (length <= 2) | (
        F.col("opening") + F.col("closing") <= max_edits
    )
    return (
        fact_words.withColumn("slot", exact.slot("word"))
        .join(starts, "slot")
        .filter(F.col("index") + length <= F.size("words"))
        .withColumn("slot", exact.slot(F.get("words", F.col("index") + length - 1)))
        .join(ends, ["slot", "length"])
        .filter(within_edit_limit)
        .select(
            F.array_join(F.slice("words", F.col("index") + 1, length), " ").alias(
                "found"
            )
        )
    )


def find_nearest_terms(
    facts: DataFrame, terms: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each misspelt ``phrase`` in the facts to every ``term`` with the fewest ``edits``.

    Both must have the same digits, since type 1 is not a typo for type 2. ``uses`` and ``term_uses``
    count occurrences of the phrase and the term. The facts are scanned twice but never shuffled.
    """

    def extract_digits(column: str) -> Column:
        return F.regexp_replace(column, "[^0-9]+", "")

    vocabulary = exact.vocabulary(terms).select("term").distinct()
    fuzzy_terms = materialize(vocabulary.filter(F.length("term") >= MIN_TERM_LENGTH))
    max_length = (fuzzy_terms.agg(F.max(F.length("term"))).first()[0] or 0) + max_edits
    fact_words = facts.select(words("fact").alias("words")).select(
        "words", F.posexplode_outer("words").alias("index", "word")
    )
    distinct_words = (
        _extract_fact_words(facts).filter(F.length("word") <= max_length).distinct()
    )
    boundaries = materialize(
        _match_boundary_words(distinct_words, fuzzy_terms, max_edits)
    )
    spans = _spans(fact_words, boundaries, max_edits).filter(
        F.length("found") <= max_length
    )
    span_counts = materialize(spans.groupBy("found").agg(F.count("*").alias("uses")))
    unmatched_spans = span_counts.join(
        vocabulary, F.col("found") == F.col("term"), "left_anti"
    )
    return (
        _fuzzy_join(unmatched_spans, fuzzy_terms.toDF("known"), max_edits)
        .filter(extract_digits("found") == extract_digits("known"))
        .selectExpr("found AS phrase", "known AS term", "edits", "uses")
        .distinct()
        .withColumn("fewest", F.min("edits").over(Window.partitionBy("phrase")))
        .filter("edits = fewest")
        .join(span_counts.toDF("term", "term_uses"), "term", "left")
        .select(
            "phrase",
            "term",
            "edits",
            "uses",
            F.zeroifnull("term_uses").alias("term_uses"),
        )
    )


def find_misspellings(
    facts: DataFrame, terms: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return one ``find_nearest_terms`` match per phrase, keeping the term that sorts first."""
    return first_per_group(
        find_nearest_terms(facts, terms, max_edits), ["phrase"], ["term"]
    )


def annotate_facts_fuzzy(
    facts: DataFrame, lexicon: DataFrame, misspellings: DataFrame
) -> DataFrame:
    """Run ``annotate_facts`` with misspellings in the lexicon. Hits gain ``term`` and ``edits``."""
    exact_entries = lexicon.withColumns({"term": F.col("phrase"), "edits": F.lit(0)})
    term_kinds = exact_entries.dropna(subset="kind").drop("phrase", "edits")
    fuzzy_entries = misspellings.select("phrase", "term", "edits").join(
        term_kinds, "term"
    )
    return exact.annotate_facts(facts, exact_entries.unionByName(fuzzy_entries))


def misspelt_mentions(annotated: DataFrame) -> DataFrame:
    """Return the fuzzy matches in annotated facts, with their original text as ``written``.

    ``annotated`` should be the materialized output of ``annotate_facts_fuzzy``. ``is_new`` is true
    if the encounter has no exact match with the same kind, term and assertion.
    """

    def build_mention(locations: Column, match: Column) -> Column:
        *offsets, original_text = excerpt(
            locations, match["word_no"], match["end"] - match["word_no"]
        )
        fields = (match[name].alias(name) for name in ("word_no", "kind", "term"))
        edits = match["edits"].alias("edits")
        return F.struct(
            *fields,
            exact.assertion(match),
            edits,
            *offsets,
            original_text.alias("written"),
        )

    fuzzy_matches = F.filter(
        exact.select_longest_matches(F.col("hits")), lambda match: match["edits"] > 0
    )
    mentions = bind(
        locate_matches("fact"),
        lambda locs: F.transform(fuzzy_matches, lambda m: build_mention(locs, m)),
    )
    fuzzy_mentions = annotated.filter(F.array_max("hits.edits") > 0).select(
        "encounter_id", "place", F.inline(mentions)
    )
    join_keys = ["encounter_id", "kind", "term", "assertion"]
    exact_hits = annotated.withColumn(
        "hits", F.filter("hits", lambda hit: hit["edits"] == 0)
    )
    exact_mentions = (
        exact.term_mentions(exact_hits)
        .select(*join_keys, F.lit(False).alias("is_new"))
        .distinct()
    )
    return lookup(fuzzy_mentions, exact_mentions, join_keys).fillna({"is_new": True})
