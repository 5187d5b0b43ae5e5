"""Find vocabulary terms and cue phrases in facts by joining word n-grams to the vocabulary."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import phrase, words
from chartloom.functions.word_arrays import PhraseTrie, listed, spelled
from chartloom.operators.skew import lookup
from chartloom.operators.timeline import FACT_KEY

# Qualifiers that a cue can apply to the terms after it, highest precedence first.
QUALIFIERS = ("negated", "uncertain", "historical")

_LONG_FACT_BYTES = 500
# Sentinel token that cannot collide with a real word.
_CARRIER_TOKEN = "#"
_PREFILTER_BUCKETS = 1 << 18
# Maximum number of phrases to send to every task; larger lexicons always use a join.
_LISTED_PHRASES = 500_000


def vocabulary(terms: DataFrame) -> DataFrame:
    """Return the distinct ``term`` and ``kind`` pairs, with terms normalized to lowercase words."""
    normalized = terms.select(phrase("term").alias("term"), "kind")
    return normalized.filter(F.col("term") != "").distinct()


def lexicon(terms: DataFrame, cues: DataFrame) -> DataFrame:
    """Return each ``phrase`` to match, with its ``kind`` (for terms) or ``meaning`` (for cues)."""
    entries = terms.select(phrase("term").alias("phrase"), "kind").unionByName(
        cues.select(phrase("cue").alias("phrase"), "meaning"), allowMissingColumns=True
    )
    return entries.filter(F.col("phrase") != "")


def filter_qualifier_cues(cues: DataFrame) -> DataFrame:
    """Keep the cues that qualify terms, dropping those that only route facts to summary sections."""
    return cues.filter(F.col("meaning").isin(*QUALIFIERS))


def _explode_fact_words(facts: DataFrame) -> DataFrame:
    """Explode facts into one row per word, with its ``index`` in the fact's ``words``.

    Unpunctuated text can produce one huge fact with thousands of hits, and must not be copied to
    each hit. Long facts are keyed by a digest, and only an appended sentinel token carries the
    original ``long_text``.
    """
    is_long = F.octet_length("fact") > _LONG_FACT_BYTES
    fact_words = F.when(
        is_long, F.concat(words("fact"), F.lit([_CARRIER_TOKEN]))
    ).otherwise(words("fact"))
    digest = F.concat(F.lit("\n"), F.sha2("fact", 256))
    return (
        facts.withColumns(
            {
                "words": fact_words,
                "long_text": F.when(is_long, F.col("fact")),
                "fact": F.when(is_long, digest).otherwise(F.col("fact")),
            }
        )
        .select("*", F.posexplode_outer("words").alias("index", "word"))
        .withColumn(
            "long_text", F.when(F.col("word") == _CARRIER_TOKEN, F.col("long_text"))
        )
    )


def slot(word: Column | str) -> Column:
    """Hash into a fixed number of buckets, so that bucket tables stay small for any vocabulary."""
    return F.pmod(F.hash(word), F.lit(_PREFILTER_BUCKETS))


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys are in ``keys_df``, plus hash collisions, without shuffling ``df``."""
    bucket = slot(F.struct(*keys))
    target_buckets = keys_df.select(bucket.alias("_slot")).distinct()
    return df.join(F.broadcast(target_buckets), bucket == F.col("_slot"), "left_semi")


def _find_phrase_hits(facts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per occurrence of a phrase in a fact.

    An n-gram is built only if a phrase of that length starts with the current word. First words
    are hashed into a fixed number of buckets, which bounds the broadcast size for any vocabulary;
    a collision only builds an extra n-gram that matches nothing.
    """
    sentinel = phrases.sparkSession.range(0, 1, 1, 1).select(
        F.lit(_CARRIER_TOKEN).alias("phrase")
    )
    phrases = phrases.unionByName(sentinel, allowMissingColumns=True)
    phrase_words = F.split("phrase", " ")
    first_word_buckets = phrases.select(
        slot(phrase_words[0]).alias("slot"), F.size(phrase_words).alias("length")
    )
    word_no = (F.col("index") + 1).alias("word_no")
    ngram = F.array_join(F.slice("words", word_no, F.col("length")), " ")
    return (
        _explode_fact_words(facts)
        .join(F.broadcast(first_word_buckets.distinct()), slot("word") == F.col("slot"))
        .filter(F.col("index") + F.col("length") <= F.size("words"))
        .select(*facts.columns, "long_text", word_no, "length", ngram.alias("phrase"))
        .join(phrases, "phrase")
    )


def select_longest_matches(hits: Column) -> Column:
    """Select the leftmost-longest non-overlapping matches from ``hits``.

    A term with several kinds has one hit per kind, and all are kept. The accumulator builds a mask
    of one character per hit, since appending to an array of hits would copy it at every step.
    """

    def make_state(start: Column, end: Column, mask: Column) -> Column:
        return F.struct(start.alias("word_no"), end.alias("end"), mask.alias("notes"))

    def update_state(acc: Column, hit: Column) -> Column:
        is_same_span = (hit["word_no"] == acc["word_no"]) & (hit["end"] == acc["end"])
        keep_state = make_state(
            hit["word_no"], hit["end"], F.concat(acc["notes"], F.lit("+"))
        )
        skip_state = make_state(
            acc["word_no"], acc["end"], F.concat(acc["notes"], F.lit("-"))
        )
        return F.when(
            is_same_span | (hit["word_no"] >= acc["end"]), keep_state
        ).otherwise(skip_state)

    final_state = F.aggregate(
        hits, make_state(F.lit(0), F.lit(0), F.lit("")), update_state
    )
    selected_hits = bind(
        F.split(final_state["notes"], ""),
        lambda mask: F.filter(hits, lambda _, index: mask[index] == "+"),
    )
    return F.when(F.size(hits) < 2, hits).otherwise(selected_hits)


def _annotate_map_side(facts: DataFrame, phrases: DataFrame) -> DataFrame | None:
    """Annotate facts without shuffling them, or return ``None`` if the lexicon is too large."""
    entry = F.when(
        F.col("kind").isNotNull(), F.struct(*phrases.drop("meaning").columns)
    )
    grouped = phrases.dropna(subset="phrase").groupBy("phrase")
    entries_by_phrase = grouped.agg(
        F.sort_array(F.collect_set(entry)).alias("terms"),
        F.collect_set("meaning").alias("cues"),
    )
    table = entries_by_phrase.limit(_LISTED_PHRASES + 1).toArrow()
    if table.num_rows > _LISTED_PHRASES:
        return None
    phrase_texts, terms, cues = (column.combine_chunks() for column in table.columns)
    trie = PhraseTrie(phrase_texts)
    fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in phrases.drop("meaning").dtypes
    )

    @F.arrow_udf(f"""array<struct<
            hits: array<struct<word_no: int, longest_first: int, end: int, {fields}>>,
            meanings: array<string>,
            applies: struct<{", ".join(f"{name}: int" for name in QUALIFIERS)}>>>""")
    def annotate_batch(texts: pa.Array) -> pa.Array:
        row_indices, word_nos, lengths, phrase_indices = trie.find(texts)
        matched_rows, group_ids = np.unique(row_indices, return_inverse=True)
        ends, entries, meanings = (
            word_nos + lengths,
            terms.take(phrase_indices),
            cues.take(phrase_indices),
        )
        hit_indices, cue_indices = (
            lists.value_parent_indices().to_numpy() for lists in (entries, meanings)
        )
        entries, meanings = entries.flatten(), meanings.flatten()
        hits = pa.StructArray.from_arrays(
            [
                word_nos[hit_indices],
                -lengths[hit_indices],
                ends[hit_indices],
                *entries.flatten(),
            ],
            ["word_no", "longest_first", "end", *entries.type.names],
        )

        def find_scope_start(qualifier: str) -> pa.Array:
            indices = cue_indices[np.asarray(pc.equal(meanings, qualifier))]
            sentinel = np.iinfo(np.int32).max
            scope_starts = np.full(len(matched_rows), sentinel, np.int32)
            np.minimum.at(scope_starts, group_ids[indices], ends[indices])
            return pa.array(scope_starts, mask=scope_starts == sentinel)

        columns = {
            "hits": listed(hits, group_ids[hit_indices], len(matched_rows)),
            "meanings": listed(meanings, group_ids[cue_indices], len(matched_rows)),
            "applies": pa.StructArray.from_arrays(
                list(map(find_scope_start, QUALIFIERS)), QUALIFIERS
            ),
        }
        return listed(
            pa.record_batch(columns).to_struct_array(), matched_rows, len(texts)
        )

    annotated = facts.select("*", F.inline(annotate_batch(spelled("fact"))))
    return annotated.withColumn("meanings", F.array_distinct("meanings"))


def annotate_facts(
    facts: DataFrame,
    phrases: DataFrame,
    by: Sequence[str] = FACT_KEY,
    least: Sequence[str] = ("place", "timestamp"),
    distinct: bool = False,
) -> DataFrame:
    """Annotate the facts that contain a ``lexicon`` phrase, deduplicated on the ``by`` columns.

    Each row has the minimum of each ``least`` column across its duplicates, the term ``hits``, the
    cue ``meanings``, and the word position from which each qualifier ``applies``. Matching runs
    before the shuffle, so unmatched facts are never shuffled, and duplicate facts yield identical
    hits that are combined map-side. Facts that are already ``distinct``, such as those of a
    timeline, need no shuffle as long as the lexicon is small enough to send to every task.
    """
    facts = facts.select(*by, *least)
    if distinct and (annotated := _annotate_map_side(facts, phrases)) is not None:
        return annotated
    end = F.col("word_no") + F.col("length")
    longest_first = (-F.col("length")).alias("longest_first")
    hit = F.struct(
        "word_no", longest_first, end.alias("end"), *phrases.drop("meaning").columns
    )
    scope_starts = (
        F.min(F.when(F.col("meaning") == name, end)).alias(name) for name in QUALIFIERS
    )
    return (
        _find_phrase_hits(facts, phrases)
        .groupBy(*by)
        .agg(
            *(F.min(column).alias(column) for column in least),
            F.sort_array(F.collect_set(F.when(F.col("kind").isNotNull(), hit))).alias(
                "hits"
            ),
            F.collect_set("meaning").alias("meanings"),
            F.struct(*scope_starts).alias("applies"),
            F.max("long_text").alias("long_text"),
        )
        .withColumn("fact", F.coalesce("long_text", "fact"))
        .drop("long_text")
    )


def assertion(match: Column) -> Column:
    """Return the assertion status of a match, based on the cues in its annotated fact."""
    qualifiers = (
        F.when(match["word_no"] >= F.col("applies")[name], name) for name in QUALIFIERS
    )
    return F.coalesce(*qualifiers, F.lit("affirmed")).alias("assertion")


def with_term_matches(df: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """Add the term ``matches`` in ``column``, matching each distinct text once as a single fact."""
    texts = df.select(F.col(column).alias("fact")).distinct()
    null_meaning = F.lit(None).cast("string").alias("meaning")
    phrases = vocabulary(terms).select(
        F.col("term").alias("phrase"), "kind", null_meaning
    )
    matched = annotate_facts(texts, phrases, ["fact"], []).select(
        F.col("fact").alias(column),
        select_longest_matches(F.col("hits")).alias("matches"),
    )
    return lookup(df, matched, [column]).withColumn(
        "matches", F.coalesce("matches", F.array())
    )


def term_mentions(annotated: DataFrame) -> DataFrame:
    """Return one row per term match and kind, with the ``assertion`` set by preceding cues.

    ``quote`` is the fact's text, or null if the same kind, term and assertion occurred earlier in
    that fact.
    """

    def build_mention(match: Column) -> Column:
        term = match["phrase"].alias("term")
        return F.struct(match["kind"].alias("kind"), term, assertion(match))

    is_first_occurrence = (
        F.array_position("sayings", F.col("saying")) == F.col("index") + 1
    )
    return (
        annotated.filter(F.size("hits") > 0)
        .withColumn("matches", select_longest_matches(F.col("hits")))
        .withColumn("sayings", F.transform("matches", build_mention))
        .select("*", F.posexplode_outer("sayings").alias("index", "saying"))
        .select(
            *annotated.drop("fact", "hits", "meanings", "applies").columns,
            F.col("matches")[F.col("index")]["word_no"].alias("word_no"),
            "saying.*",
            F.when(is_first_occurrence, F.col("fact")).alias("quote"),
        )
    )


def affirmed(mentions: DataFrame) -> DataFrame:
    """Return the mentions that are not negated, uncertain or historical."""
    return mentions.filter(F.col("assertion") == "affirmed")


def find_conflicting_assertions(mentions: DataFrame) -> DataFrame:
    """Find terms that are affirmed and also negated or uncertain within the same encounter."""
    term_key = ["encounter_id", "kind", "term"]
    assertion_types = ("affirmed", "negated", "uncertain")
    is_dated = F.col("day").isNotNull()
    daily_counts = (
        mentions.filter(F.col("assertion").isin(*assertion_types))
        .groupBy(*term_key, "day")
        .agg(
            *(
                F.count_if(F.col("assertion") == name).alias(name)
                for name in assertion_types
            ),
            F.max_by("assertion", F.struct("place", "word_no")).alias("last_assertion"),
        )
    )
    is_conflict_day = is_dated & (F.col("affirmed") > 0) & (F.col("negated") > 0)
    return (
        daily_counts.groupBy(*term_key)
        .agg(
            *(F.sum(name).alias(name) for name in assertion_types),
            F.count_if(is_conflict_day).alias("conflict_days"),
            F.max_by("last_assertion", "day").alias("last_assertion"),
            F.max("day").alias("last_day"),
        )
        .filter((F.col("affirmed") > 0) & (F.col("negated") + F.col("uncertain") > 0))
    )
