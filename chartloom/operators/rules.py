"""Find the coding rules relevant to each encounter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numbers import quantized_sort_key
from chartloom.functions.text import sentences, word_set
from chartloom.operators.graphs import compute_transitive_closure
from chartloom.operators.skew import get_full_parallelism, lookup, top_n_per_group
from chartloom.operators.terms import annotate_facts, term_mentions
from chartloom.sources.scratch import materialize_all

RULES_PER_CASE = 5

_TIE_DECIMALS = 6


def relevant_rules(
    findings: DataFrame, rules: DataFrame, count: int = RULES_PER_CASE
) -> DataFrame:
    """Return each encounter's top rules, scored by the IDF of the words they share with its terms.

    An encounter's word set is bounded by the vocabulary. Scoring reuses the encounter partitioning,
    so the word-by-rule rows are aggregated without a shuffle as long as the rule index is small
    enough to broadcast.
    """
    rule_words = rules.select("rule_id", word_set("rule_text").alias("rule_words"))
    postings = rule_words.select("rule_id", F.explode("rule_words").alias("word"))
    rule_count = rules.agg(F.count("*")).scalar()
    inverted_index = (
        postings.groupBy("word")
        .agg(F.collect_list("rule_id").alias("rule_ids"))
        .withColumn("weight", F.ln(rule_count / F.size("rule_ids")))
    )
    case_words = F.array_distinct(F.flatten(F.collect_list(F.split("term", " "))))
    cases = (
        findings.repartition(get_full_parallelism(findings), "encounter_id")
        .groupBy("encounter_id")
        .agg(case_words.alias("case_words"))
    )
    scores = (
        cases.select("encounter_id", F.explode_outer("case_words").alias("word"))
        .transform(lookup, inverted_index, ["word"], "inner")
        .select("encounter_id", "weight", F.explode("rule_ids").alias("rule_id"))
        .groupBy("encounter_id", "rule_id")
        .agg(F.sum("weight").alias("score"))
        .filter(F.col("score") > 0)
    )
    order = [quantized_sort_key(F.col("score"), _TIE_DECIMALS).desc(), "rule_id"]
    top_rules = top_n_per_group(scores, ["encounter_id"], order, count)
    shared_words = F.array_intersect("rule_words", "case_words")
    return (
        top_rules.join(cases, "encounter_id")
        .join(rule_words, "rule_id")
        .select(
            "encounter_id",
            "rank",
            "rule_id",
            "score",
            shared_words.alias("shared_words"),
        )
    )


def resolve_rule_citations(rules: DataFrame) -> DataFrame:
    """Return the rules that each rule cites, directly or transitively."""
    edges = rules.select(
        F.col("rule_id").alias("source"), F.explode("see_also").alias("target")
    )
    return compute_transitive_closure(
        rules.select(F.col("rule_id").alias("node")), edges
    )


def compute_rule_closure(ranked_rules: DataFrame, citations: DataFrame) -> DataFrame:
    """Expand each encounter's rules to all cited rules, with the minimum depth and source rule."""
    reachable = ranked_rules.join(citations, F.col("rule_id") == F.col("source"))
    return reachable.groupBy("encounter_id", F.col("target").alias("rule_id")).agg(
        F.min("depth").alias("depth"),
        F.min_by("source", F.struct("depth", "rank")).alias("via_rule_id"),
    )


def find_relevant_sentences(
    findings: DataFrame, rules: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the distinct rule sentences that mention a term from each encounter's findings.

    Each row has its ``rule_ids``, the matching ``terms`` and a ``line_no`` in rule book order. The
    size of the rule book bounds the rows per encounter. The rule book is searched once, and only
    sentence positions are shuffled.
    """
    occurrences = rules.select(
        "rule_id", F.posexplode(sentences("rule_text")).alias("number", "fact")
    )
    occurrences = occurrences.withColumn("place", F.struct("rule_id", "number"))
    distinct_sentences, term_positions = materialize_all(
        occurrences.groupBy(F.col("fact").alias("sentence")).agg(
            F.min("place").alias("place"),
            F.sort_array(F.collect_set("rule_id")).alias("rule_ids"),
        ),
        term_mentions(
            annotate_facts(occurrences, lexicon, by=["fact"], least=["place"])
        )
        .groupBy("term")
        .agg(F.collect_set("place").alias("places")),
    )
    line_no = F.row_number().over(Window.partitionBy("encounter_id").orderBy("place"))
    return (
        findings.select("encounter_id", "term")
        .repartition(get_full_parallelism(findings), "encounter_id")
        .transform(lookup, term_positions, ["term"], "inner")
        .select("encounter_id", "term", F.explode("places").alias("place"))
        .groupBy("encounter_id", "place")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
        .withColumn("line_no", line_no)
        .transform(lookup, distinct_sentences, ["place"], "inner")
        .select("encounter_id", "line_no", "sentence", "rule_ids", "terms")
    )
