"""Code prediction by weighted voting, based on phrase-code co-occurrence in coded cases.

There are thousands of codes with only a few examples each, so a dense classifier would be huge and
undertrained. The model is a sparse table of ``phrase``, ``code`` and ``weight`` that a medical
coder can inspect. Training is an aggregation and scoring is a join, so neither has a size limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import find_all, letter_words
from chartloom.operators.skew import repartition_for_tasks, lookup

# Pseudo-count added to each phrase's total, which shrinks the lift of rare phrases toward zero.
_SHRINKAGE = 2
_MIN_LIFT = 0.1


def evidence(facts: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Return the distinct word bigrams and trigrams in each encounter's sentences.

    Each sentence yields many n-grams and a task holds all those it generates, so the sentences are
    first spread over ``num_tasks`` tasks.
    """
    ngrams = (
        find_all("spelled", f"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{n}}})).", 1)
        for n in (1, 2)
    )
    cleaned = facts.select(
        "encounter_id", F.array_join(letter_words("fact"), " ").alias("spelled")
    )
    return (
        repartition_for_tasks(cleaned, num_tasks, *cleaned.columns)
        .distinct()
        .select("encounter_id", F.explode(F.concat(*ngrams)).alias("phrase"))
        .distinct()
    )


def fit(phrases: DataFrame, labels: DataFrame) -> DataFrame:
    """Weight each phrase-code pair by its squared lift over the code's base rate, ``share``.

    Expects one label per encounter.
    """
    pair_counts = (
        lookup(phrases, labels, ["encounter_id"], "inner")
        .groupBy("phrase", "code", "share")
        .count()
    )
    phrase_counts = pair_counts.groupBy("phrase").agg(F.sum("count").alias("seen"))
    lift = (F.col("count") - F.col("share") * F.col("seen")) / (
        F.col("seen") + _SHRINKAGE
    )
    predictive_pairs = pair_counts.join(phrase_counts, "phrase").filter(
        lift > _MIN_LIFT
    )
    return predictive_pairs.select("phrase", "code", (lift**2).alias("weight"))
