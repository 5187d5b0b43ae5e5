"""Score codes whose descriptions appear in an encounter, weighted by the preceding words.

The model learns that "underwent ..." is coded and "no sign of ..." is not. Context weights are
shared across codes, so it can also suggest codes that have never been assigned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import phrase, words
from chartloom.operators import terms
from chartloom.operators.documents import encounter_ids, filter_encounters

# Pseudo-count of negative examples added to each context, which down-weights rare contexts.
_SHRINKAGE = 2


def _wordings(codes: DataFrame) -> DataFrame:
    """Build a lexicon of descriptions and their inversions ("Fracture, open" -> "open fracture")."""
    inverted = F.regexp_replace("description", "^([^,]*),([^,]*)", "$2 $1")
    return codes.select(
        F.explode(F.array(phrase("description"), phrase(inverted))).alias("phrase"),
        F.col("code").alias("kind"),
        F.lit(None).cast("string").alias("meaning"),
    ).filter(F.col("phrase") != "")


def evidence(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each distinct ``context`` (two preceding words) per encounter and matched ``code``."""
    annotated = terms.annotate_facts(
        facts, _wordings(codes), ["encounter_id", "fact"], least=()
    )
    preceding_words = F.slice(
        F.concat(F.lit(["", ""]), words("quote")), F.col("word_no"), 2
    )
    return (
        terms.term_mentions(annotated)
        .dropna(subset="quote")
        .withColumns(
            {"code": F.col("kind"), "context": F.array_join(preceding_words, " ")}
        )
        .select("encounter_id", "code", "context")
        .distinct()
    )


def fit(contexts: DataFrame, labels: DataFrame) -> DataFrame:
    """Weight each context by how often the code described after it was actually assigned."""
    assignment_rate = F.count("share") / (F.count("*") + _SHRINKAGE)
    return (
        filter_encounters(contexts, encounter_ids(labels))
        .join(labels, ["encounter_id", "code"], "left")
        .groupBy("context")
        .agg((assignment_rate**2).alias("weight"))
        .filter(F.col("weight") > 0)
    )
