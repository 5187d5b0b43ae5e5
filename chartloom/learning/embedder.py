"""A text embedder trained on a site's own summaries using reflective random indexing.

Follows Cohen, Schvaneveldt and Widdows (2010): words are initialized with random vectors, each
summary row is the sum of its word vectors, and each word is then recomputed as the sum of the rows
containing it, so words from the same cases get similar vectors. Words are weighted by inverse
document frequency (IDF) and by how often they recur across the cells of a row.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.dates import moment
from chartloom.functions.text import letter_words, or_empty
from chartloom.functions.vectors import dot, unit, vector_sum
from chartloom.learning import TRAINING_CUTOFF
from chartloom.operators.corpus import text_cells
from chartloom.operators.skew import lookup, number_within
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Store

log = logging.getLogger(__name__)

DIMENSION = 64

_FIXED_POINT_SCALE = 2.0**32
_SHRINKAGE = 3
# Lower bound so that words that never recur still get a nonzero weight.
_MIN_RECURRENCE = 0.01


def _random_signs(word: str) -> Column:
    dims = F.sequence(F.lit(0), F.lit(DIMENSION - 1))
    return bind(
        F.xxhash64(word),
        lambda bits: F.transform(dims, lambda k: F.getbit(bits, k) - 0.5),
    )


def _word_weights(word_counts: DataFrame, n_cells: int) -> DataFrame:
    """Weight each word by IDF times its above-chance rate of recurring in a row's other cells."""
    cell_count = F.col("holders")
    word_stats = word_counts.groupBy("word").agg(
        F.sum(cell_count).alias("cells"),
        F.sum(cell_count * (cell_count - 1)).alias("recurrences"),
        F.sum(cell_count * (F.col("row_cells") - 1)).alias("chances"),
    )
    expected = F.col("chances") * F.col("cells") / n_cells
    recurrence = (F.col("recurrences") - expected) / (F.col("chances") + _SHRINKAGE)
    weight = F.greatest(recurrence, F.lit(_MIN_RECURRENCE)) * F.ln(
        (n_cells + 1) / F.col("cells")
    )
    return word_stats.select("word", weight.alias("weight"))


def fit(store: Store, cells: DataFrame) -> None:
    """Train on text cells and commit the ``model`` table with columns ``word`` and ``vector``."""
    word_counts = materialize(
        cells.groupBy("row_id")
        .agg(F.collect_list(F.array_distinct(letter_words("text"))).alias("cells"))
        .select(
            "row_id",
            F.size("cells").alias("row_cells"),
            F.explode(F.flatten("cells")).alias("word"),
        )
        .groupBy("row_id", "row_cells", "word")
        .agg(F.count("*").alias("holders"))
    )
    weights = materialize(_word_weights(word_counts, max(1, cells.count())))
    seed_vector = F.transform(
        _random_signs("word"), lambda sign: sign * F.col("weight")
    )
    row_vectors = materialize(
        lookup(word_counts, weights.select("word", "weight"), ["word"], "inner")
        .withColumn("seed", seed_vector)
        .groupBy("row_id")
        .agg(vector_sum("seed", DIMENSION).alias("sum"))
        .select("row_id", unit(F.col("sum")).alias("direction"))
    )
    total, count = row_vectors.agg(
        vector_sum("direction", DIMENSION), F.count("*")
    ).first()
    mean = F.lit([value / count if count else 0.0 for value in total])
    centered = row_vectors.select(
        "row_id", F.zip_with("direction", mean, lambda x, m: x - m).alias("offset")
    )
    vector = F.transform(
        unit(F.col("sum")), lambda x: (x * F.col("weight")).cast("float")
    )
    store.save(
        "model",
        word_counts.join(centered, "row_id")
        .groupBy("word")
        .agg(vector_sum("offset", DIMENSION).alias("sum"))
        .join(weights, "word")
        .select("word", vector.alias("vector")),
    )


@dataclass(frozen=True)
class WordVectors:
    """An embedder that sums a text's word vectors, using a join to support any vocabulary size."""

    model: DataFrame
    name: str
    dimension: int = DIMENSION

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``embedding`` of ``column``: a unit vector, or all zeros if no word is known.

        Duplicate texts are embedded once. Fixed-point sums make the result order-independent.
        """
        df = materialize(df.withColumn("_text", F.unhex(F.sha2(or_empty(column), 256))))
        words = df.dropDuplicates(["_text"]).select(
            "_text", F.explode(F.array_distinct(letter_words(column))).alias("word")
        )
        quantized = F.transform(
            "vector", lambda x: F.rint(x * _FIXED_POINT_SCALE).cast("long")
        )
        embeddings = (
            lookup(
                words,
                self.model.select("word", quantized.alias("steps")),
                ["word"],
                "inner",
            )
            .groupBy("_text")
            .agg(vector_sum("steps", DIMENSION).alias("sum"))
            .select("_text", unit(F.col("sum")).alias("embedding"))
        )
        embedding_or_zero = F.coalesce("embedding", F.lit([0.0] * DIMENSION)).cast(
            "array<float>"
        )
        embedded = lookup(df.drop("embedding"), embeddings, ["_text"])
        return embedded.withColumn("embedding", embedding_or_zero).drop("_text")


def load_embedder(store: Store) -> WordVectors:
    """Load the stored model as an embedder for indexing summaries and answering questions."""
    model = store.read("model")
    return WordVectors(model, f"learned-{compute_fingerprints(model)[0]}")


def compute_holdout_accuracy(embedded: DataFrame) -> dict:
    """Measure how often a row's first cell is closer to its second cell than to a negative sample.

    The negative sample is the second cell of the next row, by ``row_id``, from another encounter.
    """
    first, second = (
        F.any_value(
            F.when(F.col("column_no") == column_no, F.col("embedding")), True
        ).alias(name)
        for column_no, name in ((1, "first"), (2, "second"))
    )
    rows = (
        embedded.groupBy("row_id", "encounter_id")
        .agg(first, second)
        .dropna()
        .transform(number_within, ["encounter_id"], ["row_id"], "own_no")
        .withColumns({"all": F.lit(0), "row": F.struct("encounter_id", "own_no")})
        .transform(number_within, ["all"], ["row_id"], "position", previous="row")
    )
    # Gaps and islands: the row number difference is constant over an encounter's consecutive rows.
    runs = rows.withColumn("run", F.col("position") - F.col("own_no"))
    negatives = rows.filter(
        F.col("previous_row.encounter_id") != F.col("encounter_id")
    ).select(
        "previous_row.encounter_id",
        (F.col("position") - 1 - F.col("previous_row.own_no")).alias("run"),
        F.col("second").alias("other"),
    )
    is_correct = dot(F.col("first"), F.col("second")) > dot(
        F.col("first"), F.col("other")
    )
    pairs = lookup(runs, negatives, ["encounter_id", "run"], "inner")
    metrics = pairs.agg(
        F.count("*").alias("pairs"), F.avg(is_correct.cast("int")).alias("model")
    )
    return metrics.first().asDict()


def train_text_embedder(
    store: Store, summaries: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Fit the embedder on rows last updated before the cutoff, and embed every text cell."""
    cells = materialize(text_cells(summaries, carry=["updated_at"]))
    is_training = F.col("updated_at") < moment(cutoff)
    fit(store, cells.filter(is_training))
    with store.transaction() as txn:
        embedded = txn.replace(
            "cells", load_embedder(store).embed(cells, "text").drop("text")
        )
        txn.properties["held_out"] = compute_holdout_accuracy(
            embedded.filter(~is_training)
        )
    log.info("Held-out rows nearest to themselves: %s", store.properties["held_out"])
    return embedded.select("row_id", "column_name", "encounter_id", "embedding")
