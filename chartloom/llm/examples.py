"""Select labelled documents for training a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import or_empty
from chartloom.operators.skew import first_per_group

_FOLDS, _HELD_OUT_FOLD = 4, 2


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation split; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased as ``label``, for the training split."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, as ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1, and labels for null or unknown ids, are ignored. Conflicting labels
    for an id are resolved by majority vote, with ties going to 1. The result is deduplicated by id
    and by text.
    """
    votes = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        votes.agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "content", F.xxhash64("text")
    )
    deduped_by_id = first_per_group(examples, ["doc_id"], ["content"])
    return first_per_group(deduped_by_id, ["content"], ["doc_id"]).drop("content")
