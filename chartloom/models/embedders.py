"""Embedders that compute an ``embedding`` column from a text column."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import or_empty, words


class Embedder(Protocol):
    """Embedder interface. Collections store ``name`` and ``dimension`` and reject mismatches."""

    name: str
    dimension: int

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``embedding``: ``dimension`` finite floats that depend only on the text."""


@dataclass(frozen=True)
class HashingEmbedder:
    """The default offline embedder: feature hashing of word counts, computed in the JVM."""

    dimension: int = 128
    name: str = "hashed-words"

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``embedding`` of ``column``."""
        hashing_tf = HashingTF(
            numFeatures=self.dimension, inputCol="_words", outputCol="_counts"
        )
        featurized = hashing_tf.transform(df.withColumn("_words", words(column)))
        embedding = vector_to_array(F.col("_counts"), "float32")
        return featurized.withColumn("embedding", embedding).drop("_words", "_counts")


@dataclass(frozen=True)
class ModelEmbedder:
    """Adapter for any Python model. ``load`` runs once per task and returns a batch encoder."""

    name: str
    dimension: int
    load: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]]

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``embedding`` of ``column``, sending texts to the model in Arrow batches."""
        name = self.name
        dimension = self.dimension
        load = self.load

        @F.arrow_udf("array<float>")
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load()
            for texts in batches:
                matrix = np.asarray(encode(texts.to_pylist()), dtype=np.float32)
                if (
                    matrix.shape != (len(texts), dimension)
                    or not np.isfinite(matrix).all()
                ):
                    raise ValueError(
                        f"{name} must give {dimension} finite values per text"
                    )
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * dimension
                yield pa.ListArray.from_arrays(offsets, matrix.ravel())

        return df.withColumn("embedding", embed_batches(or_empty(column)))


DEFAULT_EMBEDDER = HashingEmbedder()
