"""Helpers for running NumPy and Arrow text functions on executors, one batch slice at a time."""

import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_BROADCAST_BYTES = 256 << 20

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
# Each row adds a fixed byte overhead, which also caps the row count when texts are very short.
_SLICE_BYTES = 1 << 19
_ROW_BYTES = 1 << 10
_WHITESPACE = re.compile(rb"\s")

TextFunction = Callable[[pa.Array], Sequence]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each; nulls become empty."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES) // slice_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        if start < end:
            yield texts[start:end]


def pieces(text: bytes) -> Iterator[bytes]:
    """Yield chunks of about ``_SLICE_BYTES``, splitting the text only before ASCII whitespace."""
    start = 0
    while match := _WHITESPACE.search(text, start + _SLICE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_word_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(row_indices, texts)`` for word-level processing, chunking very long texts."""
    is_long = pc.binary_length(texts).to_numpy() > _SLICE_BYTES
    yield np.flatnonzero(~is_long), texts.filter(~is_long)
    for row in np.flatnonzero(is_long):
        for chunk in pieces(*to_utf8_bytes(texts[row : row + 1])):
            yield np.array([row]), pa.array([chunk], texts.type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, on which ``split`` and ``lower`` act on ASCII only."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_texts(
    func: TextFunction, result_type: str, text_col: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a slice of texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(text_slice), arrow_type)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(map_batch, spark_type)(text_col)


def with_text_annotations(
    docs_df: DataFrame, func: TextFunction, schema: str
) -> DataFrame:
    """Add the columns in the DDL ``schema``, for which ``func`` returns one tuple per text."""
    result = map_texts(func, schema)
    return docs_df.withColumns(
        {name: result[name] for name in DataType.fromDDL(schema).names}
    )


class _PickledByValue:
    """Unpickles to the wrapped object and its class, so executors need not import that class."""

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters; raise if it is too large."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(payload) >> 20} MB is too large; lower its bounds"
        )
    return spark.sparkContext.broadcast(_PickledByValue(payload))
