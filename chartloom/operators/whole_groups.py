"""Vectorized operations on batches of small groups, avoiding a window sort at every step."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value, including null."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)


def factorize_pairs(group_codes: np.ndarray, value_codes: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to the element-wise pairs of two arrays of integer codes."""
    return factorize(group_codes * (value_codes.max(initial=0) + 1) + value_codes)


def map_whole_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to Arrow batches without splitting any group across batches.

    ``df`` must be partitioned and sorted by a non-null ``key``, and every group must be small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            (batch,) = (
                pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()
            )
            last_group_start = batch[key].index(batch[key][-1]).as_py()
            buffered = [batch[last_group_start:]]
            if last_group_start:
                yield func(batch[:last_group_start])
        yield from map(func, buffered)

    return df.mapInArrow(process_partition, schema)
