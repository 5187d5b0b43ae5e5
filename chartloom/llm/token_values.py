"""Transfer per-token values, such as teacher log-probabilities, from tokenizer A to tokenizer B."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.llm.alignment import A_ENDS, B_ENDS, Alignments, listed, sums
from chartloom.llm.token_bytes import ByteAwareTokenizer

_VALUES_TYPE = pa.list_(pa.float64())


def transfer_token_values(
    values_col: Column | str,
    tokenizer_a: ByteAwareTokenizer,
    tokenizer_b: ByteAwareTokenizer,
    additive: bool = True,
) -> Column:
    """Convert an aligned row's values from one per A token to one per B token.

    ``additive`` values, such as log-probabilities or rewards, are distributed evenly over their
    token's bytes, which preserves the sum of each aligned group. Other values, such as loss
    weights, are averaged over the B token's bytes. A row with the wrong number of values yields
    null, a null list is treated as empty, and a null value yields NaN for the B tokens it overlaps.
    No shuffle is required.
    """
    a_sizes = tokenizer_a.sizes
    b_sizes = tokenizer_b.sizes

    def redistribute_values(part: Alignments, a_values: np.ndarray) -> np.ndarray:
        b_value_chunks = []
        for chunk in part.stretches():
            a_indices, b_indices = chunk.pointers()
            a_lengths = a_sizes[chunk.a_ids]
            b_lengths = b_sizes[chunk.b_ids]
            overlaps = np.diff(
                np.minimum(
                    a_lengths.cumsum()[a_indices], b_lengths.cumsum()[b_indices]
                ),
                prepend=0,
            )
            weights = overlaps / (
                a_lengths[a_indices] if additive else b_lengths[b_indices]
            )
            b_value_chunks.append(np.bincount(b_indices, a_values[a_indices] * weights))
            a_values = a_values[len(a_lengths) :]
        return np.concatenate(b_value_chunks, dtype=np.float64)

    def transfer_batch(
        value_lists: pa.Array, a_ids: pa.Array, b_ids: pa.Array, moves: pa.Array
    ) -> pa.Array:
        results = []
        for part in Alignments.read(a_ids, b_ids, moves):
            part_values = value_lists[: len(part.links)]
            value_lists = value_lists[len(part.links) :]
            n_a, n_b = (
                sums(part.moves != excluded_move, part.links)
                for excluded_move in (B_ENDS, A_ENDS)
            )
            is_valid = pc.list_value_length(part_values).fill_null(0).to_numpy() == n_a
            a_values = np.zeros(n_a.sum())
            a_values[np.repeat(is_valid, n_a)] = (
                part_values.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
            )
            results.append(
                pc.if_else(
                    is_valid, listed(redistribute_values(part, a_values), n_b), None
                )
            )
        return pa.chunked_array(results, _VALUES_TYPE).combine_chunks()

    return F.arrow_udf(transfer_batch, "array<double>")(
        values_col, "a_ids", "b_ids", "moves"
    )
