"""Token-level alignment of a claim against a text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import WORD, words

_TOKEN = rf"{WORD}+(?:(?<=[0-9])\.(?=[0-9]){WORD}+)*+"
_ALIGNMENT_TYPE = pa.struct(dict.fromkeys(("edits", "start", "length"), pa.int32()))


def tokens(text: Column | str) -> Column:
    """Tokenize the text like ``words``, but without splitting at decimal points."""
    return words(text, _TOKEN)


def find_best_alignment(
    claim: Sequence[str], text: Sequence[str]
) -> tuple[int, int, int]:
    """Return the edit distance, start and length of the text span closest to the whole claim.

    Ties go to the longest span, then the earliest. Each dynamic programming cell packs its edit
    count and start into one integer, so taking the minimum prefers the earlier start. Each row is
    vectorized, with skipped text tokens handled by a cumulative minimum.
    """
    token_ids = {token: index for index, token in enumerate(claim)}
    text_ids = np.array([token_ids.get(token, -1) for token in text])
    edit_cost = len(text) + 1
    row = ends = np.arange(edit_cost)
    for token in claim:
        diagonal = row[:-1] + edit_cost * (text_ids != token_ids[token])
        row = row + edit_cost
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - ends * edit_cost) + ends * edit_cost
    edits, starts = np.divmod(row, edit_cost)
    end = np.lexsort((starts - ends, edits))[0]
    return int(edits[end]), int(starts[end]), int(end - starts[end])


def best_alignments(claim: Column | str, text: Column | str) -> Column:
    """Apply ``find_best_alignment`` to two token columns, as ``struct(edits, start, length)``."""

    @F.arrow_udf("edits int, start int, length int")
    def align(claims: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_best_alignment(c.as_py(), t.as_py()) for c, t in zip(claims, texts)],
            _ALIGNMENT_TYPE,
        )

    return align(claim, text)


def trim_common_affixes(left: Column, right: Column) -> Column:
    """Trim the common prefix, then suffix, of two token arrays and return both as strings."""

    def trim_prefix_and_reverse(pair: Column) -> Column:
        is_equal = F.zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b))
        first_mismatch = F.array_position(F.array_append(is_equal, False), False).cast(
            "int"
        )
        return F.transform(
            pair, lambda span: F.reverse(F.slice(span, first_mismatch, F.size(span)))
        )

    trimmed = bind(
        bind(F.array(left, right), trim_prefix_and_reverse), trim_prefix_and_reverse
    )
    return F.transform(trimmed, lambda span: F.array_join(span, " "))
