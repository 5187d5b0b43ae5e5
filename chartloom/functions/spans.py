"""Word spans: text offsets, fingerprints and spelling variants for fuzzy matching."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind, running_totals
from chartloom.functions.text import WORD, find_all
from chartloom.functions.word_arrays import listed, word_bounds


def locate_matches(text: Column | str, pattern: str = WORD) -> Column:
    """Return a pattern's ``matches``, ``pieces`` (each match with its preceding gap) and ``ends``.

    The ends are offsets in code points. Spark has no built-in for match offsets, so they are
    derived by interleaving the matches with the gaps from splitting on the same pattern.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        return bind(
            F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, match)),
            lambda pieces: F.struct(
                matches.alias("matches"),
                pieces.alias("pieces"),
                running_totals(
                    F.transform(pieces, lambda piece: F.length(piece))
                ).alias("ends"),
            ),
        )

    return bind(find_all(text, pattern), add_end_offsets)


def excerpt(
    located: Column, position: Column, count: Column
) -> tuple[Column, Column, Column]:
    """Return the start, end and text of ``count`` located matches from 1-based ``position``."""
    first_match = F.element_at(located["matches"], position)
    start = F.element_at(located["ends"], position) - F.length(first_match)
    end = F.element_at(located["ends"], position + count - 1)
    text = F.concat_ws(
        "", first_match, F.slice(located["pieces"], position + 1, count - 1)
    )
    return start.alias("start_offset"), end.alias("end_offset"), text


def word_excerpts(text: Column | str, positions: Column, counts: Column) -> Column:
    """Return offsets and ``passage`` for spans of ``counts`` words starting at ``positions``.

    This is a vectorized ``excerpt`` for long texts that avoids creating a string per word.
    """

    @F.arrow_udf("array<struct<start_offset: int, end_offset: int, passage: string>>")
    def extract_passages(
        texts: pa.Array, masked: pa.Array, positions: pa.Array, counts: pa.Array
    ) -> pa.Array:
        data, starts, ends, word_offsets = word_bounds(masked)
        row_indexes = positions.value_parent_indices().to_numpy()
        first_word = word_offsets[row_indexes] + positions.flatten().to_numpy() - 1
        last_word = first_word + counts.flatten().to_numpy() - 1
        strings = texts.to_pylist()
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        text_offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])[
            row_indexes
        ]
        start, end = (
            (
                byte_offsets
                - np.searchsorted(continuation_bytes, byte_offsets)
                - text_offsets
            ).astype(np.int32)
            for byte_offsets in (starts[first_word], ends[last_word])
        )
        passages = pa.array(
            [strings[row][lo:hi] for row, lo, hi in zip(row_indexes, start, end)],
            pa.string(),
        )
        batch = pa.record_batch(
            {"start_offset": start, "end_offset": end, "passage": passages}
        )
        return listed(batch.to_struct_array(), row_indexes, len(texts))

    text = F.make_valid_utf8(text)
    masked = F.regexp_replace(text, r"[^\x00-\x7F\p{L}\p{N}]", " ")
    return extract_passages(text, F.concat(masked, F.lit(" ")), positions, counts)


def fingerprint(words: Column | str) -> Column:
    """Hash a word sequence to 128 bits; 64 bits would collide in a very long hospital stay."""
    return F.struct(
        F.xxhash64(words).alias("high"), F.xxhash64(F.lit(1), words).alias("low")
    )


def run_fingerprints(words_col: str, length: Column) -> Column:
    """Return the ``fingerprint`` of every n-gram of ``length`` words in the column, in order."""
    starts = F.slice(words_col, 1, F.greatest(F.size(words_col) - length + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, index: fingerprint(F.slice(words_col, index + 1, length))
    )


def winnow(words_col: str, window_words: int, anchor_words: int) -> Column:
    """Return the ``anchor`` of each window of ``window_words`` words, run-length encoded.

    A window's anchor is the minimum hash of its n-grams of ``anchor_words`` words, so equal windows
    have equal anchors. Each entry covers ``windows`` consecutive windows starting at ``word_no``.
    """

    def map_windows(
        values: Column, width: int, agg_func: Callable[[Column], Column]
    ) -> Column:
        starts = F.slice(values, 1, F.greatest(F.size(values) - width + 1, F.lit(0)))
        return F.transform(
            starts, lambda _, index: agg_func(F.slice(values, index + 1, width))
        )

    def run_length_encode(anchors: Column) -> Column:
        def build_entry(start: Column, next_start: Column) -> Column:
            window_count = (F.coalesce(next_start, F.size(anchors)) - start).alias(
                "windows"
            )
            return F.struct(
                anchors[start].alias("anchor"),
                (start + 1).alias("word_no"),
                window_count,
            )

        run_starts = F.transform(
            anchors, lambda x, i: F.when(~x.eqNullSafe(F.get(anchors, i - 1)), i)
        )
        return bind(
            F.array_compact(run_starts),
            lambda starts: F.transform(
                starts, lambda start, i: build_entry(start, F.get(starts, i + 1))
            ),
        )

    if not 0 < anchor_words <= window_words:
        raise ValueError(
            "an anchor needs at least one word, and at most those of a window"
        )
    hashes = map_windows(F.col(words_col), anchor_words, F.xxhash64)
    width = window_words - anchor_words + 1
    return bind(
        bind(hashes, lambda values: map_windows(values, width, F.array_min)),
        run_length_encode,
    )


def deletion_variants(text: Column | str, count: int) -> Column:
    """Return the text and every variant produced by deleting up to ``count`` code points.

    Two texts within edit distance ``count`` share at least one variant.
    """

    def generate_single_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    variants = F.array(text)
    for _ in range(count):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return variants
