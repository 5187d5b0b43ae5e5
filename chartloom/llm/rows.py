"""Row keys and helpers for joining operator decisions back to documents.

Operators work on narrow projections to avoid shuffling the text. ``row_key`` is the join key from
a decision to its document, and works even when ids are null or duplicated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.skew import first_per_group
from chartloom.sources.scratch import materialize

# Maximum size of the broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20

# These loads give false positive rates of about 0.5% and 17%, respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16
_BITS_PER_KEY = 4
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_key(*extra_cols: Column | str) -> Column:
    """Build a non-null join key from ``doc_id``, ``text`` and ``extra_cols``."""
    content_hash = F.hex(F.xxhash64(F.isnull("text"), "text", *extra_cols))
    return F.concat_ws(":", content_hash, F.col("doc_id").cast("string")).alias(
        "row_key"
    )


def _serialize_non_text_columns(row: Column) -> Column:
    """Serialize all columns but ``text`` to JSON so that any type can be hashed and sorted."""
    return F.to_json(row.dropFields("text"), _TIMESTAMP_FORMAT_OPTIONS)


def whole_row_key() -> Column:
    """Build a ``row_key`` from all columns, so that only identical rows share a key."""
    return row_key(_serialize_non_text_columns(F.struct("*")))


def with_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select the ``row_key`` and nest each row in a ``document`` struct to avoid name collisions."""
    return docs.select(key, F.struct("*").alias("document"))


def fetch_documents(keyed_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join each selected row to one ``document`` on ``row_key``. The text is shuffled once."""
    deduplicated_df = first_per_group(
        keyed_df, ["row_key"], [_serialize_non_text_columns(F.col("document"))]
    )
    return deduplicated_df.join(selected_df, "row_key")


def _bloom_filter_position(num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for ``row_key``."""
    key_hash = F.xxhash64("row_key")
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, p) for p in bit_positions)
    )
    return F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words)), bitmask


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, max_filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``decisions``, with all their columns.

    ``decisions`` must have one row per document. A Bloom filter of the dropped keys lets most rows
    skip the shuffle; only possible matches go through an exact join. If the dropped keys would
    saturate a filter of ``max_filter_words``, all rows are joined instead. The result is the same.
    """
    keyed_df = with_row_key(docs, row_key())
    decisions = materialize(decisions.select("row_key", "kept"))
    kept_keys, dropped_keys = (
        decisions.filter(condition).drop("kept") for condition in ("kept", "NOT kept")
    )
    dropped_count = dropped_keys.count()
    if dropped_count >= max_filter_words * _MOST_KEYS_PER_WORD:
        return fetch_documents(keyed_df, kept_keys).select("document.*")

    word_index, bitmask = _bloom_filter_position(
        min(dropped_count // _KEYS_PER_WORD + 1, max_filter_words)
    )
    bloom_df = materialize(
        dropped_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(bitmask).alias("bits")
        )
    )

    def filter_by_bloom(df: DataFrame, keep_matches: bool) -> DataFrame:
        probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("word"), "left")
        might_contain = F.col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return probed_df.filter(might_contain == keep_matches).select(df.columns)

    confirmed_df = fetch_documents(
        filter_by_bloom(keyed_df, True), filter_by_bloom(kept_keys, True)
    )
    return (
        filter_by_bloom(keyed_df, False).unionByName(confirmed_df).select("document.*")
    )
