"""Per-document text quality rules."""

from collections import Counter, defaultdict
from io import BytesIO
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.tasks import with_text_annotations, to_utf8_bytes, pieces

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated trigram, given a text's 32-bit word ids."""
    if len(word_ids) < 4:
        return 0
    trigrams = np.ndarray(len(word_ids) - 2, "S12", word_ids, strides=word_ids.strides)
    order = trigrams.argsort()
    sorted_trigrams = trigrams[order]
    equals_next = sorted_trigrams[1:] == sorted_trigrams[:-1]
    is_repeated = np.zeros(len(trigrams), bool)
    is_repeated[order[1:][equals_next]] = is_repeated[order[:-1][equals_next]] = True
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def _counts(text: bytes) -> tuple[int, ...]:
    word_to_id = defaultdict(count().__next__)
    id_chunks = []
    word_chars = 0
    for words in map(bytes.split, pieces(text)):
        id_chunks.append(
            np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
        )
        word_chars += len(b"".join(words).decode(errors="replace"))
    word_to_id.clear()
    line_counts = Counter(
        line.removesuffix(b"\n") for line in BytesIO(text) if not line.isspace()
    )
    n_dup_lines = line_counts.total() - len(line_counts)
    line_counts.clear()
    return (
        sum(map(len, id_chunks)),
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines,
        _count_repeated_words(np.concatenate(id_chunks)),
    )


def apply_text_rules(
    docs_df: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add text statistics and a ``base_failed`` flag for texts that are too short or repetitive.

    Words are delimited by ASCII whitespace. The statistics are ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words covered by a repeated trigram). All are zero for empty and
    null texts. Long texts, duplicate rows and null ids get no special handling, and empty input
    yields no rows. Existing columns with the same names as the output columns are overwritten.
    """
    stats_df = with_text_annotations(
        docs_df,
        lambda texts: [_counts(text) for text in to_utf8_bytes(texts)],
        _COUNTS_SCHEMA,
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return stats_df.withColumn("base_failed", (n_words < min_words) | is_repetitive)
