"""Whitespace handling and word and sentence tokenization shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property, as a string and as a regex class.
WHITE_SPACE = "".join(
    chr(code)
    for codes in (
        range(0x09, 0x0E),
        (0x20, 0x85, 0xA0, 0x1680),
        range(0x2000, 0x200B),
        (0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
    for code in codes
)
SPACE = r"\p{IsWhite_Space}"

WORD = r"[\p{L}\p{N}]+"
# Matches up to a sentence terminator, or else to the last non-whitespace character of the line.
_SENTENCE_FRAGMENT = rf"[^.!?\r\n]+(?:(?=[.!?])|(?<!{SPACE}))"
SENTENCE = rf"(?=[^{SPACE}])(?:{_SENTENCE_FRAGMENT}|[.!?](?!{SPACE}))*+[.!?]?"


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return every match of a regular expression, or one capture group of every match."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return ~F.rlike(text, F.lit(f"[^{SPACE}]"))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return F.lower(F.array_join(find_all(text, f"[^{SPACE}]+"), " "))


def join_chunks(chunks: Column | str) -> Column:
    """Join a document's non-null chunks with spaces; empty if there are none."""
    return F.concat_ws(" ", chunks)


def sentences(text: Column | str) -> Column:
    """Split the text at line breaks and sentence ends into trimmed, non-blank sentences."""
    return find_all(text, SENTENCE)


def phrase(text: Column | str, word_pattern: str = WORD) -> Column:
    """Return the lowercased words (runs of letters and digits) joined by single spaces."""
    return F.lower(F.array_join(find_all(text, word_pattern), " "))


def words(text: Column | str, word_pattern: str = WORD) -> Column:
    """Return the lowercased words in order. Null input returns an empty array."""
    text = or_empty(text)
    # Lowercasing non-ASCII letters can produce combining marks, so tokenize such text first.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, find_all(F.lower(text), word_pattern)).otherwise(
        F.array_remove(F.split(phrase(text, word_pattern), " "), "")
    )


def letter_words(text: Column | str) -> Column:
    """Return lowercased alphabetic tokens, for model features where digits are only noise."""
    return find_all(F.lower(or_empty(text)), r"\p{L}+")


def word_set(text: Column | str) -> Column:
    """Return the distinct words, sorted by code point."""
    return F.sort_array(F.array_distinct(words(text)))


def signature(text: Column | str) -> Column:
    """Build a key shared by texts with the same words, ignoring order, case and punctuation."""
    return F.array_join(word_set(text), " ")


def jaccard(intersection_size: Column, left_size: Column, right_size: Column) -> Column:
    """Compute Jaccard similarity (intersection over union); null if both sets are empty."""
    return F.try_divide(intersection_size, left_size + right_size - intersection_size)
