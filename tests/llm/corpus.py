"""Synthetic test documents as (doc_id, text, source) tuples."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

_SYLLABLES = "ka lo mi ren tu sa vel or in de ba né".split()


def prose(seed, num_words=80, syllables=_SYLLABLES):
    """Generate sentences and lines of pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        parts += [word.title() if is_sentence_start else word, separator]
        is_sentence_start = "." in separator
    return "".join(parts[:-1])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id):
    return (doc_id is None, doc_id or 0)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted for order-insensitive comparison."""
    rows = df.select(*columns).toArrow().to_pylist()
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=repr)


EDGE_CASE_ROWS = [
    *(
        (doc_id, prose(doc_id, 20 + 9 * doc_id), f"s{doc_id % 4}")
        for doc_id in range(40)
    ),
    (100, None, "s0"),
    (101, "", "s1"),
    (102, " \t\r\n\x0b\x0c", None),
    (103, "one", None),
    (104, "Two  WORDS", ""),
    (105, "two words", "É"),
    (106, "two words   É é 😀 \x00 \x1c \x85 中文 <|endoftext|> it's  ", "s2"),
    (107, prose(1, 29).replace(" ", "  "), "s3"),
    (108, prose(2, 38), "s2"),
    (-5, prose(2, 38), "s1"),
    (109, prose("long", 30_000), "s0"),
    (110, "x" * 200_000, "s1"),
    (111, "spam eggs #$% & | <ham> *\n\n" * 40, "s2"),
    (112, prose("twice"), "s3"),
    (112, prose("twice"), "s3"),
    (113, prose("same id"), "s0"),
    (113, prose("other text"), "s0"),
    (None, prose("twice"), "s3"),
    (None, prose("no id"), "s1"),
    (None, None, None),
]
