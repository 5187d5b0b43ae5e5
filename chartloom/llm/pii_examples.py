"""Synthetic training passages for deployments without PII-annotated text.

Each passage contains one random value surrounded by filler words. The value is either PII or a
hard negative that the candidate generators also match. No value belongs to a real person.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from chartloom.llm.pii_candidates import (
    NEGATIVE_CUES,
    CUES,
    KINDS,
    iban_remainder,
    passes_luhn,
)

DEFAULT_PASSAGE_COUNT = 6000

# Template placeholders for one random character. ~ expands to a word and ^ to a capitalised word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "12345678",
    "&": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "?": "0123456789abcdef",
}
_PRIVATE_KEY_TEMPLATE = "\n".join(
    ["-----BEGIN PRIVATE KEY-----", "*" * 64, "-----END PRIVATE KEY-----"]
)
_NAME_PREFIXES = (
    "Mr. |Mrs |Dr. |my name is |Name: |patient name: |I am |Dear |Regards, ".split("|")
)
# Templates that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~é@~.fr",
        "~## @ ~.com",
    ),
    "ip": (
        "1##[.]%#[.]%#[.]1##",
        "2001:???::????:??",
        "2a02:????:????:????:????:????:????:????",
    ),
    "card": (
        "4### #### #### ####",
        "5###.####.####.####",
        "37## ###### #####",
        "4" + "#" * 15,
    ),
    "phone": ("(%##) ###-####", "%##-###-####", "0% ## ## ## ##", "+%# (%#) #######"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00&&&&##############",
        "ES00" + "#" * 20,
    ),
    "id_number": ("%##-##-####",),
    "secret": (
        "sk_" + "*" * 32,
        "ghp_" + "*" * 36,
        "AKIA&&#&&&&#&&&&#&&&",
        _PRIVATE_KEY_TEMPLATE,
    ),
    "address": ("%# ^ Street", "%### ^ ^ Avenue", "% ^ Road", "%## ^ Lane"),
}
# Templates that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "ip": ("%.#.%#.#",),
    "card": ("%" + "#" * 15, "%###-####-####-####", "978##########"),
    "phone": ("%#########", "%##-####", "0### ######", "%## ### ###", "%##.###.####"),
    "id_number": ("%########", "&&#######", "%######", "%#######&"),
    "birth_date": (
        *(
            "%/%/19##",
            "19##-0%-1#",
            "2#.0%.200#",
            "1#/0%/202%",
            "May %, 19##",
            "2# October 200#",
        ),
    ),
    "secret": ("?" * 40, "?" * 32, "?" * 64, "*" * 24, "~##!", "*" * 10),
}
# Templates that are never PII.
_NON_PII_TEMPLATES = (
    *(
        "19##-20##",
        "%# ### ###",
        "%.###.###.###",
        "1#:%#:%#",
        "%# %# %# %# %#",
        "%#.#######",
    ),
    *(
        "look at ~.com",
        "found at ~.~.org",
        "&&%#&&&&########",
        "~_~_~_~_v#",
        "~-~-~-~-20##",
    ),
    *("password: <~_~>", "token = your_~_here", "key = xxxxxxxxxxxx", "secret = ~_~()"),
    *(
        "key is ~ing",
        "secret is ~ness",
        "file name: ^",
        "product name is ^ ^",
        "project name: ^",
    ),
)
_FILLER_WORDS = """and but then we they it was is are for with from about over here there now later
    please see also the a this that our new old same next last good small time day way""".split()
_LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def _fill_template(template: str, kind: str | None, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol not in "~^":
            return rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return word.title() if symbol == "^" else word

    value = "".join(map(expand_symbol, template))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and template in _PII_TEMPLATES[kind]:
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    return value


def _generate_statement(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random ``(prefix, value, kind)``, where ``kind`` is None if the value is not PII."""
    kind = rng.choice(KINDS)
    if rng.random() < 0.25:
        return "", _fill_template(rng.choice(_NON_PII_TEMPLATES), None, rng), None
    if kind == "name":
        prefix = rng.choice(_NAME_PREFIXES)
        return prefix, _fill_template(rng.choice(["^ ^", "^ ^", "^"]), kind, rng), kind
    if kind == "secret" and rng.random() < 0.15:
        return (
            _fill_template("https://~:", None, rng),
            _fill_template("~#", kind, rng),
            kind,
        )
    template = rng.choice(
        _PII_TEMPLATES.get(kind, ()) + 2 * _AMBIGUOUS_TEMPLATES.get(kind, ())
    )
    connector = rng.choice(
        [" ", ": ", " = ", ' = "', " is ", " number ", " no. ", " me on "]
    )
    value = _fill_template(template, kind, rng)
    cue = rng.choice(CUES[kind])
    negative_cue = rng.choice(NEGATIVE_CUES)
    if rng.random() < 0.5:
        return rng.choice(["", "", f"{negative_cue}, "]) + cue + connector, value, kind
    if template in _PII_TEMPLATES.get(kind, ()):
        return "", value, kind
    return (
        rng.choice(
            ["", "", negative_cue + connector, f"{cue}, {negative_cue}{connector}"]
        ),
        value,
        None,
    )


def _generate_passage(seed: int) -> dict:
    rng = random.Random(seed)
    words_before, words_after = (
        rng.choices(_FILLER_WORDS, k=rng.randint(0, 9)) for _ in range(2)
    )
    prefix, value, kind = _generate_statement(rng)
    left_context = " ".join([*words_before, prefix])
    separator = "@" if "://" in prefix else rng.choice([" ", ", ", "\n"])
    text = left_context + value + separator + " ".join(words_after)
    return {
        "text": text,
        "spans": [(kind, len(left_context), len(left_context + value))] if kind else [],
    }


def generate_synthetic_passages(
    spark: SparkSession, count: int = DEFAULT_PASSAGE_COUNT, first_seed: int = 0
) -> DataFrame:
    """Deterministically generate ``count`` passages with ``text`` and labelled PII ``spans``."""
    schema = to_arrow_schema(DataType.fromDDL(_LABELLED_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(_generate_passage, batch[0].to_pylist())), schema
            )

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, _LABELLED_SCHEMA
    )
