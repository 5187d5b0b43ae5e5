"""Regex-based PII matching, candidate span generation and feature extraction."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "iban", "id_number", "birth_date", "secret", "address", "name")

# Context keywords that indicate each PII kind, followed by those that indicate a false positive.
CUES = {
    "email": ("email", "mail", "contact", "write", "reach", "courriel", "correo"),
    "ip": ("ip", "client", "host", "login", "connected", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    "id_number": (
        "ssn",
        "security",
        "passport",
        "mrn",
        "patient",
        "taxpayer",
        "ausweis",
        "dni",
    ),
    "birth_date": (
        "born",
        "dob",
        "birth",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "key",
        "apikey",
        "bearer",
        "passwort",
    ),
    "address": ("address", "lives", "living", "home", "ship", "deliver", "resides"),
    "name": ("mr", "mrs", "ms", "dr", "prof", "my", "patient", "customer", "full"),
}
NEGATIVE_CUES = tuple(
    """order invoice tracking serial isbn sku part product model version release build section
    commit sha checksum total price population updated published file project museum""".split()
)

_CONTEXT_CHARS = 48
_MAX_CUE_DISTANCE = 99


class Span(NamedTuple):
    """A character range ``[start, end)`` tagged with one of the PII ``KINDS``."""

    kind: str
    start: int
    end: int


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = _digits(value)
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    octets = (octet.lstrip("0") for octet in value.replace("[.]", ".").split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


_FORMAT_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: " at " not in value,
    "ip": _is_ip,
    "card": lambda value: 13 <= len(_digits(value)) <= 19 and passes_luhn(value),
    "phone": lambda value: 9 <= len(_digits(value)) <= 15,
    "iban": lambda value: iban_remainder(value) == 1,
    "id_number": lambda value: bool(
        regex.fullmatch(r"(?!000|666|9)\d{3}-\d\d-\d{4}", value)
    ),
    "birth_date": lambda value: bool(regex.search(r"(?:19|20)\d\d", value)),
    "secret": lambda value: not regex.search(
        r"(?i)xxx|your|example|changeme|[<{(]", value
    ),
    "address": lambda value: value[0] != "0",
    "name": lambda value: " " in value,
}


class _CandidateGenerator(NamedTuple):
    """A candidate regex ``pattern``, run only on texts that match the prefilter regex ``sign``."""

    kind: str
    sign: str
    pattern: str


# The lookbehinds do not affect the matches; they avoid rescanning a long run from every position.
_STRICT_GENERATORS = (
    _CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _CandidateGenerator("ip", r"\d\.\d+\.\d", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    _CandidateGenerator("card", r"(?:\d[ -]?){13}", r"[0-9](?:[ -]?[0-9])++"),
    _CandidateGenerator("phone", r"\+\d", r"\+[0-9][ ().0-9-]+[0-9]"),
)

_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_SECRET_LABEL = r"(?i:passw(?:or[dt]|d)|token|secret|key)[\"']? ?(?:[:=]|is ) ?[\"']?"
_NAME_LABEL = r"\b(?:(?:Mrs?|Ms|Dr|Prof)\.? |[Nn]ame(?: is |: ?))"
_STREET_SUFFIX = (
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Way|Court)\b"
)
_DATE = r"\b\d{1,4}[./-]\d\d?[./-]\d{1,4}\b"
_MONTH = r"\b(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"
_DAY = r"\b\d\d?(?:st|nd|rd|th)?"
_PRIVATE_KEY_MARKER = r"-----(?:BEGIN|END) [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_NAME_PREFIX = (
    r"\b(?i:i am|i'm|dear|signed(?: by)?|regards|sincerely|patient|customer),? "
)
_LOOSE_GENERATORS = (
    _CandidateGenerator(
        "email",
        rf"{_AT_PATTERN}[\pL\w-]+{_DOT_PATTERN}[\pL\w-]",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,8}}",
    ),
    _CandidateGenerator(
        "ip", r"(?:\d\[?\.\]?\d*){3}", r"(?<![\d.])\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}\b"
    ),
    _CandidateGenerator(
        "ip", r"(?i):[\da-f]*:", r"(?i)(?<![\w:])(?:[\da-f]{1,4}::?){2,7}[\da-f]{1,4}\b"
    ),
    _CandidateGenerator(
        "card",
        r"(?:\d[ .-]?){13}",
        r"(?<!\d)\d{4}([ .-]?)\d{4,6}\1\d{4,5}(?:\1\d{1,4})?\b",
    ),
    _CandidateGenerator(
        "phone",
        r"(?:\d[ ()./-]*){7}",
        r"(?<![\w+])(?=(?:[ ()./+-]{0,2}\d){7})\+?\(?\d{1,12}(?:[ ()./-]{1,2}\d{2,8}){0,5}\b",
    ),
    _CandidateGenerator(
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    _CandidateGenerator(
        "id_number",
        r"\d{4}",
        r"\b(?:\d{3}[ -]\d\d[ -]\d{4}|[A-Z]{0,2}\d{6,11}[A-Z]?)\b",
    ),
    _CandidateGenerator("birth_date", _DATE, _DATE),
    _CandidateGenerator(
        "birth_date",
        r" \d{4}",
        rf"(?:{_MONTH} {_DAY},?|{_DAY} (?:of )?{_MONTH},?) \d{{4}}\b",
    ),
    _CandidateGenerator(
        "secret",
        "PRIVATE KEY",
        rf"{_PRIVATE_KEY_MARKER}(?:[\w\s+/=:,]|-(?!-))*+(?:{_PRIVATE_KEY_MARKER})?",
    ),
    _CandidateGenerator(
        "secret", r"://\S+@", r"://[^\s/:@]{1,64}+:\K[^\s/@]{1,256}+(?=@)"
    ),
    _CandidateGenerator(
        "secret", _SECRET_LABEL, rf"{_SECRET_LABEL}\K[^\s\"',;]{{6,}}+"
    ),
    _CandidateGenerator(
        "secret", r"\d[\w-]{10}|[\w-]{10}\d", r"(?<![\w-])(?=[\w-]*?\d)[\w-]{20,}+"
    ),
    _CandidateGenerator(
        "address",
        rf"\d .{{1,64}} {_STREET_SUFFIX}",
        rf"\b\d{{1,5}} (?:\p{{Lu}}\w+ ){{1,3}}{_STREET_SUFFIX}",
    ),
    _CandidateGenerator(
        "name",
        _NAME_LABEL,
        rf"{_NAME_LABEL}\K\p{{Lu}}[\w'-]+(?: \p{{Lu}}[\w'-]+){{0,2}}",
    ),
    _CandidateGenerator(
        "name",
        _NAME_PREFIX,
        rf"{_NAME_PREFIX}\K\p{{Lu}}[\w'-]+(?: \p{{Lu}}[\w'-]+){{1,2}}",
    ),
)


def _find_matches(
    texts: pa.Array, generators: Sequence[_CandidateGenerator]
) -> Iterator[tuple[int, str, Span]]:
    for kind, prefilter, pattern in generators:
        compiled = regex.compile(pattern)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row].as_py()
            yield from (
                (row, text, Span(kind, *m.span())) for m in compiled.finditer(text)
            )


def strict_spans(texts: pa.Array) -> list[list[Span]]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phones per text."""
    spans_by_row = [[] for _ in range(len(texts))]
    for row, text, span in _find_matches(texts, _STRICT_GENERATORS):
        if _FORMAT_VALIDATORS[span.kind](text[span.start : span.end]):
            spans_by_row[row].append(span)
    return spans_by_row


def _extract_features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start]
    right_context = text[end : end + _CONTEXT_CHARS]
    reversed_context_words = regex.findall(r"\p{L}+", left_context.lower())[::-1]
    alnum_groups = regex.findall(r"[^\W_]+", value) or [""]
    char_frequencies = [count / len(value) for count in Counter(value).values()]

    def cue_distance(cues: Sequence[str]) -> int:
        return next(
            (i for i, word in enumerate(reversed_context_words) if word in cues),
            _MAX_CUE_DISTANCE,
        )

    return [
        *(kind == known_kind for known_kind in KINDS),
        _FORMAT_VALIDATORS[kind](value),
        len(value),
        len(alnum_groups),
        len(alnum_groups[0]),
        len(alnum_groups[-1]),
        len(_digits(value)),
        sum(map(str.isalpha, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(p * math.log2(p) for p in char_frequencies),
        value[0] in "+(0",
        *(separator in value for separator in " .-:["),
        cue_distance(CUES[kind]),
        cue_distance(NEGATIVE_CUES),
        cue_distance(CUES[kind]) < cue_distance(NEGATIVE_CUES),
        left_context.rstrip("\"' ").endswith((":", "=")),
        bool(regex.search(r"\d\W{0,2}$", left_context)),
        bool(regex.match(r"\W{0,2}\d", right_context)),
        right_context.startswith("@"),
    ]


def candidates(texts: pa.Array) -> Iterator[tuple[int, Span, list[float]]]:
    """Yield the row index, span and features of each PII candidate. Spans may overlap."""
    return (
        (row, span, _extract_features(text, span))
        for row, text, span in _find_matches(texts, _LOOSE_GENERATORS)
    )
