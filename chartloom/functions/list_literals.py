"""Encode and decode document chunks stored in a CSV cell as a Python-style list of strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import SPACE, find_all

# Python's single-character escape sequences and their values. The backslash must come first.
_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\a",
    "\\b": "\b",
    "\\f": "\f",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\v",
}

# Use possessive quantifiers throughout: backtracking overflows the JVM stack on long cells.
_HEX = "[0-9a-fA-F]"
_NO_SURROGATE = "(?![dD][89a-fA-F])"
_ESCAPE_BODIES = (
    "[0-7]{1,3}+",
    f"x{_HEX}{{2}}",
    f"u{_NO_SURROGATE}{_HEX}{{4}}",
    rf"u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}",
    f"U(?:0000{_NO_SURROGATE}|000[1-9a-fA-F]|0010){_HEX}{{4}}",
    r"N\{[A-Za-z0-9 -]++\}",
    r"[^xuUN\r\n]",
)
_ESCAPE = rf"\\(?:{'|'.join(_ESCAPE_BODIES)})"
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]++|{_ESCAPE})*+{quote}" for quote in "'\""
)
_TOKEN = rf"[^\\]++|{_ESCAPE}"
_NULL_ITEM = "None"


def encode_list(chunks: Column) -> Column:
    """Serialize an array of strings as a single-line list literal; null items become ``None``."""

    def to_literal(chunk: Column) -> Column:
        for escape, character in {**_ESCAPES, "\\x00": "\0"}.items():
            if character != '"':
                chunk = F.replace(chunk, F.lit(character), F.lit(escape))
        return F.coalesce(F.concat(F.lit("'"), chunk, F.lit("'")), F.lit(_NULL_ITEM))

    return F.concat(
        F.lit("["), F.array_join(F.transform(chunks, to_literal), ", "), F.lit("]")
    )


def _from_hex(digits: Column, width: int) -> Column:
    """Decode UTF-16 or UTF-32 code units; the explicit BOM preserves a leading U+FEFF."""
    return F.decode(
        F.unhex(F.concat(F.lit("FEFF".zfill(width // 4)), digits)), f"UTF-{width}"
    )


def _unescape_token(token: Column) -> Column:
    """Decode an escape sequence. Plain text and unknown escapes are left as is, as in Python."""
    resolved = F.when(~token.startswith("\\"), token)
    for escape, character in _ESCAPES.items():
        resolved = resolved.when(token == escape, character)
    digits = F.substr(token, F.lit(3))
    octal_as_hex = F.conv(F.substr(token, F.lit(2)), 8, 16)
    name = F.btrim(digits, F.lit("{}"))
    name_as_hex = F.conv(
        F.try_reflect(F.lit("java.lang.Character"), F.lit("codePointOf"), name), 10, 16
    )
    code_point = (
        F.when(token.rlike(r"^\\[xU]"), digits)
        .when(token.startswith("\\N"), name_as_hex)
        .otherwise(octal_as_hex)
    )
    return (
        resolved.when(
            token.startswith("\\u"), _from_hex(F.replace(token, F.lit("\\u")), 16)
        )
        .when(token.rlike(r"^\\[xUN0-7]"), _from_hex(F.lpad(code_point, 8, "0"), 32))
        .otherwise(token)
    )


def _unquote(item: Column) -> Column:
    """Parse one string literal; return null if it contains an unknown Unicode character name."""
    body = F.substr(item, F.lit(2), F.length(item) - 2)
    unescaped = bind(
        F.transform(find_all(body, _TOKEN), _unescape_token),
        lambda parts: F.when(~F.exists(parts, F.isnull), F.concat_ws("", parts)),
    )
    return F.when(item.contains("\\"), unescaped).otherwise(body)


def decode_list(cell: Column) -> Column:
    """Parse a list of string literals; return null for any other input.

    Items may be separated by whitespace alone, which is how array columns are printed.
    """
    separator = f"(?:{SPACE}*+,{SPACE}*+|{SPACE}++|(?=\\]))"
    is_well_formed = cell.rlike(rf"^\[{SPACE}*+(?:(?:{_STRING}){separator})*+\]\z")
    items = F.transform(find_all(cell, _STRING), _unquote)
    return F.when(
        is_well_formed,
        bind(items, lambda parsed: F.when(~F.exists(parsed, F.isnull), parsed)),
    )


def decode_list_unchecked(cell: Column) -> Column:
    """Parse the output of ``encode_list``, including null items, without validating it."""
    return F.transform(
        find_all(cell, f"{_STRING}|{_NULL_ITEM}"),
        lambda item: F.when(item != _NULL_ITEM, _unquote(item)),
    )
