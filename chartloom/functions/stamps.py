"""Patterns and parsers for the date and time formats ("stamps") found in clinical text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.dates import calendar_date
from chartloom.functions.text import SPACE, find_all

_ONE_OR_TWO_DIGITS = "[0-9]{1,2}"
_YEAR = "[0-9]{4}"
_GAP = f"{SPACE}++"
_COLON = f"{SPACE}*+:{SPACE}*+"
_AM_PM = rf"{SPACE}*+[AP]M(?!\p{{L}})"
_CLOCK = (
    f"{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}(?::{_ONE_OR_TWO_DIGITS})?(?:{_AM_PM})?"
)
_YEAR_FIRST = f"{_YEAR}/{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}"
_YEAR_LAST = f"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR}"
_DASHED = f"{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}-{_YEAR}"
_DEVICE_STAMP = rf"{_YEAR_FIRST}(?:{_GAP}{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}(?:\.[0-9]++)?)?"
_WRITTEN_STAMP = f"{_YEAR_LAST}(?:{_GAP}{_CLOCK})?"

# Labelled timestamp formats in hospital documents: format name -> (label, pattern after the label).
LABELLED_FORMATS = {
    "admission": ("Date of Admission", f"{_COLON}{_DEVICE_STAMP}"),
    "discharge": ("Date of Discharge", f"{_COLON}{_DEVICE_STAMP}"),
    "visit": ("Date of visit", f"[^:]*+{_COLON}{_WRITTEN_STAMP}"),
    "date": (
        "Date",
        f"{_COLON}{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}(?:{_GAP}Time{_COLON}{_CLOCK})?",
    ),
    "admission_time": (
        "Time of Admission",
        f"{_COLON}{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}{_AM_PM}",
    ),
    "time": ("Time", f"{_COLON}{_CLOCK}"),
    "order": (
        "Order Date",
        f"{_GAP}{_DASHED}-{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}",
    ),
    "collection": ("Collection", f"{_COLON}{_YEAR_LAST}{_GAP}{_CLOCK}"),
    "receiving": ("Receiving", f"{_COLON}{_YEAR_LAST}{_GAP}{_CLOCK}"),
    "validation": ("Validation", f"{_COLON}{_YEAR_LAST}{_GAP}{_CLOCK}"),
}
# Formats recognized without a label; their format name is "bare".
UNLABELLED_FORMATS = (
    _DEVICE_STAMP,
    _WRITTEN_STAMP,
    _DASHED,
    f"{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}{_AM_PM}",
)


def _build_stamp_pattern() -> str:
    """Build one regex for all formats, guarded by a cheap three-character lookahead."""
    labels = [label for label, _ in LABELLED_FORMATS.values()]
    prefix_chars = (
        "".join(sorted({label[index] for label in labels})) for index in range(3)
    )
    guard = "".join(f"[{letters}0123456789/:-]" for letters in prefix_chars)
    patterns = [
        *UNLABELLED_FORMATS,
        *(label + value for label, value in LABELLED_FORMATS.values()),
    ]
    return f"(?i:(?={guard})(?:{'|'.join(patterns)}))"


_STAMP = _build_stamp_pattern()
# Sentinels inserted into the text in order to split it. All start with the same control character,
# so that character is escaped wherever it occurs in the input.
_ESCAPE = "\x1f"
_ESCAPED = "\x1f\x1e"
_CUT = "\x1f\x1d"
_BREAK = "\x1f\x1c"
# Matches a visit label with no timestamp after its colon, any further visit labels before that
# colon, or a valid visit timestamp.
_VISIT_LABELS = (
    rf"(?i)(\G(?<=visit)[^:]*?Date of visi|Date of visi(?=t(?!{LABELLED_FORMATS['visit'][1]})))(t)"
    f"|({''.join(LABELLED_FORMATS['visit'])})"
)
_LONG_TEXT_BYTES = 8192
# Captures the fields of a timestamp that is already known to match a supported format.
_FIELDS = (
    "(?is)^(?:Date of visit[^:]*+)?[^0-9]*+"
    "(?:([0-9]++)[-/]([0-9]++)[-/]([0-9]++))?[^0-9]*+"
    "(?:([0-9]++):([0-9]++)(?::([0-9]++))?[^AP]*+([AP])?)?.*"
)
# Standalone values are matched more leniently than timestamps embedded in free text.
_ANY_DATE = f"{_YEAR}[-/]{_ONE_OR_TWO_DIGITS}[-/]{_ONE_OR_TWO_DIGITS}|{_ONE_OR_TWO_DIGITS}[-/]{_ONE_OR_TWO_DIGITS}[-/]{_YEAR}"
_ANY_TIME = rf"{_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}(?::(?:{_ONE_OR_TWO_DIGITS}(?:\.[0-9]++)?)?)?(?:{_AM_PM})?"
_SINGLE_STAMP = (
    rf"(?i)^[^0-9]*+(?:(?:{_ANY_DATE})(?:[^0-9]++{_ANY_TIME})?|{_ANY_TIME}){SPACE}*+\z"
)


def detect_stamp_format(raw: Column) -> Column:
    """Return the format name of a matched timestamp."""
    format_name = F.when(raw.rlike("^[0-9]"), "bare")
    for name, (label, _) in sorted(
        LABELLED_FORMATS.items(), key=lambda item: -len(item[1][0])
    ):
        format_name = format_name.when(raw.rlike(f"(?i)^{label}"), name)
    return format_name


def is_stamp(text: Column) -> Column:
    """Check whether the whole text is a single date, time or both, with an optional label."""
    return text.rlike(_SINGLE_STAMP) | text.rlike(rf"^{_STAMP}\z")


def _extract_stamp_fields(raw: Column) -> Column:
    """Extract the three date parts, hour, minute, second and A/P marker.

    Missing fields are empty strings, except for the second, which defaults to zero.
    """
    return F.split(F.regexp_replace(raw, _FIELDS, "$1,$2,$3,$4,$5,0$6,$7"), ",")


def _parse_date(fields: Column) -> Column:
    """Parse the date. Year-last dates are day-first, falling back to month-first if invalid."""
    first, second, third = (fields[index].cast("int") for index in range(3))
    year_last = F.coalesce(
        calendar_date(third, second, first), calendar_date(third, first, second)
    )
    return F.when(F.length(fields[0]) == 4, calendar_date(first, second, third)).when(
        fields[0] != "", year_last
    )


def _parse_seconds_of_day(fields: Column) -> Column:
    """Convert a 12- or 24-hour time to seconds, tolerating a redundant AM/PM as in 14:30 PM."""
    raw_hour, minute, second = (fields[index].cast("int") for index in range(3, 6))
    hour = (
        F.when(fields[6] == "", raw_hour)
        .when(fields[6].isin("A", "a"), F.when(raw_hour <= 12, raw_hour % 12))
        .when(raw_hour >= 1, raw_hour % 12 + 12)
    )
    is_valid = (raw_hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(fields[3] != "", F.when(is_valid, hour * 3600 + minute * 60 + second))


def parse_stamp(raw: Column) -> Column:
    """Parse one timestamp into ``struct(has_date, has_time, date, seconds)``.

    A part that is present but invalid, such as 31 February, is null.
    """
    return bind(
        _extract_stamp_fields(raw),
        lambda fields: F.struct(
            (fields[0] != "").alias("has_date"),
            (fields[3] != "").alias("has_time"),
            _parse_date(fields).alias("date"),
            _parse_seconds_of_day(fields).alias("seconds"),
        ),
    )


def is_valid_stamp(parsed: Column) -> Column:
    """Check whether every part present in a timestamp was parsed successfully."""
    is_date_valid = parsed["has_date"] == parsed["date"].isNotNull()
    return is_date_valid & (parsed["has_time"] == parsed["seconds"].isNotNull())


def written_day(raw: Column) -> Column:
    """Return the first number of a year-last date, normally the day; null for other formats."""
    first_field = _extract_stamp_fields(raw)[0]
    return F.when(F.length(first_field).isin(1, 2), first_field.cast("int"))


def repair(raw: Column, date: Column) -> Column:
    """Return the name of the correction applied to parse ``raw`` as ``date``, or null if none."""
    redundant_am_pm = (
        rf"(?i)(?<![0-9])(?<![0-9]:)(?:(?:1[3-9]|2[0-3]):[^A]*PM|00?:[^P]*AM){SPACE}*\z"
    )
    return (
        F.when(written_day(raw) != F.dayofmonth(date), "month_first")
        .when(raw.rlike(redundant_am_pm), "redundant_am_pm")
        .when(raw.rlike(r":[0-9]++\.[0-9]"), "fraction_dropped")
        .when(raw.rlike(rf":{SPACE}*+\z"), "trailing_colon")
    )


def _mask_unmatched_visit_labels(text: Column) -> Column:
    """In long texts, insert ``_BREAK`` into each visit label that does not start a timestamp.

    The visit pattern scans to the next colon, so a long run of such labels would take quadratic
    time. Here only the first label of a run looks ahead. The matched timestamps are unaffected.
    """
    masked = F.regexp_replace(text, _VISIT_LABELS, f"$1$3{_BREAK}$2")
    return F.when(F.octet_length(text) > _LONG_TEXT_BYTES, masked).otherwise(text)


def has_stamp_format(text: Column, format_name: str) -> Column:
    """Check whether the text contains a timestamp in the named format."""
    return F.exists(
        find_all(_mask_unmatched_visit_labels(text), _STAMP),
        lambda s: detect_stamp_format(s) == format_name,
    )


def leading_date(text: Column) -> Column:
    """Parse the date at the start of the text, in any year; null if there is none."""
    raw_date = F.regexp_extract(text, f"^(?:{_YEAR_FIRST}|{_YEAR_LAST}|{_DASHED})", 0)
    return bind(_extract_stamp_fields(raw_date), _parse_date)


def combine_date_and_time(date: Column, seconds_of_day: Column) -> Column:
    """Combine a date and time of day into a ``timestamp_ntz``; a null time means midnight."""
    seconds = F.coalesce(seconds_of_day, F.lit(0))
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def tokenize(text: Column) -> Column:
    """Split the text into timestamps (odd indexes) and the text around them (even indexes).

    Runs in linear time for any input.
    """
    escaped = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPED))
    delimited = F.regexp_replace(
        _mask_unmatched_visit_labels(escaped), _STAMP, f"{_CUT}$0{_CUT}"
    )
    tokens = F.split(F.replace(delimited, F.lit(_BREAK)), _CUT)
    return F.transform(
        tokens, lambda token: F.replace(token, F.lit(_ESCAPED), F.lit(_ESCAPE))
    )
