"""Brute-force reference implementations of text parsing and matching."""

import ast
import datetime
import re
import warnings
from itertools import groupby

import regex

WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if regex.match(r"\p{White_Space}", c)
)

TIMESTAMP_TEMPLATES = [
    ("date", "Date=Y-N-N[_Time=CLOCK]"),
    ("time", "Time=CLOCK"),
    ("admission", "Date of admission=FULL"),
    ("discharge", "Date of discharge=FULL"),
    ("admission_time", "Time of admission=N:NHALF"),
    ("order", "Order date_N-N-Y-N:N"),
    ("collection", "Collection=N/N/Y_CLOCK"),
    ("receiving", "Receiving=N/N/Y_CLOCK"),
    ("validation", "Validation=N/N/Y_CLOCK"),
    ("visit", "Date of visit~=N/N/Y[_CLOCK]"),
    ("bare", "FULL"),
    ("bare", "N/N/Y[_CLOCK]"),
    ("bare", "N-N-Y"),
    ("bare", "N:NHALF"),
]
TEMPLATE_MACROS = {
    "CLOCK": "N:N[:N][HALF]",
    "FULL": r"Y/N/N[_N:N:N[\.\d+]]",
    "HALF": "[_](?:am|pm)!",
    "=": "[_]:[_]",
    "[": "(?:",
    "]": ")?",
    "Y": r"\d{4}",
    "N": r"\d{1,2}",
    "~": "[^:]*",
    "_": f"[{WHITESPACE_CHARS}]+",
    "!": r"(?!(?u:[^\W\d_]))",
}


def _compile_template(template):
    for macro, expansion in TEMPLATE_MACROS.items():
        template = template.replace(macro, expansion)
    return re.compile(f"(?=({template}))", re.IGNORECASE | re.ASCII)


TIMESTAMP_PATTERNS = [
    (name, _compile_template(template)) for name, template in TIMESTAMP_TEMPLATES
]


def strip(text):
    return (text or "").strip(WHITESPACE_CHARS)


def words(text):
    return [
        "".join(chars).lower()
        for is_alnum, chars in groupby(text or "", str.isalnum)
        if is_alnum
    ]


def fold(text):
    return re.sub(f"[{WHITESPACE_CHARS}]+", " ", strip(text)).lower()


def sentences(text):
    parts = re.split(f"[\r\n]|(?<=[.!?])(?=[{WHITESPACE_CHARS}])", text)
    return [strip(part) for part in parts if strip(part)]


def jaccard(left, right):
    left, right = set(words(left)), set(words(right))
    return len(left & right) / (len(left | right) or 1)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def make_date_or_none(year, month, day):
    try:
        return datetime.date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_date(a, b, c):
    if len(a) == 4:
        return make_date_or_none(a, b, c)
    return make_date_or_none(c, b, a) or make_date_or_none(c, a, b)


def parse_seconds_of_day(hour, minute, second, am_pm):
    hour = int(hour)
    minute = int(minute)
    second = int(second or 0)
    if hour > 23 or minute > 59 or second > 59:
        return None
    if am_pm and 1 <= hour <= 12:
        hour = hour % 12 + (12 if am_pm == "pm" else 0)
    elif am_pm and not (am_pm == "am" and hour == 0 or am_pm == "pm" and hour >= 13):
        return None
    return hour * 3600 + minute * 60 + second


def mentions(text, years=(2024,)):
    """Return leftmost-longest timestamp matches, trying every pattern at every offset.

    ``years`` may also contain individual dates.
    """
    matches = [
        (m.start(), -len(m[1]), name)
        for name, pattern in TIMESTAMP_PATTERNS
        for m in pattern.finditer(text)
    ]
    parsed, last_end = [], 0
    for start, negative_length, form in sorted(matches):
        if start >= last_end:
            last_end = start - negative_length
            parsed.append(
                _parse_timestamp_match(text, start, last_end, form, years)
                | {"mention_no": len(parsed) + 1}
            )
    return parsed


def _parse_timestamp_match(text, start, end, form, years):
    raw = text[start:end]
    value = raw.partition(":")[2] if form == "visit" else raw
    date_match = re.search(r"([0-9]+)[-/]([0-9]+)[-/]([0-9]+)", value)
    time_match = re.search(r"([0-9]+):([0-9]+)(?::([0-9]+))?\s*([ap]m)?", value.lower())
    date = date_match and parse_date(*date_match.groups())
    seconds = time_match and parse_seconds_of_day(*time_match.groups())
    lookahead = text[end : end + 2000].lstrip(WHITESPACE_CHARS)
    if date_match and date is None or time_match and seconds is None:
        verdict, date, seconds = "invalid", None, None
    elif (
        form == "bare"
        and not time_match
        and lookahead[:3].lower() == "age"
        and not lookahead[3:4].isalpha()
    ):
        verdict = "birth_date"
    elif date and years and date.year not in years and date not in years:
        verdict = "other_year"
    else:
        verdict = "event"
    return {
        "form": form,
        "start_offset": start,
        "end_offset": end,
        "raw": raw,
        "stated_date": date,
        "seconds_of_day": seconds,
        "verdict": verdict,
        "numbers": date_match and date_match.groups(),
    }


def events(text, years=(2024,)):
    event_mentions = [
        mention for mention in mentions(text, years) if mention["verdict"] == "event"
    ]
    first_date = next(
        (event["stated_date"] for event in event_mentions if event["stated_date"]), None
    )
    previous_date = previous_timestamp = None
    for event in event_mentions:
        date_by_source = {
            "own": event["stated_date"],
            "earlier": previous_date,
            "first": first_date,
        }
        source = next((name for name, date in date_by_source.items() if date), "none")
        timestamp = None
        if source != "none":
            midnight = datetime.datetime.combine(
                date_by_source[source], datetime.time()
            )
            timestamp = midnight + datetime.timedelta(
                seconds=event["seconds_of_day"] or 0
            )
        event.update(
            timestamp=timestamp,
            date_source=source,
            steps_back=bool(previous_timestamp and timestamp < previous_timestamp),
        )
        previous_date = event["stated_date"] or previous_date
        previous_timestamp = timestamp
    return event_mentions


def segments(text, years=(2024,)):
    dated_events = [event for event in events(text, years) if event["timestamp"]]
    boundaries = [0, *(event["start_offset"] for event in dated_events[1:]), len(text)]
    timestamps = [event["timestamp"] for event in dated_events] or [None]
    return [
        {
            "segment_no": i + 1,
            "timestamp": timestamp,
            "content": text[boundaries[i] : boundaries[i + 1]],
        }
        for i, timestamp in enumerate(timestamps)
    ]


def iter_labelled_fields(chunks):
    for chunk in filter(None, chunks or ()):
        for field in re.split(r"[\r\n|]", chunk):
            label, _, value = field.partition(":")
            if strip(value):
                yield strip(label).lower(), strip(value)


def decode(cell):
    """Decode a content cell into chunks using ``ast.literal_eval``; return None if malformed."""
    if not (cell.startswith("[") and cell.endswith("]")):
        return [cell]
    remaining, chunks = strip(cell[1:-1]), []
    while remaining:
        match = re.match(r"""(['"])(?:\\[^\r\n]|(?!\1)[^\\\r\n])*\1""", remaining)
        separator = (
            match
            and re.match(
                f"[{WHITESPACE_CHARS}]*,?[{WHITESPACE_CHARS}]*",
                remaining[match.end() :],
            )[0]
        )
        if not match or not separator and match.end() < len(remaining):
            return None
        try:
            with warnings.catch_warnings(action="ignore"):
                chunks.append(ast.literal_eval(match[0]))
        except SyntaxError:
            return None
        remaining = remaining[match.end() + len(separator) :]
    return chunks
