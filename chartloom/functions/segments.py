"""Extract date/time mentions from text, identify events and split the text into timed segments.

A document's timestamps stay in array columns on its own row, so these expressions need no shuffle
or window and work unchanged on a streaming DataFrame.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind, runs
from chartloom.functions.stamps import (
    combine_date_and_time,
    is_valid_stamp,
    parse_stamp,
    tokenize,
)
from chartloom.functions.text import SPACE


@dataclass(frozen=True)
class YearsOrRecent:
    """Accepts dates in ``years``, plus any date up to ``days`` before the row's ``filed_at``."""

    years: tuple[int, ...]
    days: int


Years = Sequence[int] | YearsOrRecent | None
"""The years whose dates count as events of a hospital stay; ``None`` accepts every year."""

DEFAULT_YEARS: Years = (2024,)

_AGE_FOLLOWS = rf"(?i)^{SPACE}*+Age(?!\p{{L}})"


def is_recent(date: Column, days: int) -> Column:
    """Check whether the date is on the row's ``filed_at`` date or at most ``days`` before it."""
    return F.datediff(F.col("filed_at").cast("date"), date).between(0, days)


def _is_accepted_date(date: Column, years: Years) -> Column:
    if isinstance(years, YearsOrRecent):
        return _is_accepted_date(date, years.years) | is_recent(date, years.days)
    return F.year(date).isin(*years)


def _build_mention(
    tokens: Column, index: Column, parsed: Column, years: Years
) -> Column:
    raw, date = tokens[index], parsed["date"]
    is_valid = is_valid_stamp(parsed)
    text_after = F.concat_ws("", tokens[index + 1], F.get(tokens, index + 2))
    is_birth_date = (
        ~parsed["has_time"] & raw.rlike("^[0-9]") & text_after.rlike(_AGE_FOLLOWS)
    )
    verdict = F.when(~is_valid, "invalid").when(is_birth_date, "birth_date")
    if years is not None:
        verdict = verdict.when(
            parsed["has_date"] & ~_is_accepted_date(date, years), "other_year"
        )
    return F.struct(
        F.shiftright(index + 1, 1).alias("mention_no"),
        raw.alias("raw"),
        tokens[index - 1].alias("text_before"),
        F.when(is_valid, date).alias("stated_date"),
        F.when(is_valid, parsed["seconds"]).alias("seconds_of_day"),
        verdict.otherwise("event").alias("verdict"),
    )


def _extract_mentions(tokens: Column, years: Years) -> Column:
    odd_indexes = F.array_remove(
        F.sequence(F.lit(-1), F.size(tokens) - 1, F.lit(2)), -1
    )
    return F.transform(
        odd_indexes,
        lambda index: bind(
            parse_stamp(tokens[index]),
            lambda parsed: _build_mention(tokens, index, parsed, years),
        ),
    )


def mentions(text: Column, years: Years = DEFAULT_YEARS) -> Column:
    """Extract every date/time mention in the text, from left to right.

    Each element has ``mention_no``, ``raw``, ``text_before`` (the text since the previous mention),
    ``stated_date``, ``seconds_of_day`` and a ``verdict``: invalid, birth_date (an unlabelled date
    before the word "Age"), other_year or event.
    """
    return bind(tokenize(text), lambda tokens: _extract_mentions(tokens, years))


def _fill_missing_dates(events: Column) -> Column:
    """Map each event to the nearest dated event at or before it, else to the first dated event."""
    dated_indexes = F.array_compact(
        F.transform(
            events, lambda event, index: F.when(event["stated_date"].isNotNull(), index)
        )
    )
    return bind(
        dated_indexes,
        lambda starts: F.flatten(
            F.zip_with(
                starts,
                runs(starts, F.size(events)),
                lambda start, run: F.array_repeat(events[start], F.size(run)),
            )
        ),
    )


def resolve_event_timestamps(all_mentions: Column) -> Column:
    """Return the events in ``mentions`` as ``struct(mention_no, raw, timestamp, date_source)``.

    A time without a date inherits one from the same document. ``date_source`` records its origin:
    own, earlier, first, or none if no event has a date, in which case the timestamp is null.
    """

    def resolve_timestamp(event: Column, dated_event: Column) -> Column:
        date_source = (
            F.when(dated_event["mention_no"] == event["mention_no"], "own")
            .when(dated_event["mention_no"] < event["mention_no"], "earlier")
            .when(dated_event["mention_no"] > event["mention_no"], "first")
            .otherwise("none")
        )
        return F.struct(
            event["mention_no"].alias("mention_no"),
            event["raw"].alias("raw"),
            combine_date_and_time(
                dated_event["stated_date"], event["seconds_of_day"]
            ).alias("timestamp"),
            date_source.alias("date_source"),
        )

    return bind(
        F.filter(all_mentions, lambda mention: mention["verdict"] == "event"),
        lambda events: F.zip_with(
            events, _fill_missing_dates(events), resolve_timestamp
        ),
    )


def undated_segment(text: Column) -> Column:
    """Return a one-segment array holding the whole text with a null timestamp."""
    timestamp = F.lit(None).cast("timestamp_ntz").alias("timestamp")
    return F.array(F.struct(timestamp, text.alias("content")))


def segments(
    text: Column, years: Years = DEFAULT_YEARS, fields: Sequence[str] = ("timestamp",)
) -> Column:
    """Split the text before every timed event except the first, as ``struct(timestamp, content)``.

    There is always at least one segment, and the contents concatenate to the original text.
    """

    def build_segment(event: Column, content: Column) -> Column:
        return F.struct(
            *(event[name].alias(name) for name in fields), content.alias("content")
        )

    def split_at_events(tokens: Column, events: Column) -> Column:
        starts = F.transform(events, lambda event: event["mention_no"] * 2 - 1)
        timed_segments = F.zip_with(
            events,
            bind(starts, lambda indexes: runs(indexes, F.size(tokens))),
            lambda event, run: build_segment(
                event, F.array_join(F.transform(run, lambda index: tokens[index]), "")
            ),
        )
        first_event = F.get(events, 0)
        return F.when(
            first_event["timestamp"].isNull(), F.array(build_segment(first_event, text))
        ).otherwise(timed_segments)

    return bind(
        tokenize(text),
        lambda tokens: bind(
            resolve_event_timestamps(_extract_mentions(tokens, years)),
            partial(split_at_events, tokens),
        ),
    )


def event_segments(text: Column, years: Years = DEFAULT_YEARS) -> Column:
    """Return ``segments`` with all ``resolve_event_timestamps`` fields of each starting event."""
    return segments(text, years, ("timestamp", "mention_no", "raw", "date_source"))


def _join_non_stamp_tokens(tokens: Column) -> Column:
    return F.array_join(F.filter(tokens, lambda _, index: index % 2 == 0), "\n")


def strip_timestamps(text: Column) -> Column:
    """Return only the ``rest`` field of ``unstamped``, which avoids parsing the timestamps."""
    return _join_non_stamp_tokens(tokenize(text))


def unstamped(text: Column, years: Years = DEFAULT_YEARS) -> Column:
    """Replace each timestamp with a newline (``rest``) and flag any dated event (``dated``)."""

    def is_dated_event(mention: Column) -> Column:
        return (mention["verdict"] == "event") & mention["stated_date"].isNotNull()

    return bind(
        tokenize(text),
        lambda tokens: F.struct(
            _join_non_stamp_tokens(tokens).alias("rest"),
            F.exists(_extract_mentions(tokens, years), is_dated_event).alias("dated"),
        ),
    )


@cache
def _build_cached_expression(
    expression: Callable[[Column, Years], Column], years: Years
) -> Column:
    return expression(F.col("text"), years)


def apply_to_text_column(
    expression: Callable[[Column, Years], Column], years: Years
) -> Column:
    """Apply an expression from this module to the ``text`` column, cached because it is large."""
    return _build_cached_expression(
        expression, tuple(years) if isinstance(years, Sequence) else years
    )
