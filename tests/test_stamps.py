"""Tests for timestamp extraction, parsing and text segmentation. All notes are synthetic."""

import datetime
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.functions import stamps
from chartloom.functions.text import normalize_text, sentences, words
from chartloom.operators.chronology import with_segments
from chartloom.operators.mentions import find_mentions, normalize_timestamps
from chartloom.queries import timestamps
from tests.brute_force import text as by_hand
from tests.compare import assert_rows_equal, collect_rows

TIMESTAMP_FORMAT_CASES = {
    "Date: 2024-03-05 Time: 14:30:09": ("date", "2024-03-05", "14:30:09"),
    "DATE :2024-3-5": ("date", "2024-03-05", None),
    "Time: 7:05": ("time", None, "7:05:00"),
    "Date of Admission: 2024/03/05": ("admission", "2024-03-05", None),
    "Date of Discharge: 2024/3/9 10:00:01": ("discharge", "2024-03-09", "10:00:01"),
    "Time of Admission: 12:40AM": ("admission_time", None, "0:40:00"),
    "Order Date 05-03-2024-09:45": ("order", "2024-03-05", "9:45:00"),
    "Collection: 5/3/2024 12:28PM": ("collection", "2024-03-05", "12:28:00"),
    "Receiving: 5/3/2024 10:55:19pm": ("receiving", "2024-03-05", "22:55:19"),
    "Validation: 5/3/2024 14:30 PM": ("validation", "2024-03-05", "14:30:00"),
    "Date of visit 2 (dd/mm/yyyy): 7/9/2024": ("visit", "2024-09-07", None),
    "2024/03/05 08:15:30.999": ("bare", "2024-03-05", "8:15:30"),
    "2024/03/05": ("bare", "2024-03-05", None),
    "5/3/2024 2:30 PM": ("bare", "2024-03-05", "14:30:00"),
    "3/25/2024": ("bare", "2024-03-25", None),
    "05-03-2024": ("bare", "2024-03-05", None),
    "9:15\xa0PM": ("bare", None, "21:15:00"),
}
SEGMENTATION_CASES = {
    "": [(None, "")],
    "Seen in clinic.": [(None, "Seen in clinic.")],
    "Intro 5/3/2024 fever. 6/3/2024 better.": [
        ("2024-03-05 00:00", "Intro 5/3/2024 fever. "),
        ("2024-03-06 00:00", "6/3/2024 better."),
    ],
    "6:00 AM woke 5/3/2024 11:00 PM slept 1:00 AM woke": [
        ("2024-03-05 06:00", "6:00 AM woke "),
        ("2024-03-05 23:00", "5/3/2024 11:00 PM slept "),
        ("2024-03-05 01:00", "1:00 AM woke"),
    ],
    "5/3/2024 born 1/1/2024 Age 0, 31/2/2024, 5/3/2023": [
        ("2024-03-05 00:00", "5/3/2024 born 1/1/2024 Age 0, 31/2/2024, 5/3/2023")
    ],
    "\x1f5/3/2024\x1f6/3/2024": [
        ("2024-03-05 00:00", "\x1f5/3/2024\x1f"),
        ("2024-03-06 00:00", "6/3/2024"),
    ],
    "10/3/2024 2:30 AM": [("2024-03-10 02:30", "10/3/2024 2:30 AM")],
    "2024/03/15 agent": [("2024-03-15 00:00", "2024/03/15 agent")],
    "5/3/2024 AgeTime: 9:15": [
        ("2024-03-05 00:00", "5/3/2024 Age"),
        ("2024-03-05 09:15", "Time: 9:15"),
    ],
    "DOB 2024/03/15 Age 0": [(None, "DOB 2024/03/15 Age 0")],
    "Woke at 6:00 AM": [(None, "Woke at 6:00 AM")],
    "Seen 2024-03-05 at 14:30": [(None, "Seen 2024-03-05 at 14:30")],
}


def texts(spark, values):
    return spark.createDataFrame(
        [(text, text) for text in values], "document_id string, text string"
    )


def cut(spark, values, years=(2024,)):
    segmented = collect_rows(with_segments(texts(spark, values), years))
    return {row["document_id"]: row["segments"] for row in segmented}


def test_extracts_and_parses_every_timestamp_format(spark):
    def get_parsed_fields(mention):
        date = mention["stated_date"]
        seconds = mention["seconds_of_day"]
        time = None if seconds is None else str(datetime.timedelta(seconds=seconds))
        return mention["form"], date and str(date), time

    mentions = collect_rows(find_mentions(texts(spark, TIMESTAMP_FORMAT_CASES)))
    assert {m["raw"]: get_parsed_fields(m) for m in mentions} == TIMESTAMP_FORMAT_CASES


def test_splits_text_only_at_event_timestamps(spark):
    assert {
        text: [
            (s["timestamp"] and str(s["timestamp"])[:16], s["content"])
            for s in segments
        ]
        for text, segments in cut(spark, SEGMENTATION_CASES).items()
    } == SEGMENTATION_CASES


@pytest.mark.parametrize("years, pieces", [((2024,), 1), ([2023, 2024], 2), (None, 3)])
def test_accepted_years_are_configurable(spark, years, pieces):
    text = "5/3/2024 a 5/3/2023 b 5/3/1999 c"
    assert len(cut(spark, [text], years)[text]) == pieces


FRAGMENTS = [
    "2024",
    "1",
    "3",
    "13",
    "/",
    "-",
    ":",
    ".",
    " ",
    "\n",
    "PM",
    "am",
    "Age",
    "x",
    "\x1f",
]
FRAGMENTS += [
    "Date",
    "Time:",
    "Date of visit",
    "5/3/2024",
    "2024/3/5",
    "9:15",
    "\U0001f642",
]


@settings(max_examples=5, deadline=None)
@given(st.randoms(use_true_random=True))
def test_segmentation_is_lossless_and_matches_reference(spark, rng):
    values = {"".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(1000)}
    for text, segments in cut(spark, values).items():
        assert "".join(segment["content"] for segment in segments) == text
        assert [
            s | {"segment_no": n} for n, s in enumerate(segments, 1)
        ] == by_hand.segments(text)


@settings(max_examples=3, deadline=None)
@given(st.randoms(use_true_random=True))
def test_text_tokenization_and_normalization_match_reference(spark, rng):
    characters = "aB1 .!?_\r\n\t\xa0\x85\x1f\xc9\u0130\u03a3\u200b\U0001f642"
    values = {
        "".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(3000)
    }
    result_df = texts(spark, values).select(
        "text", sentences("text"), words("text"), normalize_text("text")
    )
    for text, *actual in result_df.collect():
        assert actual == [
            by_hand.sentences(text),
            by_hand.words(text),
            by_hand.fold(text),
        ]


def test_segments_many_timestamps_in_linear_time(spark):
    text = F.concat(
        F.lit("5/3/2024 a "), F.repeat(F.lit("9:15 PM pulse taken. "), F.col("n"))
    )
    long_text_df = spark.createDataFrame([(200_000,)], "n int").select(
        text.alias("text")
    )
    assert with_segments(long_text_df).select(F.size("segments")).first()[0] == 200_001


@pytest.mark.parametrize(
    "ending, found",
    [("", 0), (": soon", 0), (": 7/9/2024", 1), ("1:3PM", 1), ("\x1f", 0)],
)
def test_tokenizes_many_visit_labels_in_linear_time(spark, ending, found):
    text = F.concat(F.repeat(F.lit("Date of visit "), F.col("n")), F.lit(ending))
    long_text_df = spark.createDataFrame([(300_000,)], "n int").select(
        text.alias("text")
    )
    tokens = stamps.tokenize(F.col("text"))
    is_lossless = F.array_join(tokens, "") == F.col("text")
    assert long_text_df.select(F.size(tokens), is_lossless).first() == (
        2 * found + 1,
        True,
    )


def test_long_and_short_texts_yield_same_timestamps(spark):
    parts = [
        "Date of visit",
        "DATE OF VISIT 2",
        ":",
        " ",
        "5/3/2024",
        "2:30 PM",
        "Time",
        "Order ",
    ]
    rng = random.Random(0)
    short_text_df = texts(
        spark, {"".join(rng.choices(parts, k=9)) for _ in range(2000)}
    )
    unpadded, padded = (
        F.filter(
            stamps.tokenize(F.concat("text", F.lit(padding))), lambda _, i: i % 2 == 1
        )
        for padding in ("", "." * 9000)
    )
    assert short_text_df.filter(unpadded != padded).isEmpty()


@pytest.mark.parametrize("padding", ["", "." * 9000], ids=["short", "long"])
def test_control_characters_are_preserved_and_do_not_split_tokens(spark, padding):
    parts = ["\x1c", "\x1d", "\x1e", "\x1f", "\x1f", "Date of visit", ":", "5/3/2024"]
    rng = random.Random(0)
    df = texts(spark, {"".join(rng.choices(parts, k=9)) for _ in range(2000)})
    text = F.concat("text", F.lit(padding))

    def replace_control_chars(col):
        return F.translate(col, "\x1c\x1d\x1e\x1f", "#*~^")

    tokens = F.transform(stamps.tokenize(text), replace_control_chars)
    assert df.filter(tokens != stamps.tokenize(replace_control_chars(text))).isEmpty()


def test_parses_standalone_timestamps_leniently(spark):
    cases = {
        "2024-03-05 14:30": (True, "2024-03-05 14:30:00", None),
        "05-03-2024-09:45": (True, "2024-03-05 09:45:00", None),
        "Date: 1999-1-2": (True, "1999-01-02 00:00:00", None),
        "5/3/2024 1:14:15 PM": (True, "2024-03-05 13:14:15", None),
        "5/3/2024 10:00:15 AM": (True, "2024-03-05 10:00:15", None),
        "3/25/2024": (True, "2024-03-25 00:00:00", "month_first"),
        "2024/03/05 08:15:30.250": (True, "2024-03-05 08:15:30", "fraction_dropped"),
        "5/3/2024 14:30 PM": (True, "2024-03-05 14:30:00", "redundant_am_pm"),
        "Time: 10:30:": (True, None, "trailing_colon"),
        "31/2/2024": (False, None, None),
        "99999999999:1": (False, None, None),
        "yesterday": (False, None, None),
        None: (False, None, None),
    }
    assert {
        row["text"]: (
            row["valid"],
            row["timestamp"] and str(row["timestamp"]),
            row["repair"],
        )
        for row in collect_rows(normalize_timestamps(texts(spark, cases), "text"))
    } == cases


def test_timestamp_queries_are_consistent_with_extracted_mentions(
    spark, site, expected
):
    mentions = expected.extract_mentions
    events = [mention for mention in mentions if mention["verdict"] == "event"]
    assert_rows_equal(timestamps.filter_event_mentions(spark, site), events)

    starts = {
        (m["document_id"], m["mention_no"] - 1): m["start_offset"] for m in mentions
    }
    linked = [
        m | {"next_offset": starts.get((m["document_id"], m["mention_no"]))}
        for m in mentions
    ]
    assert_rows_equal(timestamps.order_mentions(spark, site), linked)

    invalid = {
        mention["raw"] for mention in mentions if mention["verdict"] == "invalid"
    }
    normalized = collect_rows(timestamps.normalize_timestamps(spark, site))
    assert sum(row["mentions"] for row in normalized) == len(mentions)
    assert {row["raw"] for row in normalized if not row["valid"]} == invalid

    repaired = {row["raw"] for row in normalized if row["repair"]}
    recovered = collect_rows(timestamps.recover_timestamps(spark, site))
    assert repaired and {row["raw"] for row in recovered} == repaired | invalid
