"""Tests that optimizations avoiding all-pairs comparison match brute force across settings."""

import datetime
import random
from itertools import pairwise

import numpy as np
import pytest

from chartloom.operators import coding
from chartloom.operators.bursts import find_filing_bursts
from tests.brute_force import text


def generate_random_texts(seed, tokens, separator, count):
    rng = random.Random(seed)
    return [
        separator.join(rng.choices(tokens, k=rng.randint(1, 10))) for _ in range(count)
    ]


def code_list(table, descriptions):
    rows = [
        (f"{n:03}", "icd", description, None)
        for n, description in enumerate(descriptions)
    ]
    return table("code_list", rows)


@pytest.mark.parametrize(
    "count, min_score", [(1, 1.0), (200, 0.7), (200, 0.3), (4, 0.01)]
)
def test_rare_token_filter_finds_all_codes_meeting_min_score(table, count, min_score):
    terms, descriptions = (
        generate_random_texts(seed, "aaabbcdefghijk", " ", 150) for seed in (1, 2)
    )
    vocabulary = table("clinical_terms", [(term, "diagnosis") for term in terms])
    matches = coding.match_terms_to_codes(
        vocabulary, code_list(table, descriptions), count, min_score
    )
    expected_rows = []
    for term in set(terms):
        ranked = sorted(
            (-text.jaccard(term, description), n)
            for n, description in enumerate(descriptions)
        )
        expected_rows += [
            (term, f"{n:03}") for score, n in ranked[:count] if -score >= min_score
        ]
    assert expected_rows and sorted(matches.select("term", "code").collect()) == sorted(
        expected_rows
    )


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_substring_filter_finds_all_descriptions_within_edit_distance(table, max_edits):
    draft_terms, descriptions = (
        generate_random_texts(seed, "abc\U00010428", "", 150) for seed in (3, 4)
    )
    drafts = table(
        "draft_findings", [(n, "E", None, term) for n, term in enumerate(draft_terms)]
    )
    for row in coding.find_nearest_codes(
        drafts, code_list(table, descriptions), max_edits
    ).collect():
        distances = [
            text.edit_distance(draft_terms[row.finding_id], description)
            for description in descriptions
        ]
        best_match = (
            f"{distances.index(min(distances)):03}",
            min(distances),
            distances.count(min(distances)),
        )
        expected_match = best_match if min(distances) <= max_edits else (None, None, 0)
        assert (row.code, row.edits, row.tied) == expected_match


@pytest.mark.parametrize("gap_hours", [1, 7])
def test_time_bucketing_finds_all_gaps_between_bursts(table, gap_hours):
    rng = random.Random(5)
    gap = datetime.timedelta(hours=gap_hours)
    timestamps = [datetime.datetime(1969, 12, 30)]
    for _ in range(300):
        step = rng.choice([gap, gap, gap / 3]) + datetime.timedelta(
            0, 0, rng.randint(-1, 1)
        )
        timestamps.append(timestamps[-1] + step)
    versions = table(
        "encounter_documents", [("1", "P", "E", [], None, ts) for ts in timestamps]
    )
    burst_starts = (
        find_filing_bursts(versions, gap_hours).toArrow()["first_filed_at"].to_pylist()
    )
    assert sorted(burst_starts) == [
        timestamps[0],
        *(b for a, b in pairwise(timestamps) if b - a > gap),
    ]
