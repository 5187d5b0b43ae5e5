"""Tests for detecting license notices embedded in text and rejecting near misses."""

import operator
import random

import pytest

from chartloom.llm.license_templates import TEMPLATES, LicenseTemplate
from chartloom.llm.licenses import MIN_SIMILARITY, _LicenseScanner, scan_licenses
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose, collect_sorted_tuples

# Synthetic statements mapped to their expected licenses and usage category.
LICENSE_CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "// SPDX-License-Identifier: MIT": (["MIT"], "permissive"),
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": (["CC-BY-NC-4.0"], "non_commercial"),
    "Photo licensed under CC BY-NC-SA 2.5": (["CC-BY-NC-SA"], "non_commercial"),
    "Licensed under Creative Commons Attribution Non-Commercial": (
        ["CC-BY-NC"],
        "non_commercial",
    ),
    "licensed under a Creative Commons Attribution-No Derivative Works 3.0 United States License": (
        ["CC-BY-ND-3.0"],
        "no_derivatives",
    ),
    "Licensed under Creative Commons Attribution-Noncommercial-Share Alike 3.0": (
        ["CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "Creative Commons Attribution-Share Alike 3.0 Unported": (
        ["CC-BY-SA-3.0"],
        "share_alike",
    ),
    "A photo (CC BY-NC-SA 4.0)": (["CC-BY-NC-SA-4.0"], "non_commercial"),
    "License: MIT": (["MIT"], "permissive"),
    "License: CC BY-NC 4.0": (["CC-BY-NC-4.0"], "non_commercial"),
    "Released under the BSD License: see below": (["BSD"], "permissive"),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["GPL-3.0", "MIT"],
        "share_alike",
    ),
    "SPDX-License-Identifier: (MIT OR ISC) AND House-1.0": (
        ["ISC", "MIT"],
        "conditional",
    ),
    "Licensed under the MIT License for non-commercial use only": (
        ["MIT"],
        "non_commercial",
    ),
    "For research only, it is released under the MIT License.": (
        ["MIT"],
        "conditional",
    ),
    "It is not much. Licensed under the MIT License. Only joking.": (
        ["MIT"],
        "permissive",
    ),
    "This file may not be distributed under the MIT License": ([], None),
    "It isn't at present licensed under CC BY 4.0": ([], None),
    "Please cc by email.": ([], None),
    "Distributed under the terms of the GPLv2": (["GPL-2.0"], "share_alike"),
    "All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "All rights reserved. Licensed under MIT.": (
        ["All-Rights-Reserved", "MIT"],
        "permissive",
    ),
    "Code is released under the ISC licence, text available under CC BY-SA 3.0": (
        ["CC-BY-SA-3.0", "ISC"],
        "share_alike",
    ),
    "This is not licensed under the MIT License.": ([], None),
    "Licensed under the Apache License, Version 1.1": ([], None),
    "My driving license needs no permission.": ([], None),
}


def run_license_scan(stored, texts, **options):
    docs = stored([(doc_id, text, "s") for doc_id, text in enumerate(texts)])
    return sorted(
        collect_rows(scan_licenses(docs, **options)), key=lambda row: row["doc_id"]
    )


def test_each_embedded_template_outranks_similar_templates(stored):
    texts = [
        f"{prose(n)} and the\n{template.text}\nto {prose(n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for row, template in zip(run_license_scan(stored, texts), TEMPLATES, strict=True):
        (notice,) = row["notices"]
        assert (notice["license"], notice["similarity"]) == (template.license, 1.0)
        assert row["text"][notice["start"] : notice["end"]] == template.text.rstrip(".")


def test_classifies_paraphrased_statements(stored):
    actual = [
        (row["licenses"], row["usage"])
        for row in run_license_scan(stored, LICENSE_CASES)
    ]
    assert actual == list(LICENSE_CASES.values())


def test_reports_word_differences_and_rejects_added_restrictions(stored):
    grant = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is")
    )
    replacements = ("any person", "anybody"), ("to deal", "to deal non-commercial")
    edited, restricted = run_license_scan(
        stored, [grant.replace(*replacement) for replacement in replacements]
    )
    (notice,) = edited["notices"]
    assert (notice["missing"], notice["added"]) == (["any", "person"], ["anybody"])
    assert restricted["notices"] == []


def test_near_misses_do_not_suppress_adjacent_notices(stored):
    # Synthetic sentences that resemble notices but do not declare a license.
    near_misses = [
        "It was never licensed under Creative Commons Attribution Non-Commercial",
        "This is not licensed under the MIT License",
        "It is free software: you can redistribute it and/or modify it",
    ]
    expected = {
        ". ".join(sentences): [template.license]
        for near_miss in near_misses
        for template in TEMPLATES
        for sentences in ((near_miss, template.text), (template.text, near_miss))
    }
    assert {
        row["text"]: row["licenses"] for row in run_license_scan(stored, expected)
    } == expected


def test_detects_all_repeated_notices_in_long_text(stored):
    (row,) = run_license_scan(
        stored, [prose(0, 20_000) + " Released under the MIT License. Yes." * 150]
    )
    assert len(row["notices"]) == 150


class BruteForceMatcher(_LicenseScanner):
    """Reference scanner that compares every template word by word, skipping compression-based ranking."""

    def _winner(self, words):
        candidates = (
            (template, 0.0, self._confirmed(n, words))
            for n, template in enumerate(self._templates)
        )
        matches = [candidate for candidate in candidates if candidate[2]]
        return max(
            matches,
            key=lambda match: match[2].matched * match[2].similarity,
            default=None,
        )


class ReversedRankingMatcher(_LicenseScanner):
    def _ranking(self, words):
        return super()._ranking(words)[::-1]


def test_ranking_matches_brute_force_and_reversed_ranking_does_not():
    def scan_with(scanner_class):
        scanner = scanner_class(TEMPLATES, MIN_SIMILARITY)
        return [[notice[2:4] for notice in scanner.notices(text)] for text in texts]

    rng = random.Random(0)
    statements = [*LICENSE_CASES, *(template.text for template in TEMPLATES)]
    texts = [
        f". {prose(n, 30)}. ".join(rng.sample(statements, n % 3 + 1))
        for n in range(300)
    ]
    assert scan_with(_LicenseScanner) == scan_with(BruteForceMatcher)
    assert (
        sum(
            map(
                operator.ne,
                scan_with(ReversedRankingMatcher),
                scan_with(_LicenseScanner),
            )
        )
        > len(texts) / 3
    )


def test_custom_templates_break_ties_by_order_and_require_legal_keyword(stored):
    custom_template = LicenseTemplate(
        "House", "reserved", "Copyright of the house, for staff eyes alone"
    )
    tied_templates = [custom_template, custom_template._replace(license="Annex")]
    assert run_license_scan(
        stored, [f"x {custom_template.text} y"], templates=tied_templates
    )[0]["licenses"] == ["House"]
    with pytest.raises(ValueError, match="legal word"):
        run_license_scan(
            stored,
            [],
            templates=[custom_template._replace(text="for staff eyes alone")],
        )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_tuples(scan_licenses(odd_docs), "notices", "usage") == [
        ([], None)
    ] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_docs).isEmpty()
