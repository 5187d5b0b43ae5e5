"""Compute unlisted terms, daily state changes and cloned text from a site's ``ExpectedResults``."""

import re
from collections import Counter
from itertools import groupby

from tests.brute_force import text
from tests.brute_force.cases import NUMBER_PATTERN
from tests.brute_force.close_reading import filing, find_word_spans
from tests.brute_force.documents import group_rows, once, values

RESULT_WITH_RANGE_PATTERN = re.compile(
    rf"([^=]+) = {NUMBER_PATTERN} ([^{text.WHITESPACE_CHARS}]+) \({NUMBER_PATTERN}-{NUMBER_PATTERN}\)"
)


def commonest(kinds):
    counts = Counter(kinds)
    return min(counts, key=lambda kind: (-counts[kind], kind))


def iter_unit_spans(site, fact):
    units = text.words(fact["fact"])
    for mention in reversed(once(site.terms_in(fact["fact"]), "word_no")):
        start = mention["word_no"] - 1
        units[start : start + len(mention["term"].split(" "))] = [mention["term"]]
    masked_units = [
        "*" if unit in site.spelt_terms else re.sub("[0-9]+", "#", unit)
        for unit in units
    ]
    masked_units = ["^", "^", *masked_units, "$"]
    for start in range(len(units)):
        for end in range(start + 1, min(start + 7, len(units)) + 1):
            frame = (*masked_units[start : start + 2], masked_units[end + 2])
            yield {
                "start": start,
                "end": end,
                "frame": frame,
                "term": " ".join(units[start:end]),
            }


def fillers(site):
    fact_spans = [
        (fact, list(iter_unit_spans(site, fact))) for fact in site.daily_timeline
    ]
    frame_term_pairs = {
        (span["frame"], span["term"]) for _, spans in fact_spans for span in spans
    }
    support = Counter(
        frame for frame, term in frame_term_pairs if term in site.spelt_terms
    )
    for fact, spans in fact_spans:
        supported_spans = {
            (span["start"], span["end"]): span
            for span in spans
            if support[span["frame"]] >= 5
        }
        for (start, end), span in supported_spans.items():
            if (
                sum(
                    start <= other_start and other_end <= end
                    for other_start, other_end in supported_spans
                )
                == 1
            ):
                yield fact | span


def unlisted_terms(site):
    listed_terms = site.spelt_terms
    spans = list(fillers(site))
    kind_by_frame = {}
    for frame, occurrences in group_rows(spans, "frame").items():
        distinct_terms = set(values(occurrences, "term"))
        if 5 * len(known_terms := distinct_terms & listed_terms.keys()) >= 3 * len(
            distinct_terms
        ):
            kind_by_frame[frame] = commonest(
                kind for term in known_terms for kind in listed_terms[term]
            )
    misspellings = group_rows(
        [row for row in site.spellings if row["is_slip"]], "phrase"
    )
    cues = [
        " ".join(text.words(cue["cue"]))
        for cue in site.table("cue_phrases")
        if cue["meaning"] in ("negated", "uncertain", "historical")
    ]

    def classify_term(term, frames):
        if term in misspellings:
            return "slip"
        if (
            sum(listed_term.startswith(f"{term} ") for listed_term in listed_terms)
            >= 10
        ):
            return "fragment"
        has_cue = any(f" {cue} " in f" {term} " for cue in cues)
        if has_cue or len(once(site.terms_in(term), "word_no")) > 1:
            return "statement"
        return "accepted" if len(frames) > 1 else "doubtful"

    candidates = [
        span
        for span in spans
        if span["frame"] in kind_by_frame and span["term"] not in listed_terms
    ]
    for term, occurrences in group_rows(candidates, "term").items():
        frames = set(values(occurrences, "frame"))
        yield min(
            occurrences, key=lambda span: (span["encounter_id"], span["fact_no"])
        ) | {
            "kind": commonest(map(kind_by_frame.get, frames)),
            "frames": len(frames),
            "mentions": len(occurrences),
            "encounters": len(once(occurrences, "encounter_id")),
            "verdict": classify_term(term, frames),
            "slip_for": min(values(misspellings.get(term, ()), "term"), default=None),
        }


def iter_observations(site):
    for fact in site.marked_facts(site.copied_passages):
        if fact["copied"] or not fact["day"]:
            continue
        for mention in site.terms_in(fact["fact"]):
            if mention["assertion"] != "historical":
                yield fact | mention | {
                    "subject": mention["term"],
                    "state": mention["assertion"],
                }
        if match := RESULT_WITH_RANGE_PATTERN.fullmatch(fact["fact"]):
            value, low, high = map(float, match.group(2, 4, 5))
            state = "high" if value > high else "low" if value < low else "normal"
            subject = f"{match[1].lower()} ({match[3]})"
            yield fact | {"kind": "result", "subject": subject, "state": state}


def iter_daily_state_changes(site):
    for observations in group_rows(
        iter_observations(site), "encounter_id", "kind", "subject"
    ).values():
        previous = {"previous_state": None, "previous_day": None}
        for *_, latest in group_rows(observations, "day").values():
            baseline_state = "normal" if latest["kind"] == "result" else "negated"
            if latest["state"] != (previous["previous_state"] or baseline_state):
                yield latest | previous
            previous = {
                "previous_state": latest["state"],
                "previous_day": latest["day"],
            }


def cloned_passages(site, window_size=20, max_encounters=5):
    windows = []
    for document in sorted(site.current, key=filing):
        words = (
            text.words(document["text"]) if document["encounter_id"] is not None else []
        )
        starts = range(len(words) - window_size + 1)
        windows += [
            document | {"at": i, "words": tuple(words[i : i + window_size])}
            for i in starts
        ]
    ngram_index = {
        ngram: once(matches, "encounter_id")
        for ngram, matches in group_rows(windows, "words").items()
    }
    for document_windows in group_rows(windows, "document_id").values():
        word_spans = find_word_spans(document_windows[0]["text"])
        for _, [*run] in groupby(
            document_windows,
            lambda window: ngram_index[window["words"]][0]["document_id"],
        ):
            first = run[0]
            source = ngram_index[run[0]["words"]][0]
            if source["encounter_id"] == first["encounter_id"]:
                continue
            start = word_spans[first["at"]][0]
            end = word_spans[run[-1]["at"] + window_size - 1][1]
            encounter_count = min(len(ngram_index[window["words"]]) for window in run)
            patient_match = "same" if first["mrn"] == source["mrn"] else "other"
            patient_match = (
                patient_match if first["mrn"] and source["mrn"] else "unknown"
            )
            yield first | {
                "word_no": first["at"] + 1,
                "words": len(run) + window_size - 1,
                "start_offset": start,
                "end_offset": end,
                "passage": first["text"][start:end],
                "source_document_id": source["document_id"],
                "source_encounter_id": source["encounter_id"],
                "encounters": encounter_count,
                "origin": (
                    "template"
                    if encounter_count > max_encounters
                    else f"{patient_match}_patient"
                ),
            }
