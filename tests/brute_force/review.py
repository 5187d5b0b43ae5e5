"""Expected results for jobs that use text analysis to revise timestamps, findings and reports."""

import calendar
import datetime
import re
from collections import Counter
from functools import cached_property

from tests.brute_force import text
from tests.brute_force.cases import get_term_kind
from tests.brute_force.close_reading import (
    TextAnalysisReference,
    find_token_chains,
    find_min_cost_timestamps,
)
from tests.brute_force.documents import group_rows, numbered, once, time_order, values

TIME_OF_DAY_PATTERN = re.compile(
    r"(?<!\d)([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?(?!\d)", re.ASCII
)
MONTH_NUMBERS = {
    name.lower(): number for number, name in enumerate(calendar.month_abbr)
}
ASSERTION_KEY_COLUMNS = ("encounter_id", "kind", "term", "assertion")


def recent_days(document):
    return {
        document["filed_at"].date() - datetime.timedelta(days) for days in range(91)
    }


def parse_token_chain(chain, field_order):
    """Parse a timestamp using ``field_order``; return False if invalid, or None if not date-like."""
    date_text = TIME_OF_DAY_PATTERN.sub(" ", chain)
    normalized = re.sub(r"\W+", " ", date_text)
    tokens = [
        normalized[start:end]
        for token_spans in find_token_chains(normalized)
        for start, end, _ in token_spans
    ]
    if len(tokens) != 3:
        return None
    day, month, year = (tokens[field_order.index(field)] for field in "DMY")
    month = str(MONTH_NUMBERS.get(month[:3].lower(), month))
    if not re.fullmatch(r"\d\d? \d\d? (\d\d){1,2}", f"{day} {month} {year}"):
        return False
    date = text.make_date_or_none(f"20{year}"[-4:], month, day)
    time_parts = (
        map(int, match.groups("0"))
        if (match := TIME_OF_DAY_PATTERN.search(chain))
        else ()
    )
    return bool(date) and datetime.datetime.combine(date, datetime.time(*time_parts))


class ReviewReference(TextAnalysisReference):
    def but(self, **overrides):
        """Return a new instance for the same site with the given stage results overridden."""
        instance = type(self)(self.folder)
        vars(instance).update(overrides)
        return instance

    @cached_property
    def spellings(self):
        phrase_counts = Counter()
        fuzzy_match = self.fitting(1)
        for words in map(text.words, values(self.daily_timeline, "fact")):
            for size in range(1, self.longest_term + 2):
                phrase_counts.update(
                    " ".join(words[i : i + size]) for i in range(len(words) - size + 1)
                )
        return [
            {
                "phrase": phrase,
                "term": term,
                "edits": edits,
                "uses": count,
                "term_uses": phrase_counts[term],
            }
            | {"is_slip": count < 3 or count <= phrase_counts[term]}
            for phrase, count in phrase_counts.items()
            if phrase not in self.spelt_terms
            for edits, term in fuzzy_match(phrase)
        ]

    @cached_property
    def righted_mentions(self):
        misspellings = group_rows(
            [row for row in self.spellings if row["is_slip"]], "phrase"
        )
        kinds = self.kinds | {
            tuple(phrase.split(" ")): {None} for phrase in misspellings
        }
        raw_mentions = self.but(
            kinds=kinds, daily_timeline=self.daily_timeline
        ).term_mentions
        distinct_mentions = once(raw_mentions, "encounter_id", "fact_no", "word_no")
        mention_counts = Counter(
            (m["encounter_id"], m["term"]) for m in distinct_mentions
        )
        corrected = []
        for mention in raw_mentions:
            if mention["kind"]:
                corrected.append(mention | {"misspelt": False})
                continue
            *_, term = min(
                (
                    -mention_counts[mention["encounter_id"], candidate["term"]],
                    -candidate["term_uses"],
                    candidate["term"],
                )
                for candidate in misspellings[mention["term"]]
            )
            corrections = (
                {"kind": kind, "term": term} for kind in self.spelt_terms[term]
            )
            corrected += [
                mention | correction | {"misspelt": True} for correction in corrections
            ]
        return corrected

    @cached_property
    def tolerant_findings(self):
        def index_findings(site):
            findings = site.encounter_representation
            return {
                (f["encounter_id"], get_term_kind(f["category"]), f["term"]): f
                for f in findings
            }

        exact = index_findings(self)
        fuzzy = index_findings(self.but(term_mentions=self.righted_mentions))
        null_finding = dict.fromkeys(("category", "mentions", "first_seen", "evidence"))
        return [
            fuzzy.get(key, null_finding)
            | dict(zip(ASSERTION_KEY_COLUMNS, key))
            | {"exact_category": exact.get(key, null_finding)["category"]}
            for key in exact | fuzzy
        ]

    @cached_property
    def layout_readings(self):
        candidates = []
        for row in self.unknown_chains:
            for field_order in ("DMY", "MDY", "YMD"):
                if (timestamp := parse_token_chain(row["chain"], field_order)) is None:
                    continue
                is_plausible = (
                    timestamp
                    and timestamp <= row["filed_at"]
                    and timestamp.date() in recent_days(row)
                )
                candidates.append(
                    row
                    | {
                        "field_order": field_order,
                        "time": timestamp if is_plausible else None,
                    }
                )
        return candidates

    @cached_property
    def learn_stamp_layouts(self):
        layouts = []
        for candidates in group_rows(self.layout_readings, "lead", "layout").values():
            support_by_order = {
                field_order: len(
                    {
                        candidate["document_id"]
                        for candidate in group
                        if candidate["time"]
                    }
                )
                for field_order, group in group_rows(candidates, "field_order").items()
            }
            (best_order, best_support), (_, runner_up_support), _ = Counter(
                support_by_order
            ).most_common()
            document_count = len(once(candidates, "document_id"))
            layouts.append(
                candidates[0]
                | {"field_order": best_order, "documents": document_count}
                | {"credible": best_support, "runner_up": runner_up_support}
                | {
                    "trusted": 5 * best_support >= 4 * document_count >= 20
                    and best_support > runner_up_support
                }
            )
        return layouts

    def stated_records(self, document, layout_timestamp):
        allowed_periods = {2024, *recent_days(document)}
        events = [
            event
            for event in text.events(document["text"], allowed_periods)
            if event["timestamp"]
        ]
        resolved = [(layout_timestamp, "layout")]
        if events:
            resolved = find_min_cost_timestamps(
                events, document["filed_at"], exhaustive=len(events) <= 12
            )
        for segment, (timestamp, basis) in zip(
            text.segments(document["text"], allowed_periods), resolved
        ):
            yield document | segment | {"timestamp": timestamp, "basis": basis}

    @cached_property
    def complete_chronology(self):
        key_columns = ("lead", "layout", "field_order")
        trusted_layouts = group_rows(
            [row for row in self.learn_stamp_layouts if row["trusted"]], *key_columns
        )
        trusted_rows = [
            row
            for row in self.layout_readings
            if tuple(map(row.get, key_columns)) in trusted_layouts
        ]
        layout_timestamps = {
            document_id: max(values(rows, "time"), default=None)
            for document_id, rows in group_rows(trusted_rows, "document_id").items()
        }
        records = [
            record | {"earliest": None, "latest": None}
            for document in self.current
            for record in self.stated_records(
                document, layout_timestamps.get(document["document_id"])
            )
        ]
        imputed = [
            estimate | {"timestamp": estimate["placed_at"], "basis": "placed"}
            for estimate in self.but(build_chronology=records).place_undated_records
        ]
        dated = [record for record in records if record["timestamp"]]
        return numbered(dated + imputed, "encounter_id", time_order, "position")

    @cached_property
    def reviewed(self):
        """Return the site's results with all text analysis corrections applied."""
        redated_site = self.but(build_chronology=self.complete_chronology)
        facts = list(redated_site.marked_facts(self.copied_passages))
        mentions = self.but(daily_timeline=facts).righted_mentions
        deduplicated = [
            mention
            for group in group_rows(mentions, *ASSERTION_KEY_COLUMNS).values()
            for mention in [m for m in group if not m["copied"]] or group[:1]
        ]
        deduplicated.sort(key=lambda mention: (mention["fact_no"], mention["word_no"]))
        consensus = {
            (c["encounter_id"], c["field"]): c["value"] for c in self.header_consensus
        }
        resolved_headers = {
            key: [
                candidate
                for candidate in candidates
                if str(candidate["value"]) == consensus[key]
            ]
            for key, candidates in self.header_values.items()
        }
        return self.but(
            daily_timeline=facts,
            term_mentions=deduplicated,
            header_values=resolved_headers,
        )

    @cached_property
    def reviewed_case_reports(self):
        site = self.reviewed
        records = self.complete_chronology
        rows_by_metric = {
            "redated_records": [
                r for r in records if r["basis"] in ("swapped", "rolled")
            ],
            "estimated_records": [
                r for r in records if r["basis"] in ("layout", "placed")
            ],
            "copied_facts": [fact for fact in site.daily_timeline if fact["copied"]],
            "misspelt_mentions": [
                mention for mention in site.term_mentions if mention["misspelt"]
            ],
            "overruled_fields": [
                field for field in self.header_consensus if field["overrules"]
            ],
            "unclear_fields": [
                field for field in self.header_consensus if field["unclear"]
            ],
        }
        counts_by_metric = {
            metric: Counter(values(rows, "encounter_id"))
            for metric, rows in rows_by_metric.items()
        }
        principal_codes = {
            c["encounter_id"]: c
            for c in site.code_sheet
            if c["category"] == "principal"
        }
        return [
            {"encounter_id": encounter_id}
            | {
                f"principal_{name}": principal_codes.get(encounter_id, {}).get(name)
                for name in ("term", "code")
            }
            | {
                metric: counts[encounter_id]
                for metric, counts in counts_by_metric.items()
            }
            for encounter_id in values(self.case_header, "encounter_id")
        ]
