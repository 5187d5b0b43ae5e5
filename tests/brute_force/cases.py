"""Brute-force expected results for the timeline, header, term and finding jobs."""

import datetime
import re
from functools import cached_property

from tests.brute_force import text
from tests.brute_force.documents import (
    DocumentReference,
    group_rows,
    numbered,
    once,
    values,
)

HEADER_LABELS = {
    "name": "name",
    "mrn": "mrn",
    "gender": "gender",
    "dob": "dob",
    "id no": "id_no",
    "nationality": "nationality",
    "dept/unit": "unit",
    "date of admission": "admission_date",
    "date of discharge": "discharge_date",
    "treating physician": "physician",
}
CATEGORIES = ["principal", "additional", "supplemental", "procedure"]
NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"


def get_record_date(record):
    return record["timestamp"] and record["timestamp"].date()


def get_term_kind(category):
    return "procedure" if category == "procedure" else "diagnosis"


def parse_leading_date(value):
    for layout in ("Y/N/N", "N/N/Y", "N-N-Y"):
        if match := re.match(
            layout.replace("Y", "([0-9]{4})").replace("N", "([0-9]{1,2})"), value
        ):
            return text.parse_date(*match.groups())
    return None


class CaseReference(DocumentReference):
    @cached_property
    def fact_copies(self):
        return [
            record | {"day": get_record_date(record), "fact": fact}
            for record in self.build_chronology
            if record["encounter_id"] is not None
            for fact in text.sentences(record["content"])
        ]

    @cached_property
    def daily_timeline(self):
        facts = once(self.fact_copies, "encounter_id", "day", "fact")
        return numbered(facts, "encounter_id", lambda fact: fact["position"], "fact_no")

    @cached_property
    def stream_daily_facts(self):
        return [
            copies[0]
            | {
                "documents": len(once(copies, "document_id")),
                "first_seen": copies[0]["timestamp"],
            }
            for copies in group_rows(
                self.fact_copies, "encounter_id", "day", "fact"
            ).values()
        ]

    @cached_property
    def header_values(self):
        field_rows = []
        for document in self.current:
            for label, value in text.iter_labelled_fields(document["content"]):
                value = (
                    parse_leading_date(value)
                    if label == "dob" or label.startswith("date")
                    else value
                )
                if (
                    label in HEADER_LABELS
                    and value
                    and document["encounter_id"] is not None
                ):
                    field_rows.append(
                        document | {"field": HEADER_LABELS[label], "value": value}
                    )
        return group_rows(field_rows, "encounter_id", "field")

    def chosen_value(self, encounter_id, field):
        candidates = self.header_values.get((encounter_id, field), ())
        return max(
            ((row["filed_at"], row["value"]) for row in candidates),
            default=(None, None),
        )[1]

    @cached_property
    def case_header(self):
        headers = []
        for encounter_id in set(values(self.current, "encounter_id")):
            header = {
                field: self.chosen_value(encounter_id, field)
                for field in HEADER_LABELS.values()
            }
            dob = header["dob"]
            admission_date = header["admission_date"]
            age = None
            if dob and admission_date and dob <= admission_date:
                before_birthday = (admission_date.month, admission_date.day) < (
                    dob.month,
                    dob.day,
                )
                age = admission_date.year - dob.year - before_birthday
            headers.append(header | {"encounter_id": encounter_id, "age": age})
        return headers

    @cached_property
    def header_conflicts(self):
        return [
            value_rows[0]
            | {
                "value": str(value),
                "documents": len(once(value_rows, "document_id")),
                "last_filed_at": max(values(value_rows, "filed_at")),
                "chosen": value == self.chosen_value(*field_key),
            }
            for field_key, field_rows in self.header_values.items()
            if len(once(field_rows, "value")) > 1
            for value, value_rows in group_rows(field_rows, "value").items()
        ]

    @cached_property
    def discharge_medications(self):
        discharge_mentions = [
            m for m in self.extract_mentions if m["form"] == "discharge"
        ]
        medications = []
        for encounter_id, documents in group_rows(
            discharge_mentions, "encounter_id"
        ).items():
            latest = max(documents, key=lambda d: (d["filed_at"], d["document_id"]))
            fields = (
                text.iter_labelled_fields(latest["content"])
                if encounter_id is not None
                else ()
            )
            for line_no, value in enumerate(
                (v for label, v in fields if label == "rx"), 1
            ):
                drug, _, rest = value.partition(" ")
                dose = re.match(rf"{NUMBER_PATTERN} ?(mg|mcg|mL)(?![^\W\d_])", rest)
                days = re.search(r" for ([0-9]{1,4}) days\Z", value)
                medications.append(
                    latest
                    | {"line_no": line_no, "instruction": value, "drug": drug}
                    | {"dose": dose and float(dose[1]), "dose_unit": dose and dose[2]}
                    | {"days": days and int(days[1])}
                )
        return medications

    @cached_property
    def lab_result_summary(self):
        lab_pattern = re.compile(
            rf"([^=]+) = {NUMBER_PATTERN} ([^{text.WHITESPACE_CHARS}]+)(?: \({NUMBER_PATTERN}-{NUMBER_PATTERN}\))?"
        )
        results = []
        for fact in self.daily_timeline:
            if match := lab_pattern.fullmatch(fact["fact"]):
                test, value, unit, low, high = match.groups()
                out_of_range = low is not None and not float(low) <= float(
                    value
                ) <= float(high)
                results.append(
                    fact
                    | {
                        "test": test.lower(),
                        "unit": unit,
                        "value": float(value),
                        "out": out_of_range,
                    }
                )
        return [
            series[0]
            | {
                "results": len(series),
                "out_of_range": sum(values(series, "out")),
                "first_result": series[0]["value"],
                "last_result": series[-1]["value"],
                "last_at": series[-1]["timestamp"],
                "lowest": min(values(series, "value")),
                "highest": max(values(series, "value")),
            }
            for series in group_rows(results, "encounter_id", "test", "unit").values()
        ]

    @cached_property
    def stays(self):
        dated_headers = [
            h for h in self.case_header if h["admission_date"] and h["discharge_date"]
        ]
        stays = [
            h | {"days": (h["discharge_date"] - h["admission_date"]).days}
            for h in dated_headers
        ]
        return {
            stay["encounter_id"]: stay for stay in stays if 0 <= stay["days"] <= 366
        }

    @cached_property
    def stay_day_calendar(self):
        facts_by_day = group_rows(self.daily_timeline, "encounter_id", "day")
        calendar = []
        for encounter_id, stay in self.stays.items():
            running_total = gap_days = 0
            for offset in range(stay["days"] + 1):
                day = stay["admission_date"] + datetime.timedelta(offset)
                count = len(facts_by_day.get((encounter_id, day), ()))
                running_total = running_total + count
                gap_days = 0 if count else gap_days + 1
                calendar.append(
                    {"encounter_id": encounter_id, "day": day, "stay_day": offset + 1}
                    | {
                        "facts": count,
                        "facts_so_far": running_total,
                        "silent_days": gap_days,
                    }
                )
        return calendar

    @cached_property
    def records_outside_stay(self):
        outside_records = []
        for record in self.build_chronology:
            stay = self.stays.get(record["encounter_id"])
            day = get_record_date(record)
            if (
                stay
                and day
                and not stay["admission_date"] <= day <= stay["discharge_date"]
            ):
                start = stay["admission_date"]
                end = stay["discharge_date"]
                swapped = text.make_date_or_none(day.year, day.day, day.month)
                outside_records.append(
                    record
                    | {"days_off": (day - (start if day < start else end)).days}
                    | {
                        "swapped_date": (
                            swapped if swapped and start <= swapped <= end else None
                        )
                    }
                )
        return outside_records

    @cached_property
    def verify_timeline(self):
        records = [
            record
            | {"day": get_record_date(record), "folded": text.fold(record["content"])}
            for record in self.build_chronology
            if record["encounter_id"] is not None
        ]
        by_day = group_rows(records, "encounter_id", "day")
        verdicts = []
        for statement in once(self.table("draft_statements"), "statement_id"):
            claim = text.fold(statement["statement_text"])
            day_records = by_day.get(
                (statement["encounter_id"], statement["stated_day"]), ()
            )
            evidence = next(
                (
                    record
                    for record in day_records
                    if claim and claim in record["folded"]
                ),
                {},
            )
            verdict = (
                "supported"
                if evidence
                else "unsupported" if day_records else "no_records"
            )
            verdicts.append(
                statement
                | {"verdict": verdict if claim else "blank"}
                | {key: evidence.get(key) for key in ("document_id", "segment_no")}
            )
        return verdicts

    @cached_property
    def kinds(self):
        terms = [
            t | {"words": tuple(text.words(t["term"]))}
            for t in self.table("clinical_terms")
        ]
        return {
            words: set(values(rows, "kind"))
            for words, rows in group_rows(terms, "words").items()
        }

    @cached_property
    def cues(self):
        cues = [
            (" ".join(text.words(c["cue"])), c["meaning"])
            for c in self.table("cue_phrases")
        ]
        return [(f" {cue} ", meaning) for cue, meaning in cues if cue]

    def meanings_in(self, words):
        padded_text = f" {' '.join(words)} "
        return {meaning for cue, meaning in self.cues if cue in padded_text}

    @cached_property
    def longest_term(self):
        return max(map(len, self.kinds), default=0)

    def terms_in(self, fact):
        words, pos = tuple(text.words(fact)), 0
        while pos < len(words):
            ngrams = (
                words[pos : pos + length] for length in range(self.longest_term, 0, -1)
            )
            term = next((ngram for ngram in ngrams if ngram in self.kinds), ())
            for kind in self.kinds[term] if term else ():
                prefix_meanings = self.meanings_in(words[:pos]) | {"affirmed"}
                precedence = ("negated", "uncertain", "historical", "affirmed")
                assertion = next(
                    meaning for meaning in precedence if meaning in prefix_meanings
                )
                yield {
                    "word_no": pos + 1,
                    "kind": kind,
                    "term": " ".join(term),
                    "assertion": assertion,
                }
            pos += len(term) or 1

    @cached_property
    def term_mentions(self):
        return [
            fact | mention
            for fact in self.daily_timeline
            for mention in self.terms_in(fact["fact"])
        ]

    @cached_property
    def stream_new_findings(self):
        affirmed_mentions = [
            version | mention
            for version in self.versions
            if version["encounter_id"] is not None
            for segment in text.segments(version["text"])
            for fact in text.sentences(segment["content"])
            for mention in self.terms_in(fact)
            if mention["assertion"] == "affirmed"
        ]
        findings = []
        for mentions in group_rows(
            affirmed_mentions, "encounter_id", "kind", "term"
        ).values():
            versions = sorted(group_rows(mentions, "filed_at", "document_id"))
            first_version = dict(
                zip(("first_filed_at", "first_document_id"), versions[0])
            )
            findings.append(mentions[0] | first_version | {"versions": len(versions)})
        return findings

    @cached_property
    def conflicting_assertions(self):
        non_historical = [
            m for m in self.term_mentions if m["assertion"] != "historical"
        ]
        conflicts = []
        for term_rows in group_rows(
            non_historical, "encounter_id", "kind", "term"
        ).values():
            by_assertion = {name: [] for name in ("affirmed", "negated", "uncertain")}
            by_assertion |= group_rows(term_rows, "assertion")
            latest = next(
                (mention for mention in reversed(term_rows) if mention["day"]), {}
            )
            conflict_days = set(values(by_assertion["affirmed"], "day")) & set(
                values(by_assertion["negated"], "day")
            )
            if by_assertion["affirmed"] and (
                by_assertion["negated"] or by_assertion["uncertain"]
            ):
                conflicts.append(
                    term_rows[0]
                    | {name: len(mentions) for name, mentions in by_assertion.items()}
                    | {"conflict_days": len(conflict_days)}
                    | {
                        "last_assertion": latest.get("assertion"),
                        "last_day": latest.get("day"),
                    }
                )
        return conflicts

    @cached_property
    def term_prevalence(self):
        mentions = [
            m for m in self.term_mentions if m["assertion"] == "affirmed" and m["day"]
        ]
        period_rows = [
            m | {"period": period}
            for m in mentions
            for period in ("all", str(m["day"])[:7])
        ]
        return {
            key: (len(rows), len(once(rows, "encounter_id")))
            for key, rows in group_rows(period_rows, "kind", "term", "period").items()
        }

    @cached_property
    def encounter_representation(self):
        findings = []
        for mentions in group_rows(self.term_mentions, "encounter_id").values():
            by_kind_and_assertion = group_rows(mentions, "kind", "assertion")
            affirmed = group_rows(
                by_kind_and_assertion.get(("diagnosis", "affirmed"), ()), "term"
            )
            historical = group_rows(
                by_kind_and_assertion.get(("diagnosis", "historical"), ()), "term"
            )
            procedures = group_rows(
                by_kind_and_assertion.get(("procedure", "affirmed"), ()), "term"
            )
            principal = max(affirmed.values(), key=len, default=None)
            categorized_groups = [
                *(
                    ("principal" if group is principal else "additional", group)
                    for group in affirmed.values()
                ),
                *(
                    ("supplemental", historical[term])
                    for term in historical
                    if term not in affirmed
                ),
                *(("procedure", group) for group in procedures.values()),
            ]
            findings += [
                evidence[0]
                | {"category": category, "mentions": len(evidence)}
                | {
                    "first_seen": evidence[0]["timestamp"],
                    "evidence": evidence[0]["fact"],
                }
                for category, evidence in categorized_groups
            ]
        return findings

    @cached_property
    def verify_findings(self):
        by_encounter = group_rows(self.term_mentions, "encounter_id", "kind")
        verdicts = []
        for draft in once(self.table("draft_findings"), "finding_id"):
            category, words = draft["category"], set(text.words(draft["description"]))
            candidates = by_encounter.get(
                (draft["encounter_id"], get_term_kind(category)), ()
            )
            mentions = [m for m in candidates if set(m["term"].split(" ")) == words]
            accepted = (
                ("affirmed", "historical")
                if category == "supplemental"
                else ("affirmed",)
            )
            supporting_fact_nos = [
                m["fact_no"] for m in mentions if m["assertion"] in accepted
            ]
            historical_fact_nos = [
                m["fact_no"] for m in mentions if m["assertion"] == "historical"
            ]
            if draft["encounter_id"] is None or not words or category not in CATEGORIES:
                result = "malformed", None, None
            elif supporting_fact_nos:
                result = "supported", category, min(supporting_fact_nos)
            elif historical_fact_nos and category in ("principal", "additional"):
                result = "history_only", "supplemental", min(historical_fact_nos)
            else:
                result = "not_affirmed" if mentions else "absent", None, None
            verdicts.append(
                draft | dict(zip(("verdict", "corrected_category", "fact_no"), result))
            )
        return verdicts

    @cached_property
    def missed_findings(self):
        drafts = group_rows(self.table("draft_findings"), "encounter_id")
        return [
            finding
            for finding in self.encounter_representation
            if finding["encounter_id"] in drafts
            and not any(
                get_term_kind(draft["category"]) == finding["kind"]
                and set(text.words(draft["description"]))
                == set(finding["term"].split(" "))
                for draft in drafts[finding["encounter_id"]]
            )
        ]
