"""Expected results for the audit jobs and for jobs that use verified or condensed data."""

from functools import cached_property

from tests.brute_force import text
from tests.brute_force.cases import CATEGORIES, get_term_kind
from tests.brute_force.coding import Coding, get_code_system
from tests.brute_force.documents import group_rows, numbered, once, values

LAB_FIELDS = (
    "test unit results out_of_range first_result last_result lowest highest".split()
)


def core(sentence):
    normalized = text.fold(sentence)
    return normalized[:-1] if normalized.endswith((".", "!", "?")) else normalized


def select_fields(rows, *fields):
    return [{field: row[field] for field in fields} for row in rows]


class AuditReference(Coding):
    @cached_property
    def audit_written_timelines(self):
        timelines = group_rows(self.daily_timeline, "encounter_id")
        problems = []
        statements_with_encounter = [
            row for row in self.verify_timeline if row["encounter_id"] is not None
        ]
        for encounter_id, statements in group_rows(
            statements_with_encounter, "encounter_id"
        ).items():
            facts = [
                fact | {"core": core(fact["fact"])}
                for fact in timelines.get(encounter_id, ())
            ]
            facts = [fact for fact in facts if fact["core"]]
            supported_by_day = group_rows(
                (s for s in statements if s["verdict"] == "supported"), "stated_day"
            )
            encounter_problems = []
            for fact in facts:
                normalized_statements = [
                    core(s["statement_text"])
                    for s in supported_by_day.get(fact["day"], ())
                ]
                if not any(fact["core"] in s for s in normalized_statements):
                    problem = "omitted_fact" if normalized_statements else "omitted_day"
                    encounter_problems.append(
                        (
                            problem,
                            fact["fact_no"],
                            fact["day"],
                            fact["fact"],
                            None,
                            None,
                        )
                    )
            for statement in statements:
                if statement["verdict"] in ("unsupported", "no_records"):
                    day, statement_text = (
                        statement["stated_day"],
                        statement["statement_text"],
                    )
                    other_day_matches = (
                        f
                        for f in facts
                        if f["core"] == core(statement_text) and f["day"] != day
                    )
                    matched_fact = next(other_day_matches, {})
                    problem = "wrong_day" if matched_fact else "unsupported"
                    citation = matched_fact.get("fact_no"), matched_fact.get("day")
                    encounter_problems.append(
                        (
                            problem,
                            statement["statement_id"],
                            day,
                            statement_text,
                            *citation,
                        )
                    )
            columns = "problem", "item_no", "day", "text", "found_fact_no", "found_day"
            problems += [
                {"encounter_id": encounter_id} | dict(zip(columns, row))
                for row in encounter_problems
            ]
        return problems

    @cached_property
    def audit_written_summaries(self):
        key_columns = "encounter_id", "kind", "term", "assertion"
        summary_claims = [
            cell | mention | {"sentence": sentence}
            for cell in self.build_cell_index
            for sentence in text.sentences(cell["text"])
            for mention in self.terms_in(sentence)
        ]
        audited_encounters = set(values(self.build_cell_index, "encounter_id"))
        expected_claims = [
            finding | {"row_id": None, "sentence": None}
            for finding in self.encounter_representation
            if finding["encounter_id"] in audited_encounters
        ]
        mentions_by_term = group_rows(self.term_mentions, *key_columns[:3])
        encounters_with_facts = set(values(self.daily_timeline, "encounter_id"))
        claims = []
        for claim in once(summary_claims + expected_claims, *key_columns):
            mentions = mentions_by_term.get(
                tuple(claim[name] for name in key_columns[:3]), []
            )
            matching_mentions = [
                m for m in mentions if m["assertion"] == claim["assertion"]
            ]
            verdict = (
                "supported"
                if matching_mentions
                else "differs" if mentions else "unsupported"
            )
            if claim["encounter_id"] not in encounters_with_facts:
                verdict = "no_timeline"
            evidence = next(iter(matching_mentions + mentions), {})
            claims.append(
                claim
                | {"verdict": verdict if claim["sentence"] else "omitted"}
                | {"fact_no": evidence.get("fact_no"), "evidence": evidence.get("fact")}
            )
        return claims

    @cached_property
    def audit_final_codes(self):
        coded_mentions = [
            m | self.candidates(get_code_system(m["kind"]), m["term"])[0]
            for m in self.term_mentions
        ]
        mentions_by_encounter = group_rows(
            (m for m in coded_mentions if m["code"]), "encounter_id"
        )
        documented_encounters = set(values(self.case_header, "encounter_id"))
        audit_rows = []
        for encounter_id, category, code in self.final_codes:
            mentions = mentions_by_encounter.get(encounter_id, ())
            accepted_assertions = (
                ("affirmed", "historical")
                if category == "supplemental"
                else ("affirmed",)
            )
            accepted_mentions = [
                m for m in mentions if m["assertion"] in accepted_assertions
            ]
            matches_by_verdict = {
                "no_documents": (
                    [{}] if encounter_id not in documented_encounters else []
                ),
                "documented": [m for m in accepted_mentions if m["code"] == code],
                "too_broad": [
                    m for m in accepted_mentions if code in self.lineage(m["code"])
                ],
                "too_specific": [
                    m for m in accepted_mentions if m["code"] in self.lineage(code)
                ],
                "not_affirmed": [m for m in mentions if m["code"] == code],
                "undocumented": [{}],
            }
            verdict, evidence = next(
                (name, matches[0])
                for name, matches in matches_by_verdict.items()
                if matches
            )
            audit_rows.append(
                {
                    "encounter_id": encounter_id,
                    "category": category,
                    "code": code,
                    "verdict": verdict,
                }
                | {
                    "documented_code": evidence.get("code"),
                    "fact_no": evidence.get("fact_no"),
                }
                | {"evidence": evidence.get("fact")}
            )
        return audit_rows

    @cached_property
    def code_verified_findings(self):
        mentions_by_fact = group_rows(
            self.term_mentions, "encounter_id", "fact_no", "kind"
        )
        coded_findings = []
        encounters_with_principal = set()
        for draft in sorted(self.verify_findings, key=lambda row: row["finding_id"]):
            if not (category := draft["corrected_category"]):
                continue
            accepted_assertions = (
                ("affirmed", "historical")
                if category == "supplemental"
                else ("affirmed",)
            )
            mention = next(
                m
                for m in mentions_by_fact[
                    draft["encounter_id"], draft["fact_no"], get_term_kind(category)
                ]
                if set(m["term"].split(" ")) == set(text.words(draft["description"]))
                and m["assertion"] in accepted_assertions
            )
            if category == "principal":
                category = (
                    "additional"
                    if draft["encounter_id"] in encounters_with_principal
                    else category
                )
                encounters_with_principal.add(draft["encounter_id"])
            code = self.candidates(get_code_system(category), mention["term"])[0]
            corrections = {"category": category, "evidence": mention["fact"]}
            coded_findings.append(draft | mention | code | corrections)
        coded_findings.sort(key=lambda row: CATEGORIES.index(row["category"]))
        return numbered(
            once(coded_findings, "encounter_id", "kind", "term"),
            "encounter_id",
            lambda row: (CATEGORIES.index(row["category"]), row["term"]),
            "line_no",
        )

    @cached_property
    def condense_case_rules(self):
        rule_ids_by_sentence = {}
        for rule in sorted(
            self.table("coding_rules"), key=lambda rule: rule["rule_id"]
        ):
            for sentence in text.sentences(rule["rule_text"] or ""):
                rule_ids_by_sentence.setdefault(sentence, set()).add(rule["rule_id"])
        terms_by_sentence = {
            sentence: set(values(self.terms_in(sentence), "term"))
            for sentence in rule_ids_by_sentence
        }
        lines = []
        for encounter_id, findings in group_rows(
            self.encounter_representation, "encounter_id"
        ).items():
            terms = set(values(findings, "term"))
            for line_no, sentence in enumerate(
                (s for s in rule_ids_by_sentence if terms_by_sentence[s] & terms), 1
            ):
                lines.append(
                    {
                        "encounter_id": encounter_id,
                        "line_no": line_no,
                        "sentence": sentence,
                    }
                    | {
                        "rule_ids": sorted(rule_ids_by_sentence[sentence]),
                        "terms": sorted(terms_by_sentence[sentence] & terms),
                    }
                )
        return lines

    @cached_property
    def discharge_packet(self):
        sorted_labs = sorted(
            self.lab_result_summary, key=lambda row: (row["test"], row["unit"])
        )
        sections = (
            sorted_labs,
            self.discharge_medications,
            self.code_sheet,
            self.condense_case_rules,
        )
        sections, packets = [group_rows(rows, "encounter_id") for rows in sections], []
        for header in self.case_header:
            labs, medications, codes, rules = (
                section.get(header["encounter_id"], ()) for section in sections
            )
            packets.append(
                header
                | {
                    "labs": select_fields(labs, *LAB_FIELDS),
                    "medications": values(medications, "instruction"),
                }
                | {
                    "codes": select_fields(
                        codes, "category", "term", "code", "description"
                    )
                }
                | {"rules": select_fields(rules, "sentence", "rule_ids")}
            )
        return packets
