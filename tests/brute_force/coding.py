"""Brute-force expected results for the coding rule, code assignment and case report jobs."""

import math
from collections import Counter, defaultdict
from functools import cache, cached_property

from tests.brute_force import text
from tests.brute_force.cases import CATEGORIES, CaseReference
from tests.brute_force.documents import group_rows, numbered, once, span, values

SECTIONS = ("history", "results", "discharge_status", "recommendations")


def get_code_system(category):
    return "achi" if category == "procedure" else "icd"


class Coding(CaseReference):
    @cached_property
    def relevant_rules(self):
        rules = {
            r["rule_id"]: set(text.words(r["rule_text"]))
            for r in self.table("coding_rules")
        }
        doc_freq = Counter(word for words in rules.values() for word in words)
        top_rules = []
        for encounter_id, findings in group_rows(
            self.encounter_representation, "encounter_id"
        ).items():
            words = set(" ".join(values(findings, "term")).split(" "))
            scored = []
            for rule_id, rule_words in rules.items():
                shared_words = sorted(words & rule_words)
                if (
                    score := sum(
                        math.log(len(rules) / doc_freq[word]) for word in shared_words
                    )
                ) > 0:
                    scored.append(
                        {
                            "rule_id": rule_id,
                            "score": score,
                            "shared_words": shared_words,
                        }
                    )
            scored.sort(key=lambda rule: (-round(rule["score"], 6), rule["rule_id"]))
            top_rules += [
                r | {"encounter_id": encounter_id, "rank": n}
                for n, r in enumerate(scored[:5], 1)
            ]
        return top_rules

    @cached_property
    def case_rule_closure(self):
        references = {
            rule["rule_id"]: rule["see_also"] or ()
            for rule in self.table("coding_rules")
        }
        closure = []
        for encounter_id, seed_rules in group_rows(
            self.relevant_rules, "encounter_id"
        ).items():
            queue = [(rule_id, 0, rule_id) for rule_id in values(seed_rules, "rule_id")]
            seen = set()
            for rule_id, depth, seed_id in queue:
                if rule_id in references and rule_id not in seen:
                    seen.add(rule_id)
                    queue += [
                        (cited_id, depth + 1, seed_id)
                        for cited_id in references[rule_id]
                    ]
                    closure.append(
                        {
                            "encounter_id": encounter_id,
                            "rule_id": rule_id,
                            "depth": depth,
                            "via_rule_id": seed_id,
                        }
                    )
        return closure

    @cached_property
    def codes(self):
        entries = [
            c | {"words": set(text.words(c["description"]))}
            for c in self.table("code_list")
        ]
        return {entry["code"]: entry for entry in entries}

    @cache
    def candidates(self, system, term):
        words = set(term.split(" "))
        scored = [
            (-len(words & entry["words"]) / len(words | entry["words"]), code)
            for code, entry in self.codes.items()
            if entry["code_system"] == system
        ]
        top_codes = [
            self.codes[code] | {"score": -s}
            for s, code in sorted(scored)[:3]
            if s <= -0.5
        ]
        return top_codes or [
            {"code_system": system, "code": None, "description": None, "score": None}
        ]

    @cache
    def lineage(self, code):
        path = []
        while code in self.codes and code not in path:
            path.append(code)
            code = self.codes[code]["parent_code"]
        return path

    @cached_property
    def candidate_codes(self):
        return [
            finding | code | {"rank": rank}
            for finding in self.encounter_representation
            for rank, code in enumerate(
                self.candidates(get_code_system(finding["category"]), finding["term"]),
                1,
            )
        ]

    @cached_property
    def code_sheet(self):
        headers = {header["encounter_id"]: header for header in self.case_header}
        lines = [
            c | headers[c["encounter_id"]]
            for c in self.candidate_codes
            if c["rank"] == 1
        ]
        return numbered(
            lines,
            "encounter_id",
            lambda c: (CATEGORIES.index(c["category"]), c["term"]),
            "line_no",
        )

    @cached_property
    def principal_codes(self):
        return {
            c["encounter_id"]: c["code"]
            for c in self.code_sheet
            if c["category"] == "principal"
        }

    @cached_property
    def section_facts(self):
        facts_by_section = defaultdict(list)
        for fact in once(self.daily_timeline, "encounter_id", "fact"):
            for meaning in self.meanings_in(text.words(fact["fact"])):
                facts_by_section[fact["encounter_id"], meaning].append(fact)
        return facts_by_section

    @cached_property
    def discharge_summary(self):
        sheets = group_rows(self.code_sheet, "encounter_id")
        field_categories = {
            "main_problem": [0],
            "other_problems": [1, 2],
            "procedures": [3],
        }
        summaries = []
        for header in self.case_header:
            encounter_id, summary = header["encounter_id"], dict(header)
            for name, category_indices in field_categories.items():
                lines = [
                    c
                    for c in sheets.get(encounter_id, ())
                    if CATEGORIES.index(c["category"]) in category_indices
                ]
                labels = (
                    c["term"] + (f" ({c['code']})" if c["code"] else "") for c in lines
                )
                summary[name] = "; ".join(labels) or None
            for name in SECTIONS:
                facts = self.section_facts[encounter_id, name]
                if name != "history":
                    facts = sorted(
                        facts, key=lambda fact: (fact["day"] is None, -fact["fact_no"])
                    )
                selected_facts = sorted(facts[:5], key=lambda fact: fact["fact_no"])
                summary[name] = "\n".join(values(selected_facts, "fact")) or None
            summaries.append(summary)
        return summaries

    @cached_property
    def case_bundle(self):
        facts = group_rows(self.daily_timeline, "encounter_id")
        sheets = group_rows(self.code_sheet, "encounter_id")
        return [
            span(records)
            | {
                "encounter_id": encounter_id,
                "documents": len(once(records, "document_id")),
                "records": len(records),
                "days": [
                    (
                        day,
                        len(day_facts),
                        day_facts[0]["fact_no"],
                        day_facts[-1]["fact_no"],
                    )
                    for day, day_facts in group_rows(
                        facts.get(encounter_id, ()), "day"
                    ).items()
                ],
                "findings": [
                    (c["category"], c["term"], c["code"])
                    for c in sheets.get(encounter_id, ())
                ],
            }
            for encounter_id, records in group_rows(
                self.build_chronology, "encounter_id"
            ).items()
            if encounter_id is not None
        ]

    @cached_property
    def write_case_reports(self):
        rows_by_kind = {
            "timeline": self.daily_timeline,
            "representation": self.encounter_representation,
            "rules": self.relevant_rules,
            "code_facts": [
                row for row in self.candidate_codes if row["code"] is not None
            ],
            "codes": self.code_sheet,
        }
        entry_counts = {
            kind: Counter(values(rows, "encounter_id"))
            for kind, rows in rows_by_kind.items()
        }
        entry_counts["discharge_summary"] = {
            summary["encounter_id"]: sum(
                value is not None for value in summary.values()
            )
            - 1
            for summary in self.discharge_summary
        }
        return [
            {
                "encounter_id": encounter_id,
                "kind": kind,
                "entries": counts[encounter_id],
            }
            for encounter_id in values(self.case_header, "encounter_id")
            for kind, counts in entry_counts.items()
        ]

    def report_changes(self, cutoff):
        """Return per-encounter changes from loading the documents filed at or after ``cutoff``."""
        rows = self.table("encounter_documents")
        baseline_rows = [row for row in rows if row["filed_at"] < cutoff]
        batch_ids = {row["document_id"] for row in rows if row["filed_at"] >= cutoff}
        baseline = Coding(self.folder)
        baseline.table = lambda name: (
            baseline_rows if name == "encounter_documents" else self.table(name)
        )
        affected_ids = {
            d["encounter_id"]
            for d in baseline.current + self.current
            if d["document_id"] in batch_ids
        }
        old_ids, new_ids = (
            set(values(snapshot.current, "encounter_id"))
            for snapshot in (baseline, self)
        )
        changes = {"added": new_ids - old_ids, "removed": old_ids - new_ids}
        changes |= {
            "rebuilt": old_ids & new_ids & affected_ids,
            "untouched": old_ids & new_ids - affected_ids,
        }
        report = [
            {"encounter_id": e, "change": change}
            for change in changes
            for e in changes[change]
        ]
        for suffix, snapshot in (("before", baseline), ("after", self)):
            fact_counts = Counter(values(snapshot.daily_timeline, "encounter_id"))
            for row in report:
                row[f"code_{suffix}"] = snapshot.principal_codes.get(
                    row["encounter_id"]
                )
                row[f"facts_{suffix}"] = fact_counts[row["encounter_id"]]
        return report

    @cached_property
    def code_draft_findings(self):
        def build_match_key(description):
            return " ".join(sorted(set(text.words(description))))

        codes_with_words = (code for code in self.codes.values() if code["words"])
        keyed_codes = [
            code | {"key": build_match_key(code["description"])}
            for code in codes_with_words
        ]
        chars_by_code = {code["code"]: set(code["key"]) for code in keyed_codes}

        @cache
        def find_nearest_code(system, key):
            candidates = [
                code
                for code in keyed_codes
                if key
                and code["code_system"] == system
                and abs(len(code["key"]) - len(key)) <= 2
                if len(chars_by_code[code["code"]] ^ set(key)) <= 4
            ]
            ranked = sorted(
                (text.edit_distance(key, code["key"]), code["code"])
                for code in candidates
            )
            if not ranked or ranked[0][0] > 2:
                return {
                    "code": None,
                    "code_description": None,
                    "edits": None,
                    "tied": 0,
                }
            edits, code = ranked[0]
            match = {"code": code, "code_description": self.codes[code]["description"]}
            return match | {
                "edits": edits,
                "tied": sum(distance == edits for distance, _ in ranked),
            }

        return [
            draft
            | {"code_system": get_code_system(draft["category"])}
            | find_nearest_code(
                get_code_system(draft["category"]),
                build_match_key(draft["description"]),
            )
            for draft in once(self.table("draft_findings"), "finding_id")
        ]

    @cached_property
    def final_codes(self):
        valid_assignments = [
            row for row in self.table("coder_assignments") if row["code"] in self.codes
        ]
        final_codes = set()
        for (encounter_id, category), assignments in group_rows(
            valid_assignments, "encounter_id", "category"
        ).items():
            if category == "principal":
                assignments = [
                    max(
                        assignments,
                        key=lambda row: (row["coded_at"], row["assignment_id"]),
                    )
                ]
            final_codes |= {
                (encounter_id, category, code) for code in values(assignments, "code")
            }
        return final_codes

    @cached_property
    def coding_agreement(self):
        coded_ids = {encounter_id for encounter_id, _, _ in self.final_codes}
        compared_ids = coded_ids & set(values(self.case_header, "encounter_id"))
        proposed = set(group_rows(self.code_sheet, "encounter_id", "category", "code"))
        confusion_counts = defaultdict(Counter)
        for key in proposed | self.final_codes:
            if key[0] in compared_ids and key[2] is not None:
                confusion_counts[key[1:]][key in proposed, key in self.final_codes] += 1
        rows = []
        for (category, code), counts in confusion_counts.items():
            agreed = counts[True, True]
            only_proposed = counts[True, False]
            only_coded = counts[False, True]
            rows.append(
                {"category": category, "code": code}
                | {
                    "agreed": agreed,
                    "only_proposed": only_proposed,
                    "only_coded": only_coded,
                }
                | {
                    "precision": (
                        agreed / (agreed + only_proposed)
                        if agreed + only_proposed
                        else None
                    )
                }
                | {
                    "recall": (
                        agreed / (agreed + only_coded) if agreed + only_coded else None
                    )
                }
            )
        return rows

    @cached_property
    def code_hierarchy_rollup(self):
        direct = defaultdict(set)
        rolled_up = defaultdict(set)
        principal = defaultdict(set)
        for encounter_id, category, code in self.final_codes:
            direct[code].add(encounter_id)
            for ancestor in self.lineage(code):
                rolled_up[ancestor].add(encounter_id)
                if category == "principal":
                    principal[ancestor].add(encounter_id)
        return [
            entry
            | {"depth": len(self.lineage(code)) - 1, "top_code": self.lineage(code)[-1]}
            | {
                "direct_encounters": len(direct[code]),
                "encounters": len(rolled_up[code]),
            }
            | {"principal_encounters": len(principal[code])}
            for code, entry in self.codes.items()
        ]

    @cached_property
    def case_mix(self):
        procedure_encounters = {
            c["encounter_id"] for c in self.code_sheet if c["category"] == "procedure"
        }
        by_patient = group_rows(self.stays.values(), "mrn")
        groups = defaultdict(list)
        for encounter_id, stay in self.stays.items():
            is_readmitted = stay["mrn"] is not None and any(
                1 <= (other["admission_date"] - stay["discharge_date"]).days <= 30
                for other in by_patient[stay["mrn"]]
            )
            unit = stay["unit"]
            code = self.principal_codes.get(encounter_id)
            for key in (
                ("code", unit, code),
                ("unit", unit, None),
                ("all", None, None),
            ):
                groups[key].append(
                    stay
                    | {
                        "returns": is_readmitted,
                        "operated": encounter_id in procedure_encounters,
                    }
                )
        return [
            dict(zip(("level", "unit", "code"), key))
            | {
                "stays": len(stays),
                "mean_days": sum(values(stays, "days")) / len(stays),
                "max_days": max(values(stays, "days")),
                "with_procedure": sum(values(stays, "operated")),
                "readmitted": sum(values(stays, "returns")),
            }
            for key, stays in groups.items()
        ]
