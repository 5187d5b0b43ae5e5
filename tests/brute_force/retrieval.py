"""Expected results for vector collections, search and question answering."""

import math
from collections import Counter
from functools import cached_property
from operator import itemgetter

from tests.brute_force import text
from tests.brute_force.cases import CaseReference
from tests.brute_force.documents import group_rows, numbered, once, quarter, values


def is_valid_vector(vector):
    is_complete = vector is not None and len(vector) == 64 and None not in vector
    return is_complete and all(map(math.isfinite, vector)) and any(vector)


def cosine_distance(left, right):
    return 1 - math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))


class Retrieval(CaseReference):
    @cached_property
    def summaries(self):
        rows = once(self.table("discharge_summaries"), "row_id")
        return [row | {"encounter_id": row["filename_encounter_id"]} for row in rows]

    @cached_property
    def build_cell_index(self):
        cells = [
            row
            | {
                "column_no": column_no,
                "column_name": column_name,
                "text": text.strip(row[column_name]),
            }
            | {"id": f"doc_{row['encounter_id']}_{row['row_id']}_{column_name}"}
            for row in self.summaries
            for column_no, column_name in enumerate(("history", "findings"), 1)
            if row["encounter_id"] is not None and text.strip(row[column_name])
        ]
        return numbered(cells, "encounter_id", lambda cell: cell["row_id"], "cell_no")

    @cached_property
    def build_vector_index(self):
        records = []
        for encounter_id, cells in group_rows(
            self.build_cell_index, "encounter_id"
        ).items():
            batches = {quarter(cell["updated_at"]) for cell in cells}
            records.append(
                {"id": f"doc_{encounter_id}", "encounter_id": encounter_id}
                | {"text": " ".join(values(cells, "text"))}
                | {"revision": len(batches), "last_batch": max(batches)}
            )
        return records

    @cached_property
    def index_any_table(self):
        summary_rows = [row | {"row_id": None} for row in self.summaries]
        notes = [
            (
                row,
                [row["history"], row["findings"], row["provider_notes"]],
                row["updated_at"],
            )
            for row in {repr(row): row for row in summary_rows}.values()
        ]
        documents = [
            (d, d["content"] or (), (d["filed_at"], d["document_id"]))
            for d in self.current
        ]
        records = []
        for collection, rows in (("notes", notes), ("documents", documents)):
            entries = [
                {
                    "collection": collection,
                    "encounter_id": row["encounter_id"],
                    "place": sort_key,
                }
                | {"text": " ".join(filter(None, map(text.strip, cells)))}
                for row, cells, sort_key in rows
            ]
            valid_entries = [
                entry
                for entry in entries
                if entry["text"] and entry["encounter_id"] is not None
            ]
            records += numbered(
                valid_entries, "encounter_id", itemgetter("place", "text"), "record_no"
            )
        return records

    @cached_property
    def distinct_encounters(self):
        return once(self.summaries, "encounter_id")

    @cached_property
    def list_encounters(self):
        ids = [row["encounter_id"] for row in self.distinct_encounters]
        listed_ids = sorted(
            ids, key=lambda encounter_id: (encounter_id is None, encounter_id)
        )[:10]
        return [
            {
                "position": position,
                "encounter_id": encounter_id,
                "total": len(ids),
                "remaining": len(ids) - len(listed_ids),
            }
            for position, encounter_id in enumerate(listed_ids, 1)
        ]

    def requests(self, known_ids):
        requests = []
        for row in once(self.table("question_requests"), "request_id"):
            encounter_id = text.strip(row["encounter_id"])
            question = text.strip(row["question"])
            checks = {
                "blank_id": not encounter_id,
                "unknown_id": encounter_id not in known_ids,
                "blank_question": not question,
                "valid": True,
            }
            requests.append(
                row
                | {
                    "encounter_id": encounter_id,
                    "question": question,
                    "known": encounter_id in known_ids,
                }
                | {"has_id": row["encounter_id"] is not None}
                | {
                    "status": next(
                        status for status, applies in checks.items() if applies
                    )
                }
            )
        return requests

    @cached_property
    def validate_requests(self):
        return self.requests(set(values(self.summaries, "encounter_id")))

    def outcomes(self, known_ids, records):
        """Return each request's outcome, leaving the answer unspecified (None) for status ``ok``."""
        outcomes = []
        for request in self.requests(known_ids):
            encounter_id = request["encounter_id"]
            outcome = request | dict.fromkeys(
                ("source_id", "context_chars", "origin", "answer")
            )
            if request["status"] == "valid" and encounter_id in records:
                outcome |= {
                    "status": "ok",
                    "source_id": f"doc_{encounter_id}",
                } | records[encounter_id]
            elif request["status"] == "valid":
                outcome["status"] = "no_context"
                outcome["answer"] = (
                    f"No information found for encounter ID: {encounter_id}"
                )
            outcomes.append(outcome)
        return outcomes

    @cached_property
    def written(self):
        return {
            r["encounter_id"]: {
                "origin": "written",
                "text": r["text"],
                "context_chars": len(r["text"]),
            }
            for r in self.build_vector_index
        }

    @cached_property
    def answer_questions(self):
        return self.outcomes(set(values(self.summaries, "encounter_id")), self.written)

    @cached_property
    def answer_from_generated_summaries(self):
        generated = dict.fromkeys(
            values(self.current, "encounter_id"), {"origin": "generated"}
        )
        known_ids = {*values(self.summaries, "encounter_id"), *generated}
        return self.outcomes(known_ids, generated | self.written)

    @cached_property
    def encounter_backlog(self):
        documents = group_rows(self.current, "encounter_id")
        summaries = group_rows(self.summaries, "encounter_id")
        cells = group_rows(self.build_cell_index, "encounter_id")
        request_counts = Counter(
            filter(None, values(self.validate_requests, "encounter_id"))
        )
        backlog = []
        for encounter_id in {*documents, *summaries} - {None}:
            filing_times = values(documents.get(encounter_id, ()), "filed_at")
            last_summary_at = max(
                values(cells.get(encounter_id, ()), "updated_at"), default=None
            )
            documents_since = sum(
                last_summary_at is None or filed_at > last_summary_at
                for filed_at in filing_times
            )
            states = {
                "no_documents": not filing_times,
                "no_summary": encounter_id not in summaries,
                "blank_summary": last_summary_at is None,
                "stale": documents_since,
                "current": True,
            }
            backlog.append(
                {
                    "encounter_id": encounter_id,
                    "documents": len(filing_times),
                    "summary_rows": len(summaries.get(encounter_id, ())),
                    "last_summary_at": last_summary_at,
                    "documents_since": documents_since,
                    "requests": request_counts[encounter_id],
                    "state": next(
                        state for state, applies in states.items() if applies
                    ),
                }
            )
        return backlog

    @cached_property
    def passage_versions(self):
        valid_rows = [
            row
            for row in once(self.table("passage_vectors"), "record_id", "added_at")
            if is_valid_vector(row["embedding"])
            and None not in (row["encounter_id"], row["passage"])
        ]
        return group_rows(
            sorted(valid_rows, key=lambda row: row["added_at"]), "record_id"
        ).values()

    @cached_property
    def load_vector_collection(self):
        return [versions[0] for versions in self.passage_versions]

    @cached_property
    def stream_vector_collection(self):
        return [
            versions[-1] | {"versions": len(versions)}
            for versions in self.passage_versions
        ]

    @cached_property
    def embedded_requests(self):
        return [
            request
            for request in self.validate_requests
            if is_valid_vector(request["embedding"])
        ]

    @cached_property
    def search_by_encounter(self):
        records = group_rows(self.load_vector_collection, "encounter_id")
        hits = []
        for request in self.embedded_requests:
            scored = [
                request
                | record
                | {
                    "distance": cosine_distance(
                        request["embedding"], record["embedding"]
                    )
                }
                for record in records.get(request["encounter_id"], ())
                if request["has_id"]
            ]
            scored.sort(key=lambda hit: (round(hit["distance"], 6), hit["record_id"]))
            hits += [hit | {"rank": rank} for rank, hit in enumerate(scored[:3], 1)]
        return hits

    @cached_property
    def assemble_context(self):
        return [
            hits[0] | {"hits": len(hits), "context": "\n".join(values(hits, "passage"))}
            for hits in group_rows(self.search_by_encounter, "request_id").values()
        ]

    @cached_property
    def build_messages(self):
        return [request for request in self.assemble_context if request["question"]]

    @cached_property
    def search_timeline_facts(self):
        facts = group_rows(
            once(self.daily_timeline, "encounter_id", "fact"), "encounter_id"
        )
        hits = []
        for request in self.validate_requests:
            encounter_facts = (
                facts.get(request["encounter_id"], ())
                if request["encounter_id"]
                else ()
            )
            scored = [
                (text.jaccard(request["question"], fact["fact"]), fact)
                for fact in encounter_facts
            ]
            scored.sort(key=lambda pair: -pair[0])
            hits += [
                request | fact | {"rank": rank, "score": score}
                for rank, (score, fact) in enumerate(scored[:3], 1)
                if score > 0
            ]
        return hits
