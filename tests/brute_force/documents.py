"""Expected results for documents, exports, timestamps and the chronology."""

import datetime
import math
from collections import defaultdict
from fractions import Fraction
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force import text


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def once(rows, *keys):
    return [group[0] for group in group_rows(rows, *keys).values()]


def values(rows, key):
    return [row[key] for row in rows if row[key] is not None]


def numbered(rows, partition_key, sort_key, output_column):
    return [
        row | {output_column: row_number}
        for partition in group_rows(rows, partition_key).values()
        for row_number, row in enumerate(sorted(partition, key=sort_key), 1)
    ]


def time_order(record):
    return (
        record["timestamp"] or datetime.datetime.max,
        record["document_id"],
        record["segment_no"],
    )


def percentage(count, total):
    return (
        math.floor(Fraction(1000 * count, total) + Fraction(1, 2)) / 10
        if total
        else None
    )


def span(records):
    timestamps = values(records, "timestamp")
    return {
        "earliest": min(timestamps, default=None),
        "latest": max(timestamps, default=None),
    }


def quarter(timestamp):
    return datetime.date(timestamp.year, (timestamp.month - 1) // 3 * 3 + 1, 1)


class DocumentReference:
    def __init__(self, folder):
        self.folder = str(folder)
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def versions(self):
        return [
            row
            | {
                "text": " ".join(
                    chunk for chunk in row["content"] or () if chunk is not None
                )
            }
            for row in once(
                self.table("encounter_documents"), "document_id", "filed_at"
            )
        ]

    @cached_property
    def current(self):
        version_groups = group_rows(self.versions, "document_id").values()
        return [
            max(versions, key=lambda row: row["filed_at"])
            for versions in version_groups
        ]

    @cached_property
    def export_encounters(self):
        return [
            {name: None if value == "" else value for name, value in row.items()}
            for row in self.table("encounter_documents")
        ]

    @cached_property
    def export_encounter(self):
        return [
            row for row in self.export_encounters if row["encounter_id"] == "4000017"
        ]

    @cached_property
    def export_all_encounters(self):
        manifest = []
        for encounter_id, rows in group_rows(
            self.export_encounters, "encounter_id"
        ).items():
            chunks = [c for row in rows for c in row["content"] or () if c is not None]
            manifest.append(
                {
                    "encounter_id": encounter_id,
                    "row_count": len(rows),
                    "documents": len(once(rows, "document_id")),
                    "chunks": len(chunks),
                    "chars": sum(map(len, chunks)),
                }
            )
        return manifest

    @cached_property
    def decode_content(self):
        decoded = []
        for row in self.table("exported_documents"):
            chunks = text.decode(row["content"] or "")
            if chunks is None:
                decoded.append(
                    row
                    | {"status": "decode_error", "chunks": None, "text": row["content"]}
                )
            else:
                decoded.append(
                    row | {"status": "ok", "chunks": chunks, "text": " ".join(chunks)}
                )
        return decoded

    @cached_property
    def reconcile_exports(self):
        rows = [
            r
            for r in self.decode_content
            if None not in (r["encounter_id"], r["document_id"])
        ]
        exports_by_key = group_rows(rows, "encounter_id", "document_id")
        exported_encounter_ids = set(values(rows, "encounter_id"))
        current_by_id = {document["document_id"]: document for document in self.current}
        for document in self.current:
            if document["encounter_id"] in exported_encounter_ids:
                exports_by_key.setdefault(
                    (document["encounter_id"], document["document_id"]), []
                )

        def classify_export(encounter_id, document, export_rows):
            decoded_texts = [
                row["text"] for row in export_rows if row["status"] == "ok"
            ]
            if not export_rows:
                return "not_exported"
            if document is None:
                return "withdrawn"
            if document["encounter_id"] != encounter_id:
                return "moved"
            if document["text"] in decoded_texts:
                return "same"
            return "changed" if decoded_texts else "unreadable"

        return [
            {
                "encounter_id": encounter_id,
                "document_id": document_id,
                "export_rows": len(export_rows),
                "state": classify_export(
                    encounter_id, current_by_id.get(document_id), export_rows
                ),
            }
            for (encounter_id, document_id), export_rows in exports_by_key.items()
        ]

    @cached_property
    def profile_sources(self):
        profile = []
        for table_name in (
            "encounter_documents",
            "exported_documents",
            "discharge_summaries",
        ):
            rows = self.table(table_name)
            for column_no, field in enumerate(
                pq.read_schema(f"{self.folder}/{table_name}.parquet"), 1
            ):
                non_null = values(rows, field.name)
                strings = non_null if field.type == "string" else []
                non_blank = [value for value in strings if text.strip(value)]
                profile.append(
                    {
                        "table_name": table_name,
                        "column_name": field.name,
                        "column_no": column_no,
                        "row_count": len(rows),
                        "is_key": field.name
                        in ("encounter_id", "filename_encounter_id"),
                        "nulls": len(rows) - len(non_null),
                        "blanks": (
                            len(strings) - len(non_blank)
                            if field.type == "string"
                            else None
                        ),
                        "max_chars": max(map(len, strings), default=None),
                        "preview": min(non_blank)[:200] if non_blank else None,
                    }
                )
        return profile

    @cached_property
    def extract_mentions(self):
        return [
            doc | mention
            for doc in self.current
            for mention in text.mentions(doc["text"])
        ]

    @cached_property
    def attach_date_context(self):
        return [
            doc | event for doc in self.current for event in text.events(doc["text"])
        ]

    @cached_property
    def timestamp_form_audit(self):
        audit = []
        for (doc_type, form), mentions in group_rows(
            self.extract_mentions, "doc_type", "form"
        ).items():
            verdicts = values(mentions, "verdict")
            date_parts = [
                m["numbers"]
                for m in mentions
                if m["verdict"] == "event" and m["numbers"]
            ]
            candidate_dates = [
                (text.make_date_or_none(c, b, a), text.make_date_or_none(c, a, b))
                for a, b, c in date_parts
                if len(c) == 4
            ]
            audit.append(
                {
                    "doc_type": doc_type,
                    "form": form,
                    "mentions": len(mentions),
                    "documents": len(once(mentions, "document_id")),
                    "events": verdicts.count("event"),
                    "invalid": verdicts.count("invalid"),
                    "birth_dates": verdicts.count("birth_date"),
                    "other_years": verdicts.count("other_year"),
                    "month_first": sum(dmy is None for dmy, _ in candidate_dates),
                    "ambiguous": sum(
                        bool(dmy and mdy and dmy != mdy) for dmy, mdy in candidate_dates
                    ),
                }
            )
        return audit

    @cached_property
    def lab_turnaround(self):
        stages = {
            "to_collection": ("order", "collection"),
            "transport": ("collection", "receiving"),
            "analysis": ("receiving", "validation"),
            "overall": ("order", "validation"),
        }
        durations = defaultdict(list)
        for events in group_rows(self.attach_date_context, "document_id").values():
            first_timestamps = {
                event["form"]: event["timestamp"] for event in reversed(events)
            }
            for stage, (start, end) in stages.items():
                if start in first_timestamps and end in first_timestamps:
                    seconds = int(
                        (
                            first_timestamps[end] - first_timestamps[start]
                        ).total_seconds()
                    )
                    durations[
                        first_timestamps[start].date().replace(day=1), stage
                    ].append(seconds)
        rows = []
        for (month, stage), seconds in durations.items():
            non_negative = sorted(value for value in seconds if value >= 0)
            quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "max": 1}
            rows.append(
                {"month": month, "stage": stage, "reports": len(seconds)}
                | {"reversed": len(seconds) - len(non_negative)}
                | {
                    f"{name}_seconds": [None, *non_negative][
                        math.ceil(len(non_negative) * quantile)
                    ]
                    for name, quantile in quantiles.items()
                }
            )
        return rows

    @cached_property
    def build_chronology(self):
        records = [
            doc | segment
            for doc in self.current
            for segment in text.segments(doc["text"])
        ]
        return numbered(records, "encounter_id", time_order, "position")

    @cached_property
    def keep_failed_rows(self):
        records = []
        for row in self.decode_content:
            fallback = [{"segment_no": 1, "timestamp": None, "content": row["text"]}]
            records += [
                row | segment
                for segment in (
                    text.segments(row["text"]) if row["status"] == "ok" else fallback
                )
            ]
        return records

    @cached_property
    def chronology_from_csv(self):
        id_columns = ("document_id", "mrn", "encounter_id")
        records = [
            r | {name: r[name] or "" for name in id_columns}
            for r in self.keep_failed_rows
        ]

        def sort_key(record):
            return (
                *time_order(record),
                record["content"],
                record["mrn"],
                record["status"],
            )

        return numbered(records, "encounter_id", sort_key, "position")

    @cached_property
    def patient_chronology(self):
        records = [
            d | segment
            for d in self.current
            if d["mrn"]
            for segment in text.segments(d["text"], None)
        ]
        history = numbered(records, "mrn", time_order, "position")
        for previous, record in zip([None, *history], history):
            record["gap_seconds"] = None
            if record["position"] > 1 and record["timestamp"]:
                gap = record["timestamp"] - previous["timestamp"]
                record["gap_seconds"] = int(gap.total_seconds())
        return history

    @cached_property
    def undated_records(self):
        reasons = {
            "other_year": "other_year",
            "invalid": "invalid",
            "event": "time_only",
            "birth_date": "birth_date",
        }
        undated = []
        for record in self.build_chronology:
            if record["timestamp"] is None:
                verdicts = values(text.mentions(record["text"]), "verdict")
                reason = next(
                    (reasons[verdict] for verdict in reasons if verdict in verdicts),
                    "no_mention",
                )
                reason = reason if text.strip(record["text"]) else "empty"
                undated.append(
                    record | {"reason": reason, "preview": record["text"][:200]}
                )
        return undated

    @cached_property
    def timestamp_coverage(self):
        def summarize_coverage(level, encounter_id, records):
            total = len(records)
            dated = len(values(records, "timestamp"))
            return span(records) | {
                "level": level,
                "encounter_id": encounter_id,
                "total": total,
                "dated": dated,
                "undated": total - dated,
                "dated_pct": percentage(dated, total),
                "undated_pct": percentage(total - dated, total),
            }

        encounters = group_rows(self.build_chronology, "encounter_id").items()
        return [
            summarize_coverage("all", None, self.build_chronology),
            *(summarize_coverage("encounter", *e) for e in encounters),
        ]

    @cached_property
    def filing_lags(self):
        lags = defaultdict(list)
        for records in group_rows(self.build_chronology, "document_id").values():
            if latest := span(records)["latest"]:
                filed_at = records[0]["filed_at"].replace(microsecond=0)
                lags[records[0]["doc_type"]].append(
                    int((filed_at - latest).total_seconds())
                )
        return {doc_type: sorted(seconds) for doc_type, seconds in lags.items()}

    @cached_property
    def link_patient_numbers(self):
        documents = [document for document in self.current if document["mrn"]]
        component_by_mrn = {
            document["mrn"]: {document["mrn"]} for document in documents
        }
        for encounter_id, encounter_docs in group_rows(
            documents, "encounter_id"
        ).items():
            if encounter_id:
                merged = set().union(
                    *(
                        component_by_mrn[mrn]
                        for mrn in set(values(encounter_docs, "mrn"))
                    )
                )
                component_by_mrn.update(dict.fromkeys(merged, merged))
        encounters_by_component = defaultdict(set)
        for document in once(documents, "mrn", "encounter_id"):
            encounters_by_component[min(component_by_mrn[document["mrn"]])].add(
                document["encounter_id"]
            )
        return [
            {
                "mrn": mrn,
                "group_mrn": min(members),
                "group_size": len(members),
                "group_encounters": len(
                    encounters_by_component[min(members)] - {None, ""}
                ),
            }
            for mrn, members in component_by_mrn.items()
        ]

    @cached_property
    def refresh_chronology(self):
        batches = {
            document_id: {quarter(version["filed_at"]) for version in versions}
            for document_id, versions in group_rows(
                self.versions, "document_id"
            ).items()
        }
        return [
            r
            | {
                "first_batch": min(batches[r["document_id"]]),
                "writes": len(batches[r["document_id"]]),
            }
            for r in self.build_chronology
        ]

    @cached_property
    def stream_export_folder(self):
        return [
            span(records)
            | {
                "encounter_id": encounter_id,
                "source_rows": values(records, "segment_no").count(1),
                "records": len(records),
                "dated": len(values(records, "timestamp")),
                "decode_errors": values(records, "status").count("decode_error"),
            }
            for encounter_id, records in group_rows(
                self.chronology_from_csv, "encounter_id"
            ).items()
        ]

    @cached_property
    def stream_coverage_by_day(self):
        versions = [v | {"filing_day": v["filed_at"].date()} for v in self.versions]
        daily_coverage = []
        for group in group_rows(versions, "filing_day", "doc_type").values():
            segment_lists = [text.segments(version["text"]) for version in group]
            undated = sum(
                segments[0]["timestamp"] is None for segments in segment_lists
            )
            daily_coverage.append(
                group[0]
                | {
                    "versions": len(group),
                    "records": sum(map(len, segment_lists)),
                    "undated": undated,
                }
                | {"undated_pct": percentage(undated, len(group))}
            )
        return daily_coverage

    @cached_property
    def stream_filing_bursts(self):
        bursts = []
        for encounter_id, versions in group_rows(self.versions, "encounter_id").items():
            last_filed_at = None
            for version in sorted(versions, key=lambda v: v["filed_at"]) * (
                encounter_id is not None
            ):
                if last_filed_at is None or version[
                    "filed_at"
                ] - last_filed_at > datetime.timedelta(hours=24):
                    bursts.append([])
                bursts[-1].append(version)
                last_filed_at = version["filed_at"]
        return [
            {
                "encounter_id": burst[0]["encounter_id"],
                "first_filed_at": burst[0]["filed_at"],
                "last_filed_at": burst[-1]["filed_at"],
                "versions": len(burst),
                "documents": len(once(burst, "document_id")),
            }
            for burst in bursts
        ]
