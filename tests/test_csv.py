"""Tests for CSV list literals, exports and chronologies. All data, valid or not, is synthetic."""

import ast
import csv
import datetime
import pathlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.functions.list_literals import (
    decode_list,
    decode_list_unchecked,
    encode_list,
)
from chartloom.plans import exports
from chartloom.plans.chronology import chronology_from_csv
from chartloom.queries.chronology import write_chronology
from chartloom.sources import csv_files
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables
from tests.compare import assert_rows_equal, collect_rows

NOON = datetime.datetime(2024, 3, 5, 12)
ADVERSARIAL_FRAGMENTS = [
    '"',
    "'",
    "\\",
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\0",
    "#",
    "None",
    "\x85",
    "\xe9",
]
ADVERSARIAL_FRAGMENTS += [chr(0xFEFF), chr(0x2028), chr(0x1F642)]


def read_csv_rows(directory):
    rows = []
    for part_file in sorted(pathlib.Path(directory).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.text(), max_size=4), min_size=15))
def test_list_encoding_and_decoding_match_python_literals(spark, lists):
    rows = [
        (chunks, serialize(chunks)) for chunks in lists for serialize in (repr, ascii)
    ]
    encoded = encode_list(F.col("chunks"))
    converted = spark.createDataFrame(rows, "chunks array<string>, cell string").select(
        "chunks", decode_list(F.col("cell")), encoded, decode_list_unchecked(encoded)
    )
    for chunks, decoded, cell, round_tripped in converted.toDF(*"abcd").collect():
        assert chunks == decoded == ast.literal_eval(cell) == round_tripped


def test_special_characters_round_trip_through_csv(spark, table, output):
    rng = random.Random(0)

    def make_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(1, 4)))

    rows = [
        (
            make_text(),
            make_text(),
            make_text(),
            [make_text(), None, ""],
            make_text(),
            NOON.replace(microsecond=n),
        )
        for n in range(2000)
    ]
    documents = table("encounter_documents", rows).withColumn(
        "extra", F.struct(F.lit(1).alias("a"))
    )
    csv_files.write_documents_csv(documents, output)
    assert_rows_equal(
        csv_files.read_documents_csv(spark, output, documents.schema),
        collect_rows(documents),
    )


def test_export_path_encodes_encounter_id_and_rerun_overwrites(spark, table, output):
    def export(*chunks):
        documents = table(
            "encounter_documents", [("1", "P", "../9/2", chunks, None, NOON)]
        )
        return exports.export_encounter(documents, "../9/2", output)

    export("old")
    latest = export("new", None)
    (export_dir,) = pathlib.Path(output).rglob("*_data.csv")
    assert (
        str(export_dir) == f"{output}/encounter_..%2F9%2F2_data.csv" == latest.location
    )
    all_exports_df = spark.read.csv(output, header=True, recursiveFileLookup=True)
    assert latest.row_count == all_exports_df.count() == 1
    assert [row["content"] for row in read_csv_rows(latest.location)] == [
        "['new', None]"
    ]


def test_export_writes_nothing_for_empty_result_or_missing_columns(spark, site, output):
    documents = Tables(spark, site).documents
    empty_export = exports.export_encounter(documents, "no such encounter", output)
    assert (empty_export.location, empty_export.rows.count()) == (None, 0)
    with pytest.raises(ValueError, match="mrn"):
        exports.export_encounter(documents.drop("mrn"), "7", output)
    with pytest.raises(ValueError, match="content"):
        exports.export_all_encounters(documents.drop("content"), output)
    assert not pathlib.Path(output).exists()


def test_fetch_encounter_avoids_full_scan(spark, site, expected, small_tasks, output):
    for _ in range(2):
        exports.export_all_encounters(Tables(spark, site).documents, output)
    all_files = exports.read_all_encounters(spark, output).inputFiles()
    for encounter_id in ("4000017", 'a,"b"\r\nc', "7 ", "unknown"):
        fetched = exports.fetch_encounter(spark, output, encounter_id)
        expected_rows = [
            row
            for row in expected.export_encounters
            if row["encounter_id"] == encounter_id
        ]
        assert_rows_equal(fetched, expected_rows)
        assert len(fetched.inputFiles()) < len(all_files)


def test_chronology_from_csv_writes_sorted_output(
    spark, site, expected, small_tasks, tmp_path, output
):
    csv_files.write_csv(
        Tables(spark, site).exports.repartition(3), str(tmp_path / "landed")
    )
    chronology = chronology_from_csv(spark, str(tmp_path / "landed"), output)
    assert_rows_equal(chronology, expected.chronology_from_csv)

    sorted_records = sorted(
        expected.chronology_from_csv, key=lambda r: (r["encounter_id"], r["position"])
    )
    columns = ("document_id", "mrn", "encounter_id", "timestamp", "content")
    assert read_csv_rows(Store(spark, output).folder("chronology.csv")) == [
        {column: str(record[column] or "") for column in columns}
        for record in sorted_records
    ]


def test_chronology_from_csv_reads_encounter_export(spark, table, tmp_path, output):
    rows = [("1", "P", "E", ["6/3/2024 it's\nlate", "5/3/2024 early"], "note", NOON)]
    export = exports.export_encounter(
        table("encounter_documents", rows), "E", str(tmp_path)
    )
    records = (
        chronology_from_csv(spark, export.location, output)
        .orderBy("position")
        .collect()
    )
    assert [record.content for record in records] == [
        "5/3/2024 early",
        "6/3/2024 it's\nlate ",
    ]


def test_csv_headers_are_validated(spark, tmp_path, output):
    source = tmp_path / "export.csv"
    source.write_text("content,encounter_id,mrn,document_id\n")
    assert chronology_from_csv(spark, str(source), output).count() == 0
    source.write_text("document_id,encounter_id,content\n1,E,text\n")
    with pytest.raises(ValueError, match="mrn"):
        chronology_from_csv(spark, str(source), output)


def test_rows_with_wrong_field_count_are_flagged_and_keep_raw_text(
    spark, tmp_path, output
):
    lines = [
        "1,P,E,Seen 5/3/2024, then fever, then sepsis",
        "2,P,E",
        '3,P,E,"Seen 6/3/2024, well"',
    ]
    lines.append(f"4,P,E,{'x' * 300_000},surplus")
    source = tmp_path / "export.csv"
    source.write_text("\n".join(["document_id,mrn,encounter_id,content", *lines, ""]))
    records = (
        chronology_from_csv(spark, str(source), output).orderBy("document_id").collect()
    )
    assert [(record.status, record.content) for record in records] == [
        ("decode_error", lines[0]),
        ("decode_error", lines[1]),
        ("ok", "Seen 6/3/2024, well"),
        ("decode_error", lines[3]),
    ]


def test_quoted_line_breaks_are_preserved_in_crlf_file(spark, tmp_path, output):
    contents = ["one\r\ntwo\nthree\rfour", "plain", "ends in a return\r"]
    source = tmp_path / "export.csv"
    with source.open("w", newline="") as file:
        writer = csv.writer(file, lineterminator="\r\n")
        writer.writerow(["document_id", "mrn", "encounter_id", "content"])
        writer.writerows(
            [document_id, "P", "E", content]
            for document_id, content in enumerate(contents)
        )
        writer.writerow([3, "P"])
    records = chronology_from_csv(spark, str(source), output, crlf=True).orderBy(
        "document_id"
    )
    assert [record.content for record in records.collect()] == [*contents, "3,P"]


def test_chronology_round_trips_through_csv(spark, site, expected):
    records = expected.build_chronology
    blank_as_null = [
        r | {name: r[name] or None for name in ("mrn", "encounter_id")} for r in records
    ]
    assert_rows_equal(write_chronology(spark, site), blank_as_null)
