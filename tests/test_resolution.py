"""Tests for joint timestamp resolution and imputation for undated documents, on synthetic data."""

import datetime
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from chartloom.operators.as_of import ExtremeSpec, with_extremes
from chartloom.operators.skew import LARGE_GROUP_SETTING
from chartloom.queries.chronology import place_undated_records
from chartloom.queries.timestamps import discover_stamp_layouts, resolve_stamp_dates
from chartloom.sources.store import Store
from tests.awkward import make_document_rows
from tests.brute_force.close_reading import find_min_cost_timestamps
from tests.brute_force.documents import group_rows, numbered, time_order, values
from tests.compare import assert_rows_equal, collect_rows

MARCH_START = datetime.datetime(2024, 3, 1)


def test_resolves_day_month_swaps_and_midnight_rollovers(spark, site_of, output):
    text = "9:00 PM in. 2024/03/04 22:00:00 a. 3/5/2024 11:00 PM b. 1:00 AM c. 7:30 AM d. 7/3/2024"
    site = site_of(encounter_documents=make_document_rows([text, "No time."]))
    timestamps = collect_rows(
        resolve_stamp_dates(spark, site.folder, output).orderBy("mention_no")
    )
    assert [
        (f"{row['timestamp']:%m-%d %H}", row["choice"], row["days_moved"])
        for row in timestamps
    ] == [
        ("03-04 21", "carried", 0),
        ("03-04 22", "kept", 0),
        ("03-05 23", "swapped", -59),
        ("03-06 01", "rolled", -58),
        ("03-06 07", "carried", -58),
        ("03-07 00", "kept", 0),
    ]
    records = collect_rows(Store(spark, output).read("chronology").orderBy("position"))
    assert "".join(values(records, "content")) == f"{text}No time."
    assert values(records, "moved") == [False, False, True, True, True, False, False]


@pytest.mark.parametrize("swap_days", [14, 0])
def test_random_documents_resolve_to_min_cost_timestamps(
    spark, site_of, small_tasks, output, swap_days
):
    rng = random.Random(swap_days)

    def make_timestamp():
        date = f"{rng.randint(1, 4)}/{rng.randint(1, 4)}/2024"
        time = f"{rng.choice([12, 6])}:00 {rng.choice('AP')}M"
        return rng.choice([date, f"{date} {time}", "2024/02/03", time, time, time])

    def make_document(index):
        text = ", ".join(make_timestamp() for _ in range(rng.randint(1, 9)))
        filed_at = MARCH_START + datetime.timedelta(hours=6 * rng.randint(-120, 140))
        return str(index), "P", f"E{index % 2}", [text], None, filed_at

    site = site_of(encounter_documents=[make_document(n) for n in range(500)])
    expected_rows = []
    events_by_document = group_rows(
        [e for e in site.attach_date_context if e["timestamp"]], "document_id"
    )
    for events in events_by_document.values():
        resolved = find_min_cost_timestamps(events, events[0]["filed_at"], swap_days)
        expected_rows += [
            e | {"timestamp": timestamp, "choice": choice}
            for e, (timestamp, choice) in zip(events, resolved)
        ]
    result_df = resolve_stamp_dates(spark, site.folder, output, swap_days=swap_days)
    assert_rows_equal(result_df, expected_rows, ignore=["days_moved"])
    chronology_df = Store(spark, output).read("chronology")
    assert_rows_equal(
        chronology_df,
        numbered(collect_rows(chronology_df), "encounter_id", time_order, "position"),
    )


def test_extremes_propagate_across_range_partitions_of_large_group(spark, configure):
    configure({LARGE_GROUP_SETTING: "500"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9000).selectExpr(
        "id",
        "IF(id % 9 = 0, id % 45, NULL) key",
        "IF(id IN (10, 11, 18, 8000), id, NULL) mark",
    )
    extremes = {
        "previous": ExtremeSpec(F.col("mark"), greatest=True, before=True),
        "next": ExtremeSpec(F.col("mark"), greatest=False, before=False),
    }
    result_df = with_extremes(df, ["key"], ["id"], extremes)
    actual_rows = collect_rows(result_df.withColumn("task", F.spark_partition_id()))
    for key, group in group_rows(actual_rows, "key").items():
        marks = values(group, "mark")
        for row in group:
            assert row["previous"] == max(
                (m for m in marks if m < row["id"]), default=None
            )
            assert row["next"] == min((m for m in marks if m > row["id"]), default=None)
        assert key is not None or len(group_rows(group, "task")) > 1


def test_imputation_accuracy_is_measured_on_held_out_anchor_times(
    spark, expected, small_tasks, output
):
    def get_basis(anchor):
        return next(
            (n for n in ("previous", "next") if anchor[f"{n}_document_id"]), "filing"
        )

    place_undated_records(spark, expected.folder, output)
    dated_documents = [document for document in expected.placements if document["time"]]
    anchors = [
        anchor | {"basis": basis}
        for anchor in dated_documents
        for basis in ("all", get_basis(anchor))
    ]
    expected_rows = [
        {
            "basis": basis,
            "anchors": len(group),
            "held": sum(a["earliest"] <= a["time"] <= a["latest"] for a in group),
            "mean_hours_off": fmean(
                abs((a["placed_at"] - a["time"]).total_seconds() // 1) / 3600
                for a in group
            ),
        }
        for basis, group in group_rows(anchors, "basis").items()
    ]
    assert len(expected_rows) == 4
    assert_rows_equal(
        Store(spark, output).read("accuracy").select(*expected_rows[0]), expected_rows
    )


def test_discovers_only_unknown_timestamp_formats(spark, site_of):
    texts = [
        "Seen 5 March 2024, seen 12 MAR 2024 and seen 1 Marchand 2024.",
        "5/3/2024 SEEN: 1 may 1999\n14:30 BP 120/80, 1899-12",
        "x5jan2024abcd10:30 \U0001d518jan 5 7\U0001f642\U0001f642\U0001f642dec",
        "at 10:15 then " * 20_000,
    ]
    site = site_of(encounter_documents=make_document_rows(texts))
    assert sorted(discover_stamp_layouts(spark, site.folder).collect()) == [
        ("", "N:N", 1, 1, 0, "14:30"),
        ("at", "N:N", 20_000, 1, 1, "10:15"),
        ("seen", "N MON YYYY", 3, 2, 1, "1 may 1999"),
        ("x", "NMONYYYY", 1, 1, 1, "5jan2024"),
        ("x5jan2024abcd", "N:N", 1, 1, 1, "10:30"),
        ("\U0001d518jan", "N N" + "\U0001f642" * 3 + "MON", 1, 1, 1, texts[2][-9:]),
    ]
