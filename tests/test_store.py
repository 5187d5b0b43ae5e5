"""Tests for the result store and scratch storage."""

import datetime
import pathlib
from types import SimpleNamespace

import pytest

from chartloom.operators.history import latest, read_rows_by_keys
from chartloom.plans.chronology import merge_documents, stored_chronology
from chartloom.queries.documents import filter_encounters, scan_table
from chartloom.sources import scratch
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables
from tests.compare import assert_rows_equal


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


def stored(spark, path, table_name="t"):
    return sorted(map(tuple, Store(spark, path).read(table_name).collect()), key=repr)


def test_latest_keeps_latest_rows_per_key_and_drops_superseded_keys(spark):
    df = pairs(
        spark, ("a", 1), ("a", 3), ("a", 3), ("b", 1), ("c", 1), (None, 1), (None, 2)
    )
    latest_df = latest(df, ["key"], "value", versions=df.union(pairs(spark, ("b", 2))))
    assert sorted(map(tuple, latest_df.collect()), key=repr) == [
        *[("a", 3)] * 2,
        ("c", 1),
        (None, 2),
    ]


def test_failed_transaction_leaves_all_tables_unchanged(spark, output):
    store = Store(spark, output)
    store.save("t", pairs(spark, ("a", 1)))
    with pytest.raises(RuntimeError), store.transaction(batch=2) as txn:
        txn.replace("t", pairs(spark, ("a", 2)))
        txn.append("other", pairs(spark, ("a", 2)))
        raise RuntimeError("stopped")
    for snapshot in (store, Store(spark, output)):
        assert "other" not in snapshot and snapshot.properties == {}
    assert stored(spark, output) == [("a", 1)]
    assert len(store.unused_folders()) == 2


def test_existing_readers_keep_their_snapshot_after_overwrite(spark, output):
    snapshot_df = Store(spark, output).save("t", pairs(spark, ("a", 1)))
    Store(spark, output).save("t", pairs(spark, ("b", 2)))
    assert stored(spark, output) == [("b", 2)]
    assert snapshot_df.first() == ("a", 1)


def test_rejects_conflicting_concurrent_write(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.save("t", pairs(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.save("t", pairs(spark, ("b", 2)))
    assert stored(spark, output) == [("a", 1)]


def test_append_rejects_schema_mismatch(spark, output):
    with Store(spark, output).transaction() as txn, pytest.raises(
        ValueError, match="stored as"
    ):
        txn.append("t", pairs(spark, ("a", 1)))
        txn.append("t", spark.range(1))


def test_table_equals_union_of_its_parquet_directories(spark, output):
    for step in range(3):
        with Store(spark, output).transaction() as txn:
            txn.append("t", pairs(spark, ("step", step)))
    assert stored(spark, output) == sorted(
        spark.read.parquet(f"{output}/v*/t").collect()
    )
    assert stored(spark, output) == [("step", step) for step in range(3)]


@pytest.fixture
def bytes_read_by(spark, configure):
    # Disable vectored reads because Hadoop's filesystem statistics do not count them.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})

    def get_total_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def measure(action):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before

    return measure


def make_incompressible_documents(spark, start_id, num_hashes):
    """Generate 5,000 documents across 50 encounters, using hashes as incompressible content."""
    return spark.range(start_id, start_id + 5000, 1, 1).selectExpr(
        "string(id) AS document_id",
        "'P' AS mrn",
        "string(id div 100) AS encounter_id",
        f"transform(sequence(1, {num_hashes}), n -> sha2(string(id * 1000 + n), 256)) AS content",
        "TIMESTAMP_NTZ '2024-01-01' AS filed_at",
    )


def test_merging_new_documents_does_not_scan_stored_content(
    spark, bytes_read_by, output
):
    def merge(df):
        with store.transaction() as txn:
            merge_documents(txn, df, datetime.date(2024, 1, 1))

    store = Store(spark, output)
    merge(make_incompressible_documents(spark, 0, 30))
    full_scan_bytes = bytes_read_by(
        store.read("records").agg({"content": "max"}).collect
    )
    assert (
        bytes_read_by(lambda: merge(make_incompressible_documents(spark, 5000, 1)))
        < full_scan_bytes / 50
    )
    assert stored_chronology(store).count() == 10_000


def test_key_lookup_reads_content_only_from_matching_files(
    spark, bytes_read_by, output
):
    def fetch(encounter_id):
        keys_df = spark.createDataFrame([(encounter_id,)], ["encounter_id"])
        row_counts.append(
            len(read_rows_by_keys(store.read("documents"), keys_df).collect())
        )

    store, row_counts = Store(spark, output), []
    with store.transaction() as txn:
        for start_id in range(0, 20_000, 5000):
            txn.append("documents", make_incompressible_documents(spark, start_id, 30))
    full_scan_bytes = bytes_read_by(
        store.read("documents").agg({"content": "max"}).collect
    )
    assert bytes_read_by(lambda: fetch("new")) < full_scan_bytes / 50
    assert bytes_read_by(lambda: fetch("77")) < full_scan_bytes / 3 and row_counts == [
        0,
        100,
    ]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "of someone else").touch()
    materialized_df = scratch.materialize(session.range(3))
    with scratch.short_lived_scratch(session):
        scratch_file = pathlib.Path(scratch.scratch_path(session))
        scratch_file.touch()
    assert scratch_file.is_relative_to(tmp_path) and not scratch_file.exists()
    assert materialized_df.count() == 3 and (tmp_path / "of someone else").exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    class ClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(ClusterSession())


def test_reads_tables_from_catalog(spark, site):
    Tables(spark, site).cues.createOrReplaceGlobalTempView("cue_phrases")
    assert (
        Tables(spark, "catalog:global_temp").cues.count()
        == Tables(spark, site).cues.count()
    )


def test_scan_returns_all_rows_and_columns_from_directory_or_catalog(
    spark, site, expected
):
    scan_table(spark, site, table="code_list").createOrReplaceGlobalTempView("codes")
    catalog_df = scan_table(spark, "catalog:global_temp", table="codes")
    assert_rows_equal(catalog_df, expected.table("code_list"))
    rows = expected.table("encounter_documents")
    assert scan_table(spark, site).columns == list(rows[0])
    assert_rows_equal(scan_table(spark, site), rows)


def test_filters_encounters_by_exact_id(spark, site, expected):
    rows = [
        r
        for r in expected.table("encounter_documents")
        if r["encounter_id"] in ("7", "")
    ]
    assert_rows_equal(
        filter_encounters(spark, site, encounter_ids=["7", "", "absent"]), rows
    )
    assert rows and filter_encounters(spark, site, encounter_ids=[]).isEmpty()


def test_fingerprint_distinguishes_nulls_in_different_columns(spark):
    tables = (
        spark.createDataFrame([r], "a string, b string")
        for r in ((None, "7"), ("7", None))
    )
    assert len(set(compute_fingerprints(*tables))) == 2
