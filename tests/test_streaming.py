"""Tests that streaming results match batch results despite out-of-order input and crashes."""

import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartloom.queries import arrivals
from chartloom.sources import csv_files
from chartloom.sources.files import Folder
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables
from tests.compare import (
    assert_result_schema,
    assert_rows_equal,
    mask_generated_answers,
)

NUM_FILES = 3
STREAMING_JOBS = {
    "follow_chronology": ("encounter_documents", "build_chronology"),
    "follow_daily_facts": ("encounter_documents", "stream_daily_facts"),
    "follow_findings": ("encounter_documents", "stream_new_findings"),
    "follow_coverage": ("encounter_documents", "stream_coverage_by_day"),
    "follow_bursts": ("encounter_documents", "stream_filing_bursts"),
    "follow_passages": ("passage_vectors", "stream_vector_collection"),
}


def copy_site_with_split_table(site, table_name, target_dir):
    """Mirror the site, splitting one already shuffled table into a directory of Parquet files."""
    for file in pathlib.Path(site).iterdir():
        if file.stem != table_name:
            (target_dir / file.name).symlink_to(file)
    table = pq.read_table(f"{site}/{table_name}.parquet")
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    for part in range(NUM_FILES):
        pq.write_table(
            table.take(list(range(part, len(table), NUM_FILES))),
            table_dir / f"{part}.parquet",
        )
    return str(target_dir)


@pytest.fixture
def drain(spark, output, monkeypatch):
    """Run a job with one file per micro-batch, crash it at the second commit, and restart it."""
    monkeypatch.setattr(arrivals, "FILES_PER_BATCH", 1)
    original_publish = Folder.publish_text

    def run(job, source, after_commit=True, **job_kwargs):
        def publish_with_failure(folder, name, text):
            if after_commit or name != "00000002.json":
                original_publish(folder, name, text)
            if name == "00000002.json":
                raise ConnectionError("lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Folder, "publish_text", publish_with_failure)
            job(spark, source, output, **job_kwargs)
        result_df = job(spark, source, output, **job_kwargs)
        assert Store(spark, output).version == NUM_FILES
        return result_df

    return run


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batch_replay_is_idempotent(drain, site, expected, tmp_path, job):
    table_name, result_name = STREAMING_JOBS[job]
    result_df = drain(
        getattr(arrivals, job), copy_site_with_split_table(site, table_name, tmp_path)
    )
    assert_result_schema(result_df, job)
    assert_rows_equal(result_df, getattr(expected, result_name))


def test_uncommitted_batch_is_reprocessed_on_restart(
    drain, site, expected, tmp_path, output
):
    source = copy_site_with_split_table(site, "passage_vectors", tmp_path)
    result_df = drain(arrivals.follow_passages, source, after_commit=False)
    assert_rows_equal(result_df, expected.stream_vector_collection)
    assert any(
        pathlib.Path(output).rglob("*.changelog")
    ), "the state should be kept off the heap"


def test_ingests_each_csv_file_exactly_once(
    spark, drain, site, expected, tmp_path, output
):
    landing_dir = str(tmp_path / "landed")
    csv_files.write_csv(Tables(spark, site).exports.repartition(NUM_FILES), landing_dir)
    assert_rows_equal(
        drain(arrivals.follow_exports, landing_dir), expected.stream_export_folder
    )
    assert_rows_equal(
        Store(spark, output).read("chronology"), expected.chronology_from_csv
    )


def test_duplicate_requests_are_answered_once(spark, drain, site, expected, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def generate_stub_answer(_):
        call_count.add(1)
        return ["noted"]

    source = copy_site_with_split_table(site, "question_requests", tmp_path)
    result_df = drain(arrivals.follow_questions, source, generator=generate_stub_answer)
    assert_rows_equal(
        mask_generated_answers(result_df), expected.answer_questions, ignore=["error"]
    )
    assert call_count.value == result_df.filter("status = 'ok'").count()
