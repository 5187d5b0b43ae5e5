"""Tests for stored chronologies and the statistics derived from them."""

import math

import pytest
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.plans import chronology as plans
from chartloom.plans.batches import split_by_quarter
from chartloom.queries import chronology
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables
from tests.compare import assert_rows_equal, collect_rows


def test_rebuild_overwrites_stored_chronology(spark, site, empty_site, output):
    assert chronology.build_chronology(spark, site, output).count() > 0
    chronology.build_chronology(spark, empty_site, output)
    assert Store(spark, output).read("chronology").isEmpty()


def test_missing_required_column_raises(spark, site, output):
    with pytest.raises(ValueError, match="filed_at"):
        plans.build_chronology(Tables(spark, site).documents.drop("filed_at"), output)


def test_derived_views_match_source_records(spark, site, expected):
    records = expected.build_chronology
    assert_rows_equal(
        chronology.dated_records(spark, site), [r for r in records if r["timestamp"]]
    )
    assert_rows_equal(
        chronology.timestamp_range(spark, site), expected.timestamp_coverage[1:]
    )
    assert {
        row["document_id"]: "".join(segment["content"] for segment in row["segments"])
        for row in collect_rows(chronology.segment_documents(spark, site))
    } == {document["document_id"]: document["text"] for document in expected.current}


def test_refresh_resumes_after_failure_and_replay_is_idempotent(
    spark, site, expected, output
):
    batches = split_by_quarter(Tables(spark, site).documents, "filed_at")
    first, second, third = sorted(batches)[:3]
    with pytest.raises(ValueError, match="content"):
        invalid_batches = {**batches, third: batches[third].drop("content")}
        plans.refresh_chronology(Store(spark, output), invalid_batches)

    store = Store(spark, output)
    assert list(store.properties["batches"]) == [str(first), str(second)]
    assert_rows_equal(
        plans.refresh_chronology(store, batches), expected.refresh_chronology
    )
    assert store.version == len(batches)

    with store.transaction() as txn:
        plans.merge_documents(txn, batches[second].union(batches[first]), second)
    assert_rows_equal(plans.stored_chronology(store), expected.refresh_chronology)


def test_refresh_merges_late_arriving_rows_into_committed_quarter(
    spark, site, expected, output
):
    documents = Tables(spark, site).documents
    store = Store(spark, output)
    in_initial_load = (F.col("filed_at") < moment("2024-08-01")) & (
        F.crc32("document_id") % 5 > 0
    )
    for input_df in (documents.filter(in_initial_load), documents):
        records = plans.refresh_chronology(
            store, split_by_quarter(input_df, "filed_at")
        )
    assert_rows_equal(records, expected.refresh_chronology)
    version_before_rerun = store.version
    plans.refresh_chronology(store, split_by_quarter(documents, "filed_at"))
    assert store.version == version_before_rerun


def test_filing_lag_percentiles_are_within_rank_tolerance(spark, site, expected):
    rows = collect_rows(chronology.approx_filing_lag(spark, site))
    assert len(rows) == 3 * len(expected.filing_lags)
    for row in rows:
        lags = expected.filing_lags[row["doc_type"]]
        min_rank = max(1, math.floor((row["percent"] - 0.5) / 100 * len(lags)))
        max_rank = math.ceil((row["percent"] + 0.5) / 100 * len(lags))
        assert (
            row["documents"] == len(lags)
            and row["lag_seconds"] in lags[min_rank - 1 : max_rank]
        )
