"""Tests for embedders and stored vector collections."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.models.embedders import DEFAULT_EMBEDDER, HashingEmbedder, ModelEmbedder
from chartloom.operators import corpus
from chartloom.operators.corpus import infer_text_columns
from chartloom.plans import collections
from chartloom.plans.batches import split_by_quarter
from chartloom.plans.collections import Collection
from chartloom.queries import indexing
from chartloom.sources.store import Store
from chartloom.sources.tables import Tables
from tests.brute_force.documents import group_rows, once
from tests.compare import assert_rows_equal, collect_rows

NOON = datetime.datetime(2024, 3, 5, 12)


def summary(row_id, encounter_id, history, findings=None):
    return row_id, encounter_id, history, findings, "a note", "somebody", 1, NOON


def make_counting_embedder(spark):
    """Return an embedder that encodes text length and an accumulator counting its input texts."""
    embedded_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        embedded_count.add(len(texts))
        return [[len(text), 1] for text in texts]

    return ModelEmbedder("lengths", 2, lambda: encode), embedded_count


def test_text_columns_are_inferred_from_schema(spark, site):
    summaries = Tables(spark, site).summaries.withColumn("Plan", F.lit("rest"))
    assert infer_text_columns(summaries) == ["history", "findings", "Plan"]


def test_existing_ids_are_not_reembedded_or_updated(spark, table, output):
    embedder, embedded_count = make_counting_embedder(spark)
    rows = [
        summary(2, "A", None, "rest"),
        summary(1, "A", " cough ", "clear"),
        summary(3, "B", " "),
    ]
    for new_rows in (
        [],
        [summary(4, "A", "later"), summary(5, "C", "new"), summary(6, None, "lost")],
    ):
        summaries = table("discharge_summaries", rows + new_rows)
        records = collections.build_index(
            summaries, Collection(spark, output, embedder)
        )
    assert sorted(records.select("id", "text", "embedding").collect()) == [
        ("doc_A", "cough clear rest", [16, 1]),
        ("doc_C", "new", [3, 1]),
    ]
    assert embedded_count.value == 2


@pytest.mark.parametrize(
    "by_cell, step", [(False, "encounter_texts"), (True, "text_cells")]
)
def test_rerun_processes_only_new_text(
    spark, table, output, monkeypatch, by_cell, step
):
    def spy_step(summaries, *args, original_step=getattr(corpus, step)):
        input_counts.append(summaries.count())
        return original_step(summaries, *args)

    rows = [summary(1, "A", "cough"), summary(2, "B", "rash")]
    input_counts = []
    monkeypatch.setattr(corpus, step, spy_step)
    for input_rows in (rows[:1], rows, rows):
        summaries = table("discharge_summaries", input_rows)
        collections.index_summaries(summaries, Collection(spark, output), by_cell)
    assert input_counts == [1, 1, 0]


def test_explicit_columns_override_inferred_columns(spark, table, output):
    summaries = table("discharge_summaries", [summary(1, "A", "cough")])
    collection = Collection(spark, output)
    records = collections.index_summaries(
        summaries, collection, columns=["provider_notes"]
    )
    assert records.first().text == "a note"
    for mismatched_embedder in (
        HashingEmbedder(dimension=8),
        HashingEmbedder(name="other"),
    ):
        with pytest.raises(ValueError, match="was embedded with"):
            Collection(spark, output, mismatched_embedder)


def test_empty_table_or_missing_key_column_raises(spark, site, empty_site, output):
    for job in (
        indexing.build_index,
        indexing.build_vector_index,
        indexing.index_table,
    ):
        with pytest.raises(ValueError, match="empty"):
            job(spark, empty_site)
    missing_key_df = Tables(spark, site).summaries.drop("filename_encounter_id")
    with pytest.raises(ValueError, match="filename_encounter_id"):
        collections.build_index(missing_key_df, Collection(spark, output))


def test_default_embeddings_are_finite_and_deterministic(spark, site):
    for question_rows in group_rows(
        collect_rows(indexing.embed_texts(spark, site)), "question"
    ).values():
        (vector,) = {tuple(row["embedding"]) for row in question_rows}
        assert len(vector) == DEFAULT_EMBEDDER.dimension and all(
            map(math.isfinite, vector)
        )


def test_model_embedder_rejects_non_finite_vectors(spark):
    nan_embedder = ModelEmbedder(
        "broken", 2, lambda: lambda texts: [[math.nan, 1] for _ in texts]
    )
    with pytest.raises(Exception, match="2 finite values"):
        nan_embedder.embed(
            spark.range(1).selectExpr("string(id) AS text"), "text"
        ).collect()


def test_refresh_embeds_only_changed_records(spark, site, expected, output):
    embedder, embedded_count = make_counting_embedder(spark)
    batches = split_by_quarter(Tables(spark, site).summaries, "updated_at")
    replay = {datetime.date(2030, 1, 1): batches[min(batches)]}
    for input_batches in (dict(list(batches.items())[:2]), batches, replay):
        records = collections.refresh_index(
            Collection(spark, output, embedder), input_batches
        )
    expected_rows = [
        r | {"embedding": [len(r["text"]), 1]} for r in expected.build_vector_index
    ]
    assert_rows_equal(
        records.withColumn("embedding", F.col("embedding").cast("array<int>")),
        expected_rows,
    )
    assert embedded_count.value == sum(record["revision"] for record in expected_rows)


def test_refresh_indexes_late_arriving_rows_in_committed_quarter(
    spark, site, expected, output
):
    summaries = Tables(spark, site).summaries
    in_initial_load = (F.col("updated_at") < moment("2024-08-01")) & (
        F.col("row_id") % 4 > 0
    )
    for input_df in (summaries.filter(in_initial_load), summaries):
        batches = split_by_quarter(input_df, "updated_at")
        records = collections.refresh_index(Collection(spark, output), batches)
    assert_rows_equal(records, expected.build_vector_index, ignore=["embedding"])


def test_late_arriving_cells_are_numbered_in_order(spark, site, expected, output):
    summaries = Tables(spark, site).summaries
    for input_df in (
        summaries.filter(F.col("updated_at") < moment("2024-08-01")),
        summaries,
    ):
        cells = collections.index_summaries(
            input_df, Collection(spark, output), by_cell=True
        )
    assert_rows_equal(cells, expected.build_cell_index, ignore=["embedding"])


def test_table_without_row_ids_is_indexed_by_explicit_key_and_order(spark, tmp_path):
    rows = [
        (7, 2, "second"),
        (7, 1, "first"),
        (7, 1, "first"),
        (7, 3, "x"),
        (7, 3, "y"),
    ]
    texts = set()
    for name, input_rows in (("forwards", rows), ("backwards", rows[::-1])):
        spark.createDataFrame(
            input_rows, "stay int, page int, video string"
        ).write.parquet(f"{tmp_path}/{name}.parquet")
        options = {
            "table": name,
            "key": "stay",
            "columns": ["video"],
            "order": ["page"],
        }
        texts.add(
            indexing.build_vector_index(spark, str(tmp_path), **options).first().text
        )
    assert texts in ({"first second x y"}, {"first second y x"})


def test_row_index_syncs_with_source_and_embeds_only_new_rows(spark, output):
    embedder, embedded_count = make_counting_embedder(spark)
    rows = [
        ("A", 2, [" b ", None, "c"], "d"),
        ("A", 1, None, "a"),
        (None, 1, ["lost"], None),
    ]

    def run_indexing(input_rows, key="stay"):
        schema = "stay string, page int, lines array<string>, note string"
        source_df = spark.createDataFrame(input_rows, schema)
        collection = Collection(spark, output, embedder)
        records = collections.index_rows(source_df, collection, key, order=["page"])
        return sorted(records.select("encounter_id", "record_no", "text").collect())

    assert (
        run_indexing(rows * 2)
        == run_indexing(rows)
        == [("A", 1, "a"), ("A", 2, "b c d")]
    )
    assert run_indexing([rows[0], ("A", 3, [], "a")]) == [
        ("A", 1, "b c d"),
        ("A", 2, "a"),
    ]
    assert embedded_count.value == 3
    for args, message in ((([],), "empty"), ((rows, "ward"), "ward")):
        with pytest.raises(ValueError, match=message):
            run_indexing(*args)


def test_passage_load_is_idempotent_and_records_reject_reasons(
    spark, site, expected, output
):
    passages = Tables(spark, site).passages
    store = Store(spark, output)
    for input_df in (
        passages.filter(F.col("added_at") < moment("2024-07-01")),
        passages,
        passages,
    ):
        records = collections.load_passages(store, input_df)
    assert_rows_equal(records, expected.load_vector_collection)

    rejects = collect_rows(store.read("rejects"))
    deduplicated_input = once(
        expected.table("passage_vectors"), "record_id", "added_at"
    )
    assert len(rejects) == len(deduplicated_input) - sum(
        map(len, expected.passage_versions)
    )
    assert {row["reason"] for row in rejects} == {
        "null_encounter",
        "null_passage",
        "null_embedding",
        "wrong_length",
        "null_value",
        "not_finite",
        "all_zero",
    }
