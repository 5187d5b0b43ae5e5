"""End-to-end tests for the corpus jobs and pipeline."""

import zlib
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

import corpus_pipeline
from chartloom import cli
from chartloom.llm import queries
from chartloom.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    collect_sorted_tuples,
    split_words,
)

SCORE_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.packed_pieces: "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    "sequence_id long, offset long",
    queries.line_quality_rules: "doc_id long, n_words long, word_chars long, n_symbols long,"
    "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean",
    queries.license_notices: "doc_id long, licenses array<string>, usage string",
    queries.personal_data_spans: "doc_id long, n_email long, n_ip long, n_card long, n_phone long,"
    "base_sha256 string, spans string",
    queries.curriculum_mix: "doc_id long, size long, source_size long, target double, taken long",
    queries.simhash_components: "doc_id long, fingerprint string, component_id long",
}


def assert_leading_columns(df, schema_ddl):
    expected = [
        (field.name, field.dataType.simpleString())
        for field in DataType.fromDDL(schema_ddl)
    ]
    assert df.dtypes[: len(expected)] == expected


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_job_output_covers_every_document(spark, sample, job):
    result = job(spark, sample("sf0.001"))
    assert_leading_columns(result, LEADING_COLUMNS[job])
    ids = pq.read_table(f"{sample('sf0.001')}/documents.parquet")["doc_id"].to_pylist()
    assert {row["doc_id"] for row in collect_rows(result)} == set(ids)


def test_exact_duplicates_job_matches_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample('sf0.01')}/documents.parquet'"
        )
        relation = connection.sql(queries.EXACT_DUPLICATES_SQL)
        columns = relation.columns
        expected = relation.fetchall()
    result = queries.find_exact_duplicates(spark, sample("sf0.01"))
    assert result.columns == list(columns) and collect_sorted_tuples(
        result, "*"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "job, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, sample, job, label, least
):
    result = job(spark, sample("sf0.1"))
    assert_leading_columns(result, SCORE_SCHEMA)
    scores = result.toArrow().to_pandas()
    assert all(
        scores.held_out == [zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id]
    )
    labels = pq.read_table(f"{sample('sf0.1')}/labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > least


def test_detected_page_languages_match_declared_languages(spark, sample, output):
    cli.main(
        ["page_languages", "--source", sample("sf0.01"), "--save", output], queries
    )
    rows = collect_rows(spark.read.parquet(output))
    assert sum(row["text_lang"] == row["declared_lang"] for row in rows) > 0.97 * len(
        rows
    )


def write_tables(stored, output_dir, rows, labels):
    docs = stored(rows)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = docs.sparkSession.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return docs


def test_each_pipeline_stage_transforms_edge_case_rows(spark, stored, output):
    # The low-quality rows and duplicates are synthetic.
    high_quality = [(n, prose(n, n % 150 + 20), f"s{n % 3}") for n in range(1000, 1100)]
    low_quality = [(n, " | ".join(prose(n).split()), "s0") for n in range(2000, 2040)]
    original = prose("original", 2000)
    duplicates = [
        (3000, original, "s1"),
        (3001, original + " ", "s1"),
        (3002, original + " ka", "s1"),
    ]
    labels = [
        *((row[0], 1) for row in high_quality[:80]),
        *((row[0], 0) for row in low_quality[:30]),
        (5, None),
    ]
    docs = write_tables(
        stored,
        output,
        [*EDGE_CASE_ROWS, *high_quality, *low_quality, *duplicates],
        labels,
    )

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, output))
        stage_outputs.append(collect_rows(docs))
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = (
        [row["doc_id"] for row in rows] for rows in stage_outputs
    )

    assert {row[0] for row in high_quality} <= set(near_dedup_ids) and not {
        row[0] for row in low_quality
    } & set(filtered_ids)
    assert (
        filtered_ids.count(112) == 2
        and exact_dedup_ids.count(112) == 1
        and near_dedup_ids.count(113) == 2
    )
    assert [
        {3000, 3001, 3002} & set(ids) for ids in (exact_dedup_ids, near_dedup_ids)
    ] == [{3001, 3002}, {3001}]
    assert set(mixed_ids) <= set(near_dedup_ids) and max(
        map(mixed_ids.count, range(1000, 1100))
    ) in (2, 3)
    assert all(split_words(row["text"]) for row in stage_outputs[3])
    packed_ids = [piece["doc_id"] for piece in stage_outputs[4] if piece["start"] == 0]
    assert sort_rows(packed_ids) == sort_rows(mixed_ids)


def test_pipeline_handles_empty_tables(spark, stored, output):
    write_tables(stored, output, [], [])
    assert corpus_pipeline.run(spark, output).isEmpty()


def test_pipeline_resumes_from_checkpoint_only_if_input_is_unchanged(
    spark, stored, output, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["a", "b"]:
                raise InterruptedError
            return docs

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    docs = write_tables(stored, output, EDGE_CASE_ROWS[:3], [])
    run_pipeline = partial(corpus_pipeline.run, spark, output, f"{output}/progress")
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline().count() == 3 and started_stages == [*"ab", *"bc"]
    docs.write.mode("append").parquet(f"{output}/documents.parquet")
    assert run_pipeline().count() == 6 and started_stages[4:] == [*"abc"]
