"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Null text is
treated as empty, long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    apply_training_order,
)
from chartloom.llm.digest_index import DigestIndex
from chartloom.llm.examples import training_labels
from chartloom.llm.packing import file_shard, pack_documents, explode_sequence_pieces
from chartloom.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from chartloom.llm.rows import filter_kept_documents, whole_row_key
from chartloom.llm.simhash import find_near_duplicates
from chartloom.llm.tokens import TextEncoder
from chartloom.queries import open_store
from chartloom.session import build_session
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.scratch import scratch_path
from chartloom.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows that meet the quality threshold, including duplicates and null IDs."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(training_docs, training_labels(labels, "quality"))
    scored_docs = score_quality(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return scored_docs.filter(F.col("score") >= MIN_SCORE).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    index = DigestIndex(spark, scratch_path(spark, "digests"))
    return filter_kept_documents(docs, index.deduplicate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the lowest ID (nulls last)."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows in training order, each up to three times, dropping rows with no words."""
    return apply_training_order(
        docs, plan_curriculum(docs, assign_schedules_round_robin(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequence pieces; ``shard`` and ``sequence_id`` define their order."""
    return explode_sequence_pieces(
        pack_documents(docs, TextEncoder(), shard=file_shard(docs))
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet.

    Intermediate results go to scratch space unless a ``progress`` directory is given. In that
    case, a rerun on the same input tables skips the stages already completed there.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    store = open_store(spark, progress)
    input_fingerprints = progress and compute_fingerprints(
        docs.select(whole_row_key()), labels
    )
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        if name not in store or store.properties[name] != input_fingerprints:
            with store.transaction(**{name: input_fingerprints}) as txn:
                txn.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    parser.add_argument(
        "--progress", help="folder that keeps finished stages, to resume from"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.progress).write.parquet(
        arguments.output
    )
