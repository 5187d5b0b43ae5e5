"""Train models on data available before a cutoff and apply them to the remaining data."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.learning import TRAINING_CUTOFF, codes, document_types, embedder
from chartloom.plans.stages import Stages
from chartloom.queries import open_store


def learn_principal_code(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on coded encounters and predict each encounter's principal diagnosis code."""
    stages = Stages(spark, source)
    store = open_store(spark, output)
    return codes.train_principal_code_model(
        store, stages.current, stages.assignments, stages.codes, cutoff
    )


def learn_secondary_codes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = TRAINING_CUTOFF,
    count: int = codes.SUGGESTIONS,
) -> DataFrame:
    """Train on coded encounters and suggest secondary diagnosis and procedure codes."""
    stages = Stages(spark, source)
    store = open_store(spark, output)
    return codes.train_secondary_code_model(
        store, stages.current, stages.assignments, stages.codes, cutoff, count
    )


def learn_document_type(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the type of unlabelled and recent documents from their text."""
    current_docs = Stages(spark, source).current
    return document_types.train_document_type_model(
        open_store(spark, output), current_docs, cutoff
    )


def learn_text_embedder(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit an embedder on the site's own summaries, save it, and embed every summary cell."""
    summaries = Stages(spark, source).summaries
    return embedder.train_text_embedder(open_store(spark, output), summaries, cutoff)
