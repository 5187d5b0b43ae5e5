"""Clean and validate user-submitted questions, and compute the encounter backlog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import is_blank, or_empty, strip
from chartloom.functions.vectors import PASSAGE_DIMENSION, vector_validation_error
from chartloom.operators.corpus import infer_text_columns
from chartloom.operators.documents import with_encounter
from chartloom.operators.skew import lookup
from chartloom.sources.schemas import SUMMARY_KEY


def _request_status(is_known: Column) -> Column:
    return (
        F.when(F.col("encounter_id") == "", "blank_id")
        .when(~is_known, "unknown_id")
        .when(F.col("question") == "", "blank_question")
        .otherwise("valid")
    )


def clean_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Trim encounter IDs and questions, deduplicate, and add a ``status`` that flags blanks."""
    trimmed_cols = (
        strip(or_empty(name)).alias(name) for name in ("encounter_id", "question")
    )
    deduplicated = requests.select(
        "request_id", *trimmed_cols, *passthrough_cols
    ).distinct()
    return deduplicated.withColumn("status", _request_status(F.lit(True)))


def flag_known_encounters(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add a ``known`` flag for encounter IDs found in ``encounters``, which must be distinct."""
    known_ids = with_encounter(encounters).select(
        "encounter_id", F.lit(True).alias("known")
    )
    return lookup(requests, known_ids, ["encounter_id"]).fillna({"known": False})


def validate_requests(cleaned_requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Set the ``status`` of cleaned requests: blank_id, unknown_id, blank_question or valid."""
    flagged = flag_known_encounters(cleaned_requests, encounters)
    return flagged.withColumn("status", _request_status(F.col("known"))).drop("known")


def filter_valid_embeddings(
    requests: DataFrame, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Return the requests whose ``embedding`` is valid for vector search."""
    return requests.filter(
        vector_validation_error(F.col("embedding"), dimension).isNull()
    )


def embedded_requests(
    requests: DataFrame, dimension: int = PASSAGE_DIMENSION
) -> DataFrame:
    """Return cleaned requests that have an encounter ID and a valid ``embedding``."""
    valid_requests = filter_valid_embeddings(with_encounter(requests), dimension)
    return clean_requests(valid_requests, "embedding").drop("status")


def compute_encounter_backlog(
    current_docs: DataFrame, summaries: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each encounter's summary state (such as missing, blank or stale) and request count."""
    has_text = ~is_blank(F.concat_ws("", *infer_text_columns(summaries)))
    summary_stats = (
        summaries.select(
            F.col(SUMMARY_KEY).alias("encounter_id"),
            "row_id",
            F.when(has_text, F.col("updated_at")).alias("written_at"),
        )
        .transform(with_encounter)
        .distinct()
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("summary_rows"),
            F.max("written_at").alias("last_summary_at"),
        )
    )
    is_after_summary = F.coalesce(
        F.col("filed_at") > F.col("last_summary_at"), F.lit(True)
    )
    document_counts = (
        lookup(with_encounter(current_docs), summary_stats, ["encounter_id"])
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(is_after_summary).alias("documents_since"),
        )
    )
    request_counts = (
        clean_requests(requests)
        .filter(F.col("encounter_id") != "")
        .groupBy("encounter_id")
        .agg(F.count("*").alias("requests"))
    )
    state = (
        F.when(F.col("documents") == 0, "no_documents")
        .when(F.col("summary_rows") == 0, "no_summary")
        .when(F.col("last_summary_at").isNull(), "blank_summary")
        .when(F.col("documents_since") > 0, "stale")
        .otherwise("current")
    )
    return (
        document_counts.join(summary_stats, "encounter_id", "full")
        .join(request_counts, "encounter_id", "left")
        .fillna(0)
        .select(
            "encounter_id",
            "documents",
            "summary_rows",
            "last_summary_at",
            "documents_since",
            "requests",
            state.alias("state"),
        )
    )
