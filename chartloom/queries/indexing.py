"""Build searchable vector collections from discharge summaries and embedded passages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models.embedders import DEFAULT_EMBEDDER, Embedder
from chartloom.operators import clusters, corpus, neighbours
from chartloom.operators.requests import clean_requests
from chartloom.plans import collections
from chartloom.plans.batches import split_by_quarter
from chartloom.plans.collections import Collection
from chartloom.plans.stages import Stages
from chartloom.queries import resolve_output_path, open_store
from chartloom.session import run_concurrently
from chartloom.sources.schemas import SUMMARY_KEY, require_rows
from chartloom.sources.tables import Tables, read_table


def select_text_columns(spark: SparkSession, source: str) -> DataFrame:
    """Select the summary key and the searchable text columns inferred from the schema."""
    summaries = Tables(spark, source).summaries
    return summaries.select(SUMMARY_KEY, *corpus.infer_text_columns(summaries))


def nonblank_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the trimmed, non-blank text cells of the summaries, keyed by row and column."""
    return corpus.text_cells(Tables(spark, source).summaries)


def combine_encounter_text(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate the summary cells into one text per encounter."""
    return corpus.encounter_texts(Tables(spark, source).summaries)


def index_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the ID, encounter and text of each summary record that would be indexed."""
    return corpus.build_encounter_records(combine_encounter_text(spark, source)).drop(
        "origin"
    )


def distinct_encounters(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct encounter IDs available for querying."""
    return corpus.get_summary_encounters(Tables(spark, source).summaries)


def list_encounters(spark: SparkSession, source: str, *, count: int = 10) -> DataFrame:
    """Return the first ``count`` queryable encounter IDs, with total and remaining counts."""
    return corpus.get_first_encounters(distinct_encounters(spark, source), count)


def embed_texts(
    spark: SparkSession, source: str, *, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Compute an embedding for each request's question."""
    questions = clean_requests(Tables(spark, source).requests).select(
        "request_id", "question"
    )
    return embedder.embed(questions, "question")


def build_index(
    spark: SparkSession, source: str, *, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Embed one record per encounter without saving it; raise if the summaries table is empty."""
    require_rows(Tables(spark, source).summaries, [SUMMARY_KEY], "summaries")
    return embedder.embed(index_records(spark, source), "text")


def build_vector_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
    table: str = "discharge_summaries",
    key: str = SUMMARY_KEY,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Insert each encounter's summary text into a stored collection, skipping existing IDs."""
    collection = Collection(spark, resolve_output_path(spark, output), embedder)
    summaries = read_table(spark, source, table)
    return collections.build_index(summaries, collection, key, columns, order).drop(
        "origin"
    )


def index_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
    table: str = "discharge_summaries",
    key: str = SUMMARY_KEY,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Index each row of a table with any schema as a record searchable by encounter."""
    collection = Collection(spark, resolve_output_path(spark, output), embedder)
    return collections.index_rows(
        read_table(spark, source, table), collection, key, columns, order
    )


def index_any_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Build two collections: summary pages with their provider notes, and current documents."""
    stages = Stages(spark, source)
    output_path = resolve_output_path(spark, output)

    def index_collection(name: str, df: DataFrame, *index_args) -> DataFrame:
        collection = Collection(spark, f"{output_path}/{name}", embedder)
        records = collections.index_rows(df, collection, *index_args)
        return records.select(F.lit(name).alias("collection"), "*")

    note_args = SUMMARY_KEY, ["history", "findings", "provider_notes"], ["updated_at"]
    document_args = "encounter_id", ["content"], ["filed_at", "document_id"]
    note_records, document_records = run_concurrently(
        spark,
        partial(index_collection, "notes", stages.summaries.drop("row_id"), *note_args),
        partial(index_collection, "documents", stages.current, *document_args),
    )
    return note_records.union(document_records)


def build_cell_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Index each summary cell as a separate record, so searches have several candidates to rank."""
    collection = Collection(spark, resolve_output_path(spark, output), embedder)
    return collections.index_summaries(
        Tables(spark, source).summaries, collection, by_cell=True
    )


def refresh_vector_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Incrementally index the summaries in quarterly batches, skipping unchanged quarters."""
    collection = Collection(spark, resolve_output_path(spark, output), embedder)
    batches = split_by_quarter(Tables(spark, source).summaries, "updated_at")
    return collections.refresh_index(collection, batches)


def write_vector_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load externally embedded passages into a stored collection, quarantining invalid ones."""
    return collections.load_passages(
        open_store(spark, output), Tables(spark, source).passages
    )


def cluster_passages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = clusters.DEFAULT_CLUSTER_COUNT,
) -> DataFrame:
    """Cluster the passages into topics by cosine distance and save the centroids."""
    passages = corpus.get_earliest_passages(Tables(spark, source).passages)
    assignments, centroids = clusters.cluster_records(
        passages.drop("passage", "added_at"), count
    )
    open_store(spark, output).save("centres", centroids)
    return assignments.select("record_id", "encounter_id", "cluster_no", "distance")


def approx_similar_encounters(
    spark: SparkSession,
    source: str,
    *,
    count: int = 5,
    recall: float = neighbours.TARGET_RECALL,
    sample_queries: int = neighbours.SAMPLE_QUERIES,
    passes: int = neighbours.PASSES,
) -> DataFrame:
    """Find each encounter's approximate nearest neighbours, so coders can compare similar cases."""
    passages = corpus.get_earliest_passages(Tables(spark, source).passages)
    search_config = neighbours.SearchConfig(recall, sample_queries, passes)
    return neighbours.find_similar_encounters(passages, count, search_config)
