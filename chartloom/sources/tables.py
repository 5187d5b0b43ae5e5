"""Read input tables from a directory of Parquet tables or from a catalog database."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, or ``<database>.<name>`` for ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{source}/{name}.parquet")


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: read_table(tables.spark, tables.source, name))


class Tables:
    """A site's input tables under their standard names, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = str(source)

    documents = _table("encounter_documents")
    exports = _table("exported_documents")
    summaries = _table("discharge_summaries")
    passages = _table("passage_vectors")
    requests = _table("question_requests")
    draft_statements = _table("draft_statements")
    draft_findings = _table("draft_findings")
    assignments = _table("coder_assignments")
    terms = _table("clinical_terms")
    cues = _table("cue_phrases")
    codes = _table("code_list")
    rules = _table("coding_rules")
