"""Input table schemas. Streams and CSV files are read with these exact schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

DOCUMENTS = (
    "document_id string, mrn string, encounter_id string, content array<string>, "
    "doc_type string, filed_at timestamp_ntz"
)
EXPORTS = "document_id string, mrn string, encounter_id string, content string"
PASSAGES = (
    "record_id string, encounter_id string, passage string, embedding array<float>, "
    "added_at timestamp_ntz"
)
REQUESTS = (
    "request_id bigint, encounter_id string, question string, embedding array<float>, "
    "asked_at timestamp_ntz"
)

SUMMARY_KEY = "filename_encounter_id"

# Columns required by the jobs; all others are optional.
EXPORT_COLUMNS = ("document_id", "mrn", "encounter_id", "content")
DOCUMENT_COLUMNS = (*EXPORT_COLUMNS, "filed_at")
TERM_COLUMNS = ("term", "kind")
CUE_COLUMNS = ("cue", "meaning")
CODE_COLUMNS = ("code", "code_system", "description")
RULE_COLUMNS = ("rule_id", "rule_text")


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or fail fast with ``ValueError`` if a required column is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{table_name}: missing columns {missing}; found {df.columns}")
    return df


def require_rows(df: DataFrame, columns: Iterable[str], table_name: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it is empty or a required column is missing."""
    if require_columns(df, columns, table_name).isEmpty():
        raise ValueError(f"{table_name}: the table is empty")
    return df
