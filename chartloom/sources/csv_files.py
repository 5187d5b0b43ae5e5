"""Read and write documents and chronologies as UTF-8 CSV with a header and multiline fields."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from chartloom.functions.list_literals import decode_list_unchecked, encode_list
from chartloom.sources import schemas

# Escape quotes by doubling them; preserve backslashes, NULs and leading/trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false"}
_RAW_ROW_COLUMN = "_raw_row"

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, *folders: str, **options: str) -> None:
    """Write a flat DataFrame to a new directory, partitioned by the columns in ``folders``."""
    write_options = {**_CSV_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE, **options}
    df.write.options(**write_options).partitionBy(*folders).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read files written by ``write_csv``, failing on malformed rows."""
    read_options = {**_CSV_READ_OPTIONS, "lineSep": "\n", "mode": "FAILFAST", **options}
    return spark.read.options(**read_options).csv(path, schema)


def _is_string_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    )


def write_documents_csv(documents: DataFrame, path: str, *folders: str) -> None:
    """Write all columns, encoding string arrays as list literals and other nested types as JSON."""
    encoded_columns = {
        field.name: (encode_list if _is_string_array(field.dataType) else F.to_json)(
            documents[field.name]
        )
        for field in documents.schema
        if not isinstance(field.dataType, AtomicType)
    }
    write_csv(documents.withColumns(encoded_columns), path, *folders)


def read_documents_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and decode files written by ``write_documents_csv``; empty strings become null."""
    nested_types = {
        f.name: f.dataType for f in schema if not isinstance(f.dataType, AtomicType)
    }
    flat_fields = [
        StructField(f.name, StringType() if f.name in nested_types else f.dataType)
        for f in schema
    ]
    flat_df = read_csv(spark, path, StructType(flat_fields))
    return flat_df.withColumns(
        {
            name: (
                decode_list_unchecked(flat_df[name])
                if _is_string_array(data_type)
                else F.from_json(flat_df[name], data_type)
            )
            for name, data_type in nested_types.items()
        }
    )


def _schema_with_raw_row(columns: Iterable[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*columns, _RAW_ROW_COLUMN)]
    )


def _normalize_exports(df: DataFrame, path: str) -> DataFrame:
    *id_cols, content_col = schemas.EXPORT_COLUMNS
    raw_row = F.regexp_replace(_RAW_ROW_COLUMN, r"\r?\n\z", "")
    return (
        schemas.require_columns(df, schemas.EXPORT_COLUMNS, path)
        .select(
            *id_cols,
            F.coalesce(raw_row, content_col).alias(content_col),
            raw_row.isNotNull().alias("damaged"),
        )
        .fillna("")
    )


def _export_options(crlf: bool) -> dict[str, str]:
    options = {**_CSV_READ_OPTIONS, "columnNameOfCorruptRecord": _RAW_ROW_COLUMN}
    return {**options, "lineSep": "\r\n"} if crlf else options


def read_exports(spark: SparkSession, path: str, crlf: bool = False) -> DataFrame:
    """Read exported documents as four string columns, filling nulls with empty strings.

    The header may include extra columns in any order, but must match across files. Rows with the
    wrong number of fields are flagged as ``damaged``, with the raw row as their content.

    Line endings are detected per file; in CRLF files, Spark converts a quoted CRLF to LF. If
    ``crlf`` is set, all files must use CRLF row delimiters, and quoted text is preserved exactly.
    """
    reader = spark.read.options(**_export_options(crlf))
    header_df = schemas.require_columns(reader.csv(path), schemas.EXPORT_COLUMNS, path)
    return _normalize_exports(
        reader.csv(path, _schema_with_raw_row(header_df.columns)), path
    )


def read_exports_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int,
    columns: Iterable[str] = schemas.EXPORT_COLUMNS,
    crlf: bool = False,
) -> DataFrame:
    """Stream files with the given ``columns`` from a directory, parsed as in ``read_exports``."""
    reader = spark.readStream.options(
        **_export_options(crlf), maxFilesPerTrigger=files_per_batch
    )
    return _normalize_exports(reader.csv(path, _schema_with_raw_row(columns)), path)
