"""Profile and validate input tables before a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from chartloom.functions.text import is_blank
from chartloom.operators.chronology import PREVIEW_LENGTH


def _preview(text: Column) -> Column:
    return F.min(F.when(~is_blank(text), F.substring(text, 1, PREVIEW_LENGTH)))


def profile_columns(df: DataFrame, table_name: str, key_col: str) -> DataFrame:
    """Return each column's null count and, for strings, its blank count, max length and preview."""

    def profile_column(position: int, field: StructField) -> Column:
        values = df[field.name]
        is_string = isinstance(field.dataType, StringType)
        text = values if is_string else F.lit(None).cast("string")
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.lit(field.name == key_col).alias("is_key"),
            F.count_if(values.isNull()).alias("nulls"),
            F.when(F.lit(is_string), F.count_if(is_blank(text))).alias("blanks"),
            F.max(F.length(text)).alias("max_chars"),
            _preview(text).alias("preview"),
        )

    stats = (
        profile_column(position, field)
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*stats).alias("columns")).select(F.inline("columns"))


def profile_table(df: DataFrame, key_col: str, preview: Column) -> DataFrame:
    """Return one row with the table's shape, key column presence and minimum ``preview`` text."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(df.columns).alias("column_names"),
        (F.count("*") == 0).alias("is_empty"),
        F.lit(key_col in df.columns).alias("has_key"),
        _preview(preview).alias("preview"),
    )


def validate_table(df: DataFrame, key_col: str) -> list[str]:
    """Return validation error messages for an input table, or an empty list if it is valid."""
    errors = [] if key_col in df.columns else [f"lacks its key column {key_col}"]
    return [*errors, "is empty"] if df.isEmpty() else errors
