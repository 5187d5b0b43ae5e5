"""Parse patient and stay details from the ``Label: value`` pairs in current documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import stamps
from chartloom.functions.dates import completed_years
from chartloom.functions.text import SPACE, find_all, join_chunks, strip
from chartloom.operators.documents import with_encounter
from chartloom.operators.skew import first_per_group, lookup
from chartloom.sources.scratch import materialize

# Case header column -> the label that precedes its value in documents.
HEADER_LABELS = {
    "name": "Name",
    "mrn": "MRN",
    "gender": "Gender",
    "dob": "DOB",
    "id_no": "ID No",
    "nationality": "Nationality",
    "unit": "Dept/Unit",
    "admission_date": "Date of Admission",
    "discharge_date": "Date of Discharge",
    "physician": "Treating Physician",
}
DATE_FIELDS = ("dob", "admission_date", "discharge_date")

_DOSE_PATTERN = r"^[^ ]*+ ([0-9]++(?:\.[0-9]++)?) ?(mg|mcg|mL)(?!\p{L})"
_COURSE_DURATION_PATTERN = r" for ([0-9]{1,4}) days\z"


def _extract_labelled_pieces(labels: Iterable[str]) -> Column:
    """Extract the ``Label: value`` pieces with the given labels from ``content``, in document order.

    A piece ends at a line break, a vertical bar or the end of its chunk.
    """
    padding = rf"[{SPACE}&&[^\r\n]]*+"
    piece_pattern = rf"(?i:{'|'.join(labels)}){padding}:{padding}[^\r\n|]++"
    return find_all(
        F.concat_ws("\n", F.lit(""), "content"),
        rf"[\r\n|]{padding}({piece_pattern})",
        1,
    )


def extract_header_pieces() -> Column:
    """Extract the header pieces of ``content``. Using them as the content gives the same header."""
    return _extract_labelled_pieces(HEADER_LABELS.values())


def _value(piece_col: str) -> Column:
    return strip(F.substr(piece_col, F.instr(piece_col, ":") + 1))


def header_values(current_docs: DataFrame) -> DataFrame:
    """Extract every header ``field`` and ``value`` from each document, with dates as YYYY-MM-DD.

    The value is null for an unparseable date and for a document with no header fields.
    """
    pieces = with_encounter(current_docs).select(
        "encounter_id",
        "document_id",
        "filed_at",
        F.explode_outer(extract_header_pieces()).alias("piece"),
    )
    label_to_field = F.create_map(
        *(
            F.lit(text)
            for field, label in HEADER_LABELS.items()
            for text in (label.lower(), field)
        )
    )
    label = F.lower(strip(F.substring_index("piece", ":", 1)))
    iso_date = stamps.leading_date(F.col("value")).cast("string")
    return (
        pieces.withColumns({"field": label_to_field[label], "value": _value("piece")})
        .withColumn(
            "value",
            F.when(F.col("field").isin(*DATE_FIELDS), iso_date).otherwise(
                F.col("value")
            ),
        )
        .drop("piece")
    )


def case_header(current_docs: DataFrame) -> DataFrame:
    """Build one row per encounter from each field's latest filed value; ties take the maximum."""
    return build_header_from_values(header_values(current_docs))


def build_header_from_values(values: DataFrame) -> DataFrame:
    """Build the ``case_header`` output from rows with the ``header_values`` schema."""

    def get_latest_value(field: str) -> Column:
        has_value = (F.col("field") == field) & F.col("value").isNotNull()
        value = F.max(F.when(has_value, F.struct("filed_at", "value")))["value"]
        return (value.cast("date") if field in DATE_FIELDS else value).alias(field)

    header = values.groupBy("encounter_id").agg(*map(get_latest_value, HEADER_LABELS))
    age = completed_years(F.col("dob"), F.col("admission_date")).alias("age")
    age_index = header.columns.index("dob") + 1
    return header.select(*header.columns[:age_index], age, *header.columns[age_index:])


def find_header_conflicts(current_docs: DataFrame) -> DataFrame:
    """Return every value of the fields on which an encounter's documents disagree."""
    field_keys = ["encounter_id", "field"]
    document_values = header_values(current_docs).dropna(subset="value").distinct()
    values = materialize(
        document_values.groupBy(*field_keys, "value").agg(
            F.count("*").alias("documents"), F.max("filed_at").alias("last_filed_at")
        )
    )
    conflicts = (
        values.groupBy(*field_keys)
        .agg(
            F.count("*").alias("rivals"),
            F.max(F.struct("last_filed_at", "value")).alias("best"),
        )
        .filter(F.col("rivals") > 1)
    )
    is_chosen = F.col("value") == F.col("best.value")
    return lookup(values, conflicts, field_keys, "inner").select(
        *values.columns, is_chosen.alias("chosen")
    )


def discharge_medications(current_docs: DataFrame) -> DataFrame:
    """The ``Rx`` lines of each encounter's latest document that states a date of discharge."""
    discharge_docs = with_encounter(current_docs).filter(
        stamps.has_stamp_format(join_chunks("content"), "discharge")
    )
    latest_docs = first_per_group(
        discharge_docs.withColumn("pieces", _extract_labelled_pieces(["Rx"])),
        ["encounter_id"],
        [F.desc("filed_at"), F.desc("document_id")],
    )
    rx_lines = latest_docs.select(
        "*", F.posexplode("pieces").alias("index", "piece")
    ).select(
        "encounter_id",
        (F.col("index") + 1).alias("line_no"),
        "document_id",
        _value("piece").alias("instruction"),
    )

    def extract_group(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("instruction", pattern, group), F.lit(""))

    return rx_lines.withColumns(
        {
            "drug": F.substring_index("instruction", " ", 1),
            "dose": extract_group(_DOSE_PATTERN, 1).cast("double"),
            "dose_unit": extract_group(_DOSE_PATTERN, 2),
            "days": extract_group(_COURSE_DURATION_PATTERN, 1).cast("int"),
        }
    )
