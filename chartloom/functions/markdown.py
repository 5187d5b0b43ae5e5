"""Markdown formatting helpers. Values are rendered verbatim so they can be traced to the source."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNCLEAR = "_Unclear_"
NONE_FOUND = "_None found_"


def title(text: str) -> Column:
    """Render a top-level report heading that includes the row's encounter ID."""
    return F.concat(F.lit(f"# {text}: encounter "), "encounter_id")


def format_value(value: Column | str, placeholder: str = UNCLEAR) -> Column:
    """Cast a value to string, falling back to ``placeholder`` if it is null or empty."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))


def section(heading: str, body: Column) -> Column:
    """Render a second-level heading followed by its body."""
    return F.concat(F.lit(f"## {heading}\n\n"), body)


def bullets(lines: Column | str) -> Column:
    """Render each line of a text as a bullet."""
    return F.concat(F.lit("- "), F.replace(lines, F.lit("\n"), F.lit("\n- ")))


def document(*blocks: Column) -> Column:
    """Join blocks with blank lines and append a trailing newline."""
    return F.concat(F.concat_ws("\n\n", *blocks), F.lit("\n"))
