"""Build discharge packets: summaries with supporting detail for physicians, coders and insurers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import markdown
from chartloom.functions.arrays import collect_ordered
from chartloom.operators.findings import category_order
from chartloom.operators.reports import format_cited_sentence
from chartloom.operators.summary import render_summary_markdown

_LAB_VALUE_COLUMNS = ("first_result", "last_result", "lowest", "highest")


def _format_lab_line(lab: Column) -> Column:
    stats_text = F.format_string(
        "%s (%s): first %s, last %s, lowest %s, highest %s; results: %d",
        lab["test"],
        lab["unit"],
        *(lab[name] for name in _LAB_VALUE_COLUMNS),
        lab["results"],
    )
    warning = F.format_string("**out of range: %d**", lab["out_of_range"])
    return F.concat_ws(", ", stats_text, F.when(lab["out_of_range"] > 0, warning))


def _format_code_line(entry: Column) -> Column:
    code = F.concat_ws(
        " ", F.coalesce(entry["code"], F.lit("no code found")), entry["description"]
    )
    return F.format_string("%s (%s): %s", entry["term"], entry["category"], code)


def _format_rule_line(rule: Column) -> Column:
    return format_cited_sentence(rule["sentence"], rule["rule_ids"])


def _render_appendix(
    heading: str, entries_col: str, format_line: Callable[[Column], Column]
) -> Column:
    bullets = F.transform(
        entries_col, lambda entry: F.concat(F.lit("- "), format_line(entry))
    )
    body = markdown.format_value(F.array_join(bullets, "\n"), markdown.NONE_FOUND)
    return markdown.section(heading, body)


def build_discharge_packets(
    summaries: DataFrame,
    labs: DataFrame,
    medications: DataFrame,
    coded_findings: DataFrame,
    relevant_rules: DataFrame,
) -> DataFrame:
    """Return ``labs``, ``medications``, ``codes`` and ``rules`` arrays and ``markdown`` per summary.

    Each array is aggregated separately before the joins. None grows with the length of stay: they
    are bounded by the test types, a single document, the vocabulary and the rule book respectively.
    """
    lab = F.struct("test", "unit", "results", "out_of_range", *_LAB_VALUE_COLUMNS)
    code = F.struct("category", "term", "code", "description")
    aggregations = {
        "labs": (labs, collect_ordered(lab, "test", "unit")),
        "medications": (medications, collect_ordered("instruction", "line_no")),
        "codes": (coded_findings, collect_ordered(code, category_order(), "term")),
        "rules": (
            relevant_rules,
            collect_ordered(F.struct("sentence", "rule_ids"), "line_no"),
        ),
    }
    packets = summaries
    for name, (df, agg_expr) in aggregations.items():
        entries = df.groupBy("encounter_id").agg(agg_expr.alias(name))
        packets = packets.join(entries, "encounter_id", "left")
    packets = packets.withColumns(
        {name: F.coalesce(name, F.array()) for name in aggregations}
    )

    def append_lines(field: str, lines: Column) -> Column:
        return F.nullif(F.concat_ws("\n", field, lines), F.lit(""))

    text = render_summary_markdown(
        "Discharge packet",
        _render_appendix("Codes", "codes", _format_code_line),
        _render_appendix(
            "Coding rules that bear on this case", "rules", _format_rule_line
        ),
    )
    enriched = packets.withColumns(
        {
            "results": append_lines("results", F.transform("labs", _format_lab_line)),
            "recommendations": append_lines("recommendations", F.col("medications")),
        }
    )
    return enriched.select(
        "encounter_id",
        "mrn",
        "admission_date",
        "discharge_date",
        *aggregations,
        text.alias("markdown"),
    )
