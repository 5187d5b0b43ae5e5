"""Combine the outputs of earlier stages into one summary row per encounter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import markdown
from chartloom.functions.arrays import collect_ordered, join_ordered
from chartloom.operators.documents import with_encounter
from chartloom.operators.findings import category_order
from chartloom.operators.skew import top_n_per_group

# Discharge summary columns mapped to their headings, in output order.
SUMMARY_HEADINGS = {
    "name": "Name",
    "mrn": "MRN",
    "gender": "Gender",
    "dob": "DOB",
    "age": "Age",
    "id_no": "ID No",
    "nationality": "Nationality",
    "unit": "Dept/Unit",
    "admission_date": "Date of Admission",
    "discharge_date": "Date of Discharge",
    "history": "Brief History & Initial Physical Examination",
    "results": "Laboratory & Radiology Results & Findings",
    "main_problem": "Main Problem (Principal diagnosis)",
    "other_problems": "Other Problems (Additional and supplemental diagnoses)",
    "procedures": "Procedures (Management, Treatment)",
    "discharge_status": "Progress/Status of Patient at Discharge",
    "recommendations": "Discharge Recommendations/Medications/Special Instructions",
    "physician": "Treating Physician",
}
# Sections that cues route facts to, split by whether they cover the start or the end of the stay.
OPENING_SECTIONS = ("history",)
CLOSING_SECTIONS = ("results", "discharge_status", "recommendations")
FACT_SECTIONS = (*OPENING_SECTIONS, *CLOSING_SECTIONS)
# Categories of coded findings included in each problem list.
PROBLEM_LISTS = {
    "main_problem": ("principal",),
    "other_problems": ("additional", "supplemental"),
    "procedures": ("procedure",),
}
FACTS_PER_SECTION = 5


def _join_or_null(value: Column, separator: str, *order_by: Column | str) -> Column:
    return F.nullif(join_ordered(value, separator, *order_by), F.lit(""))


def build_summary_sections(
    annotated: DataFrame, count: int = FACTS_PER_SECTION
) -> DataFrame:
    """Build each encounter's summary sections from up to ``count`` facts each.

    The history uses the earliest facts. Other sections use the latest, preferring dated ones.
    """
    section_facts = (
        annotated.withColumn("section", F.explode("meanings"))
        .filter(F.col("section").isin(*FACT_SECTIONS))
        .groupBy("encounter_id", "section", "fact")
        .agg(
            F.min("place").alias("place"), F.min("timestamp").isNull().alias("undated")
        )
    )

    def select_top_facts(
        sections: tuple[str, ...], *order_by: Column | str
    ) -> DataFrame:
        facts = section_facts.filter(F.col("section").isin(*sections))
        return top_n_per_group(facts, ["encounter_id", "section"], order_by, count)

    latest_facts = select_top_facts(CLOSING_SECTIONS, "undated", F.desc("place"))
    selected_facts = select_top_facts(OPENING_SECTIONS, "place").union(latest_facts)
    return selected_facts.groupBy("encounter_id").agg(
        *(
            _join_or_null(
                F.when(F.col("section") == name, F.col("fact")), "\n", "place"
            ).alias(name)
            for name in FACT_SECTIONS
        )
    )


def build_problem_lists(coded_findings: DataFrame) -> DataFrame:
    """List each encounter's findings as ``term (code)``, in code sheet order."""
    entry = F.concat_ws(" ", "term", F.concat(F.lit("("), "code", F.lit(")")))
    return coded_findings.groupBy("encounter_id").agg(
        *(
            _join_or_null(
                F.when(F.col("category").isin(*categories), entry),
                "; ",
                category_order(),
                "term",
            ).alias(name)
            for name, categories in PROBLEM_LISTS.items()
        )
    )


def render_summary_markdown(
    title: str = "Discharge summary", *appendices: Column
) -> Column:
    """Render the eighteen summary fields as Markdown sections, followed by any ``appendices``."""
    return markdown.document(
        markdown.title(title),
        *(
            markdown.section(
                heading,
                markdown.format_value(
                    markdown.bullets(name) if name in FACT_SECTIONS else name
                ),
            )
            for name, heading in SUMMARY_HEADINGS.items()
        ),
        *appendices,
    )


def discharge_summary(
    header: DataFrame, sections: DataFrame, coded_findings: DataFrame
) -> DataFrame:
    """Return each encounter's eighteen discharge summary fields and the rendered ``markdown``."""
    return (
        header.join(sections, "encounter_id", "left")
        .join(build_problem_lists(coded_findings), "encounter_id", "left")
        .select(
            "encounter_id",
            *SUMMARY_HEADINGS,
            render_summary_markdown().alias("markdown"),
        )
    )


def build_case_bundle(
    records: DataFrame, facts_per_day: DataFrame, coded_findings: DataFrame
) -> DataFrame:
    """Build one nested record per encounter, aggregating each input by encounter before joining.

    Fact numbers are derived from the daily counts, which avoids sorting the facts themselves.
    """
    record_stats = (
        with_encounter(records)
        .groupBy("encounter_id")
        .agg(
            F.count_if(F.col("segment_no") == 1).alias("documents"),
            F.count("*").alias("records"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
    )
    running_window = Window.partitionBy("encounter_id").orderBy(F.asc_nulls_last("day"))
    first_fact_no = (F.col("last_fact_no") - F.col("facts") + 1).alias("first_fact_no")
    day = F.struct("day", "facts", first_fact_no, "last_fact_no")
    days = (
        facts_per_day.withColumn("last_fact_no", F.sum("facts").over(running_window))
        .groupBy("encounter_id")
        .agg(collect_ordered(day, "last_fact_no").alias("days"))
    )
    finding = F.struct("category", "term", "code")
    findings = coded_findings.groupBy("encounter_id").agg(
        collect_ordered(finding, category_order(), "term").alias("findings")
    )
    return (
        record_stats.join(days, "encounter_id", "left")
        .join(findings, "encounter_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("days", "findings")}
        )
    )
