"""Render Markdown reports as rows of encounter_id, kind, piece_no, entries and markdown.

A report is the concatenation of its chunks. Only the timeline and course reports grow with the
length of stay and span multiple chunks; the others are bounded by the vocabulary or a fixed count.
Every row of ``encounters`` gets a report, even if it has no entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import markdown
from chartloom.functions.arrays import join_ordered
from chartloom.functions.text import find_all
from chartloom.operators.findings import CATEGORIES
from chartloom.operators.skew import lookup, number_within
from chartloom.operators.summary import SUMMARY_HEADINGS

FACTS_PER_CHUNK = 1000

_CASE_INFO_FIELDS = ("name", "mrn", "age", "unit", "admission_date", "discharge_date")


def _to_report_rows(
    df: DataFrame, kind: str, text: Column, chunk_no: Column | None = None
) -> DataFrame:
    return df.select(
        "encounter_id",
        F.lit(kind).alias("kind"),
        (F.lit(1) if chunk_no is None else chunk_no).cast("long").alias("piece_no"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        text.alias("markdown"),
    )


def render_timeline_reports(
    timeline: DataFrame, encounters: DataFrame, facts_per_piece: int = FACTS_PER_CHUNK
) -> DataFrame:
    """Render a heading per day and a bullet per fact, in chunks of up to ``facts_per_piece``."""

    def to_lines(df: DataFrame, level: int, text: Column) -> DataFrame:
        return df.select(
            "encounter_id", "fact_no", F.lit(level).alias("level"), text.alias("line")
        )

    title_rows = encounters.withColumn("fact_no", F.lit(1).cast("long"))
    days = timeline.groupBy("encounter_id", "day").agg(
        F.min("fact_no").alias("fact_no")
    )
    heading = F.concat(
        F.lit("\n## "), markdown.format_value("day", "Day unclear"), F.lit("\n")
    )
    chunks = (
        to_lines(title_rows, 1, markdown.title("Medical timeline"))
        .union(to_lines(days, 2, heading))
        .union(to_lines(timeline, 3, F.concat(F.lit("- "), "fact")))
        .groupBy(
            "encounter_id", F.ceil(F.col("fact_no") / facts_per_piece).alias("piece_no")
        )
        .agg(
            F.count_if(F.col("level") == 3).alias("entries"),
            join_ordered("line", "\n", "fact_no", "level").alias("text"),
        )
    )
    return _to_report_rows(
        chunks, "timeline", markdown.document(F.col("text")), F.col("piece_no")
    )


def parse_timeline_statements(chunks: DataFrame) -> DataFrame:
    """Parse Markdown timeline bullets into draft statements, numbered within each encounter.

    ``chunks`` has ``encounter_id``, ``markdown`` and, for multi-chunk timelines, ``piece_no``. A
    bullet's day is the first YYYY-MM-DD date in the nearest preceding heading.
    """
    chunk_keys = ["encounter_id", "piece_no"]
    if "piece_no" not in chunks.columns:
        chunks = chunks.withColumn("piece_no", F.lit(1))
    day = F.regexp_extract(
        "section", r"^[^\n]*?([0-9]{4}-[0-9]{2}-[0-9]{2})", 1
    ).try_cast("date")
    sections = chunks.select(
        *chunk_keys,
        F.posexplode(F.split("markdown", r"\n(?=#)")).alias("section_no", "section"),
    ).withColumn(
        "heading", F.when(F.col("section").startswith("#"), F.struct(day.alias("day")))
    )
    preceding = Window.partitionBy("encounter_id").orderBy("piece_no")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    heading_section_no = F.when(F.col("heading").isNotNull(), F.col("section_no"))
    inherited_headings = (
        sections.groupBy(*chunk_keys)
        .agg(F.max_by("heading", heading_section_no).alias("last"))
        .select(
            *chunk_keys,
            F.last("last", ignorenulls=True).over(preceding).alias("inherited"),
        )
    )
    bullets = lookup(sections, inherited_headings, chunk_keys).select(
        *chunk_keys,
        "section_no",
        F.coalesce("heading", "inherited")["day"].alias("stated_day"),
        F.posexplode(find_all("section", r"(?dm)^ *+[-*] (.*)", 1)).alias(
            "line", "statement_text"
        ),
    )
    order = ["piece_no", "section_no", "line", "statement_text"]
    numbered = number_within(bullets, ["encounter_id"], order, "statement_id")
    return numbered.select(
        "statement_id", "encounter_id", "stated_day", "statement_text"
    )


def _group_entries_by_category(
    df: DataFrame,
    encounters: DataFrame,
    entry: Column,
    entry_count: Column,
    *order: str,
) -> DataFrame:
    """Pivot each encounter's ``entry`` lines into one text column per category."""
    grouped = df.groupBy("encounter_id").agg(
        entry_count.alias("entries"),
        *(
            join_ordered(F.when(F.col("category") == name, entry), "\n", *order).alias(
                name
            )
            for name in CATEGORIES
        ),
    )
    return encounters.join(grouped, "encounter_id", "left")


def _render_category_sections() -> list[Column]:
    return [
        markdown.section(heading, markdown.format_value(name, markdown.NONE_FOUND))
        for name, heading in CATEGORIES.items()
    ]


def render_representation_reports(
    findings: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Render findings and their evidence, grouped into the four categories."""
    entry = F.format_string(
        '- %s (mentions: %d, first seen: %s)\n  - "%s"',
        "term",
        "mentions",
        markdown.format_value("first_seen"),
        "evidence",
    )
    grouped = _group_entries_by_category(
        findings, encounters, entry, F.count("*"), "term"
    )
    text = markdown.document(
        markdown.title("Diagnoses and procedures"), *_render_category_sections()
    )
    return _to_report_rows(grouped, "representation", text)


def render_rule_reports(
    ranked_rules: DataFrame, rules: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Render the full text and matching words of each relevant rule, in rank order."""
    entry = F.format_string(
        "## %d. Rule %s\n\nBears on: %s\n\n%s",
        "rank",
        "rule_id",
        F.array_join("shared_words", ", "),
        "rule_text",
    )
    digests = (
        ranked_rules.join(rules.select("rule_id", "rule_text"), "rule_id")
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("entries"),
            join_ordered(entry, "\n\n", "rank").alias("text"),
        )
    )
    text = markdown.document(
        markdown.title("Relevant coding rules"),
        markdown.format_value("text", markdown.NONE_FOUND),
    )
    return _to_report_rows(
        encounters.join(digests, "encounter_id", "left"), "rules", text
    )


def format_cited_sentence(sentence: Column, rule_ids: Column) -> Column:
    """Format a rule sentence followed by the IDs of the rules that contain it."""
    return F.format_string("%s (%s)", sentence, F.array_join(rule_ids, ", "))


def render_rule_digests(relevant_sentences: DataFrame) -> DataFrame:
    """Render a digest of relevant rule sentences for each encounter that has any."""
    entry = format_cited_sentence(F.col("sentence"), F.col("rule_ids"))
    digests = relevant_sentences.groupBy("encounter_id").agg(
        F.count("*").alias("entries"),
        join_ordered(entry, "\n", "line_no").alias("text"),
    )
    text = markdown.document(
        markdown.title("Coding rules in brief"), markdown.bullets("text")
    )
    return _to_report_rows(digests, "rule_digest", text)


def _format_code_description() -> Column:
    code_label = F.concat_ws(" ", F.upper("code_system"), "code", "description")
    return F.when(F.col("code").isNull(), "no code found").otherwise(code_label)


def render_candidate_reports(candidates: DataFrame, encounters: DataFrame) -> DataFrame:
    """Render the candidate codes for each finding, with their scores."""
    score = F.concat(F.lit("(score "), F.round("score", 2).cast("string"), F.lit(")"))
    entry = F.concat_ws(
        " ", F.format_string("- %s:", "term"), _format_code_description(), score
    )
    grouped = _group_entries_by_category(
        candidates, encounters, entry, F.count("code"), "term", "rank"
    )
    text = markdown.document(
        markdown.title("Candidate codes"), *_render_category_sections()
    )
    return _to_report_rows(grouped, "code_facts", text)


def _render_case_information() -> Column:
    field_lines = (
        F.concat(F.lit(f"- {SUMMARY_HEADINGS[field]}: "), markdown.format_value(field))
        for field in _CASE_INFO_FIELDS
    )
    return markdown.section("Case information", F.concat_ws("\n", *field_lines))


def render_code_sheet_reports(code_sheet: DataFrame, header: DataFrame) -> DataFrame:
    """Render case information, then the codes and their justifications by category."""
    entry = F.format_string(
        "- %s: %s\n  - %s", "term", _format_code_description(), "justification"
    )
    grouped = _group_entries_by_category(
        code_sheet, header, entry, F.count("*"), "line_no"
    )
    text = markdown.document(
        markdown.title("Code sheet"),
        _render_case_information(),
        *_render_category_sections(),
    )
    return _to_report_rows(grouped, "codes", text)


def render_key_fact_reports(summaries: DataFrame, header: DataFrame) -> DataFrame:
    """Render case information, the selected facts, and key points that did not fit the summary."""
    section_lines = {
        "Key facts": "summary",
        "Not covered above": F.array_join("uncovered", "\n"),
    }
    sections = (
        markdown.section(
            heading,
            markdown.format_value(
                markdown.bullets(F.nullif(lines, F.lit(""))), "_None_"
            ),
        )
        for heading, lines in section_lines.items()
    )
    text = markdown.document(
        markdown.title("At a glance"), _render_case_information(), *sections
    )
    cases = header.join(summaries, "encounter_id").withColumn(
        "entries", F.size("fact_nos")
    )
    return _to_report_rows(cases, "key_facts", text)


def render_course_reports(daily_summaries: DataFrame) -> DataFrame:
    """Render one chunk per day with its key facts and developments that did not fit the summary."""
    chunk_no = F.row_number().over(Window.partitionBy("encounter_id").orderBy("day"))
    facts, uncovered = (
        F.nullif(c, F.lit("")) for c in ("summary", F.array_join("uncovered", "; "))
    )
    text = markdown.document(
        F.when(F.col("piece_no") == 1, markdown.title("Course of the stay")),
        F.concat(F.lit("## "), markdown.format_value("day")),
        markdown.bullets(facts),
        F.concat(F.lit("_Also:_ "), uncovered),
    )
    chunks = daily_summaries.withColumns(
        {"piece_no": chunk_no, "entries": F.size("fact_nos")}
    )
    return _to_report_rows(
        chunks, "course", F.concat(text, F.lit("\n")), F.col("piece_no")
    )


def render_summary_reports(summaries: DataFrame) -> DataFrame:
    """Convert discharge summaries to report rows; ``entries`` counts the non-null fields."""
    field_count = sum(
        F.col(field).isNotNull().cast("int") for field in SUMMARY_HEADINGS
    )
    return _to_report_rows(
        summaries.withColumn("entries", field_count),
        "discharge_summary",
        F.col("markdown"),
    )


def compute_report_sizes(reports: DataFrame) -> DataFrame:
    """Sum the entry and character counts of each report across its chunks."""
    return reports.groupBy("encounter_id", "kind").agg(
        F.sum("entries").alias("entries"), F.sum(F.length("markdown")).alias("chars")
    )
