"""Generate a timeline, a diagnosis list and a discharge summary per encounter with an LLM.

The model processes all facts of an encounter in batches. The extracted mentions and notes are
merged, and condensed if too large, before the diagnosis list and the summary are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.assisted.coding import has_valid_categories
from chartloom.assisted.consult import FACTS_PER_PROMPT, NOT_ASKED, consult
from chartloom.functions import markdown
from chartloom.functions.arrays import collect_ordered
from chartloom.functions.text import find_all, is_blank, words
from chartloom.models.generators import Generator
from chartloom.operators.documents import encounter_ids, exclude_encounters
from chartloom.operators.findings import CATEGORIES, category_order
from chartloom.operators.skew import find_large_groups, lookup, number_within
from chartloom.operators.summary import (
    FACT_SECTIONS,
    FACTS_PER_SECTION,
    OPENING_SECTIONS,
    PROBLEM_LISTS,
    render_summary_markdown,
)
from chartloom.operators.terms import QUALIFIERS, term_mentions
from chartloom.session import run_concurrently
from chartloom.sources.scratch import materialize

TIMELINE_INSTRUCTIONS = (
    "You write one day of a hospital stay as bullets, from the numbered facts of its record. "
    "Keep every medical fact, merge repetitions and drop mere form text. Infer nothing, and say "
    "so where something is unclear. Each bullet lists the fact_nos that it rests on, and keeps "
    "their key words and figures. List the facts that you drop as omitted."
)
READING_INSTRUCTIONS = (
    "You read numbered facts of a hospital stay. Note under mentions every diagnosis and procedure "
    "that a fact names, in any words, with its kind and its assertion: affirmed, "
    f"{', '.join(QUALIFIERS)}. Note under sections the facts that belong in these parts of a "
    f"discharge summary: {', '.join(FACT_SECTIONS)}."
)
CONDENSING_INSTRUCTIONS = (
    "You condense consecutive notes for one section of a discharge summary into no more notes "
    "than the draft has. Keep what a physician or a coder would miss, and add nothing."
)
FINDINGS_INSTRUCTIONS = (
    "You list the diagnoses and procedures of a hospital stay in medical language, without codes. "
    f"The categories are {', '.join(CATEGORIES)}, with at most one principal diagnosis. The "
    "material tells how often the record affirms, denies, doubts or recalls each term, and quotes "
    "the first and last time. Each finding gives one of those quotations verbatim as evidence."
)
SUMMARY_INSTRUCTIONS = (
    "You write the narrative fields of a discharge summary, so that a physician can take them in "
    "at a glance and a coder misses nothing. Agree with the findings and notes in the material, "
    "keep every code, add no fact, and leave a field null if nothing is known."
)

_NARRATIVE_FIELDS = (*FACT_SECTIONS, *PROBLEM_LISTS)


def _to_report_pieces(
    df: DataFrame, kind: str, piece_no: Column, *blocks: Column
) -> DataFrame:
    return df.select(
        "encounter_id",
        F.lit(kind).alias("kind"),
        piece_no.cast("long").alias("piece_no"),
        F.concat_ws("", *blocks).alias("markdown"),
        "outcome",
        (
            "omitted"
            if "omitted" in df.columns
            else F.array().cast("array<long>").alias("omitted")
        ),
    )


def _get_cited_facts(fact_nos: Column) -> Column:
    return F.filter(
        "material", lambda fact: F.array_contains(fact_nos, fact["fact_no"])
    )["fact"]


def _has_no_new_numbers(text: Column, sources: Column) -> Column:
    numbers = (find_all(F.concat_ws(" ", col), "[0-9]++") for col in (text, sources))
    return F.size(F.array_except(*numbers)) == 0


def _timeline_title() -> Column:
    return markdown.document(markdown.title("Medical timeline"))


def generate_timelines(
    timeline: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
    facts_per_prompt: int = FACTS_PER_PROMPT,
) -> DataFrame:
    """Generate one Markdown piece per day, or per batch within a day, numbered by its first fact.

    A valid reply cites every fact in a bullet or lists it in ``omitted``. Each bullet must share
    a word with every fact it cites and must not introduce new numbers.
    """

    def is_valid_reply(reply: Column) -> Column:
        def is_grounded(bullet: Column) -> Column:
            def shares_keyword(fact: Column) -> Column:
                keywords = F.filter(words(fact), lambda word: F.length(word) > 2)
                return (F.size(keywords) == 0) | F.arrays_overlap(
                    keywords, words(bullet["text"])
                )

            cited = _get_cited_facts(bullet["fact_nos"])
            is_populated = (F.size(cited) > 0) & ~is_blank(bullet["text"])
            return (
                is_populated
                & F.forall(cited, shares_keyword)
                & _has_no_new_numbers(bullet["text"], cited)
            )

        covered_fact_nos = F.array_union(
            F.flatten(reply["bullets"]["fact_nos"]), reply["omitted"]
        )
        is_complete = F.sort_array(covered_fact_nos) == F.col("material.fact_no")
        return (
            (F.size(reply["bullets"]) > 0)
            & is_complete
            & F.forall(reply["bullets"], is_grounded)
        )

    def to_bullet(fact: Column) -> Column:
        return F.struct(
            fact["fact"].alias("text"), F.array(fact["fact_no"]).alias("fact_nos")
        )

    empty_omitted = F.array().cast("array<long>").alias("omitted")
    # Union in marker rows so the shuffle that groups the facts also flags each day's first piece.
    day_starts = timeline.groupBy("encounter_id", "day").agg(
        F.min("fact_no").alias("fact_no")
    )
    markers = day_starts.withColumn("marker", F.lit(True))
    entry = F.when(F.col("marker").isNull(), F.struct("fact_no", "fact"))
    tasks = (
        timeline.unionByName(markers, allowMissingColumns=True)
        .groupBy("encounter_id", "day", F.ceil(F.col("fact_no") / facts_per_prompt))
        .agg(
            collect_ordered(entry, "fact_no").alias("material"),
            F.max("marker").alias("opens"),
        )
        .select("encounter_id", "day", "material", "opens")
        .withColumn(
            "draft",
            F.struct(
                F.transform("material", to_bullet).alias("bullets"), empty_omitted
            ),
        )
    )
    first_fact_no = F.col("material")[0]["fact_no"]
    heading = F.concat(
        F.lit("\n## "), markdown.format_value("day", "Day unclear"), F.lit("\n\n")
    )
    results = consult(
        tasks, TIMELINE_INSTRUCTIONS, is_valid_reply, generator, replies_path
    )
    return _to_report_pieces(
        results.select("*", "result.omitted"),
        "timeline",
        first_fact_no,
        F.when(first_fact_no == 1, _timeline_title()),
        F.when(F.col("opens"), heading),
        markdown.document(markdown.bullets(F.array_join("result.bullets.text", "\n"))),
    )


def extract_mentions_and_notes(
    timeline: DataFrame,
    annotated: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
    facts_per_prompt: int = FACTS_PER_PROMPT,
) -> tuple[DataFrame, DataFrame]:
    """Extract term mentions and summary section notes from all facts with the LLM.

    The draft is built from the ``annotated`` facts, whose ``place`` must equal their ``fact_no``.
    The model may return terms outside the vocabulary.
    """

    def collect_by_piece(df: DataFrame, name: str, *fields: str) -> DataFrame:
        df = df.withColumnRenamed("place", "fact_no")
        piece_no = F.ceil(F.col("fact_no") / facts_per_prompt).alias("piece_no")
        entries = F.sort_array(F.collect_set(F.struct("fact_no", *fields)))
        return df.groupBy("encounter_id", piece_no).agg(entries.alias(name))

    def get_source_fact(entry: Column) -> Column:
        return F.get(_get_cited_facts(F.array(entry["fact_no"])), 0)

    def is_valid_reply(reply: Column) -> Column:
        def is_valid_mention(mention: Column) -> Column:
            has_valid_term = mention["kind"].isin("diagnosis", "procedure") & ~is_blank(
                mention["term"]
            )
            return (
                has_valid_term
                & mention["assertion"].isin("affirmed", *QUALIFIERS)
                & get_source_fact(mention).isNotNull()
            )

        def is_valid_note(note: Column) -> Column:
            return (
                note["section"].isin(*FACT_SECTIONS) & get_source_fact(note).isNotNull()
            )

        return F.forall(reply["mentions"], is_valid_mention) & F.forall(
            reply["sections"], is_valid_note
        )

    join_keys = ["encounter_id", "piece_no"]
    array_cols = ("mentions", "sections")
    mentions = term_mentions(annotated).filter(
        F.col("kind").isin("diagnosis", "procedure")
    )
    sections = F.array_intersect("meanings", F.lit(list(FACT_SECTIONS)))
    section_facts = annotated.withColumn("section", F.explode(sections))
    tasks = (
        collect_by_piece(timeline, "material", "fact")
        .join(
            collect_by_piece(mentions, "mentions", "kind", "term", "assertion"),
            join_keys,
            "left",
        )
        .join(collect_by_piece(section_facts, "sections", "section"), join_keys, "left")
        .withColumn(
            "draft",
            F.struct(*(F.coalesce(name, F.array()).alias(name) for name in array_cols)),
        )
        .drop(*array_cols)
    )
    results = consult(
        tasks, READING_INSTRUCTIONS, is_valid_reply, generator, replies_path
    )

    def explode_results(name: str, text_col: str) -> DataFrame:
        entries = results.withColumn("entry", F.explode(f"result.{name}"))
        with_source = entries.select(
            "encounter_id", "entry.*", get_source_fact(F.col("entry")).alias(text_col)
        )
        return with_source.withColumnRenamed("fact_no", "place")

    return explode_results("mentions", "quote"), explode_results("sections", "note")


def condense_notes(
    notes: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
    notes_per_prompt: int = FACTS_PER_PROMPT,
) -> DataFrame:
    """Summarize each section's notes hierarchically with the LLM until they fit in one prompt.

    If a call fails or its reply is rejected, its notes are replaced by a row that records the
    outcome in ``setback``.
    """
    if notes_per_prompt < 2:
        raise ValueError("a prompt must hold at least two notes")
    group_keys = ["encounter_id", "section"]
    max_notes = min(FACTS_PER_SECTION, notes_per_prompt // 2)
    start = F.when(F.col("section").isin(*OPENING_SECTIONS), 1).otherwise(
        F.size("notes") - max_notes + 1
    )
    draft = F.struct(
        F.slice("notes", F.greatest(start, F.lit(1)), max_notes).alias("notes")
    )

    def is_valid_reply(reply: Column) -> Column:
        is_grounded = _has_no_new_numbers(reply["notes"], F.col("material.notes"))
        return F.size(reply["notes"]).between(1, max_notes) & is_grounded

    no_failure = F.lit(None).cast("string").alias("setback")
    notes = materialize(notes.select(*group_keys, "place", "note", no_failure))
    failure = F.when(F.col("outcome").isin("failed", "rejected"), F.col("outcome"))
    failed_rows = notes.limit(0)
    while (
        large_groups := find_large_groups(notes, group_keys, notes_per_prompt)
    ) is not None:
        tasks = (
            number_within(
                lookup(notes, large_groups, group_keys, "left_semi"),
                group_keys,
                ["place"],
                "note_no",
            )
            .groupBy(
                *group_keys, F.ceil(F.col("note_no") / notes_per_prompt).alias("run")
            )
            .agg(collect_ordered("note", "note_no").alias("notes"))
            .withColumns({"material": F.struct("section", "notes"), "draft": draft})
        )
        condensed = (
            consult(
                tasks.drop("notes"),
                CONDENSING_INSTRUCTIONS,
                is_valid_reply,
                generator,
                replies_path,
            )
            .withColumns(
                {"setback": failure, "brief": F.when(failure.isNull(), F.col("result"))}
            )
            .select("*", F.posexplode_outer("brief.notes").alias("index", "note"))
            .select(
                *group_keys,
                F.col("run") * max_notes + F.col("index"),
                "note",
                "setback",
            )
        )
        failed_rows = failed_rows.union(condensed.dropna(subset="setback"))
        next_notes = lookup(notes, large_groups, group_keys, "left_anti").union(
            condensed
        )
        notes = materialize(exclude_encounters(next_notes, encounter_ids(failed_rows)))
    return notes.union(failed_rows)


def generate_findings(
    mentions: DataFrame,
    findings: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
) -> DataFrame:
    """Return the LLM's ``findings`` and the ``outcome`` for each encounter that mentions a term.

    Each prompt has one entry per term and assertion, regardless of the length of stay.
    """

    def is_valid_reply(reply: Column) -> Column:
        quotes = F.concat("material.first", "material.last")
        return has_valid_categories(reply["findings"]) & F.forall(
            reply["findings"],
            lambda x: ~is_blank(x["term"]) & F.array_contains(quotes, x["evidence"]),
        )

    mention_keys = ["kind", "term", "assertion"]
    mention_stats = (
        mentions.groupBy("encounter_id", *mention_keys)
        .agg(
            F.count("*").alias("mentions"),
            F.min_by("quote", "place").alias("first"),
            F.max_by("quote", "place").alias("last"),
        )
        .groupBy("encounter_id")
        .agg(
            collect_ordered(F.struct(*mention_keys, "mentions", "first", "last")).alias(
                "material"
            )
        )
    )
    finding = F.struct("category", "term", "evidence")
    drafts = findings.groupBy("encounter_id").agg(
        collect_ordered(finding, category_order()).alias("findings")
    )
    tasks = mention_stats.join(drafts, "encounter_id", "left").select(
        "encounter_id",
        "material",
        F.struct(F.coalesce("findings", F.array()).alias("findings")).alias("draft"),
    )
    results = consult(
        tasks, FINDINGS_INSTRUCTIONS, is_valid_reply, generator, replies_path
    )
    return results.select("encounter_id", "result.findings", "outcome")


def render_finding_reports(llm_findings: DataFrame, encounters: DataFrame) -> DataFrame:
    """Render the output of ``generate_findings`` as Markdown for every row of ``encounters``."""

    def render_category(category: str) -> Column:
        matching = F.filter("findings", lambda x: x["category"] == category)
        lines = F.transform(
            matching,
            lambda x: F.format_string('- %s\n  - "%s"', x["term"], x["evidence"]),
        )
        return markdown.format_value(F.array_join(lines, "\n"), markdown.NONE_FOUND)

    sections = (
        markdown.section(heading, render_category(name))
        for name, heading in CATEGORIES.items()
    )
    text = markdown.document(markdown.title("Diagnoses and procedures"), *sections)
    cases = encounters.join(llm_findings, "encounter_id", "left").fillna(
        {"outcome": NOT_ASKED}
    )
    return _to_report_pieces(cases, "representation", F.lit(1), text)


def generate_summaries(
    summaries: DataFrame,
    llm_findings: DataFrame,
    notes: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
) -> DataFrame:
    """Rewrite the narrative fields of each discharge summary; header fields are not sent to the LLM.

    If condensing an encounter's notes failed, no summary is generated from the partial notes. The
    encounter keeps its draft, with ``setback`` as its outcome, and the next run retries those notes.
    """

    def is_complete(reply: Column) -> Column:
        field_checks = (
            F.col("draft")[name].isNull() | ~is_blank(reply[name])
            for name in _NARRATIVE_FIELDS
        )
        return reply.isNotNull() & F.forall(
            F.array(*field_checks), lambda passed: passed
        )

    encounter_notes = notes.groupBy("encounter_id").agg(
        collect_ordered(F.struct("section", "note"), "section", "place").alias("notes"),
        F.min("setback").alias("setback"),
    )
    cases = summaries.join(llm_findings, "encounter_id", "left").join(
        encounter_notes, "encounter_id", "left"
    )
    tasks = cases.select(
        *summaries.drop(*_NARRATIVE_FIELDS, "markdown").columns,
        F.struct("findings", "notes").alias("material"),
        F.struct(*_NARRATIVE_FIELDS).alias("draft"),
        "setback",
    )
    ready_tasks = tasks.filter(F.col("setback").isNull()).drop("setback")
    fallbacks = tasks.dropna(subset="setback").withColumnsRenamed(
        {"draft": "result", "setback": "outcome"}
    )
    generated = consult(
        ready_tasks, SUMMARY_INSTRUCTIONS, is_complete, generator, replies_path
    )
    results = generated.unionByName(fallbacks)
    return _to_report_pieces(
        results.select("*", "result.*"),
        "discharge_summary",
        F.lit(1),
        render_summary_markdown(),
    )


def generate_case_reports(
    timeline: DataFrame,
    annotated: DataFrame,
    findings: DataFrame,
    summaries: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
    facts_per_prompt: int = FACTS_PER_PROMPT,
) -> DataFrame:
    """Generate all three reports from the rule-based stages, as Markdown numbered by ``piece_no``."""

    def generate_findings_and_summaries() -> DataFrame:
        mentions, notes = extract_mentions_and_notes(
            timeline, annotated, f"{replies_path}/readings", generator, facts_per_prompt
        )
        llm_findings = generate_findings(
            mentions, findings, f"{replies_path}/findings", generator
        )
        notes = condense_notes(
            notes, f"{replies_path}/notes", generator, facts_per_prompt
        )
        llm_summaries = generate_summaries(
            summaries, llm_findings, notes, f"{replies_path}/summaries", generator
        )
        return llm_summaries.union(
            render_finding_reports(llm_findings, llm_summaries.select("encounter_id"))
        )

    timeline_pieces, case_pieces = run_concurrently(
        timeline.sparkSession,
        lambda: generate_timelines(
            timeline, f"{replies_path}/timelines", generator, facts_per_prompt
        ),
        generate_findings_and_summaries,
    )
    without_timeline = encounter_ids(summaries).join(
        encounter_ids(timeline_pieces), "encounter_id", "left_anti"
    )
    title_pieces = _to_report_pieces(
        without_timeline.withColumn("outcome", F.lit(NOT_ASKED)),
        "timeline",
        F.lit(1),
        _timeline_title(),
    )
    return timeline_pieces.union(title_pieces).union(case_pieces)
