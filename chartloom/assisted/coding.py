"""Select and order final codes using an LLM prompted with the text of the coding rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.assisted.consult import consult
from chartloom.functions.arrays import collect_ordered
from chartloom.models.generators import Generator
from chartloom.operators.coding import justification
from chartloom.operators.findings import CATEGORIES, category_order

INSTRUCTIONS = (
    "You are a clinical coder. Apply the rules to the findings of one hospital stay and list its "
    "final codes in the order in which they are to be reported. Every finding gets a line. Take "
    "its code from the candidates of its term, or give null if none fits or a rule forbids it. "
    f"Name at most one principal diagnosis. The categories are {', '.join(CATEGORIES)}. Give the "
    "rule_id that decided a line, or null, and justify the line in two sentences."
)


def has_valid_categories(entries: Column) -> Column:
    """Check that every entry has a known ``category`` and at most one is principal."""
    all_known = F.forall(entries, lambda entry: entry["category"].isin(*CATEGORIES))
    return all_known & (
        F.size(F.filter(entries, lambda entry: entry["category"] == "principal")) <= 1
    )


def _is_valid_coding_reply(reply: Column) -> Column:
    def is_same_finding(left: Column, right: Column) -> Column:
        same_kind = (left["category"] == "procedure") == (
            right["category"] == "procedure"
        )
        return same_kind & (left["term"] == right["term"])

    def is_valid_line(line: Column) -> Column:
        matches_candidate = F.exists(
            "material.candidates",
            lambda candidate: is_same_finding(candidate, line)
            & (line["code"].isNull() | (candidate["code"] == line["code"])),
        )
        is_known_rule = F.array_contains("material.rules.rule_id", line["rule_id"])
        return matches_candidate & (line["rule_id"].isNull() | is_known_rule)

    def is_in_reply(finding: Column) -> Column:
        return F.exists(reply["codes"], lambda line: is_same_finding(finding, line))

    is_complete = F.forall("material.candidates", is_in_reply)
    return (
        has_valid_categories(reply["codes"])
        & F.forall(reply["codes"], is_valid_line)
        & is_complete
    )


def apply_coding_rules_with_llm(
    candidates: DataFrame,
    closure: DataFrame,
    rules: DataFrame,
    replies_path: str,
    generator: Generator | None = None,
) -> DataFrame:
    """Return each encounter's final codes, numbered by ``line_no``; null for uncoded findings.

    Replies that drop a finding or use an unknown code or rule are rejected. Each prompt contains
    one encounter's candidates, bounded by the vocabulary size, and the ``closure`` of its
    relevant rules.
    """
    order_cols = [category_order(), "term", "rank"]
    candidate = F.struct(
        "term", "category", "mentions", "evidence", "code", "description"
    )
    draft_line = F.struct(
        "term",
        "category",
        "code",
        F.lit(None).cast("string").alias("rule_id"),
        justification().alias("justification"),
    )
    cases = candidates.groupBy("encounter_id").agg(
        collect_ordered(candidate, *order_cols).alias("candidates"),
        collect_ordered(F.when(F.col("rank") == 1, draft_line), *order_cols).alias(
            "codes"
        ),
    )
    rule_texts = (
        closure.join(rules, "rule_id")
        .groupBy("encounter_id")
        .agg(
            collect_ordered(F.struct("rule_id", "rule_text"), "depth", "rule_id").alias(
                "rules"
            )
        )
    )
    tasks = cases.join(rule_texts, "encounter_id", "left").select(
        "encounter_id",
        F.struct("candidates", "rules").alias("material"),
        F.struct("codes").alias("draft"),
    )
    return (
        consult(tasks, INSTRUCTIONS, _is_valid_coding_reply, generator, replies_path)
        .select("*", F.posexplode("result.codes").alias("index", "line"))
        .select(
            "encounter_id", (F.col("index") + 1).alias("line_no"), "line.*", "outcome"
        )
    )
