"""Conversation formatting for supervised fine-tuning, using native Spark expressions.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. A finite-state machine
reads the roles in order, validating each transition and emitting the template's segments.
Processing continues after an invalid transition, and very long conversations are distributed
across multiple tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_ordered
from chartloom.functions.text import or_empty
from chartloom.llm.chat_states import with_states
from chartloom.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from chartloom.operators.skew import find_large_groups, lookup, number_within

TURNS_PER_CHUNK = 1000

_CONVERSATION_KEY = ["conv_id"]


def _format_chunks(
    numbered: DataFrame, template: ChatTemplate, turns_per_piece: int
) -> DataFrame:
    """Run the state machine on turns with ``turn_no`` and ``previous_role``, and group by chunk."""
    state, role = F.col("state"), F.col("role")
    violation = F.struct("turn_no", state.alias("state"), role)
    is_final = template.advance(state, role).isin(*template.final)
    formatted_turns = with_states(numbered, template).select(
        "conv_id",
        F.ceil(F.col("turn_no") / turns_per_piece).alias("piece_no"),
        "turn_no",
        template.emit(state, role, F.col("text")).alias("segments"),
        F.when(~template.allows(state, role), violation).alias("violation"),
        F.when(is_final, F.col("turn_no")).alias("final_turn"),
    )
    return formatted_turns.groupBy("conv_id", "piece_no").agg(
        F.flatten(collect_ordered("segments", "turn_no")).alias("segments"),
        F.sort_array(F.collect_list("violation")).alias("violations"),
        F.max("final_turn").eqNullSafe(F.max("turn_no")).alias("complete"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return each conversation's formatted ``text`` and its ``segments`` with ``loss`` flags.

    A conversation with more than ``turns_per_piece`` turns is sorted across tasks and split into
    ``pieces`` chunks, to be concatenated in ``piece_no`` order. Other texts are shuffled once.

    No turn is dropped or truncated. ``violations`` lists the turns the state machine rejects, with
    its state at that point, and ``complete`` indicates whether the chunk ends in a final state. A
    null role or text is treated as empty, and a null id as a regular conversation id. Rows are
    ordered by ``turn`` (nulls last), then role and text; duplicate rows count as separate turns.
    Other columns are ignored.
    """
    turns = turns.select(
        "conv_id", "turn", *(or_empty(n).alias(n) for n in ("role", "text"))
    )
    order = [F.asc_nulls_last("turn"), "role", "text"]
    long_convs = find_large_groups(turns, _CONVERSATION_KEY, turns_per_piece)

    short_turns = (
        turns
        if long_convs is None
        else lookup(turns, long_convs, _CONVERSATION_KEY, "left_anti")
    )
    window = Window.partitionBy("conv_id").orderBy(*order)
    numbered = short_turns.select(
        "*",
        F.row_number().over(window).cast("long").alias("turn_no"),
        F.lag("role").over(window).alias("previous_role"),
    )
    one = F.lit(1).cast("long")
    chunks = _format_chunks(numbered, template, turns_per_piece).withColumn(
        "pieces", one
    )
    if long_convs is not None:
        # A unique tiebreaker lets a large run of duplicate rows be split across tasks.
        long_turns = lookup(
            turns, long_convs, _CONVERSATION_KEY, "left_semi"
        ).withColumn("serial", F.monotonically_increasing_id())
        numbered = number_within(
            long_turns, _CONVERSATION_KEY, [*order, "serial"], "turn_no", "role"
        )
        counts = long_convs.select(
            "conv_id", F.ceil(long_convs.group_rows / turns_per_piece).alias("pieces")
        )
        long_chunks = lookup(
            _format_chunks(numbered, template, turns_per_piece),
            counts,
            _CONVERSATION_KEY,
        )
        chunks = chunks.unionByName(long_chunks)
    return chunks.withColumn("text", F.array_join("segments.text", ""))


def extract_loss_text(template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Concatenate the unescaped text of a formatted row's segments that count toward the loss."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments["text"], lambda text: template.unescape(text)), ""
    )


def validate_conversations(formatted: DataFrame) -> DataFrame:
    """Return each conversation's ``complete`` flag, ``violations`` count and first violation."""
    results = formatted.groupBy("conv_id").agg(
        F.max_by("complete", "piece_no").alias("complete"),
        F.sum(F.size("violations")).alias("violations"),
        F.min(F.get("violations", 0)).alias("first"),
    )
    return results.select("conv_id", "complete", "violations", "first.*")
