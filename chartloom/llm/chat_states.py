"""Distributed evaluation of a template's state machine on conversations too long for one task.

A turn's ``effect`` is its transition vector: the next state for every possible current state.
Adjacent transitions can be composed, which allows a parallel prefix scan: blocks of turns are
composed in parallel, then blocks of blocks, and each block's entry state is propagated back down.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_ordered
from chartloom.llm.chat_template import START, ChatTemplate
from chartloom.operators.skew import lookup
from chartloom.sources.scratch import materialize

BLOCK_STEPS = 128

_STEP_KEY = ["conv_id", "step_no"]


def _entry_states(
    steps: DataFrame, state_names: list[str], max_steps: int, block_size: int
) -> DataFrame:
    """Return the ``state`` before each ``step_no`` of a conversation from the steps' ``effect``."""

    def apply_transition(transition: Column, state: Column) -> Column:
        position = F.array_position(F.lit(state_names).cast("array<string>"), state)
        return F.get(
            transition, F.coalesce(position, F.lit(len(state_names) + 1)).cast("int")
        )

    def compose(first: Column, second: Column) -> Column:
        return F.transform(first, lambda state: apply_transition(second, state))

    def append_state(states: Column, transition: Column) -> Column:
        return F.array_append(
            states, apply_transition(transition, F.element_at(states, -1))
        )

    block_no = F.ceil(F.col("step_no") / block_size).alias("block_no")
    blocks = steps.groupBy("conv_id", block_no).agg(
        collect_ordered("effect", "step_no")
    )
    blocks = blocks.toDF(*_STEP_KEY, "effects")
    if max_steps <= block_size:
        seeded = blocks.withColumn("state", F.lit(START).cast("string"))
    else:
        blocks = materialize(blocks)
        block_transition = F.aggregate(
            F.slice("effects", 2, block_size), F.get("effects", 0), compose
        )
        composed = blocks.select(*_STEP_KEY, block_transition.alias("effect"))
        seeded = lookup(
            blocks,
            _entry_states(
                composed, state_names, -(-max_steps // block_size), block_size
            ),
            _STEP_KEY,
        )
    states = F.slice(
        F.aggregate("effects", F.array("state"), append_state), 1, F.size("effects")
    )
    exploded = seeded.select(*_STEP_KEY, F.posexplode(states).alias("index", "state"))
    step_no = (F.col("step_no") - 1) * block_size + F.col("index") + 1
    return exploded.select("conv_id", step_no.alias("step_no"), "state")


def with_states(
    numbered: DataFrame, template: ChatTemplate, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """Add the state machine's ``state`` before each turn, using ``turn_no`` and ``previous_role``.

    This is a simple projection unless ``template.remembers`` is true. In that case the texts are
    shuffled once more, and the number of passes over the roles is logarithmic in the length of the
    longest conversation.
    """
    if not template.remembers:
        return numbered.withColumn("state", F.col("previous_role"))
    numbered = materialize(numbered)
    role = F.col("role")
    state_names = [state for state in template.transitions if state is not START]
    # States with no outgoing transitions all reject every role, so they share the first entry.
    transition = F.array(
        role, *(template.advance(F.lit(state), role) for state in (*state_names, START))
    )
    steps = numbered.select("conv_id", "turn_no", transition).toDF(*_STEP_KEY, "effect")
    max_turns = numbered.agg(F.max("turn_no")).first()[0] or 0
    states = _entry_states(steps, state_names, max_turns, block_steps).toDF(
        "conv_id", "turn_no", "state"
    )
    return lookup(numbered, states, ["conv_id", "turn_no"])
