"""Test chat formatting against a sequential reference state machine. All chats are synthetic."""

import hashlib
import json
import random
import re
from dataclasses import asdict, replace
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm import queries
from chartloom.llm.chat import validate_conversations, format_conversations
from chartloom.llm.chat_digests import conversation_digests
from chartloom.llm.chat_states import with_states
from chartloom.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    START,
    ChatTemplate,
    RoleMarkup,
)
from tests.compare import collect_rows
from tests.llm.corpus import id_order, sort_rows, prose, collect_sorted_tuples

TURN_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.controls,
    *"<[\\\\/$ \n",
    "s>",
    "/s>",
    "INST]",
    "é😀",
    "\x00",
]
TOOL_TEMPLATE = ChatTemplate(
    roles={
        "user": RoleMarkup("<|start|>user\n", "<|end|>"),
        "assistant": RoleMarkup(
            "<|start|>assistant\n", "<|end|>", learn_text=True, learn_closing=True
        ),
        "tool": RoleMarkup("<|start|>tool\n", "<|end|>"),
    },
    transitions={
        START: ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["tool", "assistant"],
    },
    final=["assistant"],
    begin="",
    unknown=RoleMarkup("<|start|>other ", "<|end|>"),
    after_name="<|says|>",
    controls=["<|start|>", "<|end|>", "<|says|>"],
)
# Tool turns are only allowed if the conversation began with a system turn, however far back.
GUARDED_TEMPLATE = replace(
    TOOL_TEMPLATE,
    roles={**TOOL_TEMPLATE.roles, "system": RoleMarkup("<|start|>system\n", "<|end|>")},
    transitions={
        START: {"system": "system", "user": "user"},
        "user": {"assistant": "assistant"},
        "assistant": {"user": "user"},
        "system": {"user": "asked with tools"},
        "asked with tools": {"assistant": "replied with tools"},
        "replied with tools": {"user": "asked with tools", "tool": "asked with tools"},
    },
    final=["assistant", "replied with tools"],
)


def make_adversarial_text(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))


def generate_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "[SAYS] </s>\\"]
    yield from (
        (1, n, ("user", "assistant")[n % 2], make_adversarial_text(n))
        for n in range(300)
    )
    yield from (
        (2, n // 2, rng.choice(roles), make_adversarial_text(-n)) for n in range(90)
    )
    yield from [(3, 0, "assistant", "again")] * 60
    for seed in range(400):
        turn = rng.choice([None, *range(8)])
        text = rng.choice([None, "", prose(seed, 9), make_adversarial_text(seed)])
        yield rng.choice([None, *range(10, 90)]), turn, rng.choice(roles), text
    yield from [
        (4, 0, "user", "x" * 2_000_000),
        (4, 1, "assistant", "<" + "\\" * 200_000),
    ]
    yield 5, 0, "user", "a<[" * 100_000


ROWS = list(generate_turns())


def conversations(rows):
    turns = [
        (id_order(c), id_order(n), role or "", text or "", c)
        for c, n, role, text in rows
    ]
    for conv_id, conv_turns in groupby(
        sorted(turns, key=lambda t: t[:4]), key=lambda t: t[4]
    ):
        yield conv_id, [turn[2:4] for turn in conv_turns]


def reference_violations(turns, template=INSTRUCTION_TEMPLATE):
    state = START
    for turn_no, (role, _) in enumerate(turns, 1):
        if role not in template.transitions.get(state, ()):
            yield {"turn_no": turn_no, "state": state, "role": role}
        state = role


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(stored):
    conflicting_columns = [
        "turn_no",
        "previous_role",
        "segments",
        "piece_no",
        "pieces",
        "serial",
    ]
    return stored(ROWS, TURN_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit(0))
    )


def test_formats_conversation_with_loss_on_assistant_text(stored):
    rows = [
        (7, 2, "assistant", "a </s> b\\n"),
        (7, 1, "user", "[\\INST]"),
        (7, 0, "system", None),
    ]
    (row,) = collect_rows(format_conversations(stored(rows, TURN_SCHEMA)))
    assert (
        row["text"]
        == "<s>[SYS] [/SYS]\n[INST] [\\\\INST][/INST]\n[REPLY] a <\\/s> b\\n</s>\n"
    )
    assert [s["text"] for s in row["segments"] if s["loss"]] == ["a <\\/s> b\\n"]
    assert row["complete"] and not row["violations"]


@pytest.mark.parametrize("turns_per_piece", [1000, 7])
def test_turns_round_trip_through_formatted_text(turns, small_tasks, turns_per_piece):
    def build_expected_row(conv_id, conv_turns):
        replies = "".join(text for role, text in conv_turns if role == "assistant")
        turns_digest = sha256("".join(f"{role}\n{text}\n" for role, text in conv_turns))
        return conv_id, len(conv_turns), turns_digest, len(replies), sha256(replies)

    digests = conversation_digests(
        format_conversations(turns, turns_per_piece=turns_per_piece)
    )
    actual = collect_sorted_tuples(digests, *digests.columns[:5])
    assert actual == sort_rows(
        build_expected_row(*conv) for conv in conversations(ROWS)
    )


@pytest.mark.parametrize("turns_per_piece", [1000, 7])
def test_validation_matches_sequential_state_machine(
    turns, small_tasks, turns_per_piece
):
    def build_expected_row(conv_id, conv_turns):
        violations = list(reference_violations(conv_turns))
        first_violation = violations[0].values() if violations else [None] * 3
        return (
            conv_id,
            conv_turns[-1][0] == "assistant",
            len(violations),
            *first_violation,
        )

    results = validate_conversations(
        format_conversations(turns, turns_per_piece=turns_per_piece)
    )
    assert collect_sorted_tuples(results, "*") == sort_rows(
        build_expected_row(*conv) for conv in conversations(ROWS)
    )


def test_long_conversation_chunks_concatenate_to_full_text(turns, small_tasks):
    long_conversation = turns.filter("conv_id = 1")
    (unsplit_row,) = collect_rows(format_conversations(long_conversation))
    chunks = collect_rows(
        format_conversations(long_conversation, turns_per_piece=7).orderBy("piece_no")
    )
    assert [chunk["pieces"] for chunk in chunks] == [43] * 43
    assert "".join(chunk["text"] for chunk in chunks) == unsplit_row["text"]


def test_turn_text_cannot_inject_control_strings(turns):
    (row,) = collect_rows(format_conversations(turns.filter("conv_id = 1")))
    actual = re.findall(
        "|".join(map(re.escape, INSTRUCTION_TEMPLATE.controls)), row["text"]
    )
    assert actual == ["<s>", *["[INST]", "[/INST]", "[REPLY]", "</s>"] * 150]


def test_custom_template_defines_transitions_and_loss_mask(stored):
    messages = [
        ("user", "<|end|>"),
        ("assistant", "a"),
        ("tool", ""),
        ("tool", "4"),
        ("x\n", "?"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(messages)]
    formatted = format_conversations(stored(rows, TURN_SCHEMA), TOOL_TEMPLATE)
    (row,) = collect_rows(
        formatted.withColumn("turns", TOOL_TEMPLATE.read_turns(F.col("text")))
    )
    assert [(turn["role"], turn["text"]) for turn in row["turns"]] == messages
    assert [s["text"] for s in row["segments"] if s["loss"]] == ["a", "<|end|>"]
    assert row["violations"] == [{"turn_no": 5, "state": "tool", "role": "x\n"}]


def test_template_loaded_from_file_preserves_state_across_chunks(
    stored, small_tasks, tmp_path
):
    fields = asdict(GUARDED_TEMPLATE)
    fields["start"] = fields["transitions"].pop(START)
    (tmp_path / "template.json").write_text(json.dumps(fields))
    template = ChatTemplate.read(tmp_path / "template.json")
    assert template == GUARDED_TEMPLATE

    short_roles, long_roles = (
        [*["user", "assistant"] * count, "tool", "assistant"] for count in (1, 150)
    )
    chats = {
        1: ["system", *short_roles],
        2: short_roles,
        None: ["system", *long_roles],
        4: long_roles,
    }
    rows = [
        (conv_id, *turn, "x")
        for conv_id, roles in chats.items()
        for turn in enumerate(roles)
    ]
    results = validate_conversations(
        format_conversations(stored(rows, TURN_SCHEMA), template, 7)
    )
    assert collect_sorted_tuples(
        results, "conv_id", "complete", "turn_no"
    ) == sort_rows([(1, True, None), (2, True, 3), (None, True, None), (4, True, 301)])
    assert format_conversations(stored([], TURN_SCHEMA, files=1), template).isEmpty()


def test_blockwise_states_match_sequential_state_machine(spark):
    rng = random.Random(0)
    transitions = GUARDED_TEMPLATE.transitions
    rows = []
    for conv_id in [None, *range(60)]:
        state = START
        for turn_no in range(1, rng.choice([2, 5, 6, 17, 18, 60])):
            allowed = transitions.get(state, {})
            use_arbitrary_role = not allowed or rng.random() < 0.03
            role = rng.choice(
                ["", "tool", "system", "user"] if use_arbitrary_role else list(allowed)
            )
            rows.append((conv_id, turn_no, role, state))
            state = allowed.get(role, role)
    numbered_turns = spark.createDataFrame(
        rows, "conv_id long, turn_no long, role string, true string"
    )
    actual = with_states(numbered_turns, GUARDED_TEMPLATE, block_steps=4)
    assert collect_sorted_tuples(
        actual, "conv_id", "turn_no", "role", "state"
    ) == sort_rows(rows)


@pytest.mark.parametrize(
    "change",
    [
        {"transitions": {START: {"judge": "user"}}},
        {"transitions": {START: {"user": START}}},
        {"final": ["judge"]},
        {"controls": [*INSTRUCTION_TEMPLATE.controls, "<<SYS>>"]},
        {"after_name": ": "},
        {"begin": "<s>["},
        {"unknown": RoleMarkup("[INST] other ", "[/ROLE]")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_empty_input_returns_no_rows(stored):
    assert (
        conversation_digests(
            format_conversations(stored([], TURN_SCHEMA, files=1))
        ).collect()
        == []
    )


def test_sample_has_valid_turn_order_and_is_shuffled_once(spark, sample, capsys):
    queries.format_training_conversations(spark, sample("sf0.01")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    results = collect_rows(queries.validate_turn_order(spark, sample("sf0.01")))
    assert {(row["violations"], row["complete"]) for row in results} == {
        (0, True),
        (0, False),
    }
