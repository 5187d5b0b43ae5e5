"""Declarative chat templates: per-role markup and a state machine that validates turn order."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.text import find_all

START = None
"""The initial state, before a conversation's first turn."""


@dataclass(frozen=True)
class RoleMarkup:
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


def _build_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


@dataclass(frozen=True)
class ChatTemplate:
    """A specification for rendering conversations as text.

    ``transitions`` maps each state to the roles allowed next and their target states. A role listed
    without a target, or one that is not allowed, transitions to the state named after that role.
    A conversation is complete if it ends in a ``final`` state. ``begin`` precedes the first turn.
    A role without markup is rendered by name, between ``unknown.opening`` and ``after_name``.

    Every marker starts with one of the ``controls``, the strings that a tokenizer treats as
    special tokens. A template whose output would be ambiguous to parse raises ``ValueError``.
    """

    roles: Mapping[str, RoleMarkup]
    transitions: Mapping[str | None, Sequence[str] | Mapping[str, str]]
    final: Sequence[str]
    begin: str
    unknown: RoleMarkup
    after_name: str
    controls: Sequence[str]

    def __post_init__(self):
        if {role for _, role in self.moves} - {*self.roles}:
            raise ValueError("the machine names a role that has no markup")
        if {*self.transitions, *self.final} - {
            START,
            *self.roles,
            *self.moves.values(),
        }:
            raise ValueError("the machine has a state that no turn leads to")
        if START in self.moves.values():
            raise ValueError("no turn can lead back to the start")
        first_chars = {control[0] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "a control string is too short, holds a backslash, or can overlap one"
            )
        markups = [*self.roles.values(), self.unknown]
        openings = [markup.opening for markup in markups]
        markers = [*openings, *(markup.closing for markup in markups), self.after_name]
        for marker in markers + [self.begin] * bool(self.begin):
            plain_parts = re.split(_build_alternation(self.controls), marker)
            if (
                len(plain_parts) == 1
                or plain_parts[0]
                or first_chars & set("".join(plain_parts))
            ):
                raise ValueError(
                    f"{marker!r} must start with a control string, and break none"
                )
        if any(
            opening.startswith(other) for opening, other in permutations(openings, 2)
        ):
            raise ValueError("one role's opening starts with another's")

    @classmethod
    def read(cls, path: str) -> "ChatTemplate":
        """Load a template from a JSON file of its fields, with initial transitions in "start"."""
        fields = json.loads(Path(path).read_text(encoding="utf-8"))
        fields["transitions"][START] = fields.pop("start")
        roles = {role: RoleMarkup(**markup) for role, markup in fields["roles"].items()}
        return cls(
            **fields | {"roles": roles, "unknown": RoleMarkup(**fields["unknown"])}
        )

    @property
    def moves(self) -> dict[tuple[str | None, str], str]:
        """The transition table, mapping each allowed ``(state, role)`` to the next state."""
        return {
            (state, role): roles[role] if isinstance(roles, Mapping) else role
            for state, roles in self.transitions.items()
            for role in roles
        }

    @property
    def _named_moves(self) -> list[tuple[str | None, str, str]]:
        return [
            (state, role, target)
            for (state, role), target in self.moves.items()
            if target != role
        ]

    @property
    def remembers(self) -> bool:
        """Whether the state can depend on more than the previous turn's role."""
        return bool(self._named_moves)

    @property
    def _leads(self) -> str:
        """The first characters of the control strings, escaped for a regex character class."""
        return re.escape("".join(sorted({control[0] for control in self.controls})))

    def _before_backslashes(self, min_backslashes: int) -> str:
        """Build a regex that matches the first character of a possibly escaped control string.

        At least ``min_backslashes`` backslashes must separate it from the rest of the string.
        """
        suffix_patterns = (
            rf"(?<={re.escape(control[0])})\\{{{min_backslashes},}}+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"[{self._leads}](?={'|'.join(suffix_patterns)})"

    def escape(self, text: Column) -> Column:
        r"""Escape each control string with a backslash, as in ``<\/s>``; other text is unchanged.

        An already escaped control string gets another backslash, so escaping is reversible.
        """
        return F.regexp_replace(text, self._before_backslashes(0), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, rf"({self._before_backslashes(1)})\\", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the state machine has a transition for ``role`` from ``state``."""
        allowed = F.lit(False)
        for from_state, roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*roles)
        return allowed

    def advance(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        next_state = role
        for from_state, speaker, to_state in self._named_moves:
            next_state = F.when(
                state.eqNullSafe(from_state) & (role == speaker), to_state
            ).otherwise(next_state)
        return next_state

    def emit(self, state: Column, role: Column, text: Column) -> Column:
        """Render one turn as an array of non-empty ``struct(text, loss)`` segments."""

        def build_segment(content: Column | str, loss: bool = False) -> Column:
            return F.struct(F.lit(content).alias("text"), F.lit(loss).alias("loss"))

        def render_turn(markup: RoleMarkup, *name_parts: Column) -> Column:
            return F.array(
                build_segment(F.when(state.isNull(), self.begin)),
                build_segment(F.concat(F.lit(markup.opening), *name_parts)),
                build_segment(self.escape(text), markup.learn_text),
                build_segment(markup.closing, markup.learn_closing),
            )

        segments = render_turn(self.unknown, self.escape(role), F.lit(self.after_name))
        for role_name, markup in self.roles.items():
            segments = F.when(role == role_name, render_turn(markup)).otherwise(
                segments
            )
        return F.filter(segments, lambda segment: segment["text"] != "")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into ``struct(role, text)`` turns, using only its markers."""
        known_openings = _build_alternation(
            markup.opening for markup in self.roles.values()
        )
        escaped_text = f"((?:[^{self._leads}]++|(?!{_build_alternation(self.controls)})[{self._leads}])*+)"
        unknown_opening = f"{re.escape(self.unknown.opening)}{escaped_text}{re.escape(self.after_name)}"
        closings = _build_alternation(
            markup.closing for markup in (*self.roles.values(), self.unknown)
        )
        turn_pattern = (
            f"(?:({known_openings})|{unknown_opening}){escaped_text}(?:{closings})"
        )
        role_by_opening = F.create_map(
            *(
                F.lit(part)
                for role, markup in self.roles.items()
                for part in (markup.opening, role)
            )
        )
        group_names = ("opening", "name", "text")
        captures = (
            find_all(formatted, turn_pattern, group).alias(n)
            for group, n in enumerate(group_names, 1)
        )
        return F.transform(
            F.arrays_zip(*captures),
            lambda match: F.struct(
                F.coalesce(
                    role_by_opening[match["opening"]], self.unescape(match["name"])
                ).alias("role"),
                self.unescape(match["text"]).alias("text"),
            ),
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleMarkup("[SYS] ", "[/SYS]\n"),
        "user": RoleMarkup("[INST] ", "[/INST]\n"),
        "assistant": RoleMarkup("[REPLY] ", "</s>\n", learn_text=True),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
    begin="<s>",
    unknown=RoleMarkup("[ROLE] ", "[/ROLE]\n"),
    after_name="[SAYS] ",
    controls="<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [SAYS] [/ROLE]".split(),
)
