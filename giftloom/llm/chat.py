"""Formatting conversations for fine-tuning, in built-in functions only.

The input has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
number, a null number last, then by role and text. A null role or text is empty, and rows with a
null ``conv_id`` are one conversation. No row is dropped: a repeated row is one more turn, and a
conversation whose roles break the template's order is formatted all the same and marked invalid.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.operators.skew import join_skewed
from giftloom.sources.workspace import materialize

TURNS_PER_BLOCK = 256

# For each state, the roles that may speak next and the state that each leads to.
DEFAULT_ROLE_TRANSITIONS = {
    "opening": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}
REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which are trained on, and in which order roles may speak.

    A turn is written as ``turn_start``, role, ``text_start``, text, ``turn_end``. These markers and
    the ``reserved`` strings never appear in an escaped role or text. The first state of
    ``transitions`` is the initial one.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=DEFAULT_ROLE_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        for one, other in product(self.controls, repeat=2):
            if (
                not one
                or one[0] in "&#;0123456789"
                or "&" in one
                or one[0] in other[1:]
            ):
                raise ValueError(f"{one!r} can overlap {other!r} or an escape sequence")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    @property
    def states(self) -> list[str]:
        targets = [
            state for moves in self.transitions.values() for state in moves.values()
        ]
        return list(dict.fromkeys([*self.transitions, *targets, REJECTED_STATE]))

    def escape(self, text: Column) -> Column:
        """Write ``&``, and the first character of each control string, as ``&#<code>;``."""
        for control in ("&", *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in dict.fromkeys(control[0] for control in (*self.controls, "&")):
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of ``text`` and ``loss`` pairs."""
        trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )
        parts = (
            (header, F.lit(False)),
            (self.escape(text), trained),
            (F.lit(self.turn_end), trained & F.lit(self.train_on_turn_end)),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Read formatted text back into an array of ``role`` and ``text`` pairs."""

        def read_turn(turn: Column) -> Column:
            body = F.substring_index(turn, self.turn_end, 1)
            return F.struct(
                self.unescape(F.substring_index(body, self.text_start, 1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(body, self.text_start, -1)).alias(
                    "text"
                ),
            )

        turns = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(turns, lambda turn: turn != ""), read_turn)

    def next_state(self, state: Column, role: Column) -> Column:
        """One move of the state machine. States are numbered as in :attr:`states`."""
        number = self.states.index
        moves = [
            F.when((state == number(source)) & (role == speaker), number(target))
            for source, allowed in self.transitions.items()
            for speaker, target in allowed.items()
        ]
        return F.coalesce(*moves, F.lit(number(REJECTED_STATE)))

    def verdict(self, state: Column) -> list[Column]:
        """A state's name, and whether the turns that led there are ``valid`` and ``complete``."""
        name = F.lit(self.states)[state]
        return [
            name.alias("end_state"),
            (name != REJECTED_STATE).alias("valid"),
            name.isin(*self.final_states).alias("complete"),
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def check_turn_order(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Per ``conv_id``: its ``end_state``, whether it is ``valid`` so far, and ``complete``.

    Each block of turns is run from every state at once. The blocks' tables of end states are then
    chained, so no task sees all turns of a long conversation.
    """
    ended = _compute_end_states(turns, template, block_turns)
    return ended.select("conv_id", *template.verdict(F.col("end")))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Per ``conv_id`` and ``block`` of turn numbers: ``segments``, and the conversation's verdict.

    A conversation's training text is its segments' ``text`` end to end, block after block, and its
    loss mask is their ``loss`` flags. Most conversations are a single block and are judged in
    place. Only the others need a join, so texts are shuffled once while those are few.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct("unnumbered", "turn", "role", "text"))
    )
    blocks = (
        _assign_blocks(turns, block_turns)
        .groupBy("conv_id", "block")
        .agg(ordered.alias("turns"))
    )
    # Structs match in a join even where the id is null.
    key = F.struct("conv_id").alias("key")
    long = (
        _compute_end_states(turns, template, block_turns)
        .filter("blocks > 1")
        .select(key, "end")
    )
    judged = join_skewed(blocks.select("*", key), materialize(long), ["key"], "left")

    end = F.coalesce("end", F.aggregate("turns.role", F.lit(0), template.next_state))
    segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    return judged.withColumn("end", end).select(
        "conv_id",
        "block",
        *template.verdict(F.col("end")),
        F.flatten(segments).alias("segments"),
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Read formatted conversations back and digest them, to prove that formatting lost nothing.

    ``turns_sha256`` covers role, line feed, text and line feed of each parsed turn; ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 cannot be computed in
    parts, so this audit, unlike formatting, needs each conversation to fit in one row.
    """
    blocks = F.array_sort(F.collect_list(F.struct("block", "segments")))
    whole = formatted.groupBy("conv_id", "valid", "complete").agg(
        F.flatten(blocks["segments"]).alias("segments")
    )
    text = F.array_join("segments.text", "")
    masked = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    read_back = whole.withColumns(
        {
            "turns": template.parse(text),
            "trained": template.unescape(masked),
            "formatted_chars": F.length(text).cast("long"),
        }
    )
    end = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], end, turn["text"], end)
    )
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "complete",
    )


def _compute_end_states(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Each conversation's ``end`` state by number, and its ``blocks``. No text is read."""
    roles = F.array_sort(F.collect_list(F.struct("unnumbered", "turn", "role")))["role"]
    blocks = (
        _assign_blocks(turns, block_turns)
        .groupBy("conv_id", "block")
        .agg(roles.alias("roles"))
    )
    exits = F.transform(
        F.lit(template.states),
        lambda _, entry: F.aggregate("roles", entry, template.next_state),
    )
    chain = F.array_sort(F.collect_list(F.struct("block", "exits")))["exits"]
    end = F.aggregate(chain, F.lit(0), lambda state, table: table[state])
    return (
        blocks.withColumn("exits", exits)
        .groupBy("conv_id")
        .agg(end.alias("end"), F.count("*").alias("blocks"))
    )


def _assign_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    last_block = F.lit(2**63 - 1)
    return turns.select(
        "conv_id",
        F.coalesce(F.expr(f"turn div {block_turns:d}"), last_block).alias("block"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
