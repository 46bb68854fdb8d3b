"""Chat formatting with a finite-state machine over roles, using only DataFrame operations.

The state is the role of the previous turn. A template defines the allowed role transitions, the turn
delimiters and the roles to train on. Each turn is validated against the transition table and rendered
as three segments, each with a loss flag: the header, the escaped text and the footer.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import with_column_once
from spendloom.llm.documents import or_empty
from spendloom.operators.joins import lookup_join
from spendloom.operators.ordering import with_preceding_sum
from spendloom.runtime import measure

_START, _UNKNOWN = 0, 1


@dataclass(frozen=True)
class Role:
    """A state in the state machine: its allowed next roles and whether it can start or end a conversation."""

    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    trained: bool = False


ASSISTANT_ROLES = {
    "system": Role(followed_by=("user",), may_open=True),
    "user": Role(followed_by=("assistant",), may_open=True),
    "assistant": Role(followed_by=("user", "tool"), may_close=True, trained=True),
    "tool": Role(followed_by=("assistant", "tool")),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These markers and the ``reserved`` strings are control strings. In roles and text, each control string
    and ``escape_mark`` itself is replaced by ``escape_mark`` and a digit. This prevents turn injection and
    is reversible. With ``train_on_turn_end``, the footer of a trained turn is also included in the loss.
    """

    roles: Mapping[str, Role] = field(default_factory=ASSISTANT_ROLES.copy)
    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("###", "<|endoftext|>")
    escape_mark: str = "\\"
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        escape_char, *control_strings = self._escaped_strings
        if len(escape_char) != 1 or escape_char.isdigit() or len(control_strings) > 9:
            raise ValueError(
                "Escaping needs a one-character mark that is no digit, and at most nine control strings."
            )
        if any(
            not control or control[0].isdigit() or escape_char in control
            for control in control_strings
        ):
            raise ValueError(
                "A control string must not be empty, start with a digit or hold the escape mark."
            )
        markers = control_strings[:3]
        if len(set(markers)) < 3 or any(
            _can_overlap(*pair) for pair in product(markers, repeat=2)
        ):
            raise ValueError(
                "Turn markers must differ and must not overlap, or the output could not be read back."
            )
        if (
            undeclared := {
                name for role in self.roles.values() for name in role.followed_by
            }
            - self.roles.keys()
        ):
            raise ValueError(f"Undeclared roles: {sorted(undeclared)}")

    @property
    def _escaped_strings(self) -> list[str]:
        return [
            self.escape_mark,
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        for digit, string in enumerate(self._escaped_strings):
            text = F.replace(text, F.lit(string), F.lit(f"{self.escape_mark}{digit}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for digit, string in reversed([*enumerate(self._escaped_strings)]):
            text = F.replace(text, F.lit(f"{self.escape_mark}{digit}"), F.lit(string))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of (``text``, ``loss``) segments."""
        is_trained = role.isin(
            [name for name, role_spec in self.roles.items() if role_spec.trained]
        )
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )
        turn_segments = [
            (header, F.lit(False)),
            (self.escape(text), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
        ]
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in turn_segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original (``role``, ``text``) turns."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.text_start, 1), self.turn_start, -1
            )
            text = F.substring_index(turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, segments: Column) -> Column:
        """Concatenate and unescape the segments included in the loss, with no separator."""
        return self.unescape(
            F.array_join(
                F.filter(segments, lambda segment: segment["loss"])["text"], ""
            )
        )


class _RoleStateMachine:
    """Encodes a template's roles as integer states with a transition table."""

    def __init__(self, roles: Mapping[str, Role]) -> None:
        self._states = {name: state for state, name in enumerate(roles, _UNKNOWN + 1)}
        self._n_states = len(roles) + 2
        self._final = [
            self._states[name] for name, role in roles.items() if role.may_close
        ]
        self._steps = [
            (_START, self._states[name])
            for name, role in roles.items()
            if role.may_open
        ]
        self._steps += [
            (self._states[src], self._states[dst])
            for src in roles
            for dst in roles[src].followed_by
        ]

    def state_after(self, role: Column) -> Column:
        state_by_role = F.map_from_arrays(
            F.lit([*self._states]), F.lit([*self._states.values()])
        )
        return F.coalesce(F.try_element_at(state_by_role, role), F.lit(_UNKNOWN))

    def allows(self, state: Column, next_state: Column) -> Column:
        return (state * self._n_states + next_state).isin(
            [src * self._n_states + dst for src, dst in self._steps]
        )

    def accepts(self, state: Column) -> Column:
        return state.isin(self._final)


def format_chats(
    turns_df: DataFrame, template: ChatTemplate | None = None, turns_per_part: int = 256
) -> DataFrame:
    """Validate and format the conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations are split into parts of at most ``turns_per_part`` turns to spread very long ones across
    tasks. Each output row has ``conv_id``, ``part`` (zero-based), ``n_turns``, ``n_parts``, ``text``, ``segments``
    with loss flags, and ``in_order``, which flags whether each turn is a valid role transition. Two flags apply
    to the whole conversation: ``well_ordered``, and ``complete`` if it also ends in an accepting state.

    Invalid conversations are flagged, not dropped. A null text or role is treated as empty, and roles missing
    from the template are out of order and not trained on. Null turn numbers sort last. Rows with the same turn
    number, including duplicates, are all kept and ordered by role and text. A null ``conv_id`` is treated like
    any other ID. Empty input returns an empty result.
    """
    template = template or ChatTemplate()
    keyed_df = _assign_part_keys(turns_df, turns_per_part)
    parts_df = keyed_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    validated_df = parts_df.join(
        _run_state_machine(keyed_df, _RoleStateMachine(template.roles)), "key"
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    return with_column_once(validated_df, "segments", segments).select(
        "key.conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_parts",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        "in_order",
        "well_ordered",
        "complete",
    )


def _assign_part_keys(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a part ``key`` identifying a block of turn numbers and a slice within that block.

    Only blocks that are oversized due to null or duplicate turn numbers are ranked and split into slices.
    """
    block = F.floor(F.col("turn").cast("long") / turns_per_part).alias("block")
    key = F.struct("conv_id", block, F.lit(0).cast("long").alias("slice")).alias("key")
    keyed_df = turns_df.select(key, "turn", or_empty("role"), or_empty("text"))
    oversized_keys = measure(
        keyed_df.groupBy("key")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("key")
    )
    if oversized_keys.n_rows == 0:
        return keyed_df
    oversized_df = lookup_join(
        keyed_df, oversized_keys, ["key"], "left_semi"
    ).withColumn("copy", F.monotonically_increasing_id())
    ranked_df = with_preceding_sum(
        oversized_df,
        ["turn", "role", "text", "copy"],
        F.lit(1),
        "place",
        within=["key"],
    )
    sliced_df = ranked_df.withColumn(
        "key", F.col("key").withField("slice", F.floor(F.col("place") / turns_per_part))
    )
    return lookup_join(keyed_df, oversized_keys, ["key"], "left_anti").union(
        sliced_df.select(*keyed_df.columns)
    )


def _run_state_machine(keyed_df: DataFrame, machine: _RoleStateMachine) -> DataFrame:
    """Validate role transitions without reading the text. Each part starts in the previous part's exit state."""
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"]
    parts_df = keyed_df.groupBy("key").agg(
        F.transform(roles, machine.state_after).alias("states")
    )
    ordered_window = Window.partitionBy("key.conv_id").orderBy(
        F.asc_nulls_last("key.block"), "key.slice"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exit_state = F.element_at("states", -1)

    def is_valid_transition(state: Column, index: Column) -> Column:
        return machine.allows(
            F.coalesce(F.get("states", index - 1), F.col("entry_state")), state
        )

    return (
        parts_df.withColumn("part", F.row_number().over(ordered_window) - 1)
        .withColumn("n_parts", F.count("*").over(full_window))
        .withColumn("entry_state", F.lag(exit_state, 1, _START).over(ordered_window))
        .withColumn("in_order", F.transform("states", is_valid_transition))
        .withColumn("well_ordered", F.min(F.array_min("in_order")).over(full_window))
        .withColumn(
            "complete",
            F.col("well_ordered")
            & machine.accepts(F.last(exit_state).over(full_window)),
        )
    )


def _can_overlap(first: str, second: str) -> bool:
    """Check whether ``second`` can begin inside ``first``."""
    is_substring = first != second and second in first
    return is_substring or any(
        second.startswith(first[offset:]) for offset in range(1, len(first))
    )
