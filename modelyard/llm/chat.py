"""Format conversations for fine-tuning as text segments with a per-segment loss mask.

A template defines the segments of a turn and a finite-state machine whose state is the previous
role. Data stays at one row per turn, so a conversation never has to fit in a single row or task.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.texts import text_or_empty

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Segment:
    """A format string using ``{role}`` and ``{text}``, included in the loss for ``loss_roles``."""

    kind: str
    pattern: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered and which role transitions are allowed.

    ``controls`` are strings reserved for the template. In a role or text, ``&`` is escaped as
    ``&;`` and the control at index n as ``&n;``. Newlines in a role are escaped as ``&+;``.
    """

    segments: tuple[Segment, ...]
    controls: tuple[str, ...]
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(re.search(r"[&;]|^[0-9+]*$", control) for control in self.controls):
            raise ValueError("a control string must not look like part of an escape")
        fields = {
            name
            for seg in self.segments
            for _, name, *_ in Formatter().parse(seg.pattern)
        }
        if not fields <= {"role", "text", None}:
            raise ValueError("patterns may only use the fields {role} and {text}")

    def escape(self, text: Column) -> Column:
        """Escape ampersands and control strings in the text."""
        for plain, escaped in self._escapes():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original value of an escaped text or role."""
        for plain, escaped in [("\n", "&+;"), *reversed(self._escapes())]:
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``state`` can transition to ``role``. Null is the initial state."""
        allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for prev_role, roles in self.next_roles.items():
            allowed = allowed.when(state == prev_role, role.isin(*roles))
        return allowed.otherwise(False)

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of structs with ``kind``, ``text`` and ``loss`` fields."""
        escaped_role = F.replace(self.escape(role), F.lit("\n"), F.lit("&+;"))
        values = {"role": escaped_role, "text": self.escape(text), None: F.lit("")}

        def render_segment(segment: Segment) -> Column:
            parts = Formatter().parse(segment.pattern)
            rendered = F.concat(
                *(F.concat(F.lit(literal), values[name]) for literal, name, *_ in parts)
            )
            return F.struct(
                F.lit(segment.kind).alias("kind"),
                rendered.alias("text"),
                role.isin(*segment.loss_roles).alias("loss"),
            )

        return F.array(*map(render_segment, self.segments))

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&;"),
            *((control, f"&{i};") for i, control in enumerate(self.controls)),
        ]


CHATML = ChatTemplate(
    segments=(
        Segment("header", "<|im_start|>{role}\n"),
        Segment("content", "{text}", loss_roles=("assistant",)),
        Segment("footer", "<|im_end|>\n"),
    ),
    controls=("<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>"),
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per turn with ``key``, ``position``, ``role``, ``in_order`` and ``segments``.

    Concatenating segments by the zero-based ``position`` gives the conversation text. ``in_order``
    indicates whether the template allows the role transition; invalid turns are still formatted.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then role
    and text. Duplicate rows count as separate turns, and rows with a null key form one
    conversation. Other columns are neither read nor returned. Conversations are partitioned into
    ranges of ``turns_per_part`` turn numbers; only each part's size and final state carry forward.
    """
    df = turns.select(key, turn, text_or_empty(role), text_or_empty(text)).toDF(
        "id", "turn", "role", "text"
    )
    part_number = F.floor(F.col("turn") / turns_per_part).alias("number")
    df = df.withColumn("part", F.struct("id", part_number))
    part_stats = df.groupBy("part").agg(
        F.count("*").alias("size"),
        F.max(F.struct("turn", "role"))["role"].alias("exit"),
    )
    part_window = Window.partitionBy("part.id").orderBy(F.asc_nulls_last("part.number"))
    initial_states = part_stats.select(
        "part",
        F.lag("exit").over(part_window).alias("entry"),
        (F.sum("size").over(part_window) - F.col("size")).alias("before"),
    )
    turn_window = Window.partitionBy("part").orderBy("turn", "role", "text")
    state = F.coalesce(F.lag("role").over(turn_window), "entry")
    return df.join(initial_states.hint("merge"), "part").select(
        F.col("id").alias(key),
        (F.col("before") + F.row_number().over(turn_window) - 1).alias("position"),
        "role",
        template.allows(state, F.col("role")).alias("in_order"),
        template.render(F.col("role"), F.col("text")).alias("segments"),
    )


def validate_conversations(
    formatted_turns: DataFrame, template: ChatTemplate = CHATML, *, key: str = "conv_id"
) -> DataFrame:
    """Return ``n_turns``, ``first_fault`` and ``accepted`` for each conversation.

    Takes the output of ``format_turns``. ``first_fault`` is the position of the first out-of-order
    turn, if any. A conversation is accepted if it has none and ends with one of ``last_roles``.
    """
    has_valid_last_role = F.max_by("role", "position").isin(*template.last_roles)
    return formatted_turns.groupBy(key).agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_fault"),
        (F.every("in_order") & has_valid_last_role).alias("accepted"),
    )
