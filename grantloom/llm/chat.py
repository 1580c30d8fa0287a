"""Chat formatting with loss masks, using only Spark SQL expressions.

A template defines the delimiters, the roles to train on, and a finite-state machine of allowed
turn orders. The machine is evaluated on each block of turns from every possible state, and the
per-block results are then composed, so very long conversations are validated in parallel.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from grantloom.operators.joins import skew_join
from grantloom.operators.numbering import add_row_number

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    ``transitions`` maps each state to the allowed next roles and their target states. A valid
    conversation goes from ``start`` to a state in ``final``. The loss mask includes the texts of
    ``trained_roles`` and, if ``train_on_end`` is set, their ``turn_end``. The delimiters and
    ``reserved`` strings are control strings, escaped in roles and texts to prevent injection.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    start: str = "start"
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        for control in self.control_strings:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash."
                )
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            overlaps = (
                (control in c) + c.startswith(suffixes) for c in self.control_strings
            )
            if sum(overlaps) > 1:
                raise ValueError(f"{control!r} can overlap with a control string.")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The delimiters and reserved strings, which only the template may emit unescaped."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Double backslashes, then insert one after the first character of each control string."""
        control_pattern = "|".join(map(re.escape, self.control_strings))
        escaped = replace(text, lit("\\"), lit("\\\\"))
        return regexp_replace(escaped, f"(?s)(?={control_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.turn_end, 1)
            return struct(
                self.unescape(substring_index(body, self.role_end, 1)).alias("role"),
                self.unescape(substring_index(body, self.role_end, -1)).alias("text"),
            )

        turns = split(formatted, re.escape(self.turn_start))
        return transform(array_remove(turns, ""), parse_turn)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), block_turns: int = 4096
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as segments with a loss mask.

    Each turn produces three rows (header, text and end delimiter) with ``conv_id``, ``segment``
    (zero-based within the conversation), ``role``, ``text``, ``loss``, and the conversation-level
    ``valid`` and ``error_at``. ``error_at`` is the zero-based index of the first turn that the
    template disallows, or the number of turns if the conversation ends too early. Invalid
    conversations are still formatted.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Texts are never truncated, other columns are ignored, and
    empty input produces empty output. No task collects more than ``block_turns`` turns of a
    conversation.
    """
    filled = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = turns.select(
        "conv_id", "turn", *filled, monotonically_increasing_id().alias("copy")
    )
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text", "copy"]
    # Wrap the id in a struct to make the join key null-safe.
    numbered_df = add_row_number(df, sort_keys, "position").withColumn(
        "key", struct("conv_id")
    )
    validation_df = _validate_conversations(numbered_df, template, block_turns)

    role = col("role")
    is_trained = col("role").isin(*template.trained_roles)
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    parts = [
        (header, lit(False)),
        (template.escape(col("text")), is_trained),
        (lit(template.turn_end), is_trained & lit(template.train_on_end)),
    ]
    offset = (col("position") - col("first")) * len(parts)
    segments = [
        struct(
            (offset + i).alias("segment"), role, text.alias("text"), loss.alias("loss")
        )
        for i, (text, loss) in enumerate(parts)
    ]
    return skew_join(numbered_df, validation_df, "key").select(
        "conv_id", inline(array(*segments)), "valid", "error_at"
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one training sample per ``conv_id``.

    Each sample is a single row with ``valid``, ``error_at``, ``segments`` and ``text``, so unlike
    :func:`format_turns` this requires each conversation to fit in memory.
    """
    sorted_segments = sort_array(collect_list(struct("segment", "text", "loss")))
    return (
        segments.groupBy("conv_id", "valid", "error_at")
        .agg(sorted_segments.alias("segments"))
        .withColumn("text", concat_ws("", "segments.text"))
    )


def _validate_conversations(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Return the ``first`` position, ``valid`` and ``error_at`` for each conversation ``key``."""
    transition_map = create_map(
        *(
            literal
            for state, allowed in template.transitions.items()
            for role, target in allowed.items()
            for literal in (lit([state, role]), lit(target))
        )
    )

    # ``state`` is empty after a disallowed turn, and ``passed`` counts the accepted turns.
    def make_acc(state: Column, passed: Column | int = 0) -> Column:
        state = coalesce(state, lit(""))
        return struct(state.alias("state"), lit(passed).cast("long").alias("passed"))

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = try_element_at(transition_map, array(acc["state"], turn["role"]))
        return make_acc(state, acc["passed"] + state.isNotNull().cast("long"))

    def apply_block(acc: Column, block: Column) -> Column:
        outcome = get(block["outcomes"], array_position(states, acc["state"]) - 1)
        return make_acc(
            outcome["state"], acc["passed"] + coalesce(outcome["passed"], lit(0))
        )

    states = lit(list(template.transitions))
    outcomes = transform(
        states, lambda state: aggregate("turns", make_acc(state), apply_turn)
    )
    final_outcome = aggregate("blocks", make_acc(lit(template.start)), apply_block)
    is_valid = coalesce(col("run.state").isin(*template.final), lit(False))
    return (
        turns.groupBy("key", floor(col("position") / block_turns))
        .agg(sort_array(collect_list(struct("position", "role"))).alias("turns"))
        .withColumns({"first": col("turns")[0]["position"], "outcomes": outcomes})
        .groupBy("key")
        .agg(sort_array(collect_list(struct("first", "outcomes"))).alias("blocks"))
        .select(
            "key", col("blocks")[0]["first"].alias("first"), final_outcome.alias("run")
        )
        .withColumns(
            {"valid": is_valid, "error_at": when(~is_valid, col("run.passed"))}
        )
        .drop("run")
    )
