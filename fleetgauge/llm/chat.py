"""Chat formatting: a finite-state machine validates role order and emits marked-up segments.

The state is the role of the previous turn. Transitions and output markers are both declared in a
``ChatTemplate``. Only built-in Spark expressions are used.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    lag,
    length,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fleetgauge.llm.tables import sanitize_text

START_STATE = "<start>"
UNKNOWN_STATE = "<unknown>"

_BLOCK_BITS = 10


@dataclass(frozen=True)
class RoleSpec:
    """A role's opening and closing markers, allowed previous states, and loss mask flags."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles, markers and accepting states of a chat format.

    ``begin`` is emitted on leaving ``START_STATE``, and a complete conversation ends in one of the
    ``final`` states. A role missing from ``roles`` is rendered with the three ``unlisted`` markers:
    before its name, between name and text, and after the text.
    """

    roles: Mapping[str, RoleSpec]
    final: tuple[str, ...]
    begin: str = "<s>"
    unlisted: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        openings = [spec.opening for spec in self.roles.values()] + [self.unlisted[0]]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            suffixes = (marker[start:] for start in range(1, len(marker)))
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"marker {marker!r} needs two characters and no backslash"
                )
            if any(map(other.startswith, suffixes)) or (
                other != marker and other in marker
            ):
                raise ValueError(f"markers {marker!r} and {other!r} overlap")

    @property
    def markers(self) -> list[str]:
        role_markers = [
            marker
            for spec in self.roles.values()
            for marker in (spec.opening, spec.closing)
        ]
        return sorted({self.begin, *self.unlisted, *role_markers})


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleSpec("[SYS]", "[/SYS]", follows=(START_STATE,)),
        "user": RoleSpec(
            "[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")
        ),
        "assistant": RoleSpec("[REPLY]", "</s>", follows=("user", "tool"), loss=True),
        "tool": RoleSpec("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    },
    final=("assistant",),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format each row of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has the preceding ``state``, the ``next_state``, whether that transition is
    ``legal``, and ``segments``: an array of output ``text`` with a ``loss`` flag. Conversations are
    never collected into a single row or task, so they may be of any length.

    No rows are dropped. A null text or role is treated as empty, and null ids form one
    conversation. Unlisted roles, null turn numbers (which sort last) and duplicate turn numbers are
    all emitted, as illegal transitions to ``UNKNOWN_STATE``. Other columns are ignored.
    """
    normalized = _normalize_turns(turns)
    transitions = _compute_transitions(normalized, template).withColumnsRenamed(
        {"conv_id": "of_conv", "turn": "of_turn"}
    )
    join_condition = [col("conv_id").eqNullSafe(col("of_conv"))]
    join_condition += [col("turn").eqNullSafe(col("of_turn"))]
    turn_segments = _turn_segments(col("role"), col("text"), template)
    segments = concat(_begin_segments(col("state"), template), turn_segments).alias(
        "segments"
    )
    return normalized.join(transitions, join_condition).select(
        "conv_id", "turn", "role", "state", "next_state", "legal", segments
    )


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return ``illegal_moves`` and ``valid`` for each conversation, without reading the text.

    A valid conversation has only legal transitions and ends in a final state.
    """
    return (
        _compute_transitions(_normalize_turns(turns), template)
        .groupBy("conv_id")
        .agg(*_validation_columns(template))
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation: ``segments``, ``text`` and validation columns.

    The segments match those of ``format_turns``, in turn order, and the text is shuffled only once.
    Duplicate turn numbers are ordered by role, then by text. Each conversation must fit in a single
    column value; use ``format_turns`` for longer ones.
    """

    def to_segments(step: Column) -> Column:
        turn_segments = _turn_segments(step.role, step.text, template)
        return when(step.state.isNull(), turn_segments).otherwise(
            _begin_segments(step.state, template)
        )

    normalized = _normalize_turns(turns)
    steps = normalized.unionByName(
        _compute_transitions(normalized, template), allowMissingColumns=True
    )
    sorted_steps = sort_array(
        collect_list(struct(_turn_sort_key(), "role", "text", "state"))
    )
    examples = steps.groupBy("conv_id").agg(
        flatten(transform(sorted_steps, to_segments)).alias("segments"),
        *_validation_columns(template),
    )
    return examples.withColumn("text", concat_ws("", col("segments.text")))


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Double every backslash, and insert a backslash after the first character of every marker."""
    return regexp_replace(
        text, rf"(?s)(?=\\|{_build_marker_regex(template.markers)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
    before_name, after_name, after_text = template.unlisted
    openings = _build_marker_regex(spec.opening for spec in template.roles.values())
    closings = _build_marker_regex(
        [after_text, *(spec.closing for spec in template.roles.values())]
    )
    unlisted_opening = f"{re.escape(before_name)}.*?{re.escape(after_name)}"
    pattern = lit(f"(?s)({openings}|{unlisted_opening})(.*?)(?:{closings})")

    def parse_turn(opening: Column, body: Column) -> Column:
        name_length = length(opening) - len(before_name + after_name)
        unlisted_name = unescape(substring(opening, len(before_name) + 1, name_length))
        role_cases = (
            when(opening == spec.opening, name) for name, spec in template.roles.items()
        )
        return struct(
            coalesce(*role_cases, unlisted_name).alias("role"),
            unescape(body).alias("text"),
        )

    return zip_with(
        *(regexp_extract_all(text, pattern, group) for group in (1, 2)), parse_turn
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    sanitized_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", col("turn").cast("bigint"), *sanitized_cols)


def _compute_transitions(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the state transitions, with one row per conversation and turn number.

    Blocks of turn numbers are processed in parallel; each needs only the previous block's last
    state.
    """
    turn, role = col("turn"), col("role")
    states = array(*map(lit, [UNKNOWN_STATE, *template.roles]))
    state_index = F.max(array_position(array(*map(lit, template.roles)), role))
    is_unique_turn = (count("*") == 1) & turn.isNotNull()
    steps = (
        turns.groupBy("conv_id", "turn")
        .agg(states[when(is_unique_turn, state_index).otherwise(0)].alias("next_state"))
        .withColumn("block", coalesce(shiftright(turn, _BLOCK_BITS), lit(2**62)))
    )
    prev_block_state = lag("last", default=START_STATE).over(
        Window.partitionBy("conv_id").orderBy("block")
    )
    initial_states = (
        steps.groupBy("conv_id", "block")
        .agg(max_by("next_state", "turn").alias("last"))
        .select(
            "conv_id",
            "block",
            prev_block_state.alias("next_state"),
            lit(False).alias("is_turn"),
        )
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("is_turn", "turn")
    allowed_transitions = (
        (col("next_state") == name) & col("state").isin(*spec.follows)
        for name, spec in template.roles.items()
    )
    return (
        initial_states.unionByName(
            steps.withColumn("is_turn", lit(True)), allowMissingColumns=True
        )
        .withColumn("state", lag("next_state").over(block_window))
        .filter("is_turn")
        .select("conv_id", "turn", "state", "next_state")
        .withColumn("legal", reduce(lambda a, b: a | b, allowed_transitions))
    )


def _begin_segments(state: Column, template: ChatTemplate) -> Column:
    return array_repeat(_segment(template.begin), (state == START_STATE).cast("int"))


def _turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    body = escape(text, template)

    def wrap_in_markers(spec: RoleSpec) -> Column:
        closing = _segment(spec.closing, spec.loss_on_closing)
        return array(_segment(spec.opening), _segment(body, spec.loss), closing)

    before_name, after_name, after_text = map(lit, template.unlisted)
    header = concat(before_name, escape(role, template), after_name)
    role_cases = (
        when(role == name, wrap_in_markers(spec))
        for name, spec in template.roles.items()
    )
    return coalesce(*role_cases, array(*map(_segment, (header, body, after_text))))


def _segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def _validation_columns(template: ChatTemplate) -> list[Column]:
    illegal_count = count_if(~col("legal"))
    transition_order = when(col("next_state").isNotNull(), _turn_sort_key())
    is_complete = max_by("next_state", transition_order).isin(*template.final)
    return [
        illegal_count.alias("illegal_moves"),
        ((illegal_count == 0) & is_complete).alias("valid"),
    ]


def _turn_sort_key() -> Column:
    return struct(col("turn").isNull().alias("is_last"), "turn").alias("order")


def _build_marker_regex(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))
