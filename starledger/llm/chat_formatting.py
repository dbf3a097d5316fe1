"""Format conversations for training, with per-turn spans and a loss mask."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.llm.chat_templates import (
    Template,
    Turn,
    TurnSpan,
    instruction_template,
    locate_part,
)
from starledger.llm.tasks import Batches, map_batches
from starledger.operators.joins import null_safe_join
from starledger.operators.windows import SlicedWindow, running_sum
from starledger.sources.scratch import materialize

_PART_SCHEMA = """
    conv_id long, part long, text string,
    turns array<struct<
        role string, start long, text_start long, text_end long, end long, loss boolean>>,
    rewrites_history boolean, breaks_seam boolean
"""

# Each part is rendered with one exchange of context on either side, which is then trimmed. This
# tells the template that the conversation has started, which role is next, and that more follows.
_CONTEXT_TURNS = 2
_PART_BATCH_SIZE = 128


def _split_into_parts(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per part, with sorted turns and counts of leading/trailing context turns."""

    def empty_if_null(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    sort_keys = ["is_unnumbered", "turn", "role", "text"]
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        empty_if_null("role"),
        empty_if_null("text"),
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_conversations = materialize(turn_counts.where(F.col("count") > part_turns))
    parts = null_safe_join(
        turns, long_conversations, ["conv_id"], "left_anti"
    ).withColumns(dict.fromkeys(["part", "own_part"], F.lit(0).cast("long")))
    if not long_conversations.isEmpty():
        # Assign row numbers with a sliced window, since a conversation may not fit in one task.
        window = SlicedWindow(["conv_id"], [*sort_keys, "serial"])
        turns_to_split = null_safe_join(turns, long_conversations, ["conv_id"])
        turns_to_split = materialize(
            turns_to_split.withColumn("serial", F.monotonically_increasing_id())
        )
        numbered = window.apply(
            window.slice(turns_to_split), number=running_sum(F.lit(1))
        )
        own_part = F.expr(f"(number - 1) div {part_turns}")
        first_part = F.expr(
            f"(greatest(number - {_CONTEXT_TURNS}, 1) - 1) div {part_turns}"
        )
        last_part = F.expr(
            f"(least(number + {_CONTEXT_TURNS}, count) - 1) div {part_turns}"
        )
        exploded = numbered.withColumn(
            "part", F.explode(F.sequence(first_part, last_part))
        )
        parts = parts.union(
            exploded.withColumn("own_part", own_part).select(parts.columns)
        )
    return parts.groupBy("conv_id", "part").agg(
        F.count_if(F.col("own_part") < F.col("part")).alias("lead_in"),
        F.count_if(F.col("own_part") > F.col("part")).alias("lead_out"),
        F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("turns"),
    )


def _render_next_part_prefix(
    template: Template, turns: Sequence[Turn], end: int
) -> str:
    """Render ``turns[end:]`` as they will appear at the start of the next part."""
    overlap_turns = turns[end - _CONTEXT_TURNS :]
    return locate_part(template, overlap_turns, _CONTEXT_TURNS, len(overlap_turns))[
        0
    ].text


def _render_part(part: dict, template: Template, loss_roles: Collection[str]) -> dict:
    turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
    start = part["lead_in"]
    end = len(turns) - part["lead_out"]
    rendering, suffix = locate_part(template, turns, start, end)
    turn_spans = [
        {"role": turn.role, "loss": span is not None and turn.role in loss_roles}
        | dict(zip(TurnSpan._fields, span or ()))
        for turn, span in zip(turns[start:end], rendering.spans)
    ]
    return part | {
        "text": rendering.text,
        "turns": turn_spans,
        "rewrites_history": rendering.rewrites_history,
        "breaks_seam": end < len(turns)
        and suffix != _render_next_part_prefix(template, turns, end),
    }


def format_conversations(
    conversations: DataFrame,
    template: Template = instruction_template,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 32,
) -> DataFrame:
    """Render each conversation with ``template``, given one row per ``conv_id`` and ``turn``.

    Each output row is a zero-indexed ``part`` of at most ``part_turns`` turns, so most
    conversations produce one row and none has to fit in a single task. Concatenating the parts'
    ``text`` in order gives the full output, provided the template needs at most one exchange of
    context in each direction. ``turns`` holds each turn's role and :class:`TurnSpan` relative to
    its part. The loss mask covers the text of turns where ``loss`` is true.

    ``rewrites_history`` flags that the template modified earlier output; turns that can no longer
    be located get a null span and are excluded from the loss. ``breaks_seam`` flags a mismatch at
    the boundary with the next part, caused by a template that needs more preceding context (for
    example, to number turns). For such templates, ``part_turns`` must cover the whole conversation.

    A null text or role is treated as an empty string. Rows are sorted by turn (nulls last), role
    and text, and duplicates are kept as separate turns. Rows with a null ID form one conversation.
    Other columns are ignored.
    """
    if part_turns < _CONTEXT_TURNS:
        raise ValueError(f"a part must hold at least {_CONTEXT_TURNS} turns")
    schema = StructType.fromDDL(_PART_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_partition(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _PART_BATCH_SIZE):
                parts = batch.slice(offset, _PART_BATCH_SIZE).to_pylist()
                rendered = [_render_part(part, template, loss_roles) for part in parts]
                yield pa.RecordBatch.from_pylist(rendered, arrow_schema)

    return map_batches(
        _split_into_parts(conversations, part_turns), render_partition, schema
    )
