"""Render each conversation once per participant, with that participant as the assistant.

Other speakers become named users, and system turns keep their role. The loss mask covers the text
and closing marker of each assistant turn. Rendering uses only native Spark expressions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.tasks import text_or_empty
from patronage.operators.joins import broadcast_if_small
from patronage.operators.ranks import with_running_total
from patronage.runtime import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Maximum number of turns per example. Longer conversations are split into multiple parts.
MAX_TURNS = 512


class ChatTemplate(NamedTuple):
    """Markers that delimit a turn. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"


def render_participant_examples(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return one example per ``conv_id``, ``part`` and ``participant`` who speaks in that part.

    ``text`` is the rendered conversation, and ``mask`` lists the character spans to train on
    (zero-based, end-exclusive). Turns are ordered by ``turn`` (nulls last), speaker and text, and
    deduplicated on those columns. Null text is treated as empty, a null or blank speaker becomes
    ``unknown``, and rows with a null ``conv_id`` form a single conversation. Text is rendered
    verbatim, without truncation. Conversations with only system turns produce no examples. Other
    columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        F.isnull("turn").alias("unplaced"),
        "turn",
        F.coalesce(
            F.nullif(F.trim(speaker_col), F.lit("")), F.lit(UNKNOWN_SPEAKER)
        ).alias("speaker"),
        text_or_empty("text").alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*normalized_df.columns[1:])))
    conversations_df = (
        _split_into_parts(normalized_df, max_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    per_participant_df = conversations_df.select(
        "*", F.explode(participants).alias("participant")
    )
    rendered_turns = F.transform(
        "turns", lambda turn: _render_turn(turn, F.col("participant"), template)
    )
    separator = F.lit(template.separator)
    turn_texts = F.transform(
        "pieces", lambda turn: F.concat(turn.header, turn.body, separator)
    )
    return per_participant_df.withColumn("pieces", rendered_turns).select(
        "conv_id",
        "part",
        "participant",
        F.size("pieces").alias("n_turns"),
        F.array_join(turn_texts, "").alias("text"),
        _build_loss_mask(F.col("pieces"), len(template.separator)).alias("mask"),
    )


def _split_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` number. Only long conversations are sorted, using range partitioning."""
    keyed_df = turns_df.withColumn("dialogue", F.struct("conv_id"))
    turn_counts_df = keyed_df.groupBy("dialogue").count()
    long_keys_df = materialize(
        turn_counts_df.filter(F.col("count") > max_turns).select("dialogue")
    )
    n_long = long_keys_df.count()
    first_part = F.lit(0).cast("long").alias("part")
    if not n_long:
        return turns_df.select("*", first_part)
    long_keys_df = broadcast_if_small(long_keys_df, n_long)
    short_df = keyed_df.join(long_keys_df, "dialogue", "left_anti").select(
        *turns_df.columns, first_part
    )
    long_df = (
        keyed_df.join(long_keys_df, "dialogue", "left_semi")
        .select(*turns_df.columns)
        .distinct()
    )
    numbered_df = with_running_total(
        long_df, "number", F.lit(1), ["conv_id"], turns_df.columns[1:]
    )
    return short_df.union(
        numbered_df.select(
            *turns_df.columns, F.floor((F.col("number") - 1) / max_turns)
        )
    )


def _render_turn(turn: Column, participant: Column, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker == participant
    sanitized_name = F.regexp_replace(turn.speaker, r"[\s<>|]+", "_")
    role = (
        F.when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), sanitized_name))
    )
    return F.struct(
        F.concat(F.lit(template.opening), role, F.lit("\n")).alias("header"),
        F.concat(turn.text, F.lit(template.closing)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _build_loss_mask(rendered_turns: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.place + F.length(turn.header)
        end = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.is_own, extended_spans).otherwise(acc.spans)
        return F.struct((end + separator_length).alias("place"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("place"), empty_spans.alias("spans"))
    return F.aggregate(
        rendered_turns, initial_state, accumulate_spans, lambda acc: acc.spans
    )
