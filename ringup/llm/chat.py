"""Render conversations from each participant's perspective, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from ringup.llm.common.distributed import add_running_total, stage_to_parquet
from ringup.llm.common.tables import CONVERSATIONS_SCHEMA
from ringup.schemas import conform

UNKNOWN_SPEAKER = "unknown"
# Columns that identify a turn and define its sort order within a conversation.
TURN_KEY = ["unnumbered", "turn", "speaker", "digest"]
# Characters each turn adds to the size of its part, on top of its text and speaker name.
TURN_OVERHEAD = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that formats each message as ``start``, a header, a newline, the text, ``end`` and a newline.

    The header is ``assistant``, ``system`` or ``user name=<speaker>``. Turns whose role is ``narrator``
    are rendered as system messages in every perspective.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    narrator: str = "system"

    def __post_init__(self) -> None:
        if min(len(self.start), len(self.end)) < 2 or " " in self.start + self.end:
            raise ValueError("the markers need two characters or more, and no spaces")

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so that a turn cannot inject another message."""
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )
        return regexp_replace(text, marker_pattern, "$0 ")

    def opening(self, turn: Column, perspective: Column) -> Column:
        """Return the message prefix for a turn: the start marker, the header and a newline."""
        header = (
            when(turn["speaker"] == perspective, "assistant")
            .when(turn["speaker"] == self.narrator, "system")
            .otherwise(concat(lit("user name="), turn["name"]))
        )
        return concat(lit(self.start), header, lit("\n"))


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return (
        conform(conversations, CONVERSATIONS_SCHEMA, "conversations")
        .filter(col("conv_id").isNotNull())
        .select(
            "conv_id",
            col("turn").isNull().alias("unnumbered"),
            coalesce("turn", lit(0)).alias("turn"),
            coalesce(nullif(trim("role"), lit("")), lit(UNKNOWN_SPEAKER)).alias(
                "speaker"
            ),
            md5(text).alias("digest"),
            text.alias("text"),
        )
    )


def _group_turns_into_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Group ``turns`` into one row per conversation, part and ``perspective``.

    Parts are assigned from turn sizes, without the text. Only metadata for multi-part conversations is joined back.
    """
    size = length("text") + length("speaker") + TURN_OVERHEAD
    turn_sizes = stage_to_parquet(
        turns.groupBy("conv_id", *TURN_KEY).agg(F.max(size).alias("size"))
    )
    turn_offsets = add_running_total(
        turn_sizes, ["conv_id"], TURN_KEY, col("size"), into="before"
    )
    overflow_turns = stage_to_parquet(
        turn_offsets.selectExpr(
            "conv_id", *TURN_KEY, f"before DIV {part_chars} AS part"
        ).filter("part > 0")
    )
    multipart_speakers = stage_to_parquet(
        turn_sizes.select("conv_id", "speaker")
        .distinct()
        .join(overflow_turns.select("conv_id").distinct(), "conv_id")
    )

    escaped_name = template.defused(regexp_replace("speaker", r"\s", "_")).alias("name")
    turn = struct(*TURN_KEY, escaped_name, template.defused(col("text")).alias("text"))
    parts = (
        turns.join(overflow_turns, ["conv_id", *TURN_KEY], "left")
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(turn)).alias("turns"))
    )
    speakers = when(col("speaker").isNull(), array_distinct("turns.speaker")).otherwise(
        array("speaker")
    )
    perspectives = parts.join(multipart_speakers, "conv_id", "left").withColumn(
        "perspective", explode(speakers)
    )
    return perspectives.filter(col("perspective") != template.narrator).drop("speaker")


def render_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render each conversation once per participant, as the assistant among named users, with a loss mask.

    A participant is any ``role`` except the narrator; a conversation with none produces no rows. Long
    conversations are split across rows: a turn belongs to part ``n // part_chars``, where ``n`` is the total size
    of the preceding turns. No turn is truncated or dropped, and concatenating the parts gives the full conversation.

    Rows with a null ``conv_id`` are dropped, and duplicates are removed. Null text becomes empty, a null or
    blank role becomes ``unknown``, and unnumbered turns sort last. Turns with the same number sort by role
    and then by the MD5 of their text. Other columns are ignored, and empty input produces an empty result.

    Args:
        conversations: ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.

    Returns:
        ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text``, ``mask`` and ``masked_chars``. The
        mask lists the spans to train on: each of the participant's own texts with its end marker, as
        ``start`` (zero-based) and ``end`` (exclusive) character offsets into that row's ``text``.
    """
    if part_chars < 1:
        raise ValueError(f"part_chars must be at least 1, not {part_chars}")
    perspective = col("perspective")

    def build_message(turn: Column) -> Column:
        return struct(
            template.opening(turn, perspective).alias("opening"),
            concat(turn["text"], lit(template.end)).alias("body"),
            (turn["speaker"] == perspective).alias("own"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["opening"])
        end = start + length(message["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["own"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial_state = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    rendered_messages = transform(
        "messages",
        lambda message: concat(message["opening"], message["body"], lit("\n")),
    )
    return (
        _group_turns_into_parts(_prepare_turns(conversations), template, part_chars)
        .withColumn("messages", transform("turns", build_message))
        .select(
            "conv_id",
            "perspective",
            "part",
            F.size("messages").alias("n_turns"),
            array_join(rendered_messages, "").alias("text"),
            aggregate(
                "messages", initial_state, accumulate_spans, lambda acc: acc["spans"]
            ).alias("mask"),
        )
        .withColumn(
            "masked_chars",
            aggregate(
                "mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
            ),
        )
    )
