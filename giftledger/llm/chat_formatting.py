"""Conversations rendered once from the point of view of each participant.

In each rendering one speaker is the assistant, whose words are to be learned, and the
others are users with their names.  ``system`` turns are instructions, not a participant,
and stay the same in all renderings.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unnamed"
# Turn numbers that share a row; longer conversations continue in further rows.
SEGMENT_TURNS = 64


def escaped(text: Column) -> Column:
    """Text in which no marker can begin; undone by replacing ``<||`` with ``<|``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def rendered_turn(speaker: Column, text: Column, assistant: Column) -> Column:
    """(head, body): what precedes the turn's text, and the text with its end marker."""
    user = F.concat(F.lit("<|user "), F.replace(escaped(speaker), F.lit("\n"), F.lit(" ")), F.lit("|>\n"))
    head = F.when(speaker == SYSTEM, "<|system|>\n").when(speaker == assistant, "<|assistant|>\n").otherwise(user)
    return F.struct(
        head.alias("head"), F.concat(text, F.lit("<|end|>\n")).alias("body"), (speaker == assistant).alias("learn")
    )


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """(conv_id, assistant, segment, n_turns, text, learned) for every participant.

    ``turns`` has conv_id, turn, role and text.  ``text`` is the dialogue in turn order and
    ``learned`` the start and end, in characters, of what the assistant says there.  A row
    holds ``segment_turns`` consecutive turn numbers; a long conversation has more rows.
    Rows without ``conv_id`` belong to no conversation and are left out.  A null role is the
    participant ``unnamed``, a null text empty, and a null turn comes first.  Repeated rows
    count once; different rows with one turn number go by role, then text.  A conversation
    of system turns alone has no participant and no row.
    """
    spoken = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(0)).cast("long").alias("segment"),
        F.struct(
            "turn",
            F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
            escaped(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("said"),
    )
    people = (
        spoken.where(F.col("said.speaker") != SYSTEM).select("conv_id", F.col("said.speaker").alias("assistant")).distinct()
    )
    segments = spoken.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_set("said")).alias("said"))
    parts = F.transform("said", lambda x: rendered_turn(x.speaker, x.text, F.col("assistant")))
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda done, part: F.struct(
            (done.at + F.length(part.head) + F.length(part.body)).alias("at"),
            F.when(
                part.learn,
                F.concat(
                    done.spans,
                    F.array(
                        F.struct(
                            (done.at + F.length(part.head)).alias("start"),
                            (done.at + F.length(part.head) + F.length(part.body)).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done.spans)
            .alias("spans"),
        ),
        lambda done: done.spans,
    )
    return (
        segments.join(people, "conv_id")
        .withColumn("parts", parts)
        .select(
            "conv_id",
            "assistant",
            "segment",
            F.size("parts").alias("n_turns"),
            F.array_join(F.transform("parts", lambda x: F.concat(x.head, x.body)), "").alias("text"),
            spans.alias("learned"),
        )
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
