"""Training dialogues from every participant's point of view.

A conversation of several speakers becomes one dialogue for each of them: that
speaker's messages are the assistant's, all others come from named users, and
only the assistant's words count for the loss. System messages stay what they
are in every dialogue.

The result has a row for each message and perspective, so a conversation of
any length spreads over many tasks. A dialogue's training text is its segments
in the order of turn, then speaker, then segment.

Null conversation ids form one conversation. Messages without a speaker come
from an unnamed user and have no perspective. Null texts are empty. Marks of
the chat format inside a text or name are broken up, so a message can't pose
as another. A conversation with system messages alone has no dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _harmless(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """Every message as each participant's dialogue shows it.

    Returns conv_id, perspective, turn, speaker, role, segment, and mask_start
    and mask_end: the characters of the segment that count for the loss, from
    0, the end excluded; both 0 where none do.
    """
    rows = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                           F.col(speaker).cast("string").alias("speaker"), F.col(text).alias("text"))
    seats = (rows.filter(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"),
                                                            F.col("speaker").alias("perspective")).distinct())
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when((F.col("role") == "user") & F.col("speaker").isNotNull(),
                  F.concat(F.lit(" name="), F.regexp_replace(_harmless(F.col("speaker")), r"\s+", "_"))).otherwise("")
    return (rows.join(seats, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .withColumn("role", role)
            .withColumn("_head", F.concat(F.lit(BEGIN), "role", name, F.lit("\n")))
            .withColumn("_body", F.concat(_harmless(F.col("text")), F.lit(END)))
            .select("conv_id", "perspective", "turn", "speaker", "role",
                    F.concat("_head", "_body", F.lit("\n")).alias("segment"),
                    F.when(own, F.length("_head")).otherwise(0).alias("mask_start"),
                    F.when(own, F.length("_head") + F.length("_body")).otherwise(0).alias("mask_end")))
