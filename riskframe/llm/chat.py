"""Chat rendering from every participant's point of view.

A dialogue with several speakers gives one training example for each of them: that speaker
becomes the assistant, all others are users under their own names, and only the assistant's
words count for the loss. The result stays one row per turn, so a dialogue of any length
is never gathered in one task; the `rendered` texts of an example, in turn order, are its
full text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Speakers that give instructions and take no part in the dialogue.
INSTRUCTORS = ("system",)
NOBODY = "unknown"


def _plain(text):
    """Marker strings in a text are broken up, so that no speaker can forge a turn."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Every turn as each participant of its conversation sees it.

    Returns conv_id, perspective (the speaker who is the assistant), turn, speaker, role
    (assistant, user or system), rendered, and loss_start and loss_end: the code points of
    `rendered` that are trained on, end exclusive (equal where none are). A null role is the
    speaker `unknown`, a null text an empty one. Conversations with instructions alone have
    no participant and give no rows; repeated turns stay repeated."""
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(NOBODY)).alias("speaker"), _plain(F.col("text")).alias("said")
    )
    instructs = F.col("speaker").isin(*INSTRUCTORS)
    speakers = said.where(~instructs).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    views = said.join(speakers, said["conv_id"].eqNullSafe(speakers["conv_id"])).drop(speakers["conv_id"])
    role = F.when(instructs, "system").when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user")
    named = F.when(F.col("role") == "user", F.concat(F.lit(" name="), _plain(F.col("speaker")))).otherwise("")
    head = F.concat(F.lit(START), "role", named, F.lit("\n"))
    views = views.withColumn("role", role).withColumn("head", head)
    start = F.length("head")
    return views.select(
        "conv_id", "perspective", "turn", "speaker", "role",
        F.concat("head", "said", F.lit(END + "\n")).alias("rendered"),
        start.alias("loss_start"),
        # the end marker is trained on too: it teaches the model to stop
        F.when(F.col("role") == "assistant", start + F.length("said") + len(END)).otherwise(start).alias("loss_end"),
    )
