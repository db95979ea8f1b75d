"""Chat conversations as training examples: one for each assistant turn, with all turns before it.

Every turn is formatted once, as a segment with its place in the conversation's transcript.  ``examples`` has a row
for each assistant turn: its context is the transcript up to that turn, and only that reply is trained on.  The
context is referred to by where it ends instead of being copied, so that the output grows with the input and not
with the square of a conversation's length; ``expand_examples`` writes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings that this or other chat templates give a meaning; a text's own are escaped by a backslash.
_CONTROL = r"(/?s>|/?INST\]|\|)"
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into each control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Segments ``(conv_id, place, role, start, segment, text_start, text_end, trained)`` of all ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  ``start`` is where the segment
    starts in its conversation's transcript, in code points, and ``text_start`` and ``text_end`` say where
    in the segment the escaped text is.  ``trained`` marks assistant turns, each the target of one example.
    Turns are ordered by ``turn``, nulls first, then role and text; repeated rows stay.  Null texts and roles
    are written as empty; rows without a ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), escape(role), F.lit(CLOSE))
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), escape(text).alias("escaped"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "escaped")
    size = F.length("head") + F.length("escaped") + len(END)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size
    return rows.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        "role",
        before.alias("start"),
        F.concat("head", "escaped", F.lit(END)).alias("segment"),
        F.length("head").alias("text_start"),
        (F.length("head") + F.length("escaped")).alias("text_end"),
        (F.col("role") == "assistant").alias("trained"),
    )


def segment_text() -> Column:
    """The unescaped text of a segment."""
    return unescape(F.substring("segment", F.col("text_start") + 1, F.col("text_end") - F.col("text_start")))


def examples(segments: DataFrame) -> DataFrame:
    """``(conv_id, place, context_end, loss_start, loss_end, target)``: an example for each assistant turn.

    Its text is the conversation's transcript up to ``context_end``, then ``target``.  Only what lies between
    ``loss_start`` and ``loss_end`` is trained on.  Places are code points from the transcript's start.
    """
    return segments.where("trained").select(
        "conv_id",
        "place",
        F.col("start").alias("context_end"),
        (F.col("start") + F.col("text_start")).alias("loss_start"),
        (F.col("start") + F.col("text_end")).alias("loss_end"),
        F.col("segment").alias("target"),
    )


def trained_text() -> Column:
    """The unescaped text that an example is trained on."""
    start, size = F.col("loss_start") - F.col("context_end"), F.col("loss_end") - F.col("loss_start")
    return unescape(F.substring("target", (start + 1).cast("int"), size.cast("int")))


def expand_examples(segments: DataFrame) -> DataFrame:
    """``(conv_id, place, text, loss_start, loss_end)``: each assistant turn with all turns before it.

    ``text`` is the transcript up to the reply's end, and only its last part from ``loss_start`` to
    ``loss_end`` is trained on.  This copies each turn into every later example of its conversation.
    """
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.array_join(F.collect_list("segment").over(so_far), "")
    return (
        segments.withColumn("text", whole)
        .where("trained")
        .select(
            "conv_id",
            "place",
            "text",
            (F.col("start") + F.col("text_start")).alias("loss_start"),
            (F.col("start") + F.col("text_end")).alias("loss_end"),
        )
    )
