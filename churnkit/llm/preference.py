"""Preference pairs as a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>\n"
END = "\n<|end|>\n"


def rendered(role: Column, text: Column) -> Column:
    """A turn as text: its role between marks, its content, and an end mark.
    A null role is ``unknown``; a null text is empty."""
    return F.concat(F.lit(OPEN), F.coalesce(role, F.lit("unknown")), F.lit(CLOSE), F.coalesce(text, F.lit("")), F.lit(END))


def format_pairs(turns: DataFrame) -> DataFrame:
    """Split pairs of conversations into their common start and two endings.

    ``turns`` has one row for each turn: ``pair_id``, ``side`` (``chosen`` or
    ``rejected``), ``turn``, ``role``, ``text``. The prompt is the longest run
    of turns, from the first, that both sides share in number, role and text.

    Returns one row for each turn that is rendered: ``pair_id``; ``part``
    (``prompt``, ``chosen`` or ``rejected``); ``turn``; ``text``, the turn as
    rendered; and ``loss_spans``, start and length in characters of what
    counts in training: the content and end mark of assistant turns after the
    prompt, nothing in the prompt or of other roles. A part's turns in order
    make up its whole text, so a very long conversation stays in small rows
    that many tasks share.

    A pair with equal sides is all prompt. A pair without one side has an
    empty prompt and one completion. A turn without a number counts as number
    -1; rows that repeat a turn of a side count once. Rows with a null
    ``pair_id`` or another ``side`` are left out; other columns are ignored.
    An empty table gives an empty result.
    """
    on = lambda side: F.max(F.col("side") == side)
    merged = (
        turns.where("pair_id is not null and side in ('chosen', 'rejected')")
        .groupBy("pair_id", F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")
        .agg(on("chosen").alias("in_chosen"), on("rejected").alias("in_rejected"))
        .withColumn("both", F.col("in_chosen") & F.col("in_rejected"))
    )
    parted = merged.where("not both").groupBy("pair_id").agg(F.min("turn").alias("parting"))
    shared = F.coalesce(F.col("turn") < F.col("parting"), F.lit(True))
    sides = F.array_compact(F.array(F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected"))))
    part = F.explode(F.when(shared, F.array(F.lit("prompt"))).otherwise(sides))
    content = F.length(F.concat(F.lit(OPEN), F.coalesce("role", F.lit("unknown")), F.lit(CLOSE)))
    text = rendered(F.col("role"), F.col("text"))
    span = F.struct(content.alias("start"), (F.length(text) - content).alias("length"))
    learned = (F.col("part") != "prompt") & F.coalesce(F.col("role") == "assistant", F.lit(False))
    none = F.array().cast("array<struct<start:int,length:int>>")
    return (
        merged.join(parted, "pair_id", "left")
        .select("pair_id", part.alias("part"), "turn", "role", "text")
        .select("pair_id", "part", "turn", text.alias("text"), F.when(learned, F.array(span)).otherwise(none).alias("loss_spans"))
    )
