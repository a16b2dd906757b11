"""Formatting conversations as training text, with Spark expressions only.

The turns of a conversation are collected, sorted, and joined under the template

    <|im_start|>role<|im_sep|>text<|im_end|>

Neighbouring turns of one role share a message: ``<|im_sep|>`` stands before
each of their texts.  Texts and roles that hold such control strings are escaped
by one backslash (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), which
reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_from: str = "assistant",
) -> DataFrame:
    """One row for each conversation: ``conv_col``, ``parts`` and ``formatted``.

    ``parts`` are the pieces of the training text in order, each with ``loss``:
    whether a model learns to produce it (the texts of role ``learn_from``).
    ``formatted`` is their concatenation.

    Turns are ordered by ``turn_col``, ties by role and text; nulls come first.
    A null text or role is an empty one.  Repeated rows are turns like any
    other; rows without a conversation id form one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.when(before.eqNullSafe(turn["role"]), "").otherwise(F.concat(F.lit(START), escape(turn["role"])))
        closing = F.when(after.eqNullSafe(turn["role"]), "").otherwise(END)
        return F.array(
            F.struct(F.concat(opening, F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn_from).alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    parts = sorted_turns.select("conv", F.flatten(F.transform("turns", pieces)).alias("parts"))
    return parts.select(F.col("conv").alias(conv_col), "parts", F.array_join("parts.text", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    messages = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        fields = F.split(F.regexp_replace(message, r"<\|im_end\|>$", ""), r"<\|im_sep\|>", -1)
        role = unescape(F.get(fields, F.lit(0)))
        return F.transform(F.slice(fields, 2, F.size(fields)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds when it is read back."""
    back = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
