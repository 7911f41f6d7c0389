"""Chat conversations as training examples, one for each assistant reply.

An example holds every turn up to its reply, and only the reply is trained
on. Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside
roles and texts, a backslash follows every ``<``, ``[`` and backslash, which
breaks up control strings such as ``<|im_end|>``, ``</s>`` and ``[INST]`` and
can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def training_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into examples.

    Returns ``conv_id``, ``example`` (from 1), ``n_turns``, ``text``,
    ``loss_start`` and ``loss_chars``: the reply's place in the text, in code
    points from 0. Turns after the last reply, and conversations without one,
    come in a closing example with nothing to train on, so no turn is lost.

    Turns follow their number, those without one last; equal numbers follow
    role, then text, and repeated rows stay. A null role or text is empty.
    One conversation's turns are held together, as its last example needs them
    all; the examples are as long as the method makes them, the square of the
    number of turns.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR), escape(t["text"]), F.lit(END))).alias("turns"),
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("replies", i - 1) | (i == F.size("turns")))
    last = F.get("turns", F.col("n_turns") - 1)
    mark = len(START) + len("assistant") + len(SEPARATOR)
    reply = F.get("replies", F.col("n_turns") - 1)
    text = F.array_join(F.slice("turns", F.lit(1), F.col("n_turns")), "")
    return (
        written.select("conv_id", "turns", "replies", F.posexplode(ends).alias("example", "n_turns"))
        .select("conv_id", (F.col("example") + 1).alias("example"), "n_turns", text.alias("text"), F.length(last).alias("size"), reply.alias("reply"))
        .select(
            "conv_id",
            "example",
            "n_turns",
            "text",
            F.when(F.col("reply"), F.length("text") - F.col("size") + mark).otherwise(F.length("text")).alias("loss_start"),
            F.when(F.col("reply"), F.col("size") - mark - len(END)).otherwise(0).alias("loss_chars"),
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of what a trainer would see in the examples, one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed, as parsed from the longest example; ``loss_sha256`` covers the
    trained text of all examples in order. Both undo the escapes.
    """
    turns = F.replace(F.replace(F.replace("text", F.lit(START), F.lit("")), F.lit(SEPARATOR), F.lit("\n")), F.lit(END), F.lit("\n"))
    seen = examples.select(
        "conv_id",
        "example",
        F.struct("n_turns", F.sha2(unescape(turns), 256).alias("sha256")).alias("turns"),
        unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))).alias("trained"),
        F.length("text").alias("chars"),
    )
    whole = seen.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        F.col("turns.n_turns").cast("long").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
