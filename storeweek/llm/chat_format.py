"""Chat training examples by prefix-target expansion.

Every assistant turn becomes its own example: all turns before it are the
context, and only that reply is trainable. Built-in functions only.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Where a role or text holds
something that looks like such a mark, that is ``<``, any backslashes and ``|``,
one more backslash is put before the bar. Reading takes it out again, so any text
survives unchanged and no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples (``conv_id``, ``example``, ``formatted``, ``loss_start``, ``loss_length``).

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn`` (null first), ties by role and text. Null roles and texts are
    empty. The loss span counts characters of ``formatted`` from 0. Turns after the last
    assistant turn (or a conversation without one) give a closing example with an
    empty loss span, so that no turn is lost.
    """
    marked = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    conversations = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    written = F.transform("said", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    places = F.sequence(F.lit(1), F.size("said"))
    ends = F.filter(places, lambda i: (F.element_at("said", i)["role"] == "assistant") | (i == F.size("said")))
    examples = conversations.select("conv_id", "said", written.alias("written"), F.posexplode(ends).alias("example", "last"))
    reply = F.element_at("said", F.col("last"))
    trained = F.when(reply["role"] == "assistant", F.char_length(escape(reply["text"]))).otherwise(0)
    return examples.select(
        "conv_id",
        "example",
        F.array_join(F.slice("written", 1, F.col("last")), "").alias("formatted"),
        trained.alias("loss_length"),
    ).select(
        "conv_id",
        "example",
        "formatted",
        (F.char_length("formatted") - len(END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of (role, text)."""
    marked = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    The last example holds every turn. The trained texts are those under the loss
    spans, in the order of the examples.
    """
    read = examples.select(
        "conv_id",
        "example",
        F.char_length("formatted").alias("chars"),
        F.struct("example", "formatted").alias("whole"),
        unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))).alias("trained"),
    )
    found = read.groupBy("conv_id").agg(
        F.max("whole")["formatted"].alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = found.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
