"""Chat formatting: conversations as one marked-up training text, and back.

Turns are collected and sorted, adjacent turns of one role share a block, and
the text is built by Spark expressions only:

    <|im_start|>ROLE\\nTEXT<|im_sep|>TEXT<|im_end|>\\n

Control strings inside roles and texts are escaped by a backslash after their
``<``, and existing backslashes there get one more, so that unescaping gives
back exactly the original. The loss mask is a list of character ranges of the
formatted text: the texts of assistant turns, without any markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; each further pass adds one backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """Format every conversation: conv_id, formatted and loss_spans (start from 0, length; in characters).

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are sorted by turn number, NULL first, then by role and text; repeated
    rows are separate turns. A NULL role or text is empty, and a line break in a
    role counts as a space. Rows with a NULL
    conv_id form one conversation. An empty table gives an empty result.
    """
    turn = F.struct(F.col("turn"), F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # What stands before each turn's text: a separator within a block, else the end of the last block and a new start.
    parts = F.transform("turns", lambda t, i: F.struct(
        F.when((i > 0) & (F.get("turns", i - 1)["role"] == t["role"]), F.lit(SEPARATOR))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), escape(t["role"]), F.lit("\n")))
        .alias("before"),
        escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")))
    return (sorted_turns.select("conv_id", parts.alias("parts"))
            .select("conv_id", F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"])), ""),
                                        F.lit(END)).alias("formatted"), _spans("parts").alias("loss_spans")))


def _spans(parts: str) -> Column:
    """Ranges of the learned texts, from the running length of all parts."""
    empty = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["before"]) + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(p["before"])).alias("start"), F.length(p["text"]).alias("length")))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds turns (role, text) and loss_text.

    The inverse of :func:`format_chats` up to the turn numbers.
    """
    blocks = F.filter(F.split("formatted", r"<\|im_start\|>", -1), lambda b: b != "")
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(F.left(b, F.length(b) - len(END)), r"^[^\n]*\n", ""), r"<\|im_sep\|>", -1),
        lambda text: F.struct(unescape(F.substring_index(b, "\n", 1)).alias("role"), unescape(text).alias("text")))))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return chats.select("*", turns.alias("turns"), learned.alias("loss_text"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what the formatted text reads back as.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (of all learned text) and
    formatted_chars. Input rules are those of :func:`format_chats`.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
