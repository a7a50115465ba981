"""Render conversations with turn markers, and prove that the result reads back exactly.

A turn is ``<s>[INST] role``, a newline, the text and `` </s>``; turns that a model should
learn to write start with ``<s>[OUT] `` instead. Texts may hold such markers themselves.
Each conversation is therefore rendered as it is and parsed again; where the parsed turns
differ from the source, the content is escaped and rendered once more. The parser always
removes escapes, so it reads both forms without a flag.

Escapes: a backslash is doubled, ``<`` (the first character of every marker) becomes ``\\l``,
and a newline in a role becomes ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ, LEARN, END = "<s>[INST] ", "<s>[OUT] ", " </s>"
LEARNED_ROLE = "assistant"
BETWEEN_TURNS = "(?<= </s>)(?=<s>\\[)"


def escape(content: Column) -> Column:
    doubled = F.replace(content, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<"), F.lit("\\l"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape(content: Column) -> Column:
    """Undo both escapes. Doubled backslashes are split off first, so none is read twice."""
    def restore(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n"))

    return F.array_join(F.transform(F.split(content, "\\\\\\\\", -1), restore), "\\")


def segments(turns: Column, escaped: bool) -> Column:
    """Pieces of the rendered text in order; ``learn`` marks those under the loss mask."""
    def piece(content: Column, learn: Column) -> Column:
        return F.struct(content.alias("content"), learn.alias("learn"))

    def pieces(turn: Column) -> Column:
        learned = turn["role"] == LEARNED_ROLE
        marker = F.when(learned, F.lit(LEARN)).otherwise(F.lit(READ))
        return F.array(
            piece(F.concat(marker, escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            piece(escape(turn["text"]) if escaped else turn["text"], learned),
            piece(F.lit(END), F.lit(False)))

    return F.flatten(F.transform(turns, pieces))


def join_segments(parts: Column) -> Column:
    return F.array_join(parts["content"], "")


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a rendered conversation."""
    def read(turn: Column) -> Column:
        line = F.instr(turn, "\n")
        marker = F.when(turn.startswith(LEARN), F.lit(len(LEARN))).otherwise(F.lit(len(READ)))
        return F.struct(
            unescape(F.substr(turn, marker + 1, F.greatest(line - marker - 1, F.lit(0)))).alias("role"),
            unescape(F.substr(turn, line + 1, F.greatest(F.length(turn) - line - len(END), F.lit(0)))).alias("text"))

    return F.transform(F.filter(F.split(formatted, BETWEEN_TURNS, -1), lambda turn: turn != ""), read)


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(parts, lambda part: part["learn"]), lambda part: unescape(part["content"])), "")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, its ``segments`` and whether it is ``escaped``.

    Rows are ordered by turn; rows that share a turn follow by role and text, and repeated
    rows stay repeated. Null roles and texts count as empty, rows without conv_id form one
    conversation. A conversation is one value of the result, so it must fit in memory.
    """
    message = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))
    plain = turns.select("conv_id", "turns", segments(F.col("turns"), escaped=False).alias("plain"))
    checked = plain.select("conv_id", "turns", "plain", (parse(join_segments(F.col("plain"))) != F.col("turns")).alias("escaped"))
    chosen = checked.select("conv_id", "escaped", F.when(
        F.col("escaped"), segments(F.col("turns"), escaped=True)).otherwise(F.col("plain")).alias("segments"))
    return chosen.select("conv_id", "escaped", "segments", join_segments(F.col("segments")).alias("formatted"))


def read_back_report(messages: DataFrame) -> DataFrame:
    """Per conversation: turn count, digests and lengths, all read back from the rendered text.

    ``turns_sha256`` digests role, newline, text, newline of every turn; ``loss_sha256``
    the text under the loss mask.
    """
    read = format_conversations(messages).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
