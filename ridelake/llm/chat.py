r"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it as
context, and only its own text to be learned. A turn is written as

    <turn ROLE>
    TEXT</turn>

and a line end. Inside roles and texts, a backslash is written twice and the
``<`` of anything that looks like one of these marks as ``\l``, so marks in a
text cannot be taken for real ones and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a turn mark; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "<(?=/?turn)", r"\\l")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    between = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(part, F.lit("\\l"), F.lit("<")))
    return F.array_join(between, "\\")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(">"), F.lit("\\g"))


def _unescape_role(role: Column) -> Column:
    parts = F.transform(
        F.split(role, r"\\\\"),
        lambda part: F.replace(F.replace(part, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")),
    )
    return F.array_join(parts, "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``target`` (place of the last turn shown, from 0),
    ``text``, and ``loss_start`` and ``loss_end``, the characters of ``text``
    to learn. A conversation that does not end with an assistant turn gets one
    more example that shows all of it and teaches nothing. Turns with equal
    numbers are ordered by role and text; null roles and texts count as empty.
    Each example repeats its context, so the output of one conversation grows
    with the square of its turns; a conversation is formatted within one task.
    """
    opening = F.concat(F.lit("<turn "), _escape_role(F.col("role")), F.lit(">\n"))
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            opening.alias("opening"),
            escape(F.col("text")).alias("body"),
        ).alias("said"),
    )
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    targets = F.filter(
        F.sequence(F.lit(0), F.size("said") - 1),
        lambda i: (F.get("said", i)["role"] == "assistant") | (i == F.size("said") - 1),
    )
    examples = whole.select("conv_id", "said", F.explode(targets).alias("target"))
    before = F.array_join(
        F.transform(F.slice("said", F.lit(1), F.col("target")), lambda t: F.concat(t["opening"], t["body"], F.lit(TURN_END))),
        "",
    )
    last = F.get("said", F.col("target"))
    shown = examples.select("conv_id", "target", last.alias("last"), F.concat(before, last["opening"]).alias("context"))
    learned = F.when(F.col("last.role") == "assistant", F.length("last.body")).otherwise(0)
    return shown.select(
        "conv_id",
        "target",
        F.concat("context", "last.body", F.lit(TURN_END)).alias("text"),
        F.length("context").cast("long").alias("loss_start"),
        (F.length("context") + learned).cast("long").alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of ``role`` and ``text``, restored from its text."""
    # Marks inside texts are escaped, so the text ends a turn nowhere else.
    parts = F.filter(F.split(text, TURN_END), lambda part: part != "")

    def turn(part: Column) -> Column:
        opening = F.substring_index(part, ">\n", 1)
        body = F.substr(part, F.length(opening) + 3)
        role = F.substr(opening, F.lit(len("<turn ") + 1))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def digest_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, for comparison with its source.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256`` (of role, line end,
    text, line end per turn) from its longest example; ``loss_chars`` and
    ``loss_sha256`` of all text to learn, in order; and ``formatted_chars``,
    the length of all its examples.
    """
    loss = F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    grouped = examples.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("longest"),
        F.array_sort(F.collect_list(F.struct("target", unescape(loss).alias("loss")))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    read = grouped.select(
        "conv_id",
        read_turns(F.col("longest")).alias("turns"),
        F.array_join(F.transform("losses", lambda x: x["loss"]), "").alias("loss"),
        "formatted_chars",
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
