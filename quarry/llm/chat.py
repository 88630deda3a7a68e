r"""Chat formatting: every assistant turn becomes its own training example.

Template: a turn is ``<|role|>text<|end|>``. An example holds all turns up to
and including its reply, and only the reply's text is trainable. Turns after the
last reply, and conversations without any, would be in no example; they are
kept as one more row without a trainable part (``reply`` is null), so that the
output holds every turn.

Control strings inside texts and roles are broken up with ``\,`` after their
first character, and a backslash is doubled, so the template's marks never
occur in a text and ``unescape`` restores it exactly.

Turns are ordered by ``turn``, then role and text; repeated rows stay. A null
role or text counts as empty, and a null ``conv_id`` is a conversation of its
own. The examples of one conversation repeat its context, as the method asks:
their size grows with the square of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
#: First characters of control strings, with what must follow to make them one.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)|(\|)(?=>)"


def escape(text: Column) -> Column:
    r"""Double backslashes, then write ``\,`` after the first character of every control string."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, _CONTROL, r"$1$2\\,")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(?:,|(\\))", "$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """Rows of conv_id, example, text, reply_start and reply_chars (code points; null without a reply).

    ``turns`` has conv_id, turn, role and text. ``example`` counts a
    conversation's rows from 0.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    pieces = turns.select(
        "conv_id", "turn", F.struct("turn", "role", "text").alias("place"), (F.col("role") == "assistant").alias("is_reply"),
        F.concat(F.lit("<|"), role, F.lit("|>")).alias("head"), text.alias("body"))
    ordered = Window.partitionBy("conv_id").orderBy("place")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = pieces.select(
        "conv_id", "head", "body", F.coalesce("is_reply", F.lit(False)).alias("is_reply"),
        F.row_number().over(ordered).alias("n"), F.lead("head").over(ordered).isNull().alias("is_last"),
        F.collect_list(F.concat("head", "body", F.lit(END))).over(so_far).alias("so_far"))
    chosen = rows.where(F.col("is_reply") | F.col("is_last")).select(
        "conv_id", "n", "is_reply", F.array_join("so_far", "").alias("text"), F.char_length("body").alias("chars"))
    return chosen.select(
        "conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("n")) - 1).alias("example"), "text",
        F.when(F.col("is_reply"), F.char_length("text") - F.col("chars") - len(END)).alias("reply_start"),
        F.when(F.col("is_reply"), F.col("chars")).alias("reply_chars"))


def read_back(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    turns = F.filter(F.split(text, r"<\|end\|>", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")).alias("text")))


def digests(examples: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of its turns and trainable text, read back from its examples."""
    reply = unescape(F.expr("substring(text, reply_start + 1, reply_chars)"))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_sort(F.collect_list(F.when(
            F.col("reply_start").isNotNull(), F.struct("example", reply.alias("text"))))).alias("replies"),
        F.sum(F.char_length("text").cast("bigint")).alias("formatted_chars"))
    turns, loss = F.col("turns"), F.col("loss")
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return per_conversation.select(
        "conv_id", read_back(F.col("longest")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["text"]), "").alias("loss"), "formatted_chars",
    ).select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
