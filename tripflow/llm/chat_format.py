"""Formats conversations as training text that parses back to the same turns.

Every turn is written as

    <s>[ROLE]user[/ROLE]text</s>

and a deterministic parser reads the turns back. A turn that does not come back
as it was, since its text or role holds one of the template's control strings,
is escaped: each such string gets a backslash after its first character, and
one that already has some gets one more. The parser takes one away again, so
the text between the marks is always recovered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = r"(?s)<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>"
CONTROL = r"([<\[])(\\*)(/?s>|/?ROLE\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?ROLE\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>[ROLE]"), role, F.lit("[/ROLE]"), text, F.lit("</s>"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    `turns` has conv_id, turn, role and text. Turns are ordered by turn with
    null last, then by role and text; repeated rows are repeated turns. A null
    role or text is empty, and a null conv_id is a conversation of its own.
    `loss_spans` holds (start, length), in code points of `formatted` from 0,
    of the texts of role `learn`: what a model is trained to say.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    back = parse(render(F.col("role"), F.col("text")))
    same = back == F.array(F.struct(F.col("role").alias("role"), F.col("text").alias("text")))
    checked = plain.withColumn("same", same)
    written = checked.select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))).alias("role_out"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("text_out"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        written.withColumn("piece", render(F.col("role_out"), F.col("text_out")))
        .withColumn("nth", F.row_number().over(order))
        .withColumn("end", F.sum(F.length("piece")).over(upto))
    )
    length = F.length("text_out")
    span = F.struct((F.col("end") - F.length(F.lit("</s>")) - length).cast("int").alias("start"), length.alias("length"))
    pieces = F.array_sort(F.collect_list(F.struct("nth", "piece")))
    spans = F.array_sort(F.collect_list(F.when(F.col("role") == learn, span)))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"), spans.alias("loss_spans")
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds, read back from it."""
    formatted = format_conversations(turns)
    said = F.array_join(F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select(
        "conv_id", "formatted", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"), said.alias("said"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    return read.select(
        "conv_id", "n_turns",
        F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
