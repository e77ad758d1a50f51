"""Drops lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth: the number of
tokens and the leading tokens lead to a leaf. Within a leaf, tokens that few
lines share at their place are variable fields, and what remains is the line's
template. Templates that recur in many documents are boilerplate: licence
notes, banners, headers with a changing name or number.

Copies of one document repeat all of its lines, yet these are no boilerplate.
So a template counts the different surroundings it occurs in, not documents: a
line's surroundings are named by the smallest line hash elsewhere in its text,
which copies and near copies of a text have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import free_name, read_table, stage, text_of

#: Shorter lines have no variable fields: all of their tokens must be fixed.
MIN_TOKENS = 5
LEADING_TOKENS = 3
MIN_PLACES = 10
#: Part of the documents with a template whose surroundings must differ.
MIN_SPREAD = 0.1
#: Part of a template's tokens that must be fixed.
MIN_FIXED = 0.6
FIELD = "<*>"


def _masked(line: Column) -> Column:
    """The line with single spaces, and with tokens that hold digits masked."""
    return F.trim(F.regexp_replace(F.regexp_replace(line, r"\S*[0-9]\S*", FIELD), r"\s+", " "))


def _row_key(docs: DataFrame) -> Column:
    return F.unhex(F.md5(F.concat_ws("\n", docs["doc_id"].cast("string"), docs["text"])))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that can have a template: key, at, line, leaf, body, place.

    Blank lines part the others and have none, nor have short lines with a masked token.
    """
    masked = docs.select(
        _row_key(docs).alias("key"), F.transform(F.split(text_of(docs), "\n", -1), _masked).alias("lines")
    )
    hashed = masked.select(
        "key", "lines",
        F.slice(F.array_sort(F.array_distinct(F.transform(F.filter("lines", lambda x: x != ""), lambda x: F.xxhash64(x)))), 1, 2).alias("lowest"),
    )
    lines = hashed.select("key", "lowest", F.posexplode("lines").alias("at", "line"))
    tokens = F.split("line", " ")
    body = F.xxhash64("line")
    fixed = (F.col("line") != "") & ~F.array_contains(tokens, FIELD)
    return lines.where((F.size(tokens) >= MIN_TOKENS) | fixed).select(
        "key", "at", "line",
        F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS)).alias("leaf"),
        body.alias("body"),
        F.when(F.get("lowest", F.lit(0)) == body, F.get("lowest", F.lit(1))).otherwise(F.get("lowest", F.lit(0))).alias("place"),
    )


def recurring_lines(docs: DataFrame, min_places: int = MIN_PLACES) -> DataFrame:
    """Lines of a recurring template: key (of the document), at (line number)."""
    lines = stage(_lines(docs), "lines")
    # A line that stands alone in its text has no surroundings; all such lines
    # count as one place.
    spots = lines.select("leaf", "body", F.coalesce("place", F.lit(0)).alias("place")).distinct()
    busy = spots.groupBy("leaf").agg(F.count_distinct("place").alias("places")).where(F.col("places") >= min_places)
    busy = stage(busy.select("leaf"), "leaves")
    weight = spots.groupBy("body").agg(F.count("*").alias("weight"))
    texts = lines.select("leaf", "body", "line").join(busy, "leaf", "left_semi").dropDuplicates(["body"])
    tokens = stage(
        texts.join(weight, "body").select("leaf", "body", "weight", F.posexplode(F.split("line", " ")).alias("nth", "token")),
        "tokens",
    )
    fixed = (
        tokens.groupBy("leaf", "nth", "token")
        .agg(F.sum("weight").alias("support"))
        .where(F.col("support") >= min_places)
        .select("leaf", "nth", "token", F.lit(True).alias("fixed"))
    )
    is_fixed = F.coalesce("fixed", F.lit(False))
    templates = (
        tokens.join(fixed, ["leaf", "nth", "token"], "left")
        .groupBy("leaf", "body")
        .agg(
            F.bit_xor(F.xxhash64("nth", F.when(is_fixed, F.col("token")).otherwise(FIELD))).alias("shape"),
            F.avg((is_fixed & (F.col("token") != FIELD)).cast("double")).alias("share"),
            F.count("*").alias("tokens"),
        )
        .where(F.col("share") >= F.when(F.col("tokens") < MIN_TOKENS, 1.0).otherwise(MIN_FIXED))
        .select("body", F.xxhash64("leaf", "shape").alias("template"))
    )
    parsed = lines.join(templates, "body")
    places = parsed.select("template", F.coalesce("place", F.lit(0)).alias("place")).distinct().groupBy("template").agg(F.count("*").alias("places"))
    documents = parsed.select("template", "key").distinct().groupBy("template").agg(F.count("*").alias("documents"))
    recurring = places.join(documents, "template").where(
        (F.col("places") >= min_places) & (F.col("places") >= MIN_SPREAD * F.col("documents"))
    )
    return parsed.join(recurring.select("template"), "template", "left_semi").select("key", "at").distinct()


def drop_recurring_lines(docs: DataFrame, min_places: int = MIN_PLACES, dropped: str | None = None) -> DataFrame:
    """`docs` without the lines whose template recurs across documents.

    All rows stay, in `text` the other lines keep their order; null and empty
    texts stay as they are. With `dropped`, a column of that name lists the
    numbers of the lines left out, counted from 0.
    """
    key, gone = free_name(docs, "key"), free_name(docs, "gone")
    found = stage(
        recurring_lines(docs, min_places).groupBy("key").agg(F.sort_array(F.collect_set("at")).alias(gone)), "recurring"
    ).withColumnRenamed("key", key)
    joined = docs.withColumn(key, _row_key(docs)).join(found, key, "left")
    kept = F.filter(F.split(F.col("text"), "\n", -1), lambda _, i: ~F.array_contains(F.col(gone), i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    extra = [F.coalesce(gone, F.array().cast("array<int>")).alias(dropped)] if dropped else []
    return joined.select(*[text if c == "text" else F.col(c) for c in docs.columns], *extra)


def deduplicated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and which lines went."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped="dropped_lines").select(
        "doc_id", "text", F.size("dropped_lines").alias("n_dropped"), "dropped_lines"
    )
