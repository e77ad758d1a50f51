"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.storage import stage

__all__ = ["free_name", "join_skewed", "read_table", "stage", "text_of", "uniform_draw"]


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(df[column], F.lit(""))


def uniform_draw(*columns: Column) -> Column:
    """A repeatable draw from (0, 1) for each distinct tuple of values."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2**53))


def join_skewed(rows: DataFrame, facts: DataFrame, keys: list[str], size: str, shares: int = 10_000) -> DataFrame:
    """Joins `rows` with the facts of their keys, however many rows share a key.

    `facts` has one row for each key, with the number of rows that have it in
    `size`. Fewer than `shares` keys can each have more than that part of all rows.
    Their facts are sent to every task, so that these rows stay where they are; only
    the others are dealt out by key.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) * shares > F.lit(total)
    common = F.broadcast(facts.where(frequent))
    others = rows.join(F.broadcast(facts.where(frequent).select(*keys)), keys, "left_anti")
    return rows.join(common, keys).unionByName(others.join(facts.where(~frequent), keys))
