"""Positions of rows over a whole table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.sources.storage import stage


def number_rows(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Numbers the rows from 0 without gaps, in the order in which they lie.

    Every task numbers its own rows. The number of rows in each task, one figure
    apiece, then tells where the next task begins.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    placed = stage(df.select(row.alias("row"), F.spark_partition_id().alias("task"), place.alias("place")), "numbered-rows")
    sizes = sorted(tuple(r) for r in placed.groupBy("task").count().collect())
    starts = accumulate([0, *[size for _, size in sizes]])
    begin = df.sparkSession.createDataFrame([(task, start) for (task, _), start in zip(sizes, starts)], "task int, start long")
    return placed.join(F.broadcast(begin), "task").select("row.*", (F.col("start") + F.col("place")).alias(name))


def number_in_order(df: DataFrame, order: list[str | Column], name: str = "row_number") -> DataFrame:
    """Adds each row's position in the given order, from 0 and without gaps.

    The rows are dealt out by ranges of the order and sorted within each range, so
    that no task sees the whole table. `order` should tell all rows apart that may not
    swap places: equal rows meet in one task, in any order.
    """
    return number_rows(df.repartitionByRange(*order).sortWithinPartitions(*order), name)
