"""Exact quantiles within groups, of which one may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.ordering import number_in_order


def group_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], min_rows: int = 1) -> DataFrame:
    """The keys of each group (NULL equal to NULL), its number of `rows`, and the
    quantiles of `value` under the names given, interpolated linearly.

    The whole table is sorted by group and value, dealt out by ranges, so a large
    group spans many tasks. A group's quantiles then are the values at known
    positions, which are looked up. NULL and NaN are left out of them; a group with
    nothing else has NULL quantiles. Groups of fewer than `min_rows` rows are left out.
    """
    number = F.col(value).cast("double")
    rows = df.select(F.struct(*keys).alias("key"), F.when(~F.isnan(number), number).alias("value"))
    placed = number_in_order(rows, ["key", "value"], "at")
    groups = placed.groupBy("key").agg(F.count("*").alias("rows"), F.count("value").alias("known"), F.min("at").alias("first"))
    # NULL comes first in a group's order.
    begin = F.col("first") + F.col("rows") - F.col("known")
    place = {name: F.lit(p) * (F.col("known") - 1) for name, p in quantiles.items()}
    sides = {f"{side}_{name}": begin + f(p) for name, p in place.items() for side, f in (("low", F.floor), ("high", F.ceil))}
    wanted = groups.where(F.col("rows") >= min_rows).select(
        "key", "rows", "known",
        F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.when(F.col("known") > 0, at).alias("wanted")) for s, at in sides.items()])).alias("of"),
    ).select("key", "rows", "known", "of.*")
    found = (
        wanted.join(placed.select("at", "value"), F.col("wanted") == F.col("at"), "left")
        .groupBy("key", "rows", "known")
        .agg(*[F.max(F.when(F.col("side") == s, F.col("value"))).alias(s) for s in sides])
    )

    def between(name: str):
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        return F.when(low == high, low).otherwise(low + (high - low) * (place[name] - F.floor(place[name]))).alias(name)

    return found.select("key.*", "rows", *map(between, quantiles))
