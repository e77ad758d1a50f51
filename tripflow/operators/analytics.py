"""Trip reports: grouped counts, sums and means.

Every report is a hash aggregation with a map-side partial step, so even a
key holding a third of all rows (one taxi stand, one hour) is summed inside
each task before anything is shuffled; only one partial row per key and task
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions import geo
from tripflow.functions import time as TM


def _trips() -> Column:
    return F.count(F.lit(1))


def global_summary(df: DataFrame, fare: str = S.FARE, distance: str = S.DISTANCE) -> DataFrame:
    """Row count and mean fare and distance of a table, with no cleaning."""
    return df.agg(
        _trips().alias("total_records"),
        F.avg(fare).alias("avg_fare"),
        F.avg(distance).alias("avg_distance"),
    )


def hourly_fares(df: DataFrame) -> DataFrame:
    """Rows and mean fare per hour value (NULL hour its own row), NULL first."""
    return (
        df.groupBy("hour")
        .agg(_trips().alias("trip_count"), F.avg(S.FARE).alias("avg_fare"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def hourly_stats(df: DataFrame) -> DataFrame:
    """Trips and mean fare, distance and passengers per hour, in hour order."""
    return (
        df.groupBy("hour")
        .agg(
            _trips().alias("trip_count"),
            F.avg(S.FARE).alias("avg_fare"),
            F.avg(S.DISTANCE).alias("avg_distance"),
            F.avg(S.PASSENGERS).alias("avg_passengers"),
        )
        .orderBy("hour")
    )


def _fare_distance_by(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(_trips().alias("trip_count"), F.avg(S.FARE).alias("avg_fare"), F.avg(S.DISTANCE).alias("avg_distance"))
        .orderBy(key)
    )


def weekday_stats(df: DataFrame) -> DataFrame:
    """Trips, mean fare and distance per weekday number (never per date)."""
    return _fare_distance_by(df, "day_of_week")


def rush_hour_stats(df: DataFrame) -> DataFrame:
    """Trips, mean fare and distance by the stored rush-hour flag."""
    return _fare_distance_by(df, "is_rush_hour")


def report_grouping_sets(df: DataFrame, keys=("hour", "day_of_week", "is_rush_hour")) -> DataFrame:
    """The hourly, weekday and rush-hour reports in one pass over the table,
    as a long table (grouping, group_value, measures)."""
    grouped = df.groupingSets([[k] for k in keys], *keys).agg(
        _trips().alias("trip_count"),
        F.avg(S.FARE).alias("avg_fare"),
        F.avg(S.DISTANCE).alias("avg_distance"),
        F.grouping_id().alias("_gid"),
    )
    n = len(keys)
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("int")
    for i, k in enumerate(keys):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        name = F.when(F.col("_gid") == gid, F.lit(k)).otherwise(name)
        value = F.when(F.col("_gid") == gid, F.col(k).cast("int")).otherwise(value)
    return grouped.select(
        name.alias("grouping"), value.alias("group_value"), "trip_count", "avg_fare", "avg_distance"
    )


def _quarter_key(df: DataFrame, pickup: str = S.PICKUP) -> Column:
    """year_quarter when present, else derived from the pickup time."""
    return F.col("year_quarter") if "year_quarter" in df.columns else TM.year_quarter(F.col(pickup))


def _period_key(df: DataFrame, pickup: str = S.PICKUP) -> Column:
    return F.col("time_period") if "time_period" in df.columns else TM.time_period(F.hour(pickup))


def quarterly_summary(df: DataFrame) -> DataFrame:
    """Per year_quarter: fare count, sum, mean and sample std; distance mean
    and sum; passenger sum and mean; tip sum and mean. Measures of absent
    columns are left out."""
    specs = [
        (S.FARE, ["count", "sum", "mean", "std"]),
        (S.DISTANCE, ["mean", "sum"]),
        (S.PASSENGERS, ["sum", "mean"]),
        (S.TIP, ["sum", "mean"]),
    ]
    fns = {"count": F.count, "sum": F.sum, "mean": F.avg, "std": F.stddev_samp}
    aggs = [fns[f](c).alias(f"{c}_{f}") for c, fs in specs if c in df.columns for f in fs]
    return df.groupBy(_quarter_key(df).alias("year_quarter")).agg(*aggs).orderBy("year_quarter")


def monthly_revenue(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    """Fare revenue per month number; the same month of different years merges."""
    return (
        df.groupBy(F.month(pickup).alias("month"))
        .agg(F.sum(S.FARE).alias("revenue"))
        .orderBy("month")
    )


def trips_by_hour(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    return df.groupBy(F.hour(pickup).alias("hour")).agg(_trips().alias("trips")).orderBy("hour")


def trips_by_day_name(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    ts = F.col(pickup)
    return (
        df.groupBy(TM.weekday(ts).alias("day_of_week"), TM.day_name(ts).alias("day_name"))
        .agg(_trips().alias("trips"))
        .orderBy("day_of_week")
    )


def trips_by_passenger_count(df: DataFrame) -> DataFrame:
    return df.groupBy(S.PASSENGERS).agg(_trips().alias("trips")).orderBy(S.PASSENGERS)


def pickup_range(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    return df.agg(F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup"))


def peak_hours(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    """Every hour tied for the most trips.

    The per-hour counts hold at most 24 rows, so the maximum is taken over
    that small table rather than over the trips.
    """
    by_hour = trips_by_hour(df, pickup)
    return (
        by_hour.withColumn("_max", F.max("trips").over(Window.partitionBy()))
        .filter(F.col("trips") == F.col("_max"))
        .select("hour", "trips")
        .orderBy("hour")
    )


def busiest_day(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    """The weekday name with most trips; a tie goes to the alphabetically first."""
    return (
        trips_by_day_name(df, pickup)
        .orderBy(F.desc("trips"), "day_name")
        .limit(1)
        .select("day_name", "trips")
    )


def revenue_run_rate(df: DataFrame, days: int = 90, pickup: str = S.PICKUP) -> DataFrame:
    """Revenue per service day and the `days`-day estimate it implies.

    Revenue is summed per pickup date first (one partial row per date and
    task), so the distinct-date count needs no separate distinct pass.
    """
    per_day = df.groupBy(F.to_date(pickup).alias("d")).agg(F.sum(S.FARE).alias("rev"))
    agg = per_day.agg(F.count(F.lit(1)).alias("service_days"), F.sum("rev").alias("_total"))
    daily = F.coalesce(F.try_divide(F.col("_total"), F.col("service_days")), F.lit(0.0))
    return agg.select(
        F.col("service_days").cast("bigint").alias("service_days"),
        F.coalesce(F.col("_total"), F.lit(0.0)).alias("total_revenue"),
        daily.alias("daily_revenue"),
        (daily * float(days)).alias("quarterly_estimate"),
    )


def trip_averages(df: DataFrame) -> DataFrame:
    return df.agg(
        _trips().alias("trips"),
        F.avg(S.FARE).alias("avg_fare"),
        F.avg(S.DISTANCE).alias("avg_distance"),
        F.avg(S.PASSENGERS).alias("avg_passengers"),
    )


def trips_per_month(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    return (
        df.groupBy(TM.year_month(F.col(pickup)).alias("year_month"))
        .agg(_trips().alias("trips"), F.sum(S.FARE).alias("revenue"), F.avg(S.DISTANCE).alias("avg_distance"))
        .orderBy("year_month")
    )


def trips_per_day(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    return (
        df.groupBy(F.to_date(pickup).alias("pickup_date"))
        .agg(_trips().alias("trips"), F.sum(S.FARE).alias("revenue"))
        .withColumn("avg_fare", F.col("revenue") / F.col("trips"))
        .orderBy("pickup_date")
    )


def revenue_by_pickup_cell(df: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips and revenue per quarter and pickup grid cell."""
    return (
        df.groupBy(
            _quarter_key(df).alias("year_quarter"),
            geo.grid_cell(F.col(S.PICKUP_LAT), cells_per_degree).alias("cell_lat"),
            geo.grid_cell(F.col(S.PICKUP_LON), cells_per_degree).alias("cell_lon"),
        )
        .agg(_trips().alias("trips"), F.sum(S.FARE).alias("revenue"))
        .withColumn("avg_fare", F.col("revenue") / F.col("trips"))
    )


def hourly_cell_demand(df: DataFrame, cells_per_degree: int = 100, pickup: str = S.PICKUP) -> DataFrame:
    """Trips and revenue per pickup grid cell and wall-clock hour."""
    return df.groupBy(
        geo.grid_cell(F.col(S.PICKUP_LAT), cells_per_degree).alias("cell_lat"),
        geo.grid_cell(F.col(S.PICKUP_LON), cells_per_degree).alias("cell_lon"),
        TM.hour_start(F.col(pickup)).alias("pickup_hour"),
    ).agg(_trips().alias("trips"), F.sum(S.FARE).alias("revenue"))


def top_routes(df: DataFrame, k: int = 10, cells_per_degree: int = 100) -> DataFrame:
    """The k most frequent (pickup cell, dropoff cell) routes.

    Counting is a partial-then-final aggregation; the top k is taken with a
    bounded per-task heap (TakeOrderedAndProject), and only those k rows are
    ranked.
    """
    keys = ["pickup_cell_lat", "pickup_cell_lon", "dropoff_cell_lat", "dropoff_cell_lon"]
    routes = df.groupBy(
        geo.grid_cell(F.col(S.PICKUP_LAT), cells_per_degree).alias(keys[0]),
        geo.grid_cell(F.col(S.PICKUP_LON), cells_per_degree).alias(keys[1]),
        geo.grid_cell(F.col(S.DROPOFF_LAT), cells_per_degree).alias(keys[2]),
        geo.grid_cell(F.col(S.DROPOFF_LON), cells_per_degree).alias(keys[3]),
    ).agg(_trips().alias("trips"), F.avg(S.FARE).alias("avg_fare"), F.avg(S.DISTANCE).alias("avg_distance"))
    order = [F.desc("trips")] + [F.asc_nulls_first(k_) for k_ in keys]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *keys, "trips", "avg_fare", "avg_distance",
    )


def quarter_period_rollup(df: DataFrame) -> DataFrame:
    """Trips and revenue by (year_quarter, time_period), with quarter
    subtotals and a grand total, from one rollup aggregation."""
    keyed = df.select(_quarter_key(df).alias("year_quarter"), _period_key(df).alias("time_period"), S.FARE)
    rolled = keyed.rollup("year_quarter", "time_period").agg(
        _trips().alias("trips"), F.sum(S.FARE).alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "quarter").otherwise("total")
    return rolled.select(
        level.alias("level"), "year_quarter", "time_period", "trips", "revenue",
        (F.col("revenue") / F.col("trips")).alias("avg_fare"),
    )


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same
    input and seed whatever the partitioning.

    Each row gets a pseudo-random 64-bit key from a hash of the seed and the
    whole row, and the n smallest keys win. Rather than have every task send
    its own n best rows to the driver, a key threshold expected to pass about
    3n rows is chosen from the row count, the rows under it are counted (the
    threshold is raised until at least n pass), and only those candidates are
    ordered. The result equals ordering the whole table.
    """
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
    tie = [F.col(c).asc_nulls_first() for c in df.columns]
    total = df.count()
    candidates = keyed
    if total > n:
        frac = min(1.0, 3.0 * n / total)
        while True:
            threshold = -(2**63) + int(frac * 2**64)
            if frac >= 1.0 or threshold >= 2**63:
                candidates = keyed
                break
            candidates = keyed.filter(F.col("_key") < F.lit(threshold))
            if candidates.count() >= n:
                break
            frac = min(1.0, frac * 4)
    picked = candidates.orderBy(F.col("_key"), *tie).limit(n).drop("_key")
    return picked.select(*(columns or df.columns))


def tip_rate_by_hour(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    """Trips, mean tip percentage (trips with a positive fare) and generous
    share per weekday and hour; needs `tip_percentage` and `is_generous_tipper`."""
    ts = F.col(pickup)
    return (
        df.groupBy(TM.weekday(ts).alias("day_of_week"), F.hour(ts).alias("hour"))
        .agg(
            _trips().alias("trips"),
            F.avg(F.when(F.col(S.FARE) > 0, F.col("tip_percentage"))).alias("avg_tip_percentage"),
            F.avg(F.col("is_generous_tipper").cast("double")).alias("generous_share"),
        )
        .orderBy("day_of_week", "hour")
    )


def order_report(df: DataFrame, keys: list[str], descending: list[str] = ()) -> DataFrame:
    """Sorts a report by its keys ascending (NULL first), except the keys
    named in `descending`, which sort largest first."""
    order = [F.desc(k) if k in descending else F.asc_nulls_first(k) for k in keys]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows in `order_by` order (a bounded per-task top-n), or any
    n rows when no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
