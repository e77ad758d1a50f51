"""Trip demand forecasts per pickup grid cell and hour.

A cell's trips in one hour of the day are few, so their own mean is noisy. The model
weighs it against what is typical: the cell's trips in all hours, shared out like the
whole city's over the week. Both weights are learned from every hour of every cell,
hours without trips included. An hour's own trips are left out of the means that are
to explain it, so that the weights hold for hours not seen yet.

Only pickups within the months that the trip files are named for count: others come
from meters with a wrong clock.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import analytics as A
from tripflow.operators import modeling as M
from tripflow.plans.quarters import file_month
from tripflow.plans.trip_reports import cleaned_trips
from tripflow.sources.storage import stage

CELL = ["cell_lat", "cell_lon"]
SLOT = ["day_of_week", "hour"]
FEATURES = ["own_mean", "typical"]
HORIZON_HOURS = 24


def served_months(trips: DataFrame) -> list[_dt.date]:
    """The first day of each month that has both a trip file and pickups, in order."""
    files = {r[0] for r in trips.select(file_month(F.col(S.SOURCE_FILE))).distinct().collect()}
    pickups = {r[0] for r in trips.select(F.date_format(S.PICKUP, "yyyy-MM")).distinct().collect()}
    return [_dt.date.fromisoformat(f"{month}-01") for month in sorted((files & pickups) - {None})]


def hours_of_cells(demand: DataFrame, cells: DataFrame, first: _dt.date, days: int) -> DataFrame:
    """How many hours of each cell and slot of the week had which number of trips.

    `demand` has the hours with trips on the `days` days from `first` on. Hours
    without trips are counted from the calendar, and not listed.
    """
    count = Counter((first + _dt.timedelta(n)).weekday() for n in range(days))
    slots = F.array(*[F.struct(F.lit(d).alias("day_of_week"), F.lit(h).alias("hour"), F.lit(count[d]).alias("hours")) for d in range(7) for h in range(24)])
    busy = demand.select(*CELL, F.weekday("pickup_hour").alias("day_of_week"), F.hour("pickup_hour").alias("hour"), "trips")
    row = lambda df, trips, hours: df.select(*CELL, *SLOT, trips.cast("long").alias("trips"), hours.cast("long").alias("hours"))
    rows = (
        row(cells.select(*CELL, F.inline(slots)), F.lit(0), F.col("hours"))
        .union(row(busy, F.col("trips"), F.lit(1)))
        .union(row(busy, F.lit(0), F.lit(-1)))
    )
    return rows.groupBy(*CELL, *SLOT, "trips").agg(F.sum("hours").alias("hours")).where("hours > 0")


def with_means(hours: DataFrame, days: int, without_own: bool) -> DataFrame:
    """Adds own_mean, a cell's trips at this hour of the day, and typical, its trips in
    an hour of any kind times how busy the city is in this slot of the week.

    With `without_own`, the trips of the hour itself are left out of both.
    """
    trips = F.sum(F.col("trips") * F.col("hours"))
    city = hours.groupBy(*SLOT).agg(trips.alias("trips"), F.sum("hours").alias("hours")).collect()  # 168 rows
    mean = sum(r["trips"] for r in city) / max(1, sum(r["hours"] for r in city))
    busy = [(r["day_of_week"], r["hour"], r["trips"] / r["hours"] / mean if mean else 0.0) for r in city]
    busy = hours.sparkSession.createDataFrame(busy, "day_of_week int, hour int, busy double")
    own, one = (F.col("trips"), 1) if without_own else (F.lit(0), 0)
    # A cell has 168 slots, each with a few numbers of trips.
    total = lambda *keys: trips.over(Window.partitionBy(*keys)) - own
    return hours.join(F.broadcast(busy), SLOT).select(
        *hours.columns, (total(*CELL, "hour") / max(1, days - one)).alias("own_mean"),
        (total(*CELL) / max(1, 24 * days - one) * F.col("busy")).alias("typical"),
    )


def fit_demand(hours: DataFrame, days: int) -> Column:
    """The trips to expect in an hour, from own_mean and typical; never below 0."""
    rows = stage(with_means(hours, days, True), "demand-features")
    model = M.fit_linear(rows, FEATURES, "trips", weight="hours")
    terms = {"intercept": float(model.intercept), **dict(zip(FEATURES, map(float, model.coefficients)))}
    return F.greatest(M.linear_prediction(terms, FEATURES), F.lit(0.0))


def _between(demand: DataFrame, first: _dt.date, end: _dt.date) -> DataFrame:
    at = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    return demand.where((F.col("pickup_hour") >= at(first)) & (F.col("pickup_hour") < at(end)))


def forecast_demand(trips: DataFrame, first: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Forecasts the trips of each cell in the 24 hours after the last trips.

    Learns from all hours, or from those in first <= day < end. Returns cell_lat,
    cell_lon, pickup_hour and forecast_trips, one row for each cell and hour.
    """
    demand = stage(A.hourly_cell_demand(trips), "demand")
    if first and end:
        demand = _between(demand, first, end)
    begin, last = demand.agg(F.min("pickup_hour"), F.max("pickup_hour")).first()
    if last is None:
        return demand.select(*CELL, "pickup_hour", F.lit(None).cast("double").alias("forecast_trips"))
    days = (last.date() - begin.date()).days + 1
    hours = stage(hours_of_cells(demand, demand.select(*CELL).distinct(), begin.date(), days), "demand-hours")
    expected = fit_demand(hours, days)
    ahead = [last + _dt.timedelta(hours=n) for n in range(1, HORIZON_HOURS + 1)]
    wanted = trips.sparkSession.createDataFrame([(t.weekday(), t.hour, t) for t in ahead], "day_of_week int, hour int, pickup_hour timestamp_ntz")
    slots = with_means(hours, days, False).select(*CELL, *SLOT, *FEATURES).distinct()
    return slots.join(F.broadcast(wanted), SLOT).select(*CELL, "pickup_hour", expected.alias("forecast_trips"))


def demand_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips expected per pickup cell in each of the 24 hours after the data."""
    trips = cleaned_trips(spark, table_dir)
    months = served_months(trips)
    if not months:
        return forecast_demand(trips)
    return forecast_demand(trips, months[0], _month_after(months[-1]))


def _month_after(day: _dt.date, months: int = 1) -> _dt.date:
    number = day.year * 12 + day.month - 1 + months
    return _dt.date(number // 12, number % 12 + 1, 1)


def backtest_quarter(demand: DataFrame, quarter: _dt.date) -> DataFrame:
    """Errors of forecasts for every cell and hour of the quarter that begins on
    `quarter`, learned from the quarter before: one row with trips, cell_hours,
    mean_rmse (each cell's own mean by hour of the day) and model_rmse."""
    begin, end = _month_after(quarter, -3), _month_after(quarter, 3)
    cells = stage(_between(demand, begin, end).select(*CELL).distinct(), "demand-cells")
    days = (quarter - begin).days
    known = stage(hours_of_cells(_between(demand, begin, quarter), cells, begin, days), "demand-hours")
    tested = hours_of_cells(_between(demand, quarter, end), cells, quarter, (end - quarter).days)
    means = with_means(known, days, False).withColumn("expected", fit_demand(known, days)).select(*CELL, *SLOT, "own_mean", "expected").distinct()
    means = means.select(*[F.col(c).alias(f"known_{c}") for c in [*CELL, *SLOT]], "own_mean", "expected")
    same = [tested[c].eqNullSafe(means[f"known_{c}"]) for c in [*CELL, *SLOT]]
    hours, trips = F.col("hours"), F.col("trips")
    rmse = lambda forecast: F.sqrt(F.sum(hours * (trips - F.col(forecast)) ** 2) / F.sum(hours))
    return tested.join(means, same).agg(
        F.sum(trips * hours).alias("trips"), F.sum(hours).alias("cell_hours"),
        rmse("own_mean").alias("mean_rmse"), rmse("expected").alias("model_rmse"),
    )


def demand_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well the demand model of each quarter forecasts the next one, beside the
    plain mean of each cell and hour of the day."""
    trips = cleaned_trips(spark, table_dir)
    served = set(served_quarters(trips))
    demand = stage(A.hourly_cell_demand(trips), "demand")
    result = spark.createDataFrame([], "year_quarter string, trips bigint, cell_hours bigint, mean_rmse double, model_rmse double")
    for quarter in sorted(q for q in served if _month_after(q, -3) in served):
        name = F.lit(f"{quarter.year}_Q{quarter.month // 3 + 1}").alias("year_quarter")
        result = result.unionByName(backtest_quarter(demand, quarter).select(name, "*"))
    return result


def served_quarters(trips: DataFrame) -> list[_dt.date]:
    """The first day of each quarter that has pickups and a trip file of its months."""
    start = lambda month: f"{month[:4]}-{(int(month[5:]) - 1) // 3 * 3 + 1:02d}-01"
    files = {start(r[0]) for r in trips.select(file_month(F.col(S.SOURCE_FILE))).distinct().collect() if r[0]}
    pickups = {start(r[0]) for r in trips.select(F.date_format(S.PICKUP, "yyyy-MM")).distinct().collect()}
    return [_dt.date.fromisoformat(day) for day in sorted(files & pickups)]
