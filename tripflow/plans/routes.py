"""Where taxis go, how long it takes and what it costs: reports on cleaned trips
between grid cells of 0.01 degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions import categories, geo, measures
from tripflow.functions import time as TM
from tripflow.operators import features as FT
from tripflow.operators.group_quantiles import group_quantiles
from tripflow.plans.trip_reports import CLEAN_TRIPS_CTE, cleaned_trips

ROUTE = {
    "pickup_cell_lat": S.PICKUP_LAT, "pickup_cell_lon": S.PICKUP_LON,
    "dropoff_cell_lat": S.DROPOFF_LAT, "dropoff_cell_lon": S.DROPOFF_LON,
}
_ROUTE_SQL = ", ".join(f"CAST(floor({c} * 100) AS BIGINT) AS {name}" for name, c in ROUTE.items())


def with_route(trips: DataFrame) -> DataFrame:
    """Adds the grid cells where each trip begins and ends."""
    return trips.withColumns({name: geo.grid_cell(F.col(c), 100) for name, c in ROUTE.items()})


def route_fare_per_mile(spark: SparkSession, table_dir: str, min_trips: int = 5) -> DataFrame:
    """Median fare per mile of every route with at least `min_trips` trips, each
    direction by itself."""
    trips = with_route(FT.add_measure_features(cleaned_trips(spark, table_dir)))
    medians = group_quantiles(trips, list(ROUTE), "fare_per_mile", {"median_fare_per_mile": 0.5}, min_trips)
    return medians.withColumnRenamed("rows", "trips")


ROUTE_FARE_PER_MILE_SQL = CLEAN_TRIPS_CTE + f""",
ratio AS (SELECT median(fare_amount / trip_distance) AS m FROM clean_trips WHERE trip_distance > 0)
SELECT {_ROUTE_SQL}, count(*) AS trips,
  median(CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE (SELECT m FROM ratio) END) AS median_fare_per_mile
FROM clean_trips GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
"""


def route_travel_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median minutes of every route by time of day, and how many times as long as
    in the route's fastest period that is."""
    trips = with_route(cleaned_trips(spark, table_dir)).withColumn("time_period", TM.time_period(F.hour(S.PICKUP)))
    medians = group_quantiles(trips, [*ROUTE, "time_period"], S.DURATION, {"median_minutes": 0.5})
    fastest = F.min("median_minutes").over(Window.partitionBy(*ROUTE))  # four periods at most
    return medians.withColumnRenamed("rows", "trips").withColumn("slowdown", F.col("median_minutes") / fastest)


ROUTE_TRAVEL_TIMES_SQL = CLEAN_TRIPS_CTE + f""",
periods AS (
  SELECT {_ROUTE_SQL},
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_period,
    count(*) AS trips, median(trip_duration_minutes) AS median_minutes
  FROM clean_trips GROUP BY 1, 2, 3, 4, 5)
SELECT *, median_minutes / min(median_minutes) OVER (PARTITION BY {", ".join(ROUTE)}) AS slowdown FROM periods
"""


def speed_outliers(spark: SparkSession, table_dir: str, k: float = 1.5) -> DataFrame:
    """Trips whose average speed lies more than `k` interquartile ranges outside the
    quartiles of their distance category."""
    trips = cleaned_trips(spark, table_dir).where(F.col(S.DISTANCE).isNotNull()).select(
        S.TRIP_ID, categories.distance_category(F.col(S.DISTANCE)).alias("distance_category"), S.DISTANCE, S.DURATION,
        measures.average_speed_mph(F.col(S.DISTANCE), F.col(S.DURATION)).alias("average_speed_mph"),
    )
    quartiles = group_quantiles(trips, ["distance_category"], "average_speed_mph", {"q1": 0.25, "q3": 0.75})
    reach = (F.col("q3") - F.col("q1")) * k
    fences = quartiles.select("distance_category", (F.col("q1") - reach).alias("lower_fence"), (F.col("q3") + reach).alias("upper_fence"))
    speed = F.col("average_speed_mph")
    # One row for each of the four categories.
    return trips.join(F.broadcast(fences), "distance_category").where((speed < F.col("lower_fence")) | (speed > F.col("upper_fence"))).select(
        *trips.columns, "lower_fence", "upper_fence"
    )


SPEED_OUTLIERS_SQL = CLEAN_TRIPS_CTE + """,
speeds AS (
  SELECT trip_id, CASE WHEN trip_distance <= 1 THEN 'Short' WHEN trip_distance <= 5 THEN 'Medium'
      WHEN trip_distance <= 15 THEN 'Long' ELSE 'Very_Long' END AS distance_category,
    trip_distance, trip_duration_minutes, trip_distance / (trip_duration_minutes / 60.0) AS average_speed_mph
  FROM clean_trips WHERE trip_distance IS NOT NULL),
quartiles AS (
  SELECT distance_category, quantile_cont(average_speed_mph, 0.25) AS q1, quantile_cont(average_speed_mph, 0.75) AS q3
  FROM speeds GROUP BY 1),
fences AS (SELECT distance_category, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles)
SELECT s.*, lower_fence, upper_fence FROM speeds s JOIN fences USING (distance_category)
WHERE average_speed_mph < lower_fence OR average_speed_mph > upper_fence
"""


def cell_flow_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Departures, arrivals and their difference per grid cell, weekday and hour.

    Each trip counts at its pickup and at its dropoff, so both are counted in one
    grouping.
    """
    event = lambda lat, lon, time, leaves: F.struct(
        geo.grid_cell(F.col(lat), 100).alias("cell_lat"), geo.grid_cell(F.col(lon), 100).alias("cell_lon"),
        TM.weekday(F.col(time)).alias("day_of_week"), F.hour(time).alias("hour"), F.lit(leaves).alias("leaves"),
    )
    ends = F.array(event(S.PICKUP_LAT, S.PICKUP_LON, S.PICKUP, 1), event(S.DROPOFF_LAT, S.DROPOFF_LON, S.DROPOFF, 0))
    events = cleaned_trips(spark, table_dir).select(F.inline(ends))
    counts = events.groupBy("cell_lat", "cell_lon", "day_of_week", "hour").agg(
        F.count_if(F.col("leaves") == 1).alias("departures"), F.count_if(F.col("leaves") == 0).alias("arrivals")
    )
    return counts.withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))


CELL_FLOW_BALANCE_SQL = CLEAN_TRIPS_CTE + """,
events AS (
  SELECT pickup_latitude AS lat, pickup_longitude AS lon, tpep_pickup_datetime AS t, 1 AS departs FROM clean_trips
  UNION ALL SELECT dropoff_latitude, dropoff_longitude, tpep_dropoff_datetime, 0 FROM clean_trips)
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
  CAST(isodow(t) - 1 AS INT) AS day_of_week, CAST(hour(t) AS INT) AS hour,
  CAST(sum(departs) AS BIGINT) AS departures, CAST(sum(1 - departs) AS BIGINT) AS arrivals,
  CAST(sum(1 - 2 * departs) AS BIGINT) AS net_arrivals
FROM events GROUP BY 1, 2, 3, 4
"""
