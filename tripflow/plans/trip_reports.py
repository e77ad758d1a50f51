"""Named queries over the raw trip records: cleaning, features and reports.

Each query takes (spark, table_dir), reads `<table_dir>/trip_records.parquet`
and returns a DataFrame. Where plain SQL can state the same result, a DuckDB
query over the same tables sits beside it as `<NAME>_SQL`; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import analytics as A
from tripflow.operators import cleaning as C
from tripflow.operators import features as FT
from tripflow.sources.readers import read_table
from tripflow.sources.storage import stored


def trip_records(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "trip_records")


# All reports share the cleaned trips: they are cleaned once for the files there are,
# and again when a file is new or has changed.
def cleaned_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    return stored(trip_records(spark, table_dir), "cleaned_trips", C.clean_trips)


# DuckDB statement of the trip cleaning, shared by the oracles below.
_DOUBLES = [S.DISTANCE, S.PICKUP_LON, S.PICKUP_LAT, S.DROPOFF_LON, S.DROPOFF_LAT, S.FARE, S.TIP, S.TOTAL]
_RAW_SELECT = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _DOUBLES else c for c in S.TRIP_COLUMNS
)
_MEDIANS = ", ".join(f"median(CAST({c} AS DOUBLE)) AS m_{c}" for c in S.IMPUTED_COLUMNS)
_IMPUTED_SELECT = ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" if c in S.IMPUTED_COLUMNS else c for c in S.TRIP_COLUMNS
)
CLEAN_TRIPS_CTE = f"""
WITH raw AS (SELECT {_RAW_SELECT} FROM trip_records),
dedup AS (SELECT DISTINCT * FROM raw),
complete AS (
  SELECT * FROM dedup
  WHERE fare_amount IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
med AS (SELECT {_MEDIANS} FROM complete),
imputed AS (SELECT {_IMPUTED_SELECT} FROM complete, med),
ranged AS (
  SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0
         AS trip_duration_minutes
  FROM imputed
  WHERE fare_amount BETWEEN 0 AND 500 AND passenger_count BETWEEN 1 AND 6 AND trip_distance BETWEEN 0 AND 100),
clean_trips AS (SELECT * FROM ranged WHERE trip_duration_minutes > 0 AND trip_duration_minutes <= 300)
"""


def clean_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips: repeats and rows missing fare or either time dropped,
    gaps filled with exact medians, range rules applied, duration added."""
    return cleaned_trips(spark, table_dir)


CLEAN_TRIPS_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM clean_trips"


def drop_duplicate_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per set of identical records with its number of copies."""
    return C.count_copies(trip_records(spark, table_dir))


DROP_DUPLICATE_TRIPS_SQL = f"""
SELECT {", ".join(S.TRIP_COLUMNS)}, count(*) AS copies FROM trip_records GROUP BY ALL
"""


def impute_trip_medians(spark: SparkSession, table_dir: str) -> DataFrame:
    """The median fill value and the number of filled cells of each imputed column."""
    stages = C.clean_trip_stages(trip_records(spark, table_dir))
    complete = stages.complete
    counts = complete.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in S.IMPUTED_COLUMNS])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(stages.medians[c]).cast("double").alias("median"),
                        F.col(c).cast("bigint").alias("filled_cells"),
                    )
                    for c in S.IMPUTED_COLUMNS
                ]
            )
        )
    )


IMPUTE_TRIP_MEDIANS_SQL = CLEAN_TRIPS_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT m_{c} FROM med) AS median, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS filled_cells FROM complete"
    for c in S.IMPUTED_COLUMNS
)


def cleaning_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows before, removed and after each cleaning rule, in order."""
    return C.cleaning_audit(trip_records(spark, table_dir))


CLEANING_AUDIT_SQL = CLEAN_TRIPS_CTE + """,
counts AS (
  SELECT (SELECT count(*) FROM trip_records) AS n0, (SELECT count(*) FROM dedup) AS n1,
    (SELECT count(*) FROM complete) AS n2,
    (SELECT count(*) FROM imputed WHERE fare_amount BETWEEN 0 AND 500) AS n3,
    (SELECT count(*) FROM imputed WHERE fare_amount BETWEEN 0 AND 500 AND passenger_count BETWEEN 1 AND 6) AS n4,
    (SELECT count(*) FROM ranged) AS n5, (SELECT count(*) FROM clean_trips) AS n6),
steps AS (
  SELECT 1 AS step_order, 'duplicates' AS rule, n0 AS b, n1 AS a, n0 AS t FROM counts
  UNION ALL SELECT 2, 'missing_critical', n1, n2, n0 FROM counts
  UNION ALL SELECT 3, 'fare_range', n2, n3, n0 FROM counts
  UNION ALL SELECT 4, 'passenger_range', n3, n4, n0 FROM counts
  UNION ALL SELECT 5, 'distance_range', n4, n5, n0 FROM counts
  UNION ALL SELECT 6, 'duration_range', n5, n6, n0 FROM counts)
SELECT CAST(step_order AS INT) AS step_order, rule, b AS rows_before, b - a AS rows_removed, a AS rows_after,
  round_even(a * 100.0 / nullif(t, 0), 2) AS retained_percentage
FROM steps
"""


def trip_time_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calendar, weekday, period, rush-hour and quarter features per cleaned trip."""
    return FT.add_time_features(cleaned_trips(spark, table_dir)).select(S.TRIP_ID, *FT.TIME_FEATURES)


TRIP_TIME_FEATURES_SQL = CLEAN_TRIPS_CTE + """
SELECT trip_id,
  CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month,
  CAST(day(tpep_pickup_datetime) AS INT) AS day, CAST(hour(tpep_pickup_datetime) AS INT) AS hour,
  CAST(minute(tpep_pickup_datetime) AS INT) AS minute,
  CAST(isodow(tpep_pickup_datetime) - 1 AS INT) AS day_of_week,
  dayname(tpep_pickup_datetime) AS day_name,
  CAST(isodow(tpep_pickup_datetime) >= 6 AS INT) AS is_weekend,
  CASE WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
       WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
       WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_period,
  CAST(hour(tpep_pickup_datetime) IN (7, 8, 9, 17, 18, 19) AND isodow(tpep_pickup_datetime) <= 5 AS INT)
    AS is_rush_hour,
  CAST(quarter(tpep_pickup_datetime) AS INT) AS quarter,
  year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter,
  strftime(tpep_pickup_datetime, '%Y-%m') AS year_month
FROM clean_trips
"""


def trip_category_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distance, distance-bin, fare, duration and group-size categories per cleaned trip."""
    return FT.add_category_features(cleaned_trips(spark, table_dir)).select(S.TRIP_ID, *FT.CATEGORY_FEATURES)


TRIP_CATEGORY_FEATURES_SQL = CLEAN_TRIPS_CTE + """
SELECT trip_id,
  CASE WHEN trip_distance <= 1 THEN 'Short' WHEN trip_distance <= 5 THEN 'Medium'
       WHEN trip_distance <= 15 THEN 'Long' ELSE 'Very_Long' END AS distance_category,
  CASE WHEN trip_distance <= 0 THEN NULL WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 3 THEN '1-3'
       WHEN trip_distance <= 5 THEN '3-5' WHEN trip_distance <= 10 THEN '5-10' ELSE '10+' END AS distance_bin,
  CASE WHEN fare_amount <= 10 THEN 'Budget' WHEN fare_amount <= 25 THEN 'Standard'
       WHEN fare_amount <= 50 THEN 'Premium' ELSE 'Luxury' END AS fare_category,
  CASE WHEN trip_duration_minutes <= 10 THEN 'Quick' WHEN trip_duration_minutes <= 30 THEN 'Normal'
       WHEN trip_duration_minutes <= 60 THEN 'Long' ELSE 'Very_Long' END AS duration_category,
  CASE WHEN passenger_count = 1 THEN 'Solo' WHEN passenger_count = 2 THEN 'Couple'
       WHEN passenger_count <= 4 THEN 'Small_Group' ELSE 'Large_Group' END AS group_size_category
FROM clean_trips
"""


def trip_measure_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fare per mile, tip percentage, generous flag, speed, fare per passenger
    and straight-line distance per cleaned trip."""
    return FT.add_measure_features(cleaned_trips(spark, table_dir)).select(S.TRIP_ID, *FT.MEASURE_FEATURES)


TRIP_MEASURE_FEATURES_SQL = CLEAN_TRIPS_CTE + """,
ratio AS (SELECT median(fare_amount / trip_distance) AS m FROM clean_trips WHERE trip_distance > 0),
tipped AS (
  SELECT *, CASE WHEN fare_amount = 0 THEN (CASE WHEN tip_amount > 0 THEN 'Infinity'::DOUBLE
                                                  WHEN tip_amount < 0 THEN '-Infinity'::DOUBLE ELSE 0.0 END)
                 ELSE tip_amount / fare_amount * 100 END AS tip_percentage
  FROM clean_trips)
SELECT trip_id,
  CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance ELSE (SELECT m FROM ratio) END AS fare_per_mile,
  tip_percentage,
  CAST(tip_percentage > 20 AS INT) AS is_generous_tipper,
  trip_distance / (trip_duration_minutes / 60.0) AS average_speed_mph,
  CASE WHEN passenger_count = 0 THEN NULL ELSE fare_amount / passenger_count END AS fare_per_passenger,
  sqrt((dropoff_latitude - pickup_latitude) * (dropoff_latitude - pickup_latitude)
     + (dropoff_longitude - pickup_longitude) * (dropoff_longitude - pickup_longitude)) * 111.0
    AS straight_line_distance
FROM tipped
"""


def one_hot_trip_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Boolean indicators of the five trip categories over fixed levels."""
    df = FT.add_category_features(FT.add_time_features(cleaned_trips(spark, table_dir)))
    return FT.one_hot(df, S.ONE_HOT_LEVELS).select(S.TRIP_ID, *FT.one_hot_columns())


ONE_HOT_TRIP_CATEGORIES_SQL = CLEAN_TRIPS_CTE + """,
cats AS (
  SELECT trip_id,
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_period,
    CASE WHEN trip_distance <= 1 THEN 'Short' WHEN trip_distance <= 5 THEN 'Medium'
         WHEN trip_distance <= 15 THEN 'Long' ELSE 'Very_Long' END AS distance_category,
    CASE WHEN fare_amount <= 10 THEN 'Budget' WHEN fare_amount <= 25 THEN 'Standard'
         WHEN fare_amount <= 50 THEN 'Premium' ELSE 'Luxury' END AS fare_category,
    CASE WHEN trip_duration_minutes <= 10 THEN 'Quick' WHEN trip_duration_minutes <= 30 THEN 'Normal'
         WHEN trip_duration_minutes <= 60 THEN 'Long' ELSE 'Very_Long' END AS duration_category,
    CASE WHEN passenger_count = 1 THEN 'Solo' WHEN passenger_count = 2 THEN 'Couple'
         WHEN passenger_count <= 4 THEN 'Small_Group' ELSE 'Large_Group' END AS group_size_category
  FROM clean_trips)
SELECT trip_id, """ + ", ".join(
    f"coalesce({cat} = '{level}', false) AS {cat}_{level}"
    for cat, levels in S.ONE_HOT_LEVELS.items()
    for level in levels
) + "\nFROM cats\n"


def quarterly_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips, revenue and mean fare, distance, passengers and tips per quarter."""
    return A.quarterly_summary(cleaned_trips(spark, table_dir))


QUARTERLY_SUMMARY_SQL = CLEAN_TRIPS_CTE + """
SELECT year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter,
  count(fare_amount) AS fare_amount_count, sum(fare_amount) AS fare_amount_sum,
  avg(fare_amount) AS fare_amount_mean, stddev_samp(fare_amount) AS fare_amount_std,
  avg(trip_distance) AS trip_distance_mean, sum(trip_distance) AS trip_distance_sum,
  sum(passenger_count) AS passenger_count_sum, avg(passenger_count) AS passenger_count_mean,
  sum(tip_amount) AS tip_amount_sum, avg(tip_amount) AS tip_amount_mean
FROM clean_trips GROUP BY 1 ORDER BY 1
"""


def monthly_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fare revenue per month number, years merged."""
    return A.monthly_revenue(cleaned_trips(spark, table_dir))


MONTHLY_REVENUE_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(month(tpep_pickup_datetime) AS INT) AS month, sum(fare_amount) AS revenue
FROM clean_trips GROUP BY 1 ORDER BY 1
"""


def trips_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips per pickup hour."""
    return A.trips_by_hour(cleaned_trips(spark, table_dir))


TRIPS_BY_HOUR_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour, count(*) AS trips FROM clean_trips GROUP BY 1 ORDER BY 1
"""


def trips_by_day_name(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips per weekday, Monday first."""
    return A.trips_by_day_name(cleaned_trips(spark, table_dir))


TRIPS_BY_DAY_NAME_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS INT) AS day_of_week, dayname(tpep_pickup_datetime) AS day_name,
  count(*) AS trips FROM clean_trips GROUP BY 1, 2 ORDER BY 1
"""


def trips_by_passenger_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips per passenger count, ascending."""
    return A.trips_by_passenger_count(cleaned_trips(spark, table_dir))


TRIPS_BY_PASSENGER_COUNT_SQL = CLEAN_TRIPS_CTE + """
SELECT passenger_count, count(*) AS trips FROM clean_trips GROUP BY 1 ORDER BY 1
"""


def pickup_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Earliest and latest cleaned pickup."""
    return A.pickup_range(cleaned_trips(spark, table_dir))


PICKUP_RANGE_SQL = CLEAN_TRIPS_CTE + """
SELECT min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup FROM clean_trips
"""


def peak_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every pickup hour tied for the most cleaned trips."""
    return A.peak_hours(cleaned_trips(spark, table_dir))


PEAK_HOURS_SQL = CLEAN_TRIPS_CTE + """,
h AS (SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour, count(*) AS trips FROM clean_trips GROUP BY 1)
SELECT hour, trips FROM h WHERE trips = (SELECT max(trips) FROM h) ORDER BY hour
"""


def busiest_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """The weekday name with most cleaned trips, ties to the alphabetically first."""
    return A.busiest_day(cleaned_trips(spark, table_dir))


BUSIEST_DAY_SQL = CLEAN_TRIPS_CTE + """
SELECT dayname(tpep_pickup_datetime) AS day_name, count(*) AS trips FROM clean_trips
GROUP BY 1 ORDER BY trips DESC, day_name LIMIT 1
"""


def revenue_run_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fare revenue per service day and the 90-day estimate."""
    return A.revenue_run_rate(cleaned_trips(spark, table_dir), days=90)


REVENUE_RUN_RATE_SQL = CLEAN_TRIPS_CTE + """,
t AS (SELECT count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS d, coalesce(sum(fare_amount), 0) AS r
      FROM clean_trips)
SELECT d AS service_days, r AS total_revenue,
  CASE WHEN d = 0 THEN 0.0 ELSE r / d END AS daily_revenue,
  CASE WHEN d = 0 THEN 0.0 ELSE r / d END * 90 AS quarterly_estimate
FROM t
"""


def trip_averages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and mean fare, distance and passengers of the cleaned trips."""
    return A.trip_averages(cleaned_trips(spark, table_dir))


TRIP_AVERAGES_SQL = CLEAN_TRIPS_CTE + """
SELECT count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
  avg(passenger_count) AS avg_passengers FROM clean_trips
"""


def trips_per_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per calendar month."""
    return A.trips_per_month(cleaned_trips(spark, table_dir))


TRIPS_PER_MONTH_SQL = CLEAN_TRIPS_CTE + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips, sum(fare_amount) AS revenue,
  avg(trip_distance) AS avg_distance FROM clean_trips GROUP BY 1 ORDER BY 1
"""


def trips_per_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and revenue per calendar pickup date."""
    return A.trips_per_day(cleaned_trips(spark, table_dir))


TRIPS_PER_DAY_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(fare_amount) AS revenue,
  sum(fare_amount) / count(*) AS avg_fare FROM clean_trips GROUP BY 1 ORDER BY 1
"""


def revenue_by_pickup_cell(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and revenue per quarter and 0.01-degree pickup cell."""
    return A.revenue_by_pickup_cell(cleaned_trips(spark, table_dir))


REVENUE_BY_PICKUP_CELL_SQL = CLEAN_TRIPS_CTE + """
SELECT year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter,
  CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_lon,
  count(*) AS trips, sum(fare_amount) AS revenue, sum(fare_amount) / count(*) AS avg_fare
FROM clean_trips GROUP BY 1, 2, 3
"""


def hourly_cell_demand(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and revenue per pickup cell and wall-clock hour."""
    return A.hourly_cell_demand(cleaned_trips(spark, table_dir))


HOURLY_CELL_DEMAND_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_lon,
  date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*) AS trips, sum(fare_amount) AS revenue
FROM clean_trips GROUP BY 1, 2, 3
"""


def top_routes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent routes between 0.01-degree cells."""
    return A.top_routes(cleaned_trips(spark, table_dir), k=10)


TOP_ROUTES_SQL = CLEAN_TRIPS_CTE + """,
r AS (
  SELECT CAST(floor(pickup_latitude * 100) AS BIGINT) AS pickup_cell_lat,
    CAST(floor(pickup_longitude * 100) AS BIGINT) AS pickup_cell_lon,
    CAST(floor(dropoff_latitude * 100) AS BIGINT) AS dropoff_cell_lat,
    CAST(floor(dropoff_longitude * 100) AS BIGINT) AS dropoff_cell_lon,
    count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
  FROM clean_trips GROUP BY 1, 2, 3, 4)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_cell_lat, pickup_cell_lon, dropoff_cell_lat,
  dropoff_cell_lon) AS INT) AS rank, * FROM r
ORDER BY rank LIMIT 10
"""


def quarter_period_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and revenue by quarter and time of day, with subtotals and total."""
    return A.quarter_period_rollup(cleaned_trips(spark, table_dir))


QUARTER_PERIOD_ROLLUP_SQL = CLEAN_TRIPS_CTE + """,
k AS (
  SELECT year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter,
    CASE WHEN hour(tpep_pickup_datetime) BETWEEN 5 AND 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_period,
    fare_amount FROM clean_trips)
SELECT CASE grouping(year_quarter, time_period) WHEN 0 THEN 'detail' WHEN 1 THEN 'quarter' ELSE 'total' END
    AS level,
  year_quarter, time_period, count(*) AS trips, sum(fare_amount) AS revenue, sum(fare_amount) / count(*) AS avg_fare
FROM k GROUP BY ROLLUP (year_quarter, time_period)
"""


def sample_distance_fare(spark: SparkSession, table_dir: str) -> DataFrame:
    """A seeded sample of up to 5,000 cleaned trips with distance and fare."""
    return A.sample_rows(cleaned_trips(spark, table_dir), n=5000, seed=S.SEED,
                         columns=[S.TRIP_ID, S.DISTANCE, S.FARE])


def tip_rate_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tipping by weekday and pickup hour of the cleaned trips: trips, mean tip
    percentage over trips with a fare above 0, and the share of generous
    tippers (tip above 20% of the fare)."""
    return A.tip_rate_by_hour(FT.add_measure_features(cleaned_trips(spark, table_dir)))


TIP_RATE_BY_HOUR_SQL = CLEAN_TRIPS_CTE + """,
tipped AS (
  SELECT *, CASE WHEN fare_amount = 0 THEN (CASE WHEN tip_amount > 0 THEN 'Infinity'::DOUBLE
                                                  WHEN tip_amount < 0 THEN '-Infinity'::DOUBLE ELSE 0.0 END)
                 ELSE tip_amount / fare_amount * 100 END AS tip_percentage
  FROM clean_trips)
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS INT) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INT) AS hour,
  count(*) AS trips, avg(tip_percentage) FILTER (WHERE fare_amount > 0) AS avg_tip_percentage,
  avg(CASE WHEN tip_percentage > 20 THEN 1.0 ELSE 0.0 END) AS generous_share
FROM tipped GROUP BY 1, 2 ORDER BY 1, 2
"""
