"""What changes from quarter to quarter: restated figures, models on unseen trips
and the mix of trips."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions import time as TM
from tripflow.operators import features as FT
from tripflow.operators import modeling as M
from tripflow.operators.profiling import FILE_MONTH
from tripflow.plans.trip_reports import CLEAN_TRIPS_CTE, cleaned_trips
from tripflow.sources.readers import is_missing
from tripflow.sources.storage import new_run_dir, stage
from tripflow.sources.writers import write_parquet

HISTORY_SCHEMA = (
    "year_quarter string, trips_added bigint, revenue_added double, trips_to_date bigint, revenue_to_date double, file_month string"
)
CATEGORIES = ["time_period", "distance_category", "fare_category", "duration_category", "group_size_category"]


def file_month(source: Column) -> Column:
    """The month in the name of a monthly trip file, as 2024-01; NULL without one."""
    month = F.regexp_extract(source, FILE_MONTH, 1)
    return F.when(month != "", month)


def next_quarter(year_quarter: Column) -> Column:
    """The calendar quarter after one such as 2024_Q4."""
    year, quarter = F.split_part(year_quarter, F.lit("_Q"), F.lit(1)).cast("int"), F.right(year_quarter, F.lit(1)).cast("int")
    return F.format_string("%d_Q%d", year + F.floor(quarter / 4).cast("int"), quarter % 4 + 1)


def _stored_history(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/history")
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return spark.createDataFrame([], HISTORY_SCHEMA)


def restate_quarters_job(trips: DataFrame, folder: str) -> DataFrame:
    """Adds monthly trip files to the quarterly figures kept in `folder`.

    `trips` holds cleaned trips with year_quarter and file_month, of any number of
    months. Months are applied in order, the one without a name first. Those applied
    before are left out, so a rerun changes nothing; a month before the last one
    applied raises an error, since its restatement would come too late.

    `history` keeps one row for each month and quarter that it changed. `published`
    has the current figures, one file a quarter, and only the quarters that changed
    are written again. Returns the history.
    """
    # All of these tables have a row for each quarter and month.
    before = stage(_stored_history(trips.sparkSession, folder), "quarterly-history")
    added = trips.groupBy("file_month", "year_quarter").agg(F.count("*").alias("trips_added"), F.sum(S.FARE).alias("revenue_added"))
    month = F.coalesce("file_month", F.lit(""))
    applied = {r[0] or "" for r in before.select("file_month").distinct().collect()}
    added = stage(added.where(~month.isin(applied)), "quarterly-additions")
    late = added.where(month < max(applied, default="")).first()
    if late:
        raise ValueError(f"file month {late['file_month']} comes before {max(applied)}, which has been applied")
    known = before.groupBy("year_quarter").agg(
        F.max_by("trips_to_date", month).alias("trips_known"), F.max_by("revenue_to_date", month).alias("revenue_known")
    )
    in_order = Window.partitionBy("year_quarter").orderBy(month)
    to_date = lambda c: (F.sum(f"{c}_added").over(in_order) + F.coalesce(f"{c}_known", F.lit(0))).alias(f"{c}_to_date")
    new = added.join(known, "year_quarter", "left").select(
        "year_quarter", "trips_added", "revenue_added", to_date("trips"), to_date("revenue"), "file_month"
    )
    new = stage(new.coalesce(1), "quarterly-restatements")
    write_parquet(new, f"{folder}/history", ["file_month"], replace_partitions_only=True)
    latest = new.groupBy("year_quarter").agg(F.max_by(F.struct("file_month", "trips_to_date", "revenue_to_date"), month).alias("latest"))
    figures = latest.select("latest.file_month", F.col("latest.trips_to_date").alias("trips"), F.col("latest.revenue_to_date").alias("revenue"), "year_quarter")
    write_parquet(figures.coalesce(1), f"{folder}/published", ["year_quarter"], replace_partitions_only=True)
    return _stored_history(trips.sparkSession, folder)


def with_file_month(trips: DataFrame) -> DataFrame:
    return trips.select(
        file_month(F.col(S.SOURCE_FILE)).alias("file_month"), TM.year_quarter(F.col(S.PICKUP)).alias("year_quarter"), S.FARE
    )


def restate_quarters(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each monthly trip file added to every quarter, and the figures to date."""
    history = restate_quarters_job(with_file_month(cleaned_trips(spark, table_dir)), new_run_dir(spark, "restate_quarters"))
    return history.select("file_month", "year_quarter", "trips_added", "revenue_added", "trips_to_date", "revenue_to_date")


RESTATE_QUARTERS_SQL = CLEAN_TRIPS_CTE + """,
added AS (
  SELECT nullif(regexp_extract(source_file, '(?:tripdata|cab_trips)_(\\d{4}-\\d{2})', 1), '') AS file_month,
    year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter,
    count(*) AS trips_added, sum(fare_amount) AS revenue_added
  FROM clean_trips GROUP BY 1, 2)
SELECT *, CAST(sum(trips_added) OVER months AS BIGINT) AS trips_to_date, sum(revenue_added) OVER months AS revenue_to_date
FROM added WINDOW months AS (PARTITION BY year_quarter ORDER BY file_month NULLS FIRST)
"""


def next_quarter_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Errors of each quarter's trips under the fare model of the quarter before."""
    features = list(S.MODEL_FEATURES)
    trips = FT.add_time_features(cleaned_trips(spark, table_dir)).select(*features, S.FARE, "year_quarter")
    fits = M.grouped_least_squares(trips, "year_quarter", features, S.FARE)
    # One row for each quarter.
    coefficients = [f"coef_{i}" for i in range(len(features))]
    models = F.broadcast(fits.select(next_quarter(F.col("group_key")).alias("year_quarter"), "intercept", *coefficients))
    prediction = sum((F.col(k) * F.col(c) for k, c in zip(coefficients, features)), F.col("intercept"))
    scored = trips.join(models, "year_quarter", "left").withColumn("error", prediction - F.col(S.FARE))
    return scored.groupBy("year_quarter").agg(
        F.count("*").alias("trips"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("mean_error"),
    )


def quarterly_category_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the mix of each trip category lies from the quarter before: half the
    sum of the differences between the levels' shares, from 0 to 1."""
    trips = FT.add_category_features(FT.add_time_features(cleaned_trips(spark, table_dir)))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CATEGORIES]))
    counts = trips.select("year_quarter", each).groupBy("year_quarter", "column_name", "level").count()
    # From here on there are a few rows for each quarter.
    total = Window.partitionBy("year_quarter", "column_name")
    shares = counts.withColumn("trips", F.sum("count").over(total)).withColumn("share", F.col("count") / F.col("trips"))
    # Each share counts for its own quarter and against the next one.
    own = shares.select("year_quarter", "column_name", "level", "share", "trips", F.lit(None).cast("long").alias("trips_before"))
    before = shares.select(
        next_quarter(F.col("year_quarter")).alias("year_quarter"), "column_name", "level", -F.col("share"), F.lit(None).cast("long"), "trips"
    )
    moved = own.union(before).groupBy("year_quarter", "column_name", "level").agg(
        F.abs(F.sum("share")).alias("moved"), F.max("trips").alias("trips"), F.max("trips_before").alias("trips_before")
    )
    drift = moved.groupBy("year_quarter", "column_name").agg(
        F.max("trips").alias("trips"), F.when(F.max("trips_before") > 0, F.least(F.sum("moved") / 2, F.lit(1.0))).alias("drift")
    )
    return drift.where("trips is not null")


_DRIFT_LEVELS = " UNION ALL ".join(f"SELECT year_quarter, period, '{c}' AS column_name, {c} AS level FROM labelled" for c in CATEGORIES)
QUARTERLY_CATEGORY_DRIFT_SQL = CLEAN_TRIPS_CTE + f""",
labelled AS (
  SELECT year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter,
    year(tpep_pickup_datetime) * 4 + quarter(tpep_pickup_datetime) AS period,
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
  FROM clean_trips),
levels AS ({_DRIFT_LEVELS}),
totals AS (SELECT year_quarter, period, column_name, count(*) AS trips FROM levels GROUP BY ALL),
counts AS (SELECT period, column_name, level, count(*) AS n FROM levels GROUP BY ALL),
names AS (SELECT DISTINCT column_name, level FROM levels)
SELECT t.year_quarter, t.column_name, t.trips,
  CASE WHEN max(p.trips) IS NOT NULL
    THEN sum(abs(coalesce(c.n, 0) / t.trips - coalesce(b.n, 0) / p.trips)) / 2 END AS drift
FROM totals t JOIN names n USING (column_name)
LEFT JOIN totals p ON p.period = t.period - 1 AND p.column_name = t.column_name
LEFT JOIN counts c ON c.period = t.period AND c.column_name = t.column_name AND c.level IS NOT DISTINCT FROM n.level
LEFT JOIN counts b ON b.period = t.period - 1 AND b.column_name = t.column_name AND b.level IS NOT DISTINCT FROM n.level
GROUP BY 1, 2, 3
"""
