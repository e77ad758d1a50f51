"""Named queries over the model table (`fare_model_rows`): audits, cleaning
and the hourly, weekday and rush-hour reports of the training jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions.missing import nans_to_nulls
from tripflow.operators import analytics as A
from tripflow.operators import cleaning as C
from tripflow.operators import profiling as P
from tripflow.sources.readers import read_table
from tripflow.sources.storage import new_run_dir
from tripflow.sources.writers import write_reports

log = logging.getLogger("tripflow")

DESCRIBED_COLUMNS = list(S.MODEL_EXPORT_COLUMNS)


def model_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "fare_model_rows")


def cleaned_model_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.clean_model_rows(model_rows(spark, table_dir))


# DuckDB statement of the model-table cleaning, shared by the oracles below.
_MODEL_DOUBLES = [S.DISTANCE, S.PASSENGERS, S.FARE]
CLEAN_MODEL_ROWS_CTE = f"""
WITH raw AS (
  SELECT row_id, chunk_file,
    {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in [S.DISTANCE, S.PASSENGERS])},
    hour, day_of_week, is_weekend, is_rush_hour,
    CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount
  FROM fare_model_rows),
clean_model_rows AS (
  SELECT * FROM raw WHERE {" AND ".join(f"{f.name} IS NOT NULL" for f in S.FARE_MODEL_SCHEMA.fields)}
    AND fare_amount > 0)
"""


def volume_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether the model table reaches one million rows; reported, never enforced."""
    return P.volume_check(model_rows(spark, table_dir), S.MIN_MODEL_ROWS)


VOLUME_CHECK_SQL = """
SELECT count(*) AS row_count, CAST(1000000 AS BIGINT) AS min_rows, count(*) >= 1000000 AS meets_minimum
FROM fare_model_rows
"""


def null_nan_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One wide row: each model-table column's count of NULL or NaN."""
    return P.null_nan_counts(model_rows(spark, table_dir))


NULL_NAN_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + f") AS {f.name}"
    for f in S.FARE_MODEL_SCHEMA.fields
) + " FROM fare_model_rows"


def describe_basic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, std, min and max of each model column, uncleaned."""
    return P.describe_basic(model_rows(spark, table_dir), DESCRIBED_COLUMNS)


DESCRIBE_BASIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
    f"ELSE CAST({c} AS DOUBLE) END AS v FROM fare_model_rows)"
    for c in DESCRIBED_COLUMNS
)


def clean_model_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model rows with no missing value and a positive fare; repeats kept."""
    return cleaned_model_rows(spark, table_dir)


CLEAN_MODEL_ROWS_SQL = CLEAN_MODEL_ROWS_CTE + "SELECT * FROM clean_model_rows"


def hourly_fares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and mean fare per hour of the uncleaned model table, NULL hour first."""
    return A.hourly_fares(nans_to_nulls(model_rows(spark, table_dir)))


HOURLY_FARES_SQL = """
SELECT hour, count(*) AS trip_count, avg(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS avg_fare
FROM fare_model_rows GROUP BY hour ORDER BY hour NULLS FIRST
"""


def hourly_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and mean fare, distance and passengers per hour of cleaned model rows."""
    return A.hourly_stats(cleaned_model_rows(spark, table_dir))


HOURLY_STATS_SQL = CLEAN_MODEL_ROWS_CTE + """
SELECT hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
  avg(passenger_count) AS avg_passengers FROM clean_model_rows GROUP BY hour ORDER BY hour
"""


def weekday_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and mean fare and distance per weekday number of cleaned model rows."""
    return A.weekday_stats(cleaned_model_rows(spark, table_dir))


WEEKDAY_STATS_SQL = CLEAN_MODEL_ROWS_CTE + """
SELECT day_of_week, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM clean_model_rows GROUP BY day_of_week ORDER BY day_of_week
"""


def rush_hour_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips and mean fare and distance by the rush-hour flag of cleaned model rows."""
    return A.rush_hour_stats(cleaned_model_rows(spark, table_dir))


RUSH_HOUR_STATS_SQL = CLEAN_MODEL_ROWS_CTE + """
SELECT is_rush_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM clean_model_rows GROUP BY is_rush_hour ORDER BY is_rush_hour
"""


def report_grouping_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hourly, weekday and rush-hour reports from one grouping-sets pass."""
    return A.report_grouping_sets(cleaned_model_rows(spark, table_dir))


REPORT_GROUPING_SETS_SQL = CLEAN_MODEL_ROWS_CTE + """
SELECT CASE WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(day_of_week) = 0 THEN 'day_of_week'
            ELSE 'is_rush_hour' END AS grouping,
  CAST(coalesce(hour, day_of_week, is_rush_hour) AS INT) AS group_value,
  count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM clean_model_rows GROUP BY GROUPING SETS ((hour), (day_of_week), (is_rush_hour))
"""


@dataclass
class SmokeReport:
    row_count: int
    columns: list[tuple[str, str]]
    first_rows: DataFrame


def smoke_check(rows: DataFrame, n: int = 5, order_by: str = "row_id") -> SmokeReport:
    """Size, schema and the first n rows of a table; a failed read raises."""
    count = rows.count()
    columns = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
    log.info("rows: %d; columns: %s", count, columns)
    return SmokeReport(count, columns, rows.orderBy(order_by).limit(n))


def read_smoke_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five model rows with the smallest row_id, after reporting size and schema."""
    return smoke_check(model_rows(spark, table_dir)).first_rows


@dataclass
class QuickSummary:
    schema: list[tuple[str, str]]
    summary: DataFrame
    hourly: DataFrame


def quick_summary_job(rows: DataFrame, min_rows: int = S.MIN_SUMMARY_ROWS) -> QuickSummary:
    """Row count, mean fare and distance, a volume flag and the hourly report
    of an uncleaned model table."""
    clean = nans_to_nulls(rows)
    summary = A.global_summary(clean).withColumn("meets_minimum", F.col("total_records") >= min_rows)
    return QuickSummary(
        [(f.name, f.dataType.simpleString()) for f in rows.schema.fields], summary, A.hourly_fares(clean)
    )


def quick_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Light summary of the raw model table: rows, mean fare and distance, volume flag."""
    run = quick_summary_job(model_rows(spark, table_dir))
    schema = spark.createDataFrame(run.schema, "column_name string, type string")
    write_reports({"schema": schema, "hourly_fares": run.hourly}, new_run_dir(spark, "quick_summary") + "/reports")
    return run.summary


QUICK_SUMMARY_SQL = """
SELECT count(*) AS total_records, avg(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS avg_fare,
  avg(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS avg_distance,
  count(*) >= 100 AS meets_minimum FROM fare_model_rows
"""
