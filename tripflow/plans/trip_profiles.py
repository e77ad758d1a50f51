"""Named profiling and data-quality queries over the trip tables.

Raw-table profiles read `trip_records` as delivered (repeats included);
cleaned-table profiles run after the trip cleaning. DuckDB statements of the
same results sit beside the queries as `<NAME>_SQL`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import schema as S
from tripflow.operators import cleaning as C
from tripflow.operators import profiling as P
from tripflow.plans.trip_reports import CLEAN_TRIPS_CTE, cleaned_trips, trip_records
from tripflow.sources.readers import read_table

RAW_NUMERIC = list(S.IMPUTED_COLUMNS)
HISTOGRAM_COLUMNS = [S.PASSENGERS, S.DISTANCE, S.FARE, S.TIP]
BOX_COLUMNS = [S.PASSENGERS, S.DISTANCE, S.FARE]
IQR_COLUMNS = [S.PASSENGERS, S.DISTANCE, S.FARE, S.TIP, S.TOTAL]
APPROX_QUANTILE_COLUMNS = [S.FARE, S.DISTANCE, S.TIP, S.TOTAL]


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def table_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row and column counts of the three raw trip tables."""
    return P.table_shape(
        {name: read_table(spark, table_dir, name) for name in ("trip_records", "trip_csv_rows", "fare_model_rows")}
    )


TABLE_SHAPE_SQL = """
SELECT 'trip_records' AS table_name, count(*) AS row_count, 14 AS column_count FROM trip_records
UNION ALL SELECT 'trip_csv_rows', count(*), 14 FROM trip_csv_rows
UNION ALL SELECT 'fare_model_rows', count(*), 9 FROM fare_model_rows
"""


def null_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per raw column: type, filled and missing counts, missing percentage."""
    return P.null_profile(trip_records(spark, table_dir))


_TYPES = {
    "trip_id": "bigint", "VendorID": "int", S.PICKUP: "timestamp_ntz", S.DROPOFF: "timestamp_ntz",
    S.PASSENGERS: "int", S.SOURCE_FILE: "string",
}
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES.get(c, 'double')}' AS data_type, "
    f"count({_nan_free(c) if _TYPES.get(c, 'double') == 'double' else c}) AS non_null_count, "
    f"count(*) - count({_nan_free(c) if _TYPES.get(c, 'double') == 'double' else c}) AS null_count, "
    f"coalesce(round_even((count(*) - count({_nan_free(c) if _TYPES.get(c, 'double') == 'double' else c}))"
    f" * 100.0 / nullif(count(*), 0), 2), 0.0) AS null_percentage FROM trip_records"
    for c in S.TRIP_COLUMNS
)


def describe_quartiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of each raw numeric column."""
    return P.describe_quartiles(trip_records(spark, table_dir), RAW_NUMERIC)


DESCRIBE_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max "
    f"FROM (SELECT {_nan_free(f'CAST({c} AS DOUBLE)')} AS v FROM trip_records)"
    for c in RAW_NUMERIC
)


def duplicate_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw rows repeating an earlier identical row, and their share."""
    return P.duplicate_count(trip_records(spark, table_dir))


DUPLICATE_COUNT_SQL = f"""
WITH s AS (SELECT {", ".join(S.TRIP_COLUMNS)}, count(*) AS c FROM trip_records GROUP BY ALL)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS total_rows, CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS duplicate_rows,
  coalesce(round_even((sum(c) - count(*)) * 100.0 / nullif(sum(c), 0), 2), 0.0) AS duplicate_percentage FROM s
"""


def numeric_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rounded mean, median, std, extremes and distinct count of each cleaned measure."""
    return P.numeric_summary(cleaned_trips(spark, table_dir), S.MEASURE_COLUMNS)


NUMERIC_SUMMARY_SQL = CLEAN_TRIPS_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, round_even(avg({c}), 2) AS mean, round_even(median({c}), 2) AS median, "
    f"round_even(stddev_samp({c}), 2) AS std, round_even(min({c}), 2) AS min, round_even(max({c}), 2) AS max, "
    f"count(DISTINCT {c}) AS unique_values FROM clean_trips"
    for c in S.MEASURE_COLUMNS
)


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of cleaned measures."""
    return P.correlation_matrix(cleaned_trips(spark, table_dir), S.MEASURE_COLUMNS)


CORRELATION_MATRIX_SQL = CLEAN_TRIPS_CTE + " UNION ALL ".join(
    (
        f"SELECT '{a}' AS column_1, '{b}' AS column_2, "
        + (
            f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
            if a == b
            else f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END"
        )
        + " AS correlation FROM clean_trips"
    )
    for a in S.MEASURE_COLUMNS
    for b in S.MEASURE_COLUMNS
)


def top_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five strongest correlations between distinct cleaned measures."""
    matrix = P.correlation_matrix(cleaned_trips(spark, table_dir), S.MEASURE_COLUMNS)
    return P.top_correlations(matrix, S.MEASURE_COLUMNS, k=5)


TOP_CORRELATIONS_SQL = CORRELATION_MATRIX_SQL.replace(CLEAN_TRIPS_CTE, CLEAN_TRIPS_CTE + ", pairs AS (", 1) + """),
ordered AS (
  SELECT column_1, column_2, correlation,
    list_position(""" + "[" + ", ".join(f"'{c}'" for c in S.MEASURE_COLUMNS) + """], column_1) AS i1,
    list_position(""" + "[" + ", ".join(f"'{c}'" for c in S.MEASURE_COLUMNS) + """], column_2) AS i2
  FROM pairs)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, i1, i2) AS INT) AS rank,
  column_1, column_2, correlation
FROM ordered WHERE i1 < i2
ORDER BY rank LIMIT 5
"""


def iqr_outliers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quartiles, 1.5 x IQR fences and outlier counts of five cleaned measures."""
    return P.iqr_outliers(cleaned_trips(spark, table_dir), IQR_COLUMNS, k=1.5)


IQR_OUTLIERS_SQL = CLEAN_TRIPS_CTE + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, min({c}) AS min, max({c}) AS max, q1, q3, q3 - q1 AS iqr,
      q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
      CAST(count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outlier_count,
      round_even(count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) * 100.0
        / count({c}), 2) AS outlier_percentage
    FROM clean_trips, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM clean_trips)
    GROUP BY q1, q3"""
    for c in IQR_COLUMNS
)


def histogram_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Equal-width 50-bin histograms of passengers, distance, fare and tip."""
    return P.histogram(cleaned_trips(spark, table_dir), HISTOGRAM_COLUMNS, bins=50)


HISTOGRAM_COUNTS_SQL = CLEAN_TRIPS_CTE + ",\n" + ",\n".join(
    f"""r{i} AS (
  SELECT '{c}' AS column_name,
    CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
    CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi
  FROM clean_trips HAVING count({c}) > 0),
v{i} AS (
  SELECT '{c}' AS column_name, {c} AS v, lo, (hi - lo) / 50 AS w, floor(({c} - lo) / ((hi - lo) / 50)) AS g
  FROM clean_trips, r{i} WHERE {c} IS NOT NULL)"""
    for i, c in enumerate(HISTOGRAM_COLUMNS)
) + """,
ranges AS (""" + " UNION ALL ".join(f"SELECT * FROM r{i}" for i in range(len(HISTOGRAM_COLUMNS))) + """),
vals AS (""" + " UNION ALL ".join(f"SELECT * FROM v{i}" for i in range(len(HISTOGRAM_COLUMNS))) + """),
binned AS (
  SELECT column_name, CAST(least(greatest(
    CASE WHEN v < lo + g * w THEN g - 1 WHEN v >= lo + (g + 1) * w THEN g + 1 ELSE g END, 0), 49) AS INT) AS bin
  FROM vals),
counted AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
  SELECT column_name, CAST(b AS INT) AS bin, lo + b * ((hi - lo) / 50) AS bin_start,
    lo + (b + 1) * ((hi - lo) / 50) AS bin_end
  FROM ranges, range(50) t(b))
SELECT g.column_name, g.bin, g.bin_start, g.bin_end, coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counted c ON g.column_name = c.column_name AND g.bin = c.bin
"""


def box_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of passengers, distance and fare."""
    return P.box_stats(cleaned_trips(spark, table_dir), BOX_COLUMNS, whis=1.5)


BOX_STATS_SQL = CLEAN_TRIPS_CTE + " UNION ALL ".join(
    f"""SELECT column_name, q1, median, q3, lower_whisker, upper_whisker,
      (SELECT count(*) FROM clean_trips WHERE {c} < lower_whisker) AS low_outliers,
      (SELECT count(*) FROM clean_trips WHERE {c} > upper_whisker) AS high_outliers
    FROM (
      SELECT '{c}' AS column_name, q1, median, q3,
        (SELECT min({c}) FROM clean_trips WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max({c}) FROM clean_trips WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                   quantile_cont({c}, 0.75) AS q3 FROM clean_trips))"""
    for c in BOX_COLUMNS
)


def data_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Type, fill counts, distinct count and three example values of each cleaned column."""
    return P.data_dictionary(cleaned_trips(spark, table_dir), order_by=S.TRIP_ID, examples=3)


def quality_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of filled cells in the raw trip records."""
    return P.quality_score(trip_records(spark, table_dir))


QUALITY_SCORE_SQL = f"""
SELECT count(*) * 14 AS total_cells,
  CAST({" + ".join(f"count(*) - count({_nan_free(c) if _TYPES.get(c, 'double') == 'double' else c})" for c in S.TRIP_COLUMNS)} AS BIGINT)
    AS missing_cells,
  round_even((1 - ({" + ".join(f"count(*) - count({_nan_free(c) if _TYPES.get(c, 'double') == 'double' else c})" for c in S.TRIP_COLUMNS)})
    / nullif(count(*) * 14.0, 0)) * 100, 2) AS data_quality_score
FROM trip_records
"""


def approx_distinct_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """HyperLogLog estimates of each raw column's distinct values."""
    return P.approx_distinct_profile(trip_records(spark, table_dir), rsd=0.01)


def approx_quartiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch quartiles and 99th percentile of raw fare, distance, tip and total."""
    return P.approx_quartiles(trip_records(spark, table_dir), APPROX_QUANTILE_COLUMNS, accuracy=10_000)


def source_file_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, repeats, missing cells, quality score and late rows per arriving file."""
    return P.source_file_quality(trip_records(spark, table_dir))


_RAW_NAN_FREE = ", ".join(
    f"{_nan_free(c)} AS {c}" if _TYPES.get(c, "double") == "double" else c for c in S.TRIP_COLUMNS
)
SOURCE_FILE_QUALITY_SQL = f"""
WITH raw AS (SELECT {_RAW_NAN_FREE} FROM trip_records),
sets AS (
  SELECT *, count(*) AS copies FROM raw GROUP BY ALL)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
  CAST(sum(copies * ({" + ".join(f"CAST({c} IS NULL AS INT)" for c in S.TRIP_COLUMNS)})) AS BIGINT) AS missing_cells,
  round_even((1 - sum(copies * ({" + ".join(f"CAST({c} IS NULL AS INT)" for c in S.TRIP_COLUMNS)})) / (sum(copies) * 14.0))
    * 100, 2) AS data_quality_score,
  CAST(sum(CASE WHEN regexp_extract(source_file, '(?:tripdata|cab_trips)_(\\d{{4}}-\\d{{2}})', 1) <> ''
             AND tpep_pickup_datetime IS NOT NULL
             AND strftime(tpep_pickup_datetime, '%Y-%m')
                 < regexp_extract(source_file, '(?:tripdata|cab_trips)_(\\d{{4}}-\\d{{2}})', 1)
           THEN copies ELSE 0 END) AS BIGINT) AS late_rows
FROM sets GROUP BY source_file
"""


def vendor_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per meter vendor: rows, repeats, rows each cleaning rule removes, rows
    kept and the share kept, to see which vendor sends the dirtiest records."""
    return C.cleaning_audit_by(trip_records(spark, table_dir), "VendorID")


VENDOR_QUALITY_SQL = CLEAN_TRIPS_CTE + """,
sets AS (
  SELECT *, count(*) AS copies FROM raw GROUP BY ALL),
tagged AS (
  SELECT s.VendorID AS vendor, s.copies,
    CASE WHEN s.fare_amount IS NULL OR s.tpep_pickup_datetime IS NULL OR s.tpep_dropoff_datetime IS NULL THEN 2
         WHEN NOT coalesce(s.fare_amount, m.m_fare_amount) BETWEEN 0 AND 500 THEN 3
         WHEN NOT coalesce(CAST(s.passenger_count AS DOUBLE), m.m_passenger_count) BETWEEN 1 AND 6 THEN 4
         WHEN NOT coalesce(s.trip_distance, m.m_trip_distance) BETWEEN 0 AND 100 THEN 5
         WHEN NOT date_diff('microsecond', s.tpep_pickup_datetime, s.tpep_dropoff_datetime) / 60000000.0 > 0
           OR date_diff('microsecond', s.tpep_pickup_datetime, s.tpep_dropoff_datetime) / 60000000.0 > 300 THEN 6
         ELSE 0 END AS fail
  FROM sets s, med m)
SELECT CAST(vendor AS INT) AS VendorID, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
  count(*) FILTER (WHERE fail = 2) AS removed_missing_critical,
  count(*) FILTER (WHERE fail = 3) AS removed_fare_range,
  count(*) FILTER (WHERE fail = 4) AS removed_passenger_range,
  count(*) FILTER (WHERE fail = 5) AS removed_distance_range,
  count(*) FILTER (WHERE fail = 6) AS removed_duration_range,
  count(*) FILTER (WHERE fail = 0) AS clean_rows,
  round_even(count(*) FILTER (WHERE fail = 0) * 100.0 / sum(copies), 2) AS retained_percentage
FROM tagged GROUP BY vendor ORDER BY vendor NULLS FIRST
"""


def late_arrival_lag(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of each file month by how many months after their pickup they
    arrived, to see how long a month has to stay open."""
    return P.late_arrival_lag(trip_records(spark, table_dir))


LATE_ARRIVAL_LAG_SQL = """
WITH months AS (
  SELECT nullif(regexp_extract(source_file, '(?:tripdata|cab_trips)_(\\d{4}-\\d{2})', 1), '') AS file_month,
    date_trunc('month', tpep_pickup_datetime) AS pickup_month FROM trip_records)
SELECT file_month, CAST(date_diff('month', pickup_month, CAST(file_month || '-01' AS TIMESTAMP)) AS INT) AS months_late,
  count(*) AS rows FROM months GROUP BY ALL
"""
