"""Each named query equals its DuckDB statement, on a regular and an odd table set.

The odd set holds extra NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt

import pytest

from row_compare import assert_same_rows, duck_rows, duck_with_tables, spark_rows
from tripflow.plans import model_table, models, quarters, routes, trip_profiles, trip_reports
from tripflow.streaming import trips as streams

CASES = [
    (trip_reports, "clean_trips"),
    (trip_reports, "drop_duplicate_trips"),
    (trip_reports, "impute_trip_medians"),
    (trip_reports, "cleaning_audit"),
    (trip_reports, "trip_time_features"),
    (trip_reports, "trip_category_features"),
    (trip_reports, "trip_measure_features"),
    (trip_reports, "one_hot_trip_categories"),
    (trip_reports, "quarterly_summary"),
    (trip_reports, "monthly_revenue"),
    (trip_reports, "trips_by_hour"),
    (trip_reports, "trips_by_day_name"),
    (trip_reports, "trips_by_passenger_count"),
    (trip_reports, "pickup_range"),
    (trip_reports, "peak_hours"),
    (trip_reports, "busiest_day"),
    (trip_reports, "revenue_run_rate"),
    (trip_reports, "trip_averages"),
    (trip_reports, "trips_per_month"),
    (trip_reports, "trips_per_day"),
    (trip_reports, "revenue_by_pickup_cell"),
    (trip_reports, "hourly_cell_demand"),
    (trip_reports, "top_routes"),
    (trip_reports, "quarter_period_rollup"),
    (trip_profiles, "table_shape"),
    (trip_profiles, "null_profile"),
    (trip_profiles, "describe_quartiles"),
    (trip_profiles, "duplicate_count"),
    (trip_profiles, "numeric_summary"),
    (trip_profiles, "correlation_matrix"),
    (trip_profiles, "top_correlations"),
    (trip_profiles, "iqr_outliers"),
    (trip_profiles, "histogram_counts"),
    (trip_profiles, "box_stats"),
    (trip_profiles, "quality_score"),
    (trip_profiles, "source_file_quality"),
    (trip_profiles, "vendor_quality"),
    (trip_profiles, "late_arrival_lag"),
    (trip_reports, "tip_rate_by_hour"),
    (routes, "route_fare_per_mile"),
    (routes, "route_travel_times"),
    (routes, "speed_outliers"),
    (routes, "cell_flow_balance"),
    (quarters, "restate_quarters"),
    (quarters, "quarterly_category_drift"),
    (model_table, "volume_check"),
    (model_table, "null_nan_counts"),
    (model_table, "describe_basic"),
    (model_table, "clean_model_rows"),
    (model_table, "hourly_fares"),
    (model_table, "hourly_stats"),
    (model_table, "weekday_stats"),
    (model_table, "rush_hour_stats"),
    (model_table, "report_grouping_sets"),
    (model_table, "quick_summary"),
    (models, "split_model_rows"),
    (streams, "stream_trip_ingest"),
    (streams, "stream_hourly_trip_counts"),
    (streams, "stream_quarterly_revenue"),
]


def _duck_value(v):
    # DuckDB returns HUGEINT sums as int and timestamps as naive datetimes, like Spark.
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_root, table_set, module, name):
    table_dir = data_root / table_set
    df = getattr(module, name)(spark, str(table_dir))
    sql = getattr(module, f"{name.upper()}_SQL")
    con = duck_with_tables(table_dir)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), [tuple(_duck_value(v) for v in r) for r in expected])
