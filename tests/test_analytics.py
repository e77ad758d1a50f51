"""Grouped reports: ties, empty inputs, sampling and top-k ranks."""

from __future__ import annotations

import datetime as dt

from tripflow import schema as S
from tripflow.operators import analytics as A


def _pickups(spark, stamps, fares=None):
    fares = fares or [10.0] * len(stamps)
    return spark.createDataFrame(list(zip(stamps, fares)), f"{S.PICKUP} timestamp_ntz, {S.FARE} double")


def test_peak_hours_keeps_every_tie(spark):
    hours = [8, 8, 17, 17, 3]
    df = _pickups(spark, [dt.datetime(2024, 1, 2, h) for h in hours])
    assert [tuple(r) for r in A.peak_hours(df).collect()] == [(8, 2), (17, 2)]
    assert A.peak_hours(df.limit(0)).count() == 0


def test_busiest_day_tie_goes_to_first_name(spark):
    monday, friday = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 5, 9)
    df = _pickups(spark, [monday, monday, friday, friday])
    assert tuple(A.busiest_day(df).first()) == ("Friday", 2)
    assert A.busiest_day(df.limit(0)).count() == 0


def test_revenue_run_rate(spark):
    df = _pickups(
        spark, [dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 10, 9)], [10.0, 20.0, 30.0]
    )
    r = A.revenue_run_rate(df, days=90).first()
    assert (r["service_days"], r["total_revenue"], r["daily_revenue"], r["quarterly_estimate"]) == (2, 60.0, 30.0, 2700.0)
    e = A.revenue_run_rate(df.limit(0)).first()
    assert tuple(e) == (0, 0.0, 0.0, 0.0)


def test_sample_is_exact_size_and_partition_independent(spark):
    df = spark.range(2000).selectExpr("id AS trip_id", "id * 0.5 AS trip_distance", "id * 1.5 AS fare_amount")
    a = A.sample_rows(df, n=100, seed=42)
    b = A.sample_rows(df.repartition(13), n=100, seed=42)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert len(rows_a) == 100 and len(set(rows_a)) == 100
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert A.sample_rows(df.limit(30), n=100).count() == 30
    assert sorted(tuple(r) for r in A.sample_rows(df, n=100, seed=7).collect()) != rows_a


def test_top_routes_ties_by_cell_order(spark):
    rows = [
        (40.001, -73.001, 40.101, -73.101, 10.0, 1.0),
        (40.001, -73.001, 40.101, -73.101, 20.0, 3.0),
        (40.201, -73.001, 40.101, -73.101, 5.0, 1.0),
        (40.001, -73.201, 40.101, -73.101, 5.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows, f"{S.PICKUP_LAT} double, {S.PICKUP_LON} double, {S.DROPOFF_LAT} double, {S.DROPOFF_LON} double, "
        f"{S.FARE} double, {S.DISTANCE} double",
    )
    out = [tuple(r) for r in A.top_routes(df, k=2).collect()]
    assert out == [
        (1, 4000, -7301, 4010, -7311, 2, 15.0, 2.0),
        (2, 4000, -7321, 4010, -7311, 1, 5.0, 1.0),
    ]


def test_quarter_rollup_levels_add_up(spark):
    stamps = [dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 14), dt.datetime(2024, 4, 1, 22)]
    df = _pickups(spark, stamps, [10.0, 20.0, 30.0])
    rows = [r.asDict() for r in A.quarter_period_rollup(df).collect()]
    total = [r for r in rows if r["level"] == "total"][0]
    quarters = [r for r in rows if r["level"] == "quarter"]
    details = [r for r in rows if r["level"] == "detail"]
    assert total["trips"] == 3 and total["year_quarter"] is None and total["time_period"] is None
    assert sum(q["trips"] for q in quarters) == 3 and len(details) == 3
    assert {d["time_period"] for d in details} == {"Morning", "Afternoon", "Night"}


def test_grouping_sets_match_separate_reports(spark):
    rows = [(h, d, r, float(h + d), 1.0 + r) for h in range(3) for d in range(2) for r in range(2)]
    df = spark.createDataFrame(
        rows, f"hour int, day_of_week int, is_rush_hour int, {S.FARE} double, {S.DISTANCE} double"
    )
    long = {(r["grouping"], r["group_value"]): (r["trip_count"], r["avg_fare"]) for r in A.report_grouping_sets(df).collect()}
    by_day = {r["day_of_week"]: (r["trip_count"], r["avg_fare"]) for r in A.weekday_stats(df).collect()}
    assert all(long[("day_of_week", k)] == v for k, v in by_day.items())
    assert sum(v[0] for (g, _), v in long.items() if g == "hour") == len(rows)


def test_sample_equals_full_ordering(spark):
    from pyspark.sql import functions as F

    df = spark.range(5000).selectExpr("id AS trip_id", "id % 17 * 0.5 AS trip_distance", "id % 5 * 1.5 AS fare_amount")
    for n in (1, 37, 400):
        brute = (
            df.withColumn("_key", F.xxhash64(F.lit(42), *[F.col(c) for c in df.columns]))
            .orderBy("_key", *df.columns)
            .limit(n)
            .drop("_key")
        )
        assert sorted(tuple(r) for r in A.sample_rows(df, n=n, seed=42).collect()) == sorted(
            tuple(r) for r in brute.collect()
        )
