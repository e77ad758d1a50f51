"""New input in a running session, constant columns, and time zones."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import cleaning as C
from tripflow.operators import modeling as M
from tripflow.operators import profiling as P
from tripflow.plans import publishing, trip_reports
from tripflow.plans.forecast import HORIZON_HOURS, forecast_demand


def _trips(spark, first: int, count: int):
    start = dt.datetime(2024, 5, 1, 8)
    rows = [
        (i, 1, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 12), 1 + i % 3, 2.0 + i % 7,
         -73.9, 40.7, -73.8, 40.8, 10.0 + i % 9, 1.0, 12.0 + i % 9, "cab_trips_2024-05.parquet")
        for i in range(first, first + count)
    ]
    return spark.createDataFrame(rows, S.TRIP_RECORDS_SCHEMA)


def test_later_files_are_seen_in_the_same_session(spark, scratch):
    table = f"{scratch}/trip_records.parquet"
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    published = lambda: {r["dataset"]: r["rows"] for r in publishing.publish_trip_bundle(spark, scratch).collect()}["processed"]
    for first in (0, 500):
        _trips(spark, first, 80).coalesce(1).write.mode("append").parquet(table)
        rows = spark.read.parquet(table).count()
        assert total(trip_reports.trips_by_hour(spark, scratch), "trips") == rows
        assert trip_reports.cleaning_audit(spark, scratch).orderBy("step_order").first()["rows_before"] == rows
        assert published() == rows
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.fixture(scope="module")
def uneven(spark):
    """49 rows in each of 7 partitions; `same` is always 1.1."""
    rows = spark.range(0, 343, 1, 7)
    return rows.select(F.lit("g").alias("g"), F.lit(1.1).alias("same"), (F.col("id") % 13).cast("double").alias("x"), (F.col("id") * 0.7).alias("y"))


def test_a_constant_column_has_no_correlation(uneven):
    found = {(r["column_1"], r["column_2"]): r["correlation"] for r in P.correlation_matrix(uneven, ["same", "x", "y"]).collect()}
    assert found["same", "same"] is None and found["same", "x"] is None and found["y", "same"] is None
    assert found["x", "x"] == 1.0 and found["x", "y"] is not None


def test_a_constant_feature_or_label_has_no_fit(uneven):
    fit = M.grouped_least_squares(uneven, "g", ["same", "x"], "y").first()
    assert fit["unique"] is False and fit["coef_0"] is None and fit["rmse"] is None
    assert not M.least_squares_is_unique(uneven, ["same", "x"])
    assert M.regression_metrics(uneven.withColumn("prediction", F.col("x")), "same").first()["r2"] is None


def test_grouped_fit_gives_the_error_of_its_residuals(uneven):
    fit = M.grouped_least_squares(uneven, "g", ["x"], "y").first()
    rest = F.col("y") - fit["intercept"] - F.col("x") * fit["coef_0"]
    assert fit["rmse"] == pytest.approx(uneven.agg(F.sqrt(F.avg(rest * rest))).first()[0])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    # Clocks in New York go forward on the first date and back on the second.
    rows = [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10)), (dt.datetime(2024, 11, 3, 0, 50), dt.datetime(2024, 11, 3, 2, 10))]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trips = spark.createDataFrame(rows, f"{S.PICKUP} timestamp_ntz, {S.DROPOFF} timestamp_ntz")
        assert [r[S.DURATION] for r in C.with_trip_duration(trips).collect()] == [80.0, 80.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zone_names_stay_text(spark):
    trips = spark.createDataFrame([("Harlem", "2024-01-02 03:04:05")], "pickup_zone string, pickup_at string")
    assert C.parse_timestamps(trips).first() == ("Harlem", dt.datetime(2024, 1, 2, 3, 4, 5))


def test_forecast_learns_from_the_whole_history(spark):
    start = dt.datetime(2024, 1, 1)
    # One place has trips in the first week alone, 80 days before the end.
    rows = [(start + dt.timedelta(hours=h), 40.7 + cell, -73.9, 10.0) for h in range(24 * 87) for cell in (0, 1) if cell == 0 or h < 168]
    schema = f"{S.PICKUP} timestamp_ntz, {S.PICKUP_LAT} double, {S.PICKUP_LON} double, {S.FARE} double"
    found = forecast_demand(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 2 * HORIZON_HOURS and len({r["cell_lat"] for r in found}) == 2


def test_forecast_covers_a_hidden_day(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(hours=h), 40.7 + cell, -73.9, 10.0) for h in range(24 * 15) for cell in (0, 1) if cell == 0 or h % 5 == 0]
    schema = f"{S.PICKUP} timestamp_ntz, {S.PICKUP_LAT} double, {S.PICKUP_LON} double, {S.FARE} double"
    known = spark.createDataFrame([r for r in rows if r[0] < start + dt.timedelta(days=14)], schema)
    found = {(r["cell_lat"], r["pickup_hour"]) for r in forecast_demand(known).collect()}
    assert len(found) == 2 * HORIZON_HOURS
    assert {h for _, h in found} == {start + dt.timedelta(days=14, hours=h) for h in range(24)}
