"""Column selections, ordered reports and forests: values on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tripflow import schema as S
from tripflow.operators import analytics as A
from tripflow.operators import features as FT
from tripflow.operators import modeling as M


@pytest.fixture(scope="module")
def processed(spark):
    trip = (1, 2.0, dt.datetime(2024, 5, 6, 8), dt.datetime(2024, 5, 6, 8, 30), 2.0, 6.0, -73.9, 40.7, -73.8, 40.8, 30.0, 6.0, 40.0, "f", 30.0)
    columns = [*S.TRIP_COLUMNS, S.DURATION]
    types = ["bigint", "double", "timestamp_ntz", "timestamp_ntz", *["double"] * 9, "string", "double"]
    return FT.processed_trips(spark.createDataFrame([trip], ", ".join(f"{c} {t}" for c, t in zip(columns, types))))


def test_model_columns_come_in_order_then_the_label(processed):
    chosen = FT.select_model_columns(processed)
    assert chosen.columns == [*S.MODEL_FEATURES, S.FARE]
    assert tuple(chosen.first()) == (6.0, 2.0, 8, 0, 0, 1, 30.0)
    assert FT.select_model_columns(processed.drop("hour")).columns == [c for c in chosen.columns if c != "hour"]


def test_feature_groups_hold_their_columns(processed):
    assert FT.select_feature_group(processed, "time").columns == FT.TIME_FEATURES
    distance = FT.select_feature_group(processed, "distance").first().asDict()
    assert distance["trip_distance"] == 6.0 and distance["average_speed_mph"] == 12.0 and distance["distance_category"] == "Long"
    fare = FT.select_feature_group(processed, "fare").first().asDict()
    assert (fare["fare_per_mile"], fare["tip_percentage"], fare["fare_category"]) == (5.0, 20.0, "Premium")
    encoded = FT.select_feature_group(processed, "encoded").first().asDict()
    assert {c for c, v in encoded.items() if v is True} == {"time_period_Morning", "duration_category_Normal", "fare_category_Premium"}


def test_reports_are_ordered_with_nulls_first(spark):
    report = spark.createDataFrame([(2, "a"), (1, "b"), (None, "c"), (1, "a")], "hour int, name string")
    assert [tuple(r) for r in A.order_report(report, ["hour", "name"], descending=["name"]).collect()] == [(None, "c"), (1, "b"), (1, "a"), (2, "a")]
    assert [r["name"] for r in A.preview(report, 2, ["name", "hour"]).collect()] == ["a", "a"]
    assert A.preview(report, 3).count() == 3


def test_forest_learns_a_step_and_errors_are_signed(spark):
    rows = spark.createDataFrame([(float(x), 10.0 if x < 50 else 30.0) for x in range(100)], "x double, y double")
    model = M.fit_forest(rows, ["x"], "y", trees=5, depth=2)
    scored = model.transform(M.assemble_features(rows, ["x"]))
    errors = {r["x"]: (r["prediction"], r["error"]) for r in M.prediction_errors(scored, "y").collect()}
    assert errors[5.0] == (10.0, 0.0) and errors[90.0] == (30.0, 0.0)
    given = spark.createDataFrame([(3.0, 5.0), (9.0, 4.0)], "y double, prediction double")
    assert [r["error"] for r in M.prediction_errors(given, "y").collect()] == [2.0, -5.0]
