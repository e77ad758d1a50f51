"""Trip and model-table cleaning: order of rules, boundaries and audit laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import cleaning as C
from tripflow.operators import profiling as P

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def _trip(trip_id, fare=10.0, passengers=1, distance=2.0, minutes=10.0, pickup=T0, vendor=1, tip=1.0):
    drop = None if minutes is None or pickup is None else pickup + dt.timedelta(minutes=minutes)
    return (
        trip_id, vendor, pickup, drop, passengers, distance,
        -73.9, 40.7, -73.95, 40.75, fare, tip, (fare or 0) + 1.0, "cab_trips_2024-03_0001.csv",
    )


def _trips(spark, rows):
    return spark.createDataFrame(rows, S.TRIP_RECORDS_SCHEMA)


def test_rules_keep_boundaries_and_drop_outside(spark):
    rows = [
        _trip(1, fare=0.0), _trip(2, fare=500.0), _trip(3, fare=-0.01), _trip(4, fare=500.01),
        _trip(5, passengers=0), _trip(6, passengers=6), _trip(7, passengers=7),
        _trip(8, distance=0.0), _trip(9, distance=100.0), _trip(10, distance=100.01),
        _trip(11, minutes=0.0), _trip(12, minutes=1 / 60), _trip(13, minutes=300.0), _trip(14, minutes=300.0 + 1 / 60),
    ]
    kept = sorted(r["trip_id"] for r in C.clean_trips(_trips(spark, rows)).collect())
    assert kept == [1, 2, 6, 8, 9, 12, 13]


def test_repeats_with_nulls_collapse_and_nan_is_missing(spark):
    rows = [_trip(1, tip=None)] * 3 + [_trip(2, distance=float("nan")), _trip(3, distance=4.0), _trip(4, distance=6.0)]
    out = {r["trip_id"]: r for r in C.clean_trips(_trips(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    # distance median over rows 1, 3, 4 (2.0, 4.0, 6.0); the NaN of row 2 is a gap
    assert out[2][S.DISTANCE] == 4.0
    assert out[1][S.TIP] == 1.0


def test_median_is_taken_before_range_rules(spark):
    rows = [_trip(1, passengers=None), _trip(2, passengers=1), _trip(3, passengers=2), _trip(4, passengers=9)]
    stages = C.clean_trip_stages(_trips(spark, rows))
    assert stages.medians[S.PASSENGERS] == 2.0
    kept = {r["trip_id"]: r[S.PASSENGERS] for r in stages.cleaned.collect()}
    assert kept == {1: 2.0, 2: 1.0, 3: 2.0}


def test_critical_gaps_are_dropped(spark):
    rows = [_trip(1, fare=None), _trip(2, pickup=None), _trip(3, minutes=None), _trip(4)]
    assert [r["trip_id"] for r in C.clean_trips(_trips(spark, rows)).collect()] == [4]


def test_column_without_values_stays_null(spark):
    rows = [_trip(1, vendor=None), _trip(2, vendor=None)]
    out = C.clean_trips(_trips(spark, rows)).collect()
    assert len(out) == 2 and all(r["VendorID"] is None for r in out)


def test_output_schema(spark):
    out = C.clean_trips(_trips(spark, [_trip(1)]))
    assert out.columns == S.TRIP_COLUMNS + [S.DURATION]
    types = dict(out.dtypes)
    assert all(types[c] == "double" for c in S.IMPUTED_COLUMNS)
    assert types["trip_id"] == "bigint" and types[S.PICKUP] == "timestamp_ntz"


def test_steps_that_share_the_sets_of_equal_trips_agree_with_each_alone(spark, monkeypatch):
    nan = float("nan")
    rows = [_trip(1, tip=nan), _trip(1, tip=nan), _trip(1, tip=None), _trip(2, fare=None), _trip(3, fare=600.0), _trip(4), _trip(5, tip=3.0)]
    trips = _trips(spark, rows)
    alone = [P.duplicate_count(trips).collect(), C.cleaning_audit(trips).collect(), sorted(C.clean_trips(trips).collect())]
    sets = C.trip_sets(trips)
    # Whole trips are not grouped again, nor are medians searched for.
    for name in ("count_copies", "drop_duplicates", "exact_medians"):
        monkeypatch.setattr(C, name, None)
    shared = [
        P.duplicate_count(trips, sets.exact).collect(),
        C.cleaning_audit(trips, sets=sets).collect(),
        sorted(C.clean_trips(trips, sets=sets).collect()),
    ]
    assert shared == alone
    assert shared[0][0]["duplicate_rows"] == 1 and shared[1][0]["rows_removed"] == 2


def test_audit_laws(spark):
    rows = [_trip(1)] * 3 + [_trip(2, fare=None), _trip(3, fare=600.0), _trip(4, passengers=8),
                             _trip(5, distance=120.0), _trip(6, minutes=400.0), _trip(7), _trip(8)]
    trips = _trips(spark, rows)
    audit = [r.asDict() for r in C.cleaning_audit(trips).orderBy("step_order").collect()]
    assert [a["rule"] for a in audit] == [
        "duplicates", "missing_critical", "fare_range", "passenger_range", "distance_range", "duration_range",
    ]
    assert [a["rows_removed"] for a in audit] == [2, 1, 1, 1, 1, 1]
    assert audit[0]["rows_before"] == len(rows)
    for a, b in zip(audit, audit[1:]):
        assert a["rows_after"] == b["rows_before"]
    assert audit[-1]["rows_after"] == C.clean_trips(trips).count() == 3
    assert audit[-1]["retained_percentage"] == round(3 / len(rows) * 100, 2)


def test_model_rows_cleaning_keeps_repeats(spark):
    rows = [
        (1, "c_1.csv", 1.0, 1.0, 8, 0, 0, 1, 10.0),
        (1, "c_1.csv", 1.0, 1.0, 8, 0, 0, 1, 10.0),
        (2, "c_1.csv", float("nan"), 1.0, 8, 0, 0, 1, 10.0),
        (3, "c_1.csv", 1.0, 1.0, None, 0, 0, 1, 10.0),
        (4, "c_1.csv", 1.0, 1.0, 8, 0, 0, 1, 0.0),
        (5, "c_1.csv", 1.0, 1.0, 8, 0, 0, 1, float("nan")),
    ]
    df = spark.createDataFrame(rows, S.FARE_MODEL_SCHEMA)
    assert sorted(r["row_id"] for r in C.clean_model_rows(df).collect()) == [1, 1]


def test_copies_sum_to_input(spark):
    rows = [_trip(1)] * 4 + [_trip(2), _trip(2, tip=None), _trip(2, tip=None)]
    copies = C.count_copies(_trips(spark, rows))
    assert copies.agg(F.sum("copies")).first()[0] == len(rows)
    assert sorted(r["copies"] for r in copies.collect()) == [1, 2, 4]


def test_parse_timestamps_only_touches_text(spark):
    df = spark.createDataFrame(
        [(" 2024-01-02 03:04:05", "bad", 40.7, "x")],
        "pickup_datetime string, dropoff_time string, pickup_latitude double, note string",
    )
    out = C.parse_timestamps(df).first()
    assert out["pickup_datetime"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out["dropoff_time"] is None and out["pickup_latitude"] == 40.7 and out["note"] == "x"


def test_coerce_and_cast(spark):
    df = spark.createDataFrame([("1.5", "x", 2)], "a string, b string, fare_amount int")
    out = C.coerce_numeric(df, ["a", "b"]).first()
    assert (out["a"], out["b"]) == (1.5, None)
    cast = C.cast_features(spark.createDataFrame([(1, 2)], "a int, fare_amount int"))
    assert dict(cast.dtypes) == {"a": "double", "fare_amount": "int"}


def test_audit_by_key_adds_up_to_the_audit(spark):
    rows = [_trip(1, vendor=1)] * 3 + [_trip(2, vendor=2, fare=None), _trip(3, vendor=None, fare=600.0),
                                       _trip(4, vendor=1, passengers=8), _trip(5, vendor=2), _trip(6, vendor=None)]
    trips = _trips(spark, rows)
    by_vendor = {r["VendorID"]: r.asDict() for r in C.cleaning_audit_by(trips, "VendorID").collect()}
    assert set(by_vendor) == {1, 2, None}
    assert by_vendor[1]["rows"] == 4 and by_vendor[1]["duplicate_rows"] == 2
    assert by_vendor[1]["removed_passenger_range"] == 1 and by_vendor[1]["clean_rows"] == 1
    assert by_vendor[2]["removed_missing_critical"] == 1 and by_vendor[None]["removed_fare_range"] == 1
    audit = {r["rule"]: r["rows_removed"] for r in C.cleaning_audit(trips).collect()}
    assert sum(v["rows"] for v in by_vendor.values()) == len(rows)
    assert sum(v["clean_rows"] for v in by_vendor.values()) == C.clean_trips(trips).count()
    assert sum(v["removed_fare_range"] for v in by_vendor.values()) == audit["fare_range"]


def test_materialization_choices_agree(spark):
    rows = [_trip(i, passengers=None if i % 3 == 0 else 1 + i % 4, distance=0.5 * i) for i in range(1, 40)]
    trips = _trips(spark, rows)
    results = [
        sorted(tuple(r) for r in C.clean_trips(trips, materialize=m).collect()) for m in ("stage", "checkpoint", "none")
    ]
    assert results[0] == results[1] == results[2]
    import pytest

    with pytest.raises(ValueError):
        C.clean_trips(trips, materialize="local")
