"""Boundary cases of the column functions, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from tripflow.functions import categories as C
from tripflow.functions import geo, hashing, measures
from tripflow.functions import time as TM


def _one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_weekday_weekend_and_rush(spark):
    rows = [dt.datetime(2024, 1, 1, 9, 59), dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 6, 8, 0), None]
    df = _one_col(spark, rows, "timestamp_ntz").select(
        TM.weekday(F.col("x")).alias("w"), TM.is_weekend(F.col("x")).alias("we"),
        TM.is_rush_hour(F.col("x")).alias("r"), TM.day_name(F.col("x")).alias("n"),
    )
    assert [tuple(r) for r in df.collect()] == [
        (0, 0, 1, "Monday"), (0, 0, 0, "Monday"), (5, 1, 0, "Saturday"), (None, None, None, None),
    ]


def test_time_period_bounds(spark):
    df = _one_col(spark, [4, 5, 11, 12, 16, 17, 20, 21, None], "int").select(TM.time_period(F.col("x")))
    assert [r[0] for r in df.collect()] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", None,
    ]


def test_period_keys_and_hour_start(spark):
    df = _one_col(spark, [dt.datetime(2024, 11, 3, 1, 59, 30)], "timestamp_ntz").select(
        TM.year_quarter(F.col("x")), TM.year_month(F.col("x")), TM.hour_start(F.col("x"))
    )
    assert tuple(df.first()) == ("2024_Q4", "2024-11", dt.datetime(2024, 11, 3, 1, 0))


def test_duration_keeps_fractions_and_sign(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 0, 1)),
         (dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 9, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    ).select(TM.trip_duration_minutes(F.col("a"), F.col("b")))
    assert [r[0] for r in df.collect()] == [1 / 60, -60.0]


def test_category_bounds(spark):
    d = _one_col(spark, [0.0, 1.0, 5.0, 15.0, 15.01, None]).select(C.distance_category(F.col("x")))
    assert [r[0] for r in d.collect()] == ["Short", "Short", "Medium", "Long", "Very_Long", None]
    b = _one_col(spark, [0.0, 1.0, 3.0, 5.0, 10.0, 10.01, None]).select(C.distance_bin(F.col("x")))
    assert [r[0] for r in b.collect()] == [None, "0-1", "1-3", "3-5", "5-10", "10+", None]
    f = _one_col(spark, [10.0, 25.0, 50.0, 50.01]).select(C.fare_category(F.col("x")))
    assert [r[0] for r in f.collect()] == ["Budget", "Standard", "Premium", "Luxury"]
    m = _one_col(spark, [10.0, 30.0, 60.0, 60.01]).select(C.duration_category(F.col("x")))
    assert [r[0] for r in m.collect()] == ["Quick", "Normal", "Long", "Very_Long"]
    g = _one_col(spark, [1.0, 1.5, 2.0, 4.0, 5.0, None]).select(C.group_size_category(F.col("x")))
    assert [r[0] for r in g.collect()] == ["Solo", "Small_Group", "Couple", "Small_Group", "Large_Group", None]


def test_tip_percentage_and_generous_flag(spark):
    df = spark.createDataFrame([(2.0, 10.0), (0.0, 0.0), (1.0, 0.0), (None, 5.0)], "tip double, fare double")
    out = df.select(
        measures.tip_percentage(F.col("tip"), F.col("fare")).alias("p"),
    ).select("p", measures.is_generous_tipper(F.col("p")).alias("g"))
    assert [tuple(r) for r in out.collect()] == [(20.0, 0), (0.0, 0), (math.inf, 1), (0.0, 0)]


def test_ratios_never_divide_by_zero(spark):
    df = spark.createDataFrame([(10.0, 2.0, 30.0), (7.0, 0.0, 0.0)], "fare double, miles double, minutes double")
    out = df.select(
        measures.fare_per_mile_ratio(F.col("fare"), F.col("miles")),
        measures.average_speed_mph(F.col("miles"), F.col("minutes")),
        measures.fare_per_passenger(F.col("fare"), F.lit(0.0)),
    ).collect()
    assert tuple(out[0]) == (5.0, 4.0, None)
    assert tuple(out[1]) == (None, None, None)


def test_straight_line_distance_and_cells(spark):
    df = spark.createDataFrame([(40.0, -73.0, 40.03, -73.04)], "a double, b double, c double, d double")
    r = df.select(
        geo.straight_line_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")),
        geo.grid_cell(F.col("a") + 0.6543), geo.grid_cell(F.col("b")), geo.grid_cell(F.lit(0.0)),
    ).first()
    assert math.isclose(r[0], 5.55, rel_tol=1e-9)
    assert (r[1], r[2], r[3]) == (4065, -7300, 0)


def test_hash_bucket_matches_md5(spark):
    keys = [0, 1, 42, 900000000007, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").select(
        "k", hashing.hash_bucket(F.col("k"), 42).alias("b"), hashing.hashed_split(F.col("k")).alias("s")
    )
    for k, b, s in df.collect():
        want = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100
        assert b == want
        assert s == ("train" if want < 80 else "test")


def test_one_hot_fixed_and_observed_levels(spark):
    from tripflow.operators import features as FT
    from tripflow.schema import ONE_HOT_LEVELS

    df = spark.createDataFrame(
        [("Morning", "Short", "Budget", "Quick", "Solo"), ("Night", None, "Luxury", "Long", "Couple")],
        "time_period string, distance_category string, fare_category string, duration_category string, "
        "group_size_category string",
    )
    fixed = FT.one_hot(df, ONE_HOT_LEVELS)
    row = fixed.first()
    assert row["time_period_Morning"] and not row["time_period_Night"] and not row["fare_category_Luxury"]
    second = fixed.collect()[1]
    assert not second["distance_category_Short"] and not second["distance_category_Medium"]
    observed = FT.observed_levels(df, ["time_period", "fare_category"])
    assert observed == {"time_period": ["Night"], "fare_category": ["Luxury"]}
