"""Profiling reports on small tables the tests build, including empty,
all-NULL, constant and NaN-holding columns."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripflow.operators import profiling as P


def _col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_histogram_first_and_last_bin(spark):
    h = P.histogram(_col(spark, [0.0, 10.0, None]), ["x"], bins=50).orderBy("bin").collect()
    assert len(h) == 50
    assert h[0]["count"] == 1 and h[49]["count"] == 1
    assert sum(r["count"] for r in h) == 2
    assert h[0]["bin_start"] == 0.0 and math.isclose(h[49]["bin_end"], 10.0)


def test_histogram_constant_and_empty(spark):
    h = P.histogram(_col(spark, [3.0, 3.0]), ["x"], bins=50).orderBy("bin").collect()
    assert h[0]["bin_start"] == 2.5 and math.isclose(h[-1]["bin_end"], 3.5)
    assert sum(r["count"] for r in h) == 2
    assert P.histogram(_col(spark, [None, None]), ["x"], bins=50).count() == 0


def test_iqr_and_box_stats(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    iqr = P.iqr_outliers(df, ["x"], k=1.5).first()
    assert (iqr["q1"], iqr["q3"], iqr["lower_fence"], iqr["upper_fence"]) == (2.0, 4.0, -1.0, 7.0)
    assert iqr["outlier_count"] == 1 and iqr["outlier_percentage"] == 20.0
    box = P.box_stats(df, ["x"]).first()
    assert (box["q1"], box["median"], box["q3"]) == (2.0, 3.0, 4.0)
    assert (box["lower_whisker"], box["upper_whisker"]) == (1.0, 4.0)
    assert (box["low_outliers"], box["high_outliers"]) == (0, 1)


def test_correlation_skips_incomplete_pairs_and_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (None, 9.0, 5.0)], "a double, b double, c double"
    )
    m = {(r[0], r[1]): r[2] for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert math.isclose(m[("a", "b")], 1.0) and m[("a", "b")] == m[("b", "a")]
    assert m[("a", "a")] == 1.0
    assert m[("a", "c")] is None and m[("c", "c")] is None


def test_top_correlations_rank_by_magnitude_with_sign(spark):
    df = spark.createDataFrame(
        [(1.0, -1.0, 2.0), (2.0, -2.0, 1.0), (3.0, -3.5, 3.0), (4.0, -4.0, 3.0)], "a double, b double, c double"
    )
    top = P.top_correlations(P.correlation_matrix(df, ["a", "b", "c"]), ["a", "b", "c"], k=5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert (top[0]["column_1"], top[0]["column_2"]) == ("a", "b") and top[0]["correlation"] < 0


def test_null_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0), (3, None)], "i int, d double")
    rows = {r["column_name"]: r for r in P.null_profile(df).collect()}
    assert rows["i"]["data_type"] == "int" and rows["i"]["null_count"] == 1
    assert rows["d"]["null_count"] == 2 and rows["d"]["null_percentage"] == 66.67
    empty = P.null_profile(spark.createDataFrame([], "i int")).first()
    assert empty["null_percentage"] == 0.0


def test_null_nan_counts_tests_nan_only_on_doubles(spark):
    df = spark.createDataFrame([("x", float("nan")), (None, 1.0)], "s string, d double")
    r = P.null_nan_counts(df).first()
    assert (r["s"], r["d"]) == (1, 1)


def test_duplicate_count_with_nulls_and_empty(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, 5.0)], "a int, b double")
    r = P.duplicate_count(df).first()
    assert (r["total_rows"], r["duplicate_rows"], r["duplicate_percentage"]) == (4, 2, 50.0)
    e = P.duplicate_count(spark.createDataFrame([], "a int")).first()
    assert (e["total_rows"], e["duplicate_rows"], e["duplicate_percentage"]) == (0, 0, 0.0)


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(None, 4.0)], "a double, b double")
    rows = {r["column_name"]: r for r in P.describe_quartiles(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["q1"] is None
    assert rows["b"]["stddev"] is None and rows["b"]["median"] == 4.0


def test_data_dictionary_examples_in_key_order(spark):
    df = spark.createDataFrame(
        [(3, "c", None), (1, "a", None), (2, None, None), (4, "d", None)], "id bigint, s string, n double"
    )
    rows = {r["column_name"]: r for r in P.data_dictionary(df, order_by="id").collect()}
    assert rows["s"]["example_values"] == ["a", "c", "d"]
    assert rows["s"]["unique_values"] == 3 and rows["s"]["null_count"] == 1
    assert rows["n"]["example_values"] == ["No data"] and rows["n"]["unique_values"] == 0
    assert rows["id"]["data_type"] == "bigint"


def test_data_dictionary_finds_examples_far_down_without_sorting_all_cells(spark):
    rows = [(i, i if i >= 300 else None, None if i % 2 else -0.0) for i in range(399, -1, -1)]
    df = spark.createDataFrame([(None, 7, float("nan")), *rows], "id bigint, late bigint, d double")
    found = P.data_dictionary(df, order_by="id")
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    examples = {r["column_name"]: r["example_values"] for r in found.collect()}
    # A row without a key comes first.
    assert examples == {"id": ["0", "1", "2"], "late": ["7", "300", "301"], "d": ["0.0", "0.0", "0.0"]}


def test_quality_score(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 1.0), (4, 2.0)], "a int, b double")
    r = P.quality_score(df).first()
    assert (r["total_cells"], r["missing_cells"], r["data_quality_score"]) == (8, 2, 75.0)
    assert P.quality_score(spark.createDataFrame([], "a int")).first()["data_quality_score"] is None


def test_approx_profiles_within_bounds(spark):
    values = [float(i % 997) for i in range(20_000)]
    df = _col(spark, values)
    d = P.approx_distinct_profile(df).first()["approx_distinct"]
    assert abs(d - 997) <= 0.05 * 997
    q = P.approx_quartiles(df, ["x"]).first()
    srt = sorted(values)
    for p, v in ((0.25, q["q1"]), (0.5, q["median"]), (0.99, q["p99"])):
        lo, hi = srt.index(v), len(srt) - 1 - srt[::-1].index(v)
        target = p * len(srt)
        assert lo - 0.01 * len(srt) <= target <= hi + 0.01 * len(srt)


def test_source_file_quality_late_rows(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [
            ("cab_trips_2024-03_0001.csv", dt.datetime(2024, 1, 5), 1.0),
            ("cab_trips_2024-03_0001.csv", dt.datetime(2024, 3, 5), None),
            ("cab_trips_2024-03_0001.csv", dt.datetime(2024, 3, 5), None),
            ("other.csv", dt.datetime(2020, 1, 1), 1.0),
        ],
        "source_file string, tpep_pickup_datetime timestamp_ntz, fare_amount double",
    )
    rows = {r["source_file"]: r for r in P.source_file_quality(df).collect()}
    a = rows["cab_trips_2024-03_0001.csv"]
    assert (a["rows"], a["duplicate_rows"], a["missing_cells"], a["late_rows"]) == (3, 1, 2, 1)
    assert a["data_quality_score"] == round((1 - 2 / 9) * 100, 2)
    assert rows["other.csv"]["late_rows"] == 0


def test_table_shape(spark):
    a = spark.createDataFrame([(1, 2)], "a int, b int")
    rows = P.table_shape({"t": a, "u": a.filter(F.lit(False))}).collect()
    assert [tuple(r) for r in rows] == [("t", 1, 2), ("u", 0, 2)]
