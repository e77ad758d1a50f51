"""Properties that must hold for any input: counts add up, splits partition
the rows, quantiles agree with NumPy, and keyed results ignore partitioning."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import analytics as A
from tripflow.operators.cleaning import count_copies
from tripflow.operators import modeling as M
from tripflow.operators import profiling as P
from tripflow.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.sampled_from([0.0, 70.0, -1.5]),
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    ),
    min_size=0,
    max_size=60,
)


@SETTINGS
@given(values=values, buckets=st.sampled_from([2, 7, 4096]), max_bracket=st.sampled_from([1, 5, 20_000]))
def test_quantiles_agree_with_numpy(spark, values, buckets, max_bracket):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["x"], probs, buckets=buckets, max_bracket=max_bracket)["x"]
    clean = [v for v in values if v is not None and not math.isnan(v)]
    if not clean:
        assert got == [None] * len(probs)
        return
    for g, p in zip(got, probs):
        assert math.isclose(g, float(np.quantile(clean, p)), rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(values=values)
def test_histogram_counts_add_up_to_present_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = P.histogram(df, ["x"], bins=50).collect()
    present = sum(1 for v in values if v is not None and not math.isnan(v))
    if present == 0:
        assert rows == []
    else:
        assert len(rows) == 50 and sum(r["count"] for r in rows) == present


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=1, max_size=80))
def test_hashed_split_partitions_rows_by_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "row_id bigint")
    a = {(r["row_id"], r["split"]) for r in M.with_hashed_split(df, "row_id").collect()}
    b = {(r["row_id"], r["split"]) for r in M.with_hashed_split(df.repartition(5), "row_id").collect()}
    assert a == b
    assert {k for k, _ in a} == set(keys)
    assert all(sum(1 for k2, _ in a if k2 == k) == 1 for k in set(keys))


trips = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=23),
        st.sampled_from([None, 5.0, 12.5, 70.0]),
        st.sampled_from([None, 0.0, 1.0, 2.5]),
    ),
    min_size=0,
    max_size=50,
)


@SETTINGS
@given(rows=trips, parts=st.integers(min_value=1, max_value=6))
def test_grouped_reports_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, f"hour int, {S.FARE} double, {S.DISTANCE} double")
    one = sorted(tuple(r) for r in A.hourly_fares(df).collect())
    many = sorted(tuple(r) for r in A.hourly_fares(df.repartition(parts)).collect())
    assert len(one) == len(many)
    for x, y in zip(one, many):
        assert x[:2] == y[:2]
        assert (x[2] is None and y[2] is None) or math.isclose(x[2], y[2], rel_tol=1e-12)
    assert sum(r[1] for r in one) == len(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.sampled_from([None, 1.0, float("nan")])), max_size=40))
def test_duplicate_count_and_copies_add_up(spark, rows):
    df = spark.createDataFrame(rows, "a int, b double")
    dup = P.duplicate_count(df).first()
    assert dup["total_rows"] == len(rows)
    sets = count_copies(df).agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("s")).first()
    assert (sets["s"] or 0) == len(rows)
    assert dup["duplicate_rows"] == len(rows) - sets["n"]
