"""Exact quantiles against NumPy, including the narrowing path and heavy ties."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripflow.operators.quantiles import exact_medians, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


def _numpy_quantiles(values, probs):
    clean = np.array([v for v in values if v is not None and not math.isnan(v)], dtype=float)
    if clean.size == 0:
        return [None] * len(probs)
    return [float(np.quantile(clean, p)) for p in probs]


def _check(spark, values, max_bracket):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    got = exact_quantiles(df, ["x"], PROBS, max_bracket=max_bracket)["x"]
    want = _numpy_quantiles(values, PROBS)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12), (got, want)


@pytest.mark.parametrize("max_bracket", [1_000_000, 40, 1])
def test_random_values_with_gaps(spark, max_bracket):
    rng = random.Random(7)
    values = [rng.uniform(-50, 50) for _ in range(3000)] + [None] * 20 + [float("nan")] * 5
    _check(spark, values, max_bracket)


@pytest.mark.parametrize("max_bracket", [1_000_000, 25, 1])
def test_hot_value_holding_a_third_of_rows(spark, max_bracket):
    rng = random.Random(3)
    values = [70.0] * 1500 + [round(rng.uniform(0, 200), 2) for _ in range(3000)]
    _check(spark, values, max_bracket)


def test_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (None, None)], "a double, b double")
    q = exact_quantiles(df, ["a", "b"], [0.5])
    assert q == {"a": [1.5], "b": [None]}
    one = spark.createDataFrame([(4.0,)], "a double")
    assert exact_medians(one, ["a"]) == {"a": 4.0}


def test_even_count_averages_middle_pair(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "a double")
    assert exact_medians(df, ["a"]) == {"a": 2.5}


def test_infinities_and_tiny_buckets(spark):
    values = [float("-inf"), -1.0, 0.0, 0.0, 2.5, float("inf"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.0, 0.3, 0.5, 1.0], buckets=2, max_bracket=1)["x"]
    assert got[0] == float("-inf") and got[3] == float("inf")
    assert got[2] == 0.0 and math.isclose(got[1], -0.2)


def test_integer_columns(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 100)], "a int")
    assert exact_quantiles(df, ["a"], [0.25, 0.5, 0.75])["a"] == [2.0, 3.0, 4.0]
