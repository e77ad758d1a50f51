"""Restated figures, backtests and grouped quantiles on small tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import features as FT
from tripflow.operators.group_quantiles import group_quantiles
from tripflow.plans import quarters
from tripflow.plans.trip_reports import cleaned_trips

MONTHS = "file_month string, year_quarter string, fare_amount double"


def test_months_can_be_applied_one_by_one(spark, scratch):
    rows = [
        (None, "2024_Q1", 4.0), ("2024-03", "2024_Q1", 10.0), ("2024-04", "2024_Q1", 1.0), ("2024-04", "2024_Q2", 20.0),
        ("2024-05", "2024_Q2", 5.0), ("2024-05", "2024_Q2", 5.0),
    ]
    table = spark.createDataFrame(rows, MONTHS)
    whole = quarters.restate_quarters_job(table, f"{scratch}/whole")
    files = lambda: {f: os.listdir(f"{scratch}/steps/published/{f}") for f in os.listdir(f"{scratch}/steps/published") if "Q" in f}
    quarters.restate_quarters_job(table.where("file_month is null or file_month <= '2024-04'"), f"{scratch}/steps")
    first = files()
    steps = quarters.restate_quarters_job(table.where("file_month = '2024-05'"), f"{scratch}/steps")
    second = files()
    assert first["year_quarter=2024_Q1"] == second["year_quarter=2024_Q1"]  # untouched by May
    assert first["year_quarter=2024_Q2"] != second["year_quarter=2024_Q2"]
    expected = {
        (None, "2024_Q1", 1, 4.0, 1, 4.0), ("2024-03", "2024_Q1", 1, 10.0, 2, 14.0), ("2024-04", "2024_Q1", 1, 1.0, 3, 15.0),
        ("2024-04", "2024_Q2", 1, 20.0, 1, 20.0), ("2024-05", "2024_Q2", 2, 10.0, 3, 30.0),
    }
    order = ["file_month", "year_quarter", "trips_added", "revenue_added", "trips_to_date", "revenue_to_date"]
    assert {tuple(r) for r in whole.select(order).collect()} == {tuple(r) for r in steps.select(order).collect()} == expected
    published = spark.read.parquet(f"{scratch}/steps/published").select("year_quarter", "trips", "revenue")
    assert {tuple(r) for r in published.collect()} == {("2024_Q1", 3, 15.0), ("2024_Q2", 3, 30.0)}
    # Applying a month again changes nothing; one that comes too late is refused.
    assert quarters.restate_quarters_job(table, f"{scratch}/steps").count() == 5
    with pytest.raises(ValueError, match="2024-02"):
        quarters.restate_quarters_job(spark.createDataFrame([("2024-02", "2024_Q1", 1.0)], MONTHS), f"{scratch}/steps")


def test_backtest_scores_with_the_quarter_before(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = {r["year_quarter"]: r for r in quarters.next_quarter_backtest(spark, folder).collect()}
    trips = FT.add_time_features(cleaned_trips(spark, folder)).select(*S.MODEL_FEATURES, S.FARE, "year_quarter").toPandas()
    design = lambda t: np.column_stack([np.ones(len(t)), t[S.MODEL_FEATURES].astype(float)])
    assert set(found) == set(trips["year_quarter"])
    scored = 0
    for name, own in trips.groupby("year_quarter"):
        year, quarter = int(name[:-3]), int(name[-1])
        before = trips[trips["year_quarter"] == (f"{year}_Q{quarter - 1}" if quarter > 1 else f"{year - 1}_Q4")]
        assert found[name]["trips"] == len(own)
        if len(before) < 7 or np.linalg.matrix_rank(design(before)) < 7:
            assert found[name]["rmse"] is found[name]["mae"] is found[name]["mean_error"] is None
            continue
        error = design(own) @ np.linalg.lstsq(design(before), before[S.FARE], rcond=None)[0] - own[S.FARE]
        assert np.allclose([found[name][c] for c in ("rmse", "mae", "mean_error")], [np.sqrt((error**2).mean()), error.abs().mean(), error.mean()])
        scored += 1
    assert scored >= 4


def test_quantiles_of_groups_match_numpy(spark):
    rng = np.random.default_rng(1)
    # A third of all rows are in one group.
    keys = [None if k == 1 else int(k) for k in np.where(rng.random(3000) < 0.33, 0, rng.integers(1, 400, 3000))]
    values = [None if v < -1.5 else float("nan") if v > 2 else round(float(v), 1) for v in rng.normal(size=3000)]
    rows = [*zip(keys, values), (1000, None), (1000, None)]
    df = spark.createDataFrame(rows, "value int, at double").repartition(9)
    found = {r["value"]: r for r in group_quantiles(df, ["value"], "at", {"p10": 0.1, "mid": 0.5}).collect()}
    assert set(found) == {k for k, _ in rows}
    for key, row in found.items():
        own = [v for k, v in rows if k == key]
        known = [v for v in own if v is not None and v == v]
        assert row["rows"] == len(own)
        want = np.quantile(known, [0.1, 0.5]) if known else [None, None]
        assert np.allclose([row["p10"], row["mid"]], want) if known else (row["p10"], row["mid"]) == (None, None)
    assert group_quantiles(df, ["value"], "at", {"mid": 0.5}, 5).where("rows < 5").isEmpty()
    assert group_quantiles(df.where(F.lit(False)), ["value"], "at", {"mid": 0.5}).isEmpty()
