"""Model operators against NumPy least squares and the laws of the metrics."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import modeling as M
from tripflow.plans import models as plans

FEATURES = list(S.MODEL_FEATURES)


def _model_rows(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hour, dow = rng.randrange(24), rng.randrange(7)
        dist, pas = rng.uniform(0.1, 20), float(rng.randint(1, 5))
        weekend = int(dow >= 5)
        rush = int(hour in S.RUSH_HOURS and dow < 5)
        fare = 3 + 2.5 * dist + 0.2 * pas + 0.05 * hour + 1.5 * rush + rng.gauss(0, 1)
        rows.append((i, f"processed/chunk_{i % 3}.csv", dist, pas, hour, dow, weekend, rush, fare))
    return spark.createDataFrame(rows, S.FARE_MODEL_SCHEMA)


def _lstsq(pdf, features, label):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float) for c in features])
    beta, *_ = np.linalg.lstsq(x, pdf[label].astype(float), rcond=None)
    return beta


def test_linear_fit_matches_numpy(spark):
    df = _model_rows(spark)
    model = M.fit_linear(df, FEATURES, S.FARE)
    beta = _lstsq(df.toPandas(), FEATURES, S.FARE)
    assert math.isclose(model.intercept, beta[0], rel_tol=1e-6, abs_tol=1e-8)
    for got, want in zip(model.coefficients, beta[1:]):
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-8)


def test_uniqueness_check(spark):
    df = _model_rows(spark, n=50)
    assert M.least_squares_is_unique(df, FEATURES)
    assert not M.least_squares_is_unique(df.limit(6), FEATURES)
    no_weekend = df.withColumn("is_weekend", F.lit(0))
    assert not M.least_squares_is_unique(no_weekend, FEATURES)
    doubled = df.withColumn("hour", F.col("day_of_week") * 2)
    assert not M.least_squares_is_unique(doubled, FEATURES)


def test_linear_terms_null_when_not_unique(spark):
    out = M.linear_terms(None, FEATURES, spark).collect()
    assert [r["term"] for r in out] == ["intercept"] + FEATURES
    assert all(r["coefficient"] is None for r in out)


def test_regression_metrics_laws(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (4.0, 3.0)], "y double, prediction double")
    r = M.regression_metrics(df, "y").first()
    errs = np.array([1.0, 0.0, 2.0, -1.0])
    assert math.isclose(r["rmse"], math.sqrt((errs**2).mean()))
    assert math.isclose(r["mae"], np.abs(errs).mean())
    assert math.isclose(r["r2"], 1 - (errs**2).sum() / 5.0)
    assert 0 <= r["mae"] <= r["rmse"]
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, prediction double")
    assert M.regression_metrics(flat, "y").first()["r2"] is None


def test_grouped_least_squares_matches_numpy(spark):
    a = _model_rows(spark, n=300, seed=1).withColumn("g", F.lit("a"))
    b = _model_rows(spark, n=200, seed=2).withColumn("g", F.lit("b"))
    tiny = _model_rows(spark, n=5, seed=3).withColumn("g", F.lit("tiny"))
    df = a.unionByName(b).unionByName(tiny)
    fits = {r["group_key"]: r for r in M.grouped_least_squares(df, "g", FEATURES, S.FARE).collect()}
    assert fits["tiny"]["unique"] is False and fits["tiny"]["intercept"] is None
    for g, part in (("a", a), ("b", b)):
        beta = _lstsq(part.toPandas(), FEATURES, S.FARE)
        got = [fits[g]["intercept"]] + [fits[g][f"coef_{i}"] for i in range(len(FEATURES))]
        assert np.allclose(got, beta, rtol=1e-6, atol=1e-8)
        assert fits[g]["trips"] == part.count()


def test_forest_laws_and_importances(spark):
    df = _model_rows(spark, n=600)
    run = plans.train_forest_job(df, trees=10, depth=5)
    m = run.metrics.first()
    assert m["train_rows"] + m["test_rows"] == run.rows_after == 600
    assert 0 <= m["mae"] <= m["rmse"] and m["r2"] > 0
    imps = run.importances.collect()
    assert imps[0]["feature"] == S.DISTANCE
    assert math.isclose(sum(r["importance"] for r in imps), 1.0, abs_tol=1e-9)
    assert run.sample_errors.count() == 10


def test_train_linear_saves_and_reloads(spark, scratch):
    df = _model_rows(spark, n=300)
    path = f"{scratch}/model"
    run = plans.train_linear_job(df, path)
    again = plans.train_linear_job(df, path)
    m = run.metrics.first()
    assert m["train_rows"] + m["test_rows"] == m["used_rows"] == 300
    assert again.model_path == path
    assert LinearRegressionModel.load(path).numFeatures == len(FEATURES)


def test_select_chunks_fallback(spark):
    rows = [(i, f"processed/taxi_ml_data_chunk_{c}.csv", 1.0, 1.0, 1, 1, 0, 0, 5.0) for i, c in enumerate([0, 0, 7, 100, 119, 120])]
    df = spark.createDataFrame(rows, S.FARE_MODEL_SCHEMA)
    assert sorted(r["row_id"] for r in plans.select_chunks(df).collect()) == [3, 4]
    no_block = df.filter(~F.col("chunk_file").rlike("_1[01][0-9]\\.csv$"))
    assert sorted(r["row_id"] for r in plans.select_chunks(no_block).collect()) == [0, 1]


def test_demand_forecast_laws(spark):
    import datetime as dt

    from tripflow.plans.forecast import forecast_demand

    start = dt.datetime(2024, 1, 1)
    rows = []
    for h in range(24 * 30):
        t = start + dt.timedelta(hours=h)
        for k in range(1 + (h % 24 in (8, 18)) * 3):
            rows.append((t + dt.timedelta(minutes=k), 40.7001, -73.9001, 10.0))
    trips = spark.createDataFrame(
        rows, f"{S.PICKUP} timestamp_ntz, {S.PICKUP_LAT} double, {S.PICKUP_LON} double, {S.FARE} double"
    )
    out = forecast_demand(trips).collect()
    assert out and all(r["forecast_trips"] >= 0 for r in out)
    first_test = min(r["pickup_hour"] for r in out)
    assert first_test == start + dt.timedelta(days=30) and len(out) == 24
    busy = [r for r in out if r["pickup_hour"].hour in (8, 18)]
    quiet = [r for r in out if r["pickup_hour"].hour not in (8, 18)]
    assert sum(r["forecast_trips"] for r in busy) / len(busy) > sum(r["forecast_trips"] for r in quiet) / len(quiet)


def test_command_line_lists_queries(capsys):
    from tripflow.__main__ import main, named_queries

    names = named_queries()
    assert {"quarterly_summary", "clean_trips", "train_forest", "stream_trip_ingest"} <= set(names)
    assert main(["list"]) == 0
    assert "quarterly_summary:" in capsys.readouterr().out


def test_training_jobs_report_empty_input(spark, scratch):
    empty = _model_rows(spark, n=10).limit(0)
    forest = plans.train_forest_job(empty, trees=2, depth=2)
    m = forest.metrics.first()
    assert (m["train_rows"], m["test_rows"], m["rmse"]) == (0, 0, None)
    assert [r["importance"] for r in forest.importances.collect()] == [None] * len(FEATURES)
    linear = plans.train_linear_job(empty, f"{scratch}/model").metrics.first()
    assert (linear["used_rows"], linear["train_rows"], linear["rmse"]) == (0, 0, None)


def test_aggregate_and_fit_writes_three_single_csv_reports(spark, scratch):
    import os

    df = _model_rows(spark, n=300)
    for _ in range(2):  # a rerun replaces the reports
        run = plans.aggregate_and_fit_job(df, scratch)
    assert set(run.outputs) == {"hourly_stats", "weekday_stats", "rush_hour_stats"}
    for name, path in run.outputs.items():
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(path, files[0])) as fh:
            header = fh.readline().strip()
        assert header.startswith({"hourly_stats": "hour", "weekday_stats": "day_of_week", "rush_hour_stats": "is_rush_hour"}[name])
    weekdays = spark.read.option("header", True).csv(run.outputs["weekday_stats"]).count()
    assert weekdays == df.select("day_of_week").distinct().count()
    r = run.result.first()
    assert r["total_rows"] == 300 and r["train_rows"] + r["test_rows"] == r["clean_rows"] and not r["meets_minimum"]


def test_command_line_runs_and_writes_a_query(spark, data_root, scratch, capsys):
    from tripflow.__main__ import main

    table_dir = str(data_root / "sf0.001")
    assert main(["run", "trips_by_hour", table_dir, "--show", "3"]) == 0
    assert "hour" in capsys.readouterr().out
    assert main(["run", "quarterly_summary", table_dir, "--out", f"{scratch}/q"]) == 0
    assert spark.read.parquet(f"{scratch}/q").count() > 0
    assert main(["run", "no_such_query", table_dir]) == 2


def test_models_are_compared_on_the_same_rows(spark, data_root, scratch):
    from pyspark.ml import PipelineModel

    folder = str(data_root / "sf0.01")
    rows = M.with_hashed_split(plans.cleaned_model_rows(spark, folder), "row_id")
    found = {r["model"]: r for r in plans.choose_fare_model_job(rows, f"{scratch}/model").collect()}
    assert set(found) == {"linear", "forest_full", "forest_small"}
    table = rows.toPandas()
    train, test = table[table["split"] == "train"], table[table["split"] == "test"]
    assert {(r["train_rows"], r["test_rows"]) for r in found.values()} == {(len(train), len(test))}
    beta = _lstsq(train, FEATURES, S.FARE)
    error = beta[0] + test[FEATURES].astype(float) @ beta[1:] - test[S.FARE]
    r2 = 1 - (error**2).sum() / ((test[S.FARE] - test[S.FARE].mean()) ** 2).sum()
    assert np.allclose([found["linear"][c] for c in ("rmse", "mae", "r2")], [np.sqrt((error**2).mean()), error.abs().mean(), r2])
    metrics = plans.linear_fare_metrics(spark, folder).first()
    assert np.allclose([metrics[c] for c in ("test_rows", "rmse", "mae", "r2")], [len(test), np.sqrt((error**2).mean()), error.abs().mean(), r2])
    (chosen,) = [r for r in found.values() if r["is_chosen"]]
    assert chosen["rmse"] == min(r["rmse"] for r in found.values()) and all(r["r2"] > 0 for r in found.values())
    saved = PipelineModel.load(f"{scratch}/model").transform(rows.where("split = 'test'"))
    assert math.isclose(M.regression_metrics(saved, S.FARE).first()["rmse"], chosen["rmse"], rel_tol=1e-9)
    coefficients = {r["term"]: r["coefficient"] for r in plans.linear_fare_model(spark, folder).collect()}
    assert np.allclose([coefficients[t] for t in ["intercept", *FEATURES]], beta, rtol=1e-6, atol=1e-8)
    errors = {r["row_id"]: r["error"] for r in plans.prediction_errors(spark, folder).collect()}
    assert np.allclose([errors[i] for i in test["row_id"]], error)
    none = plans.choose_fare_model_job(rows.limit(0), f"{scratch}/none").collect()
    assert len(none) == 3 and not any(r["is_chosen"] for r in none)
