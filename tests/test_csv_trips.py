"""The jobs on raw CSV lines against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics

import duckdb
import numpy as np
from pyspark.ml.regression import LinearRegressionModel

from row_compare import assert_same_rows, spark_rows
from tripflow import schema as S
from tripflow.plans import csv_trips

TIMES = S.CSV_TIMESTAMP_FIELDS


def typed(field, text):
    """(value, whether it parses) of one field."""
    text = (text or "").strip()
    if not text:
        return None, True
    if field in S.CSV_INT_FIELDS:
        return (int(text), True) if re.fullmatch("[0-9]+", text) else (None, False)
    if field in TIMES:
        try:
            return (dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True) if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text) else (None, False)
        except ValueError:
            return None, False
    return (float(text), True) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else (None, False)


def cleaned(lines):
    trips = {}
    for line in lines:
        fields = [typed(f, line[f]) for f in S.CSV_TRIP_FIELDS]
        if all(ok for _, ok in fields):
            key, at = tuple(v for v, _ in fields), (line["source_file"], line["line_number"])
            trips[key] = min(trips.get(key, at), at)
    rows = [dict(zip(S.CSV_TRIP_FIELDS, k), source_file=f, line_number=n) for k, (f, n) in trips.items()]
    rows = [r for r in rows if None not in (r[S.FARE], r[S.PICKUP], r[S.DROPOFF])]
    for c in S.IMPUTED_COLUMNS:
        known = [r[c] for r in rows if r[c] is not None]
        middle = statistics.median(known) if known else None
        for r in rows:
            r[c] = float(middle if r[c] is None else r[c])
    result = []
    for r in rows:
        minutes = (r[S.DROPOFF] - r[S.PICKUP]).total_seconds() / 60
        if 0 <= r[S.FARE] <= 500 and 1 <= r[S.PASSENGERS] <= 6 and 0 <= r[S.DISTANCE] <= 100 and 0 < minutes <= 300:
            result.append((r["source_file"], r["line_number"], *[r[f] for f in S.CSV_TRIP_FIELDS], minutes))
    return result


def lines_of(path):
    con = duckdb.connect()
    return [dict(zip([d[0] for d in con.description], r)) for r in con.execute(f"SELECT * FROM '{path}/trip_csv_rows.parquet'").fetchall()]


def test_published_trips_match_plain_python(spark, data_root, scratch):
    folder = data_root / "odd"
    expected = cleaned(lines_of(folder))
    lines = spark.read.parquet(str(folder / "trip_csv_rows.parquet"))
    bundle, processed = csv_trips.publish_csv_trips_job(lines, scratch, dt.date(2024, 5, 6))
    columns = ["source_file", "line_number", *S.CSV_TRIP_FIELDS, S.DURATION]
    assert_same_rows(spark_rows(processed.select(columns)), expected)
    rows = {r["dataset"]: r["rows"] for r in bundle.listing.collect()}
    assert rows["processed"] == rows["model_chunks"] == len(expected)
    chunks = sorted(int(f[6:]) for f in os.listdir(f"{scratch}/2024/05/06/model_chunks") if f.startswith("chunk="))
    assert chunks == list(range(-(-len(expected) // 10_000)))
    failed = spark.read.parquet(f"{scratch}/2024/05/06/quarantine")
    assert failed.count() == sum(not all(typed(f, r[f])[1] for f in S.CSV_TRIP_FIELDS) for r in lines_of(folder))
    # The same day again, with lines sent twice: everything is replaced and nothing added.
    again, repeated = csv_trips.publish_csv_trips_job(lines.union(lines), scratch, dt.date(2024, 5, 6))
    assert repeated.count() == len(expected) and {r["dataset"]: r["rows"] for r in again.listing.collect()} == rows


def test_generated_trips_stand_in_for_missing_input(spark, scratch):
    lines = csv_trips.lines_or_generated(spark, lambda: spark.read.parquet(f"{scratch}/nothing"))
    assert lines.count() == 100_000
    trips = csv_trips.clean_csv_trips(csv_trips.type_trip_csv_rows(lines).good)
    assert trips.count() == 100_000  # none fails the typing or the rules


def test_model_is_trained_on_the_chosen_chunks(spark, data_root, scratch):
    trips = csv_trips.clean_csv_trips(csv_trips.type_trip_csv_rows(spark.read.parquet(str(data_root / "sf0.01" / "trip_csv_rows.parquet"))).good)
    run = csv_trips.train_on_csv_chunks_job(trips, scratch, rows_per_chunk=250)
    rows = sorted(cleaned(lines_of(data_root / "sf0.01")), key=lambda r: tuple((v is not None, v) for v in r))
    at = {c: i for i, c in enumerate(["source_file", "line_number", *S.CSV_TRIP_FIELDS])}
    table = []
    for r in rows:
        t = r[at[S.PICKUP]]
        rush = t.hour in S.RUSH_HOURS and t.weekday() < 5
        table.append([1, r[at[S.DISTANCE]], r[at[S.PASSENGERS]], t.hour, t.weekday(), t.weekday() >= 5, rush, r[at[S.FARE]]])
    table = np.array(table, dtype=float)
    parts = [table[i : i + 250] for i in range(0, len(table), 250)]
    trained = max(1, len(parts) * 4 // 5)
    used = [p[p[:, -1] > 0] for p in parts]
    train = np.concatenate(used[:trained])
    beta = np.linalg.lstsq(train[:, :-1], train[:, -1], rcond=None)[0]
    found = sorted(run.chunks.collect(), key=lambda r: r["chunk"])
    assert [(r["chunk"], r["rows"], r["used_rows"], r["is_training"]) for r in found] == [(i, len(p), len(u), i < trained) for i, (p, u) in enumerate(zip(parts, used))]
    for row, part in zip(found, used):
        error = part[:, :-1] @ beta - part[:, -1]
        assert np.allclose([row["rmse"], row["mae"]], [np.sqrt((error**2).mean()), np.abs(error).mean()], rtol=1e-6)
    assert np.allclose(LinearRegressionModel.load(run.model_path).coefficients.toArray(), beta[1:], rtol=1e-5, atol=1e-8)
    few = csv_trips.train_on_csv_chunks_job(trips.limit(3), f"{scratch}/few")
    assert [(r["rows"], r["rmse"]) for r in few.chunks.collect()] == [(3, None)] and few.model_path is None
