"""Readers and writers: strict CSV typing, round trips, chunk caps,
partition-only overwrites and file listings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators.ordering import number_in_order
from tripflow.plans import publishing
from tripflow.sources import readers, storage, writers

GOOD = ["2", "2024-05-09 23:03:45", "2024-05-10 00:05:20", "3", "17.58", "-73.8127", "40.6544",
        "-73.81", "40.83", "70.00", "11.03", "83.53"]


def _csv_rows(spark, lines):
    cols = ["source_file", "line_number", *S.CSV_TRIP_FIELDS]
    return spark.createDataFrame(
        [("raw/cab_trips_2024-05_0001.csv", i + 2, *line) for i, line in enumerate(lines)],
        ", ".join(f"{c} {'int' if c == 'line_number' else 'string'}" for c in cols),
    )


def _with(field, value):
    line = list(GOOD)
    line[S.CSV_TRIP_FIELDS.index(field)] = value
    return line


def test_strict_typing_accepts_and_quarantines(spark):
    # made-up CSV lines with the faults raw trip files carry
    lines = [
        GOOD,
        _with("fare_amount", " 11.53  "),
        _with("fare_amount", ""),
        _with("fare_amount", "NaN"),
        _with("fare_amount", "$6.02"),
        _with("fare_amount", "1,204.10"),
        _with("passenger_count", "1.0"),
        _with("passenger_count", "１"),
        _with(S.PICKUP, "2024-02-30 10:00:00"),
        _with(S.PICKUP, "2024-05-09T23:03:45"),
        _with(S.PICKUP, "09/05/2024 23:03"),
        _with(S.DROPOFF, "2024-05-10 00:05:20.000000"),
        list(S.CSV_TRIP_FIELDS),
        _with("tip_amount", "x" * 4500),
    ]
    typed = readers.type_trip_csv_rows(_csv_rows(spark, lines))
    good = typed.good.orderBy("line_number").collect()
    assert [r["line_number"] for r in good] == [2, 3, 4]
    assert good[1]["fare_amount"] == 11.53 and good[2]["fare_amount"] is None
    assert good[0][S.PICKUP] == dt.datetime(2024, 5, 9, 23, 3, 45) and good[0]["VendorID"] == 2
    bad = {r["line_number"]: r["failed_field"] for r in typed.quarantine.collect()}
    assert len(bad) == len(lines) - 3
    assert bad[5] == "fare_amount" and bad[8] == "passenger_count" and bad[10] == S.PICKUP
    assert bad[14] == "VendorID"
    assert typed.quarantine.filter(F.col("raw_line").isNull()).count() == 0


def test_typing_requires_columns(spark):
    with pytest.raises(ValueError):
        readers.type_trip_csv_rows(_csv_rows(spark, [GOOD]).drop("fare_amount"))


def test_load_job_counts_sum_to_input(spark, scratch):
    rows = _csv_rows(spark, [GOOD, GOOD, _with("fare_amount", "N/A")])
    load = publishing.load_trip_csv_job(rows, f"{scratch}/quarantine")
    assert (load.good_lines, load.quarantined_lines) == (2, 1)
    assert spark.read.parquet(load.quarantine_path).count() == 1


def test_csv_round_trip_and_chunks(spark, scratch):
    df = spark.range(25_001).selectExpr(
        "CAST(id AS DOUBLE) AS trip_distance", "1.5 AS passenger_count", "CAST(id % 24 AS INT) AS hour",
        "CAST(id % 7 AS INT) AS day_of_week", "0 AS is_weekend", "1 AS is_rush_hour", "id * 0.25 AS fare_amount",
    ).repartition(2)
    path = f"{scratch}/chunks"
    back = publishing.export_model_chunks_job(df, path, rows_per_file=10_000)
    assert back.count() == 25_001
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    numbers = sorted(int(f.removeprefix("chunk=")) for f in os.listdir(path) if f.startswith("chunk="))
    assert numbers == [0, 1, 2]
    sizes = []
    for n in numbers:
        (file,) = [f for f in os.listdir(f"{path}/chunk={n}") if f.endswith(".csv")]
        with open(f"{path}/chunk={n}/{file}") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "trip_distance,passenger_count,hour,day_of_week,is_weekend,is_rush_hour,fare_amount"
        sizes.append(len(lines) - 1)
    assert sizes == [10_000, 10_000, 5_001]
    some = readers.read_csv_chunks(spark, path, publishing.MODEL_EXPORT_SCHEMA, 1, 2)
    assert some.count() == 15_001 and {r["chunk"] for r in some.select("chunk").distinct().collect()} == {1, 2}
    assert "PartitionFilters: [isnotnull(chunk" in some._jdf.queryExecution().toString()


def test_rows_are_numbered_in_order(spark):
    df = spark.range(5000).selectExpr("hash(id) % 50 AS a", "id AS b", "'x' AS `odd name`").repartition(6)
    numbered = number_in_order(df, ["a", "b"]).collect()
    expected = sorted((r["a"], r["b"]) for r in df.collect())
    assert [(r["a"], r["b"]) for r in sorted(numbered, key=lambda r: r["row_number"])] == expected
    assert sorted(r["row_number"] for r in numbered) == list(range(5000))
    assert number_in_order(df.limit(0), ["a"]).isEmpty()


def test_stored_results_follow_the_files(spark, scratch):
    calls = []

    def build(df):
        calls.append(1)
        return df.selectExpr("sum(id) AS total")

    total = lambda: storage.stored(spark.read.parquet(f"{scratch}/in"), f"totals-{os.path.basename(scratch)}", build).first()["total"]
    spark.range(10).write.parquet(f"{scratch}/in")
    assert (total(), total(), len(calls)) == (45, 45, 1)
    spark.range(5).write.mode("append").parquet(f"{scratch}/in")
    assert (total(), len(calls)) == (55, 2)


def test_partition_overwrite_replaces_only_present_quarters(spark, scratch):
    path = f"{scratch}/by_quarter"
    first = spark.createDataFrame([(1, "2024_Q1"), (2, "2024_Q2"), (3, "2024_Q2")], "trip_id bigint, year_quarter string")
    out1 = {r["year_quarter"]: r["trips"] for r in publishing.write_processed_by_quarter_job(first, path).collect()}
    assert out1 == {"2024_Q1": 1, "2024_Q2": 2}
    second = spark.createDataFrame([(9, "2024_Q2")], "trip_id bigint, year_quarter string")
    out2 = {r["year_quarter"]: r["trips"] for r in publishing.write_processed_by_quarter_job(second, path).collect()}
    assert out2 == {"2024_Q2": 1}
    stored = {r["year_quarter"]: r["n"] for r in spark.read.parquet(path).groupBy("year_quarter").agg(F.count("*").alias("n")).collect()}
    assert stored == {"2024_Q1": 1, "2024_Q2": 1}


def test_single_csv_and_manifest(spark, scratch):
    df = spark.range(30).selectExpr("id", "id * 2 AS v").repartition(4)
    path = writers.write_single_csv(df, f"{scratch}/report")
    data = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(data) == 1
    writers.write_single_csv(df.limit(3), path)
    assert spark.read.option("header", True).csv(path).count() == 3
    manifest = writers.file_manifest(spark, scratch).collect()
    assert len(manifest) == 1 and manifest[0]["filename"].endswith(".csv") and manifest[0]["size_mb"] > 0


def test_scan_first_available_falls_back(spark, scratch):
    good = f"{scratch}/good"
    spark.range(3).write.option("header", True).csv(good)
    path, df = readers.scan_first_available(spark, [f"{scratch}/missing/*.csv", good])
    assert path == good and df.count() == 3
    with pytest.raises(FileNotFoundError):
        readers.scan_first_available(spark, [f"{scratch}/missing"])


def test_glob_rejects_reordered_header(spark, scratch):
    a, b = f"{scratch}/a", f"{scratch}/b"
    spark.createDataFrame([(1.0, 2.0)], "trip_distance double, fare_amount double").write.option("header", True).csv(a)
    spark.createDataFrame([(3.0, 4.0)], "fare_amount double, trip_distance double").write.option("header", True).csv(b)
    schema = "trip_distance double, fare_amount double"
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    assert readers.scan_csv_glob(spark, a, st).count() == 1
    with pytest.raises(Exception):
        readers.scan_csv_glob(spark, f"{scratch}/*", st).collect()


def test_synthetic_trips_are_repeatable(spark):
    from tripflow.sources.synthetic import generate_trips

    a = generate_trips(spark, n=500, seed=42)
    b = generate_trips(spark, n=500, seed=42).repartition(5)
    assert a.columns == S.TRIP_COLUMNS
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    stats = a.agg(F.min("fare_amount"), F.max("fare_amount"), F.min("passenger_count"), F.max("passenger_count")).first()
    assert 5.0 <= stats[0] and stats[1] < 50.0 and stats[2] >= 1 and stats[3] <= 5
    assert a.filter(F.col(S.DROPOFF) != F.expr(f"{S.PICKUP} + INTERVAL 15 MINUTES")).count() == 0


def test_read_model_chunks_reads_only_the_range(spark, scratch):
    from tripflow.plans import models

    schema = models.S.FARE_MODEL_SCHEMA
    for n in (0, 7, 100, 119, 120):
        spark.createDataFrame(
            [(n, f"c_{n}", 1.0, 1.0, 1, 1, 0, 0, float(n))], schema
        ).drop("row_id", "chunk_file").coalesce(1).write.option("header", True).csv(f"{scratch}/w{n}")
        part = [f for f in os.listdir(f"{scratch}/w{n}") if f.endswith(".csv")][0]
        os.makedirs(f"{scratch}/chunks", exist_ok=True)
        os.rename(f"{scratch}/w{n}/{part}", f"{scratch}/chunks/taxi_ml_data_chunk_{n}.csv")
    path, df = readers.read_model_chunks(spark, f"{scratch}/chunks", 100, 119)
    assert sorted(r["fare_amount"] for r in df.collect()) == [100.0, 119.0]
    path, df = readers.read_model_chunks(spark, f"{scratch}/chunks", 200, 219)
    assert path.endswith("taxi_ml_data_chunk_0.csv") and df.count() == 1


def test_chunk_selection_prefilter_reaches_the_scan(spark, data_root):
    from tripflow.plans import models

    rows = spark.read.parquet(str(data_root / "sf0.001" / "fare_model_rows.parquet"))
    plan = models.select_chunks(rows)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith" in plan or "EndsWith" in plan


def test_prepare_trips_publishes_bundle_and_profiles(spark, data_root, scratch):
    import datetime as dt

    raw = spark.read.parquet(str(data_root / "sf0.001" / "trip_records.parquet"))
    run = publishing.prepare_trips_job(raw, scratch, dt.date(2025, 3, 31))
    listing = {r["dataset"]: r for r in run.bundle.listing.collect()}
    assert listing["processed"]["path"] == "2025/03/31/processed"
    assert listing["data_dictionary"]["rows"] == 54 and listing["processing_summary"]["rows"] == 1
    assert listing["processed"]["rows"] == listing["model_chunks"]["rows"] == listing["numeric_features"]["rows"]
    for name in ("null_profile", "describe", "duplicates", "cleaning_audit"):
        assert spark.read.option("header", True).csv(f"{scratch}/2025/03/31/profiles/{name}").count() >= 1
    assert run.bundle.manifest.count() >= 6
