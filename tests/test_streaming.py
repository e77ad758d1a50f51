"""Streaming jobs: several batches, repeated and late rows, stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.streaming import trips as streams


def _row(trip_id, pickup, fare, source="cab_trips_2024-03_0001.csv"):
    return (
        trip_id, 1, pickup, pickup + dt.timedelta(minutes=10) if pickup else None, 1, 2.0,
        -73.9, 40.7, -73.95, 40.75, fare, 1.0, None if fare is None else fare + 1.0, source,
    )


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, S.TRIP_RECORDS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


T1 = dt.datetime(2024, 3, 1, 8, 15)
T2 = dt.datetime(2024, 3, 1, 9, 5)
LATE = dt.datetime(2024, 1, 31, 23, 59)


def test_ingest_survives_restart_without_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    target, ckpt = f"{scratch}/table", f"{scratch}/checkpoint"
    _land(spark, landing, "b1", [_row(1, T1, 10.0), _row(1, T1, 10.0), _row(2, T1, float("nan")), _row(3, None, 5.0)])
    _land(spark, landing, "b2", [_row(4, T2, 12.0), _row(5, LATE, 7.0)])

    def run():
        stream = streams.read_trip_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        streams.start_trip_ingest(stream, target, ckpt).awaitTermination()

    run()
    assert sorted(r["trip_id"] for r in spark.read.parquet(target).collect()) == [1, 4, 5]
    # a restart with nothing new changes nothing; new files, including a repeat, add only new rows
    run()
    _land(spark, landing, "b3", [_row(1, T1, 10.0), _row(6, T2, 3.0), _row(6, T2, 3.0)])
    run()
    assert sorted(r["trip_id"] for r in spark.read.parquet(target).collect()) == [1, 4, 5, 6]


def test_hourly_counts_include_late_rows_after_restart(spark, scratch):
    landing = f"{scratch}/landing"
    target, ckpt = f"{scratch}/hourly", f"{scratch}/checkpoint"
    _land(spark, landing, "b1", [_row(1, T1, 10.0), _row(2, T2, None), _row(2, T2, None)])

    def run():
        stream = streams.read_trip_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        streams.start_hourly_trip_counts(stream, target, ckpt).awaitTermination()

    run()
    _land(spark, landing, "b2", [_row(3, T1 - dt.timedelta(minutes=10), 5.0), _row(4, None, 1.0)])
    run()
    out = {r["window_start"]: (r["trips"], r["fare_total"]) for r in spark.read.parquet(target).collect()}
    assert out == {dt.datetime(2024, 3, 1, 8): (2, 15.0), dt.datetime(2024, 3, 1, 9): (2, None)}


def test_quarterly_revenue_counts_late_files(spark, scratch):
    landing = f"{scratch}/landing"
    target, ckpt = f"{scratch}/quarters", f"{scratch}/checkpoint"
    _land(spark, landing, "b1", [
        _row(1, T1, 10.0), _row(2, LATE, 7.0, "cab_trips_2024-02_0003.csv"), _row(3, T1, 0.0),
        _row(4, T1, float("nan")), _row(5, LATE, 2.0, "odd_name.csv"),
    ])
    stream = streams.read_trip_stream(spark, f"{landing}/*")
    streams.start_quarterly_revenue(stream, target, ckpt).awaitTermination()
    out = spark.read.parquet(target).orderBy("year_quarter").collect()
    assert [tuple(r) for r in out] == [("2024_Q1", 3, 19.0, 1)]
    assert spark.read.parquet(target).filter(F.col("trips") < 0).count() == 0


def test_named_stream_queries_read_folder_or_file_tables(spark, scratch):
    rows = [_row(1, T1, 10.0), _row(2, T1, 5.0), _row(3, T2, None), _row(3, T2, None)]
    folder_layout = f"{scratch}/folder"
    spark.createDataFrame(rows, S.TRIP_RECORDS_SCHEMA).repartition(3).write.parquet(
        f"{folder_layout}/trip_records.parquet"
    )
    file_layout = f"{scratch}/file"
    spark.createDataFrame(rows, S.TRIP_RECORDS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/single")
    import glob
    import os
    import shutil

    os.makedirs(file_layout)
    shutil.copy(glob.glob(f"{scratch}/single/part-*.parquet")[0], f"{file_layout}/trip_records.parquet")
    for table_dir in (folder_layout, file_layout):
        out = {r["window_start"]: r["trips"] for r in streams.stream_hourly_trip_counts(spark, table_dir).collect()}
        assert out == {dt.datetime(2024, 3, 1, 8): 2, dt.datetime(2024, 3, 1, 9): 2}


def test_ingest_leaves_session_state_store_setting_alone(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    landing = f"{scratch}/landing"
    _land(spark, landing, "b1", [_row(1, T1, 10.0)])
    stream = streams.read_trip_stream(spark, f"{landing}/*")
    streams.start_trip_ingest(stream, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    assert spark.conf.get(key, None) == before
