"""Structured Streaming jobs over arriving trip records.

All three jobs read Parquet files as they land in a folder and keep their
progress in a checkpoint folder, so a stopped job resumes where it stopped
and never counts a file twice:

* ingest: a deduplicated trip table. Streaming `dropDuplicates` keeps one
  state entry per distinct row (spread over the shuffle partitions by row
  hash); the file sink's commit log makes each micro-batch land exactly once.
* hourly counts: trips and fares per one-hour pickup window. No watermark is
  set, so a late row still lands in its window; the state holds one row per
  hour, bounded by the time span rather than by the data volume.
* quarterly revenue: trips, revenue and late arrivals per quarter.

The running reports use complete output mode and replace their target table
in `foreachBatch`; a replayed batch rewrites the same result, so restarts
are idempotent. The ingest keeps its deduplication state in the RocksDB state
store, which spills to local disk and checkpoints its changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow import schema as S
from tripflow.functions.missing import nans_to_nulls
from tripflow.functions.time import year_quarter
from tripflow.sources.storage import new_run_dir

# The yyyy-MM after this prefix in a file name is the month the file covers.
FILE_MONTH_PATTERN = r"cab_trips_(\d{4}-\d{2})"


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    schema: T.StructType = S.TRIP_RECORDS_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip records arriving as Parquet files in a folder, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def deduplicated_trips(stream: DataFrame) -> DataFrame:
    """Rows with a pickup time and a fare, one per set of identical rows (NaN read as NULL)."""
    clean = nans_to_nulls(stream)
    return clean.filter(F.col(S.PICKUP).isNotNull() & F.col(S.FARE).isNotNull()).dropDuplicates()


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def start_trip_ingest(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, state_store: str | None = ROCKSDB_STATE_STORE
) -> StreamingQuery:
    """Appends each distinct trip row once to the Parquet table at `target`.

    The deduplication state holds one entry per distinct row, so it grows with
    the data; it is kept in the RocksDB state store (on local disk, with
    checkpointed changes) unless another provider is given. The provider is
    set only while the query starts: a query copies the session settings when
    it is created, and a restart reuses the provider recorded in its
    checkpoint.
    """
    spark = stream.sparkSession
    writer = (
        deduplicated_trips(stream).writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if state_store is None:
        return _run(writer, available_now)
    previous = spark.conf.get(_STATE_STORE_KEY, None)
    spark.conf.set(_STATE_STORE_KEY, state_store)
    try:
        return _run(writer, available_now)
    finally:
        if previous is None:
            spark.conf.unset(_STATE_STORE_KEY)
        else:
            spark.conf.set(_STATE_STORE_KEY, previous)


def hourly_trip_counts(stream: DataFrame) -> DataFrame:
    """Trips and fare totals per whole-hour pickup window."""
    clean = nans_to_nulls(stream).filter(F.col(S.PICKUP).isNotNull())
    return clean.groupBy(F.window(S.PICKUP, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(S.FARE).alias("fare_total")
    )


def _replace_table(target: str, project):
    def write(batch: DataFrame, batch_id: int) -> None:
        project(batch).write.mode("overwrite").parquet(target)

    return write


def start_hourly_trip_counts(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the table at `target` equal to the hourly counts of all rows seen."""
    writer = (
        hourly_trip_counts(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(target, lambda b: b.select(
            F.col("w.start").alias("window_start"), "trips", "fare_total")))
    )
    return _run(writer, available_now)


def file_month(source: Column, pattern: str = FILE_MONTH_PATTERN) -> Column:
    """The yyyy-MM a trip file covers, from its name; empty when absent."""
    return F.regexp_extract(source, pattern, 1)


def quarterly_revenue(stream: DataFrame, pattern: str = FILE_MONTH_PATTERN) -> DataFrame:
    """Trips, fare revenue and late arrivals per pickup quarter, counting rows
    with a pickup time and a positive fare."""
    clean = nans_to_nulls(stream).filter(F.col(S.PICKUP).isNotNull() & (F.col(S.FARE) > 0))
    month = file_month(F.col(S.SOURCE_FILE), pattern)
    late = (month != "") & (month > F.date_format(S.PICKUP, "yyyy-MM"))
    return clean.groupBy(year_quarter(F.col(S.PICKUP)).alias("year_quarter")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(S.FARE).alias("revenue"),
        F.count_if(late).alias("late_trips"),
    )


def start_quarterly_revenue(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the table at `target` equal to the quarterly revenue of all rows seen."""
    writer = (
        quarterly_revenue(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(target, lambda b: b))
    )
    return _run(writer, available_now)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


#: Bounds a micro-batch when a job starts with a backlog of files.
FILES_PER_BATCH = 1000


def _stream_table(spark: SparkSession, table_dir: str, name: str = "trip_records.parquet") -> DataFrame:
    """The table as a file stream: a table written as a folder of part files
    streams from that folder; a single file streams from its parent folder,
    filtered to its name."""
    path = f"{table_dir.rstrip('/')}/{name}"
    if _is_folder(spark, path):
        return read_trip_stream(spark, path, max_files_per_trigger=FILES_PER_BATCH)
    return read_trip_stream(spark, table_dir, name, max_files_per_trigger=FILES_PER_BATCH)


def _run_to_end(spark: SparkSession, job: str, table_dir: str, start, schema) -> DataFrame:
    run = new_run_dir(spark, job)
    query = start(_stream_table(spark, table_dir), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    if not _is_folder(spark, f"{run}/table"):
        # no micro-batch ran: nothing had arrived
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{run}/table")


def stream_trip_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streams the trip records into a deduplicated table and returns that table."""
    return _run_to_end(spark, "stream_trip_ingest", table_dir, start_trip_ingest, S.TRIP_RECORDS_SCHEMA)


def stream_hourly_trip_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streams the trip records into running hourly counts and returns them."""
    schema = "window_start timestamp_ntz, trips bigint, fare_total double"
    return _run_to_end(spark, "stream_hourly_trip_counts", table_dir, start_hourly_trip_counts, schema)


def stream_quarterly_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streams the trip records into running quarterly revenue and returns it."""
    schema = "year_quarter string, trips bigint, revenue double, late_trips bigint"
    return _run_to_end(spark, "stream_quarterly_revenue", table_dir, start_quarterly_revenue, schema)


# Batch statements of the final results, for checking the streams.
STREAM_HOURLY_TRIP_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trips,
  sum(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS fare_total
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""
STREAM_QUARTERLY_REVENUE_SQL = """
SELECT year(tpep_pickup_datetime) || '_Q' || quarter(tpep_pickup_datetime) AS year_quarter, count(*) AS trips,
  sum(fare_amount) AS revenue,
  count(*) FILTER (WHERE regexp_extract(source_file, 'cab_trips_(\\d{4}-\\d{2})', 1) <> ''
    AND regexp_extract(source_file, 'cab_trips_(\\d{4}-\\d{2})', 1) > strftime(tpep_pickup_datetime, '%Y-%m'))
    AS late_trips
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND NOT isnan(fare_amount) AND fare_amount > 0 GROUP BY 1
"""
STREAM_TRIP_INGEST_SQL = f"""
SELECT DISTINCT {", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in (
        S.DISTANCE, S.PICKUP_LON, S.PICKUP_LAT, S.DROPOFF_LON, S.DROPOFF_LAT, S.FARE, S.TIP, S.TOTAL) else c
    for c in S.TRIP_COLUMNS)}
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
"""
