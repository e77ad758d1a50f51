"""Preparation and publishing jobs: the processed table, its exports, the
dated bundle, the quarter-partitioned store and the strict CSV load.

Row counts of written outputs come from `Observation`s on the writes, so no
output is read twice just to be counted. Large outputs are written once and
read back from storage, which also cuts the lineage of the steps after them.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schema as S
from tripflow.operators import analytics as A
from tripflow.operators import cleaning as C
from tripflow.operators import features as FT
from tripflow.operators import profiling as P
from tripflow.operators.ordering import number_in_order, number_rows
from tripflow.plans.trip_reports import cleaned_trips, trip_records
from tripflow.sources.readers import read_csv_chunks, read_table, type_trip_csv_rows
from tripflow.sources.storage import new_run_dir
from tripflow.sources.writers import (
    file_manifest,
    write_csv,
    write_csv_chunks,
    write_parquet,
    write_reports,
    write_single_csv,
)

log = logging.getLogger("tripflow")

MODEL_EXPORT_SCHEMA = T.StructType(
    [f for f in S.FARE_MODEL_SCHEMA.fields if f.name in S.MODEL_EXPORT_COLUMNS]
)


def _observed_write(df: DataFrame, write, name: str) -> int:
    """Runs `write(observed_df)` and returns the number of rows it wrote."""
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def model_export(processed: DataFrame, *kept: str) -> DataFrame:
    """The seven model-table columns, in export order, from processed trips, then
    the columns `kept`."""
    return processed.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MODEL_EXPORT_SCHEMA.fields], *kept
    )


def export_model_chunks_job(processed: DataFrame, path: str, rows_per_file: int = 10_000) -> DataFrame:
    """Writes the model table as numbered CSV files of `rows_per_file` rows, each
    with a header, and returns the rows as read back from the files."""
    write_csv_chunks(number_rows(model_export(processed)), path, rows_per_file)
    return read_csv_chunks(processed.sparkSession, path, MODEL_EXPORT_SCHEMA).drop("chunk")


def export_model_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model table exported from cleaned trips as numbered CSV chunks of at most 10,000 rows."""
    processed = FT.add_time_features(cleaned_trips(spark, table_dir))
    return export_model_chunks_job(processed, new_run_dir(spark, "export_model_chunks") + "/model_chunks")


def write_processed_by_quarter_job(trips_with_quarter: DataFrame, path: str) -> DataFrame:
    """Stores trips as Parquet partitioned by year_quarter; a rerun replaces
    only the quarters present in its input. Returns rows written per quarter,
    read back from the stored partitions of those quarters.

    The set of quarters written is observed during the write (one key per
    quarter, a bounded set), so the input is not scanned again for it.
    """
    obs = Observation("quarters")
    observed = trips_with_quarter.observe(obs, F.collect_set("year_quarter").alias("quarters"))
    write_parquet(observed, path, partition_by=["year_quarter"], replace_partitions_only=True)
    quarters = list(obs.get["quarters"])
    stored = trips_with_quarter.sparkSession.read.schema(trips_with_quarter.schema).parquet(path)
    return (
        stored.filter(F.col("year_quarter").isin(quarters))
        .groupBy(F.col("year_quarter").cast("string").alias("year_quarter"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("year_quarter")
    )


def write_processed_by_quarter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned trips stored as Parquet partitioned by year_quarter; rows per quarter."""
    trips = cleaned_trips(spark, table_dir)
    with_q = FT.add_time_features(trips).select(*trips.columns, "year_quarter")
    return write_processed_by_quarter_job(with_q, new_run_dir(spark, "processed_by_quarter") + "/trips")


def processed_size_mb(spark: SparkSession, path: str) -> float:
    """MiB of the data files under a folder, from a file listing."""
    row = file_manifest(spark, path).agg(F.sum("size_mb").alias("mb")).first()
    return float(row["mb"] or 0.0)


def processing_summary_of(
    raw: DataFrame, processed: DataFrame, run_time: _dt.datetime, size_mb: float, raw_columns: int | None = None
) -> DataFrame:
    """One row describing a preparation run: rows and columns before and
    after, features created, quality score of the processed table and its
    written size."""
    raw_cols = raw_columns if raw_columns is not None else len(raw.columns)
    original_rows = raw.count()
    ncols = len(processed.columns)
    processed_rows = F.col("total_cells") / F.lit(ncols)
    return P.quality_score(processed).select(
        F.lit(run_time).cast("timestamp_ntz").alias("processing_timestamp"),
        F.lit(original_rows).cast("bigint").alias("original_rows"),
        processed_rows.cast("bigint").alias("processed_rows"),
        (F.lit(original_rows) - processed_rows).cast("bigint").alias("rows_removed"),
        F.lit(raw_cols).cast("int").alias("original_columns"),
        F.lit(ncols).cast("int").alias("final_columns"),
        F.lit(ncols - raw_cols).cast("int").alias("features_created"),
        "data_quality_score",
        F.lit(size_mb).cast("double").alias("dataset_size_mb"),
    )


def _run_time() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def processing_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-row record of a preparation run over the raw trip records."""
    raw = trip_records(spark, table_dir)
    processed_path = new_run_dir(spark, "processing_summary") + "/processed"
    write_parquet(FT.processed_trips(C.clean_trips(raw)), processed_path)
    processed = spark.read.parquet(processed_path)
    return processing_summary_of(raw, processed, _run_time(), processed_size_mb(spark, processed_path))


@dataclass
class Bundle:
    prefix: str
    listing: DataFrame  # dataset, path relative to root, rows written
    manifest: DataFrame  # file listing of the written prefix


DATASETS = ["processed", "numeric_features", "data_dictionary", "processing_summary", "quarterly_summary", "model_chunks"]


def publish_trip_bundle_job(
    raw: DataFrame, root: str, run_date: _dt.date, run_time: _dt.datetime | None = None, sets: C.TripSets | None = None
) -> Bundle:
    """Cleans raw trips and publishes them and their reports under root/yyyy/MM/dd/."""
    return publish_cleaned(C.clean_trips(raw, sets=sets), raw, root, run_date, [S.TRIP_ID], run_time)


def publish_cleaned(
    cleaned: DataFrame, raw: DataFrame, root: str, run_date: _dt.date, order: list[str], run_time: _dt.datetime | None = None
) -> Bundle:
    """Publishes cleaned trips and their reports under root/yyyy/MM/dd/.

    Writes processed (Parquet), numeric_features, data_dictionary,
    processing_summary, quarterly_summary (CSV with headers) and model_chunks
    (numbered CSV chunks of 10,000 rows, in the given order). Every dataset is
    overwritten, so a rerun for the same date replaces that date's data; write errors
    propagate. `raw` is the table that the trips were cleaned from.
    """
    spark = raw.sparkSession
    root = root.rstrip("/")
    rel = run_date.strftime("%Y/%m/%d")
    prefix = f"{root}/{rel}"
    paths = {name: f"{prefix}/{name}" for name in DATASETS}
    rows: dict[str, int] = {}

    def publish(name: str, df: DataFrame, write) -> None:
        rows[name] = _observed_write(df, lambda d: write(d, paths[name]), name)

    publish("processed", FT.processed_trips(cleaned), write_parquet)
    processed = spark.read.parquet(paths["processed"])
    publish("numeric_features", P.select_numeric(processed), write_csv)
    dictionary = P.data_dictionary(processed, order_by=order[0]).withColumn("example_values", F.to_json("example_values"))
    publish("data_dictionary", dictionary, write_single_csv)
    summary = processing_summary_of(raw, processed, run_time or _run_time(), processed_size_mb(spark, paths["processed"]))
    publish("processing_summary", summary, write_single_csv)
    publish("quarterly_summary", A.quarterly_summary(processed), write_single_csv)
    # Ordered by all written columns too, so that a rerun writes the same chunks.
    columns = list(dict.fromkeys([*order, *S.MODEL_EXPORT_COLUMNS]))
    ordered = number_in_order(processed.select(*columns), columns)
    write_csv_chunks(model_export(ordered, "row_number"), paths["model_chunks"])
    rows["model_chunks"] = ordered.count()
    listing = spark.createDataFrame(
        [(name, f"{rel}/{name}", rows[name]) for name in paths], "dataset string, path string, rows bigint"
    )
    return Bundle(prefix, listing, file_manifest(spark, prefix))


def publish_trip_bundle(spark: SparkSession, table_dir: str) -> DataFrame:
    """Processed trips and their reports published under a dated prefix; one row per dataset."""
    root = new_run_dir(spark, "bundle")
    today = _dt.datetime.now(_dt.timezone.utc).date()
    bundle = publish_trip_bundle_job(trip_records(spark, table_dir), root, today)
    write_reports({"manifest": bundle.manifest}, root)
    return bundle.listing


@dataclass
class Preparation:
    null_profile: DataFrame
    describe: DataFrame
    duplicates: DataFrame
    audit: DataFrame
    bundle: Bundle
    summary: DataFrame


def prepare_trips_job(raw: DataFrame, root: str, run_date: _dt.date) -> Preparation:
    """The whole batch preparation: profile the raw trips, clean them, derive
    every feature, summarise by quarter and publish the processed table and
    its exports. The profiles are written under `<prefix>/profiles/`.
    Returns the profiles and the publishing record."""
    profile = P.null_profile(raw)
    describe = P.describe_quartiles(raw, list(S.IMPUTED_COLUMNS))
    sets = C.trip_sets(raw)
    duplicates = P.duplicate_count(raw, sets.exact)
    audit = C.cleaning_audit(raw, sets=sets)
    bundle = publish_trip_bundle_job(raw, root, run_date, sets=sets)
    # the raw-table profiles are small reports: one CSV file each beside the bundle
    for name, report in (
        ("null_profile", profile), ("describe", describe), ("duplicates", duplicates), ("cleaning_audit", audit)
    ):
        write_csv(report.coalesce(1), f"{bundle.prefix}/profiles/{name}")
    summary = bundle.listing.sparkSession.read.option("header", True).option("inferSchema", True).csv(
        f"{bundle.prefix}/processing_summary"
    )
    return Preparation(profile, describe, duplicates, audit, bundle, summary)


def prepare_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whole preparation run; returns the datasets it published with their row counts."""
    root = new_run_dir(spark, "prepare_trips")
    run = prepare_trips_job(trip_records(spark, table_dir), root, _dt.datetime.now(_dt.timezone.utc).date())
    return run.bundle.listing


@dataclass
class CsvLoad:
    good: DataFrame
    quarantine_path: str
    good_lines: int
    quarantined_lines: int


def load_trip_csv_job(rows: DataFrame, quarantine_path: str) -> CsvLoad:
    """Types raw CSV trip lines strictly, writes bad lines (original text and
    first failing field) to the quarantine and counts both sides; the counts
    are observed during the quarantine write, so the lines are typed once for
    both."""
    typed = type_trip_csv_rows(rows)
    obs = Observation("csv_lines")
    observed = typed.staged.observe(
        obs, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("failed_field").isNotNull()).alias("bad")
    )
    quarantine = observed.filter(F.col("failed_field").isNotNull()).select(
        "source_file", "line_number", "raw_line", "failed_field"
    )
    write_parquet(quarantine, quarantine_path)
    total, bad = int(obs.get["lines"]), int(obs.get["bad"])
    log.info("good lines: %d, quarantined lines: %d", total - bad, bad)
    return CsvLoad(typed.good, quarantine_path, total - bad, bad)


def load_trip_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw CSV trip lines typed strictly; failing lines go to a quarantine table."""
    rows = read_table(spark, table_dir, "trip_csv_rows")
    return load_trip_csv_job(rows, new_run_dir(spark, "load_trip_csv") + "/quarantine").good
