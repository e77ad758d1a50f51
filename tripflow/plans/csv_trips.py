"""From raw CSV trip lines to published data and a model trained on its chunks."""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.operators import cleaning as C
from tripflow.operators import features as FT
from tripflow.operators import modeling as M
from tripflow.operators.ordering import number_in_order
from tripflow.plans.publishing import MODEL_EXPORT_SCHEMA, Bundle, load_trip_csv_job, model_export, publish_cleaned
from tripflow.sources.readers import is_missing, read_csv_chunks, read_table, type_trip_csv_rows
from tripflow.sources.storage import new_run_dir, stage, stored
from tripflow.sources.synthetic import generate_trips
from tripflow.sources.writers import write_csv_chunks, write_reports

LINE = [S.SOURCE_FILE, "line_number"]
GENERATED_TRIPS = 100_000
CHUNK_ROWS = 10_000


def generated_trip_lines(spark: SparkSession, n: int = GENERATED_TRIPS) -> DataFrame:
    """Generated trips as CSV lines, every trip field as text."""
    trips = generate_trips(spark, n)

    def text(field: str):
        if field in S.CSV_TIMESTAMP_FIELDS:
            return F.date_format(field, "yyyy-MM-dd HH:mm:ss")
        # Decimals are never written with an exponent, which strict typing refuses.
        value = F.col(field) if field in S.CSV_INT_FIELDS else F.col(field).cast("decimal(18, 6)")
        return value.cast("string")

    # The header would be line 1.
    line = (F.col(S.TRIP_ID) + 2).cast("int").alias("line_number")
    return trips.select(S.SOURCE_FILE, line, *[text(f).alias(f) for f in S.CSV_TRIP_FIELDS])


def lines_or_generated(spark: SparkSession, read: Callable[[], DataFrame]) -> DataFrame:
    """The lines that `read` finds, or generated ones when its path does not exist."""
    try:
        return read()
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return generated_trip_lines(spark)


def clean_csv_trips(good: DataFrame) -> DataFrame:
    """Cleans typed CSV lines: one row per trip, with the first line that has it.

    Lines equal in all 12 trip fields are one trip, wherever they were sent; the
    smallest file name and line number stay with it. The cleaning of the trip records
    follows, with medians taken over these trips.
    """
    first = F.min(F.struct(*LINE)).alias("line")
    trips = good.groupBy(*S.CSV_TRIP_FIELDS).agg(first).select("line.*", *S.CSV_TRIP_FIELDS)
    return C.clean_distinct_stages(trips).cleaned


def publish_csv_trips_job(lines: DataFrame, root: str, run_date: _dt.date) -> tuple[Bundle, DataFrame]:
    """Types, cleans and publishes raw CSV lines under root/yyyy/MM/dd/.

    Lines that fail the typing go to `quarantine` there, with their original text.
    Returns what was published and the processed trips as read back.
    """
    quarantine = f"{root.rstrip('/')}/{run_date:%Y/%m/%d}/quarantine"
    load = load_trip_csv_job(lines, quarantine)
    bundle = publish_cleaned(clean_csv_trips(load.good), lines, root, run_date, LINE)
    return bundle, lines.sparkSession.read.parquet(f"{bundle.prefix}/processed")


def _csv_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return lines_or_generated(spark, lambda: read_table(spark, table_dir, "trip_csv_rows"))


def publish_csv_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trips published from raw CSV lines, each with the line it came from."""
    root = new_run_dir(spark, "publish_csv_trips")
    bundle, processed = publish_csv_trips_job(_csv_lines(spark, table_dir), root, _dt.datetime.now(_dt.timezone.utc).date())
    write_reports({"manifest": bundle.manifest, "datasets": bundle.listing}, root)
    return processed.select(*LINE, *S.CSV_TRIP_FIELDS, S.DURATION)


@dataclass
class ChunkTraining:
    chunks: DataFrame  # one row per chunk with its size and errors
    chunk_path: str
    model_path: str | None  # None when no unique model exists


def train_on_csv_chunks_job(
    trips: DataFrame, folder: str, first: int = 0, last: int | None = None, rows_per_chunk: int = CHUNK_ROWS
) -> ChunkTraining:
    """Exports trips as numbered CSV chunks, trains on chunks first..last and
    measures the model on every chunk.

    By default the first 80 percent of the chunks train, at least one. Only fares
    above 0 are used. The model replaces any earlier one in `folder`.
    """
    spark, path = trips.sparkSession, f"{folder}/model_chunks"
    timed = FT.add_time_features(trips)
    ordered = number_in_order(timed.select(*trips.columns, *[c for c in S.MODEL_FEATURES if c not in trips.columns]), trips.columns)
    write_csv_chunks(model_export(ordered, "row_number"), path, rows_per_chunk)
    rows = read_csv_chunks(spark, path, MODEL_EXPORT_SCHEMA)
    if last is None:
        count = math.ceil(ordered.count() / rows_per_chunk)
        last = first + max(1, count * 4 // 5) - 1
    features, used = list(S.MODEL_FEATURES), F.coalesce(F.col(S.FARE) > 0, F.lit(False))
    train = read_csv_chunks(spark, path, MODEL_EXPORT_SCHEMA, first, last).where(used)
    terms, model_path = dict.fromkeys(["intercept", *features]), None
    if M.least_squares_is_unique(train, features):
        model = M.fit_linear(train, features, S.FARE)
        terms = {"intercept": float(model.intercept), **dict(zip(features, map(float, model.coefficients)))}
        model_path = M.save_model(model, f"{folder}/model")
    error = F.when(used, M.linear_prediction(terms, features) - F.col(S.FARE))
    chunks = rows.groupBy("chunk").agg(
        F.count("*").alias("rows"), F.count_if(used).alias("used_rows"), F.first(F.col("chunk").between(first, last)).alias("is_training"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
    )
    return ChunkTraining(chunks, path, model_path)


def train_on_csv_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Size and errors of every chunk under a fare model trained on the first ones."""
    lines = _csv_lines(spark, table_dir)
    trips = stored(lines, "cleaned_csv_trips", lambda rows: clean_csv_trips(stage(type_trip_csv_rows(rows).good, "typed-lines")))
    return train_on_csv_chunks_job(trips, new_run_dir(spark, "train_on_csv_chunks")).chunks
