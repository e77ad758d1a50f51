"""Named model queries and training jobs over the model table and trips.

The hashed split (md5 of '42:' and the row key, 80 to 20) is repeatable and
independent of partitioning, so its models have exact oracles. The training
jobs keep the random 80/20 split (seed 42) of the batch jobs; their metrics
are checked by laws, not fixed values.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions.missing import nans_to_nulls
from tripflow.operators import analytics as A
from tripflow.operators import cleaning as C
from tripflow.operators import features as FT
from tripflow.operators import modeling as M
from tripflow.operators import profiling as P
from tripflow.plans.model_table import CLEAN_MODEL_ROWS_CTE, cleaned_model_rows, model_rows
from tripflow.plans.trip_reports import cleaned_trips
from tripflow.sources.storage import new_run_dir, stage
from tripflow.sources.writers import write_parquet, write_reports, write_single_csv

log = logging.getLogger("tripflow")
FEATURES = list(S.MODEL_FEATURES)
LABEL = S.MODEL_LABEL


def split_model_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """train or test for each cleaned model row, from a seeded hash of row_id."""
    return M.with_hashed_split(cleaned_model_rows(spark, table_dir), "row_id").select("row_id", "split")


SPLIT_MODEL_ROWS_SQL = CLEAN_MODEL_ROWS_CTE + """
SELECT row_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
  THEN 'train' ELSE 'test' END AS split FROM clean_model_rows
"""


def _hashed(spark: SparkSession, table_dir: str) -> DataFrame:
    return M.with_hashed_split(cleaned_model_rows(spark, table_dir), "row_id")


def _fit_or_none(train: DataFrame, features: list[str], label: str) -> LinearRegressionModel | None:
    if not M.least_squares_is_unique(train, features):
        return None
    return M.fit_linear(train, features, label)


def _hashed_linear(spark: SparkSession, table_dir: str):
    rows = _hashed(spark, table_dir)
    model = _fit_or_none(rows.filter(F.col("split") == "train"), FEATURES, LABEL)
    terms = {"intercept": None, **{c: None for c in FEATURES}}
    if model is not None:
        terms = {"intercept": float(model.intercept), **dict(zip(FEATURES, map(float, model.coefficients)))}
    return rows, model, terms


def linear_fare_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Least-squares fare coefficients over the hashed training rows."""
    _, model, _ = _hashed_linear(spark, table_dir)
    return M.linear_terms(model, FEATURES, spark)


def linear_fare_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """RMSE, MAE and R^2 of the linear fare model on the hashed test rows."""
    rows, _, terms = _hashed_linear(spark, table_dir)
    test = rows.filter(F.col("split") == "test").withColumn("prediction", M.linear_prediction(terms, FEATURES))
    return M.regression_metrics(test, LABEL).withColumnRenamed("rows", "test_rows")


def prediction_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each hashed test row with its fare, the linear prediction and the signed error."""
    rows, _, terms = _hashed_linear(spark, table_dir)
    test = rows.filter(F.col("split") == "test").withColumn("prediction", M.linear_prediction(terms, FEATURES))
    return M.prediction_errors(test, LABEL).select("row_id", LABEL, "prediction", "error")


def forest_feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Importances of the 20-tree, depth-10 forest on the hashed training rows."""
    train = _hashed(spark, table_dir).filter(F.col("split") == "train")
    if train.isEmpty():
        return spark.createDataFrame([(f, None) for f in FEATURES], "feature string, importance double")
    model = M.fit_forest_pipeline(train, FEATURES, LABEL, trees=20, depth=10, seed=S.SEED)
    return M.feature_importance(model, FEATURES, spark, descending=True)


#: The forests that compete with the linear model: trees and greatest depth.
FORESTS = {"forest_full": (20, 10), "forest_small": (10, 5)}


def choose_fare_model_job(rows: DataFrame, model_path: str) -> DataFrame:
    """Fits every fare model on the rows whose `split` is train, measures them on the
    others, and saves the one with the smallest error, replacing any earlier one.

    The saved model takes the six feature columns, whichever kind won. Returns one row
    for each model; errors are NULL when it could not be fitted or there is no test row.
    """
    spark = rows.sparkSession
    rows = stage(rows.select(*[F.col(c).cast("double").alias(c) for c in [*FEATURES, LABEL]], "split"), "choose_fare_model")
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    train_rows, test_rows = train.count(), test.count()
    fitted = {name: M.fit_forest_pipeline(train, FEATURES, LABEL, *size, S.SEED) if train_rows else None for name, size in FORESTS.items()}
    linear = _fit_or_none(train, FEATURES, LABEL)
    fitted["linear"] = linear and PipelineModel([VectorAssembler(inputCols=FEATURES, outputCol="features"), linear])
    errors = {}
    for name, model in fitted.items():
        found = M.regression_metrics(model.transform(test), LABEL).first() if model else None
        errors[name] = [found and found[c] for c in ("rmse", "mae", "r2")]
    best = min((name for name in errors if errors[name][0] is not None), key=lambda name: (errors[name][0], name), default=None)
    if best:
        log.info("chosen model: %s, saved at %s", best, M.save_model(fitted[best], model_path))
    return spark.createDataFrame(
        [(name, train_rows, test_rows, *errors[name], name == best) for name in sorted(errors)],
        "model string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, is_chosen boolean",
    )


def choose_fare_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fare models side by side on the same unseen rows, and which one is best."""
    return choose_fare_model_job(_hashed(spark, table_dir), new_run_dir(spark, "choose_fare_model") + "/model")


@dataclass
class ForestRun:
    audit: DataFrame
    rows_before: int
    rows_after: int
    metrics: DataFrame
    sample_errors: DataFrame
    importances: DataFrame


def train_forest_job(
    rows: DataFrame, trees: int = 20, depth: int = 10, seed: int = S.SEED, importances_descending: bool = True
) -> ForestRun:
    """Audit, clean, split 80/20 at random, fit a forest pipeline, score and explain.

    The cleaned table is written once so that the split, the fit and the scoring
    all see the same rows.
    """
    spark = rows.sparkSession
    audit = P.null_nan_counts(rows)
    clean = C.clean_model_rows(rows).withColumns({c: F.col(c).cast("double") for c in FEATURES})
    clean = stage(clean, "train_forest")
    before, after = rows.count(), clean.count()
    log.info("rows before cleaning: %d, after: %d", before, after)
    train, test = M.random_split(clean, (0.8, 0.2), seed)
    train_rows = train.count()
    if train_rows == 0:
        # nothing to learn from: the report keeps its shape with NULL metrics
        out = _empty_metrics(spark, train_rows, test.count(), ["rmse", "mae", "r2"])
        errors = spark.createDataFrame([], f"{LABEL} double, prediction double, error double")
        imps = spark.createDataFrame([(f, None) for f in FEATURES], "feature string, importance double")
        return ForestRun(audit, before, after, out, errors, imps)
    model = M.fit_forest_pipeline(train, FEATURES, LABEL, trees=trees, depth=depth, seed=seed)
    scored = model.transform(test)
    metrics = M.regression_metrics(scored, LABEL)
    out = metrics.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"), "rmse", "mae", "r2",
    )
    errors = M.prediction_errors(scored, LABEL).select(LABEL, "prediction", "error").limit(10)
    imps = M.feature_importance(model, FEATURES, spark, descending=importances_descending)
    return ForestRun(audit, before, after, out, errors, imps)


def _empty_metrics(spark: SparkSession, train_rows: int, test_rows: int, names: list[str]) -> DataFrame:
    """The one-row metrics report of a run that had no training rows."""
    return spark.createDataFrame(
        [(train_rows, test_rows, *[None] * len(names))],
        "train_rows bigint, test_rows bigint, " + ", ".join(f"{n} double" for n in names),
    )


def train_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Full forest run (20 trees, depth 10): split sizes and test RMSE, MAE, R^2."""
    run = train_forest_job(model_rows(spark, table_dir))
    _write_forest_reports(run, "train_forest")
    return run.metrics


def _write_forest_reports(run: ForestRun, job: str) -> None:
    reports = {"missing_values": run.audit, "test_errors": run.sample_errors, "importances": run.importances}
    write_reports(reports, new_run_dir(run.metrics.sparkSession, job) + "/reports")


def select_chunks(rows: DataFrame, first: int = 100, last: int = 119, fallback: int = 0) -> DataFrame:
    """Rows of chunk files numbered first..last, else of the fallback chunk.

    The chunk number is the digits after the last underscore. Names are first
    told by the number's last two digits, which the scan can use to skip data."""
    endings = sorted({str(n)[-2:] + ".csv" for n in range(first, min(last, first + 109) + 1)})
    possible = reduce(or_, [F.col("chunk_file").endswith(e) for e in endings])
    number = F.regexp_extract(F.col("chunk_file"), r"_(\d+)\.csv$", 1).try_cast("int")
    chosen = rows.filter(possible & number.between(first, last))
    if chosen.isEmpty():
        chosen = rows.filter(number == fallback)
    return chosen


def train_forest_small(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reduced forest (10 trees, depth 5) on model chunks 100 to 119, chunk 0 as fallback."""
    selected = stage(select_chunks(model_rows(spark, table_dir)), "train_forest_small")
    run = train_forest_job(selected, trees=10, depth=5, importances_descending=False)
    _write_forest_reports(run, "train_forest_small")
    return run.metrics.select(F.lit(run.rows_before).cast("bigint").alias("input_rows"), "*")


@dataclass
class LinearRun:
    used_rows: int
    metrics: DataFrame
    model_path: str


def train_linear_job(rows: DataFrame, model_path: str, seed: int = S.SEED) -> LinearRun:
    """Fit, evaluate and save a linear fare model without the positive-fare rule.

    Rows missing a feature or the label cannot be fitted and are left out.
    The saved model is reloaded and must have the same coefficients.
    """
    used = stage(C.drop_missing_critical(nans_to_nulls(rows), FEATURES + [LABEL]), "train_linear")
    n = used.count()
    train, test = M.random_split(used, (0.8, 0.2), seed)
    if train.isEmpty():
        empty = _empty_metrics(used.sparkSession, 0, test.count(), ["rmse"])
        return LinearRun(n, empty.select(F.lit(n).cast("bigint").alias("used_rows"), "*"), model_path)
    model = M.fit_linear(train, FEATURES, LABEL)
    M.save_model(model, model_path)
    scored = model.transform(M.assemble_features(test, FEATURES))
    reloaded = LinearRegressionModel.load(model_path)
    if reloaded.coefficients != model.coefficients or reloaded.intercept != model.intercept:
        raise RuntimeError("the reloaded model differs from the fitted one")
    metrics = M.regression_metrics(scored, LABEL)
    out = metrics.select(
        F.lit(n).cast("bigint").alias("used_rows"),
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "rmse",
    )
    return LinearRun(n, out, model_path)


def train_linear(spark: SparkSession, table_dir: str) -> DataFrame:
    """Linear fare model on the model table (zero and negative fares kept), saved under the shared folder."""
    path = new_run_dir(spark, "train_linear") + "/model"
    return train_linear_job(model_rows(spark, table_dir), path).metrics


@dataclass
class AggregateAndFit:
    describe: DataFrame
    outputs: dict[str, str]
    result: DataFrame


def aggregate_and_fit_job(rows: DataFrame, out_dir: str, seed: int = S.SEED) -> AggregateAndFit:
    """Volume check, description, cleaning, the three reports (each written as
    one CSV with a header, replacing earlier output), a linear fit on a random
    80/20 split and its test RMSE. A failed write fails the job."""
    total = rows.count()
    describe = P.describe_basic(rows, list(S.MODEL_EXPORT_COLUMNS))
    clean = stage(C.clean_model_rows(rows), "aggregate_and_fit")
    clean_rows = clean.count()
    outputs = {
        "hourly_stats": write_single_csv(A.hourly_stats(clean), f"{out_dir}/hourly_stats"),
        "weekday_stats": write_single_csv(A.weekday_stats(clean), f"{out_dir}/weekday_stats"),
        "rush_hour_stats": write_single_csv(A.rush_hour_stats(clean), f"{out_dir}/rush_hour_stats"),
    }
    train, test = M.random_split(clean, (0.8, 0.2), seed)
    train_rows = train.count()
    if train_rows == 0:
        metrics = _empty_metrics(rows.sparkSession, 0, test.count(), ["rmse"]).withColumnRenamed("test_rows", "rows")
    else:
        model = M.fit_linear(train, FEATURES, LABEL)
        scored = model.transform(M.assemble_features(test, FEATURES))
        metrics = M.regression_metrics(scored, LABEL)
    result = metrics.select(
        F.lit(total).cast("bigint").alias("total_rows"),
        F.lit(total >= S.MIN_MODEL_ROWS).alias("meets_minimum"),
        F.lit(clean_rows).cast("bigint").alias("clean_rows"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "rmse",
    )
    return AggregateAndFit(describe, outputs, result)


def aggregate_and_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model-table job: volume, cleaning, three written reports, linear fit and test RMSE."""
    folder = new_run_dir(spark, "aggregate_and_fit")
    run = aggregate_and_fit_job(model_rows(spark, table_dir), folder)
    write_reports({"column_description": run.describe}, folder)
    return run.result


def _trips_with_time(spark: SparkSession, table_dir: str) -> DataFrame:
    return FT.add_time_features(cleaned_trips(spark, table_dir))


def duration_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Linear trip-duration model on the six model features, hashed split by trip_id."""
    rows = M.with_hashed_split(_trips_with_time(spark, table_dir), S.TRIP_ID)
    rows = stage(rows.select(*FEATURES, S.DURATION, "split"), "duration_model")
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    train_rows = train.count()
    if train_rows == 0:
        return _empty_metrics(spark, 0, test.count(), ["rmse", "mae", "r2"])
    model = M.fit_linear(train, FEATURES, S.DURATION)
    scored = model.transform(M.assemble_features(test, FEATURES))
    metrics = M.regression_metrics(scored, S.DURATION)
    return metrics.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"), "rmse", "mae", "r2",
    )


def quarterly_fare_refit_job(trips: DataFrame, model_root: str) -> DataFrame:
    """One least-squares fare model per year_quarter with its in-sample RMSE.

    All quarters are fitted from one grouped aggregation; the coefficients of
    each quarter are stored as that quarter's model under `model_root`,
    partitioned by year_quarter so a rerun replaces only the quarters it fits.
    """
    fits = M.grouped_least_squares(trips, "year_quarter", FEATURES, LABEL)
    coef_cols = {f"coef_{i}": f"coef_{c}" for i, c in enumerate(FEATURES)}
    fits = fits.withColumnsRenamed(coef_cols).withColumnRenamed("group_key", "year_quarter")
    fits = stage(fits, "quarterly_fare_refit")
    write_parquet(
        fits.select("year_quarter", "intercept", *coef_cols.values()),
        model_root, partition_by=["year_quarter"], replace_partitions_only=True,
    )
    return fits.select("year_quarter", "trips", "intercept", *coef_cols.values(), "rmse").orderBy("year_quarter")


def quarterly_fare_refit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-quarter linear fare refit: trips, coefficients and in-sample RMSE."""
    root = new_run_dir(spark, "quarterly_fare_refit") + "/models"
    return quarterly_fare_refit_job(_trips_with_time(spark, table_dir), root)
