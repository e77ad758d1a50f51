"""Fare and duration models with Spark ML.

Training runs on executors (`LinearRegression` aggregates the normal
equations in one pass; `RandomForestRegressor` grows trees from distributed
split statistics). Metrics are one aggregation over the scored rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions.hashing import hashed_split


def assemble_features(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Packs the feature columns, as doubles and in order, into one vector."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="error").transform(cast)


def with_hashed_split(df: DataFrame, key: str, seed: int = S.SEED, train_percent: int = 80) -> DataFrame:
    """Adds `split` ('train' or 'test') from a hash of the key column."""
    return df.withColumn("split", hashed_split(F.col(key), seed, train_percent))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = S.SEED) -> tuple[DataFrame, DataFrame]:
    """Disjoint random split. The sides depend on the partitioning of `df`."""
    train, test = df.randomSplit(list(weights), seed=seed)
    return train, test


def least_squares_is_unique(df: DataFrame, features: list[str]) -> bool:
    """Whether least squares with intercept has a unique minimiser: at least
    p + 1 rows and a full-rank feature covariance (one aggregate of
    covariances, checked on the driver as a p x p matrix)."""
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [_comoment(x, i, j).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(*aggs).first()
    return _unique_from_cov(row["n"], [[row[f"c{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])


def _comoment(x: list[Column], i: int, j: int) -> Column:
    """Covariance of two features; the variance of a constant is exactly 0,
    where merged partial sums can leave a trace of it."""
    value = F.covar_pop(x[i], x[j])
    return F.when(F.min(x[i]) < F.max(x[i]), value).otherwise(0.0) if i == j else value


def _unique_from_cov(n: int | None, cov: list[list[float | None]]) -> bool:
    p = len(cov)
    if not n or n < p + 1:
        return False
    m = np.array([[np.nan if v is None else v for v in r] for r in cov], dtype=float)
    if not np.all(np.isfinite(m)):
        return False
    d = np.sqrt(np.clip(np.diag(m), 0.0, None))
    if np.any(d <= 0.0):
        return False
    corr = m / np.outer(d, d)
    return int(np.linalg.matrix_rank(corr, tol=1e-10)) == p


def fit_linear(
    train: DataFrame,
    features: list[str] = S.MODEL_FEATURES,
    label: str = S.MODEL_LABEL,
    max_iter: int = 10,
    weight: str | None = None,
) -> LinearRegressionModel:
    """Unregularised least squares with intercept, solved from the normal equations.

    A row counts as often as its `weight` says, if a column is named.
    """
    lr = LinearRegression(
        featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter,
    )
    if weight:
        lr = lr.setWeightCol(weight)
    kept = ["features", F.col(label).cast("double").alias(label), *([F.col(weight).cast("double").alias(weight)] if weight else [])]
    return lr.fit(assemble_features(train, features).select(*kept))


def linear_terms(model: LinearRegressionModel | None, features: list[str], spark) -> DataFrame:
    """(term, coefficient) rows: the intercept, then one per feature; NULL
    coefficients when no model could be fitted."""
    if model is None:
        values = [None] * (len(features) + 1)
    else:
        values = [float(model.intercept)] + [float(x) for x in model.coefficients]
    return spark.createDataFrame(list(zip(["intercept"] + list(features), values)), "term string, coefficient double")


def linear_prediction(terms: dict[str, float | None], features: list[str]) -> Column:
    """intercept + sum(coefficient * feature), as a native expression."""
    expr = F.lit(terms["intercept"]).cast("double")
    for c in features:
        expr = expr + F.lit(terms[c]).cast("double") * F.col(c).cast("double")
    return expr


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE, MAE and R^2 (NULL when the label does not vary) in one aggregate."""
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.when(F.min(label) < F.max(label), F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "rows",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst")))).alias("r2"),
    )


def prediction_errors(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Label, prediction and signed error (prediction minus label)."""
    return scored.withColumn("error", F.col(prediction) - F.col(label))


def fit_forest(
    train: DataFrame,
    features: list[str] = S.MODEL_FEATURES,
    label: str = S.MODEL_LABEL,
    trees: int = 10,
    depth: int = 5,
    seed: int = S.SEED,
):
    """Random forest regression on assembled vectors."""
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed
    )
    return rf.fit(assemble_features(train, features))


def fit_forest_pipeline(
    train: DataFrame,
    features: list[str] = S.MODEL_FEATURES,
    label: str = S.MODEL_LABEL,
    trees: int = 20,
    depth: int = 10,
    seed: int = S.SEED,
) -> PipelineModel:
    """Assembler and forest fitted as one model that scores plain columns."""
    cast = train.withColumns({c: F.col(c).cast("double") for c in features + [label]})
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed),
        ]
    )
    return pipeline.fit(cast)


def feature_importance(model, features: list[str], spark, descending: bool = True) -> DataFrame:
    """(feature, importance) of a tree ensemble, largest first or in feature order."""
    forest = model.stages[-1] if isinstance(model, PipelineModel) else model
    imp = forest.featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(features, imp)]
    out = spark.createDataFrame(rows, "feature string, importance double")
    return out.orderBy(F.desc("importance"), "feature") if descending else out


def save_model(model, path: str) -> str:
    """Stores a fitted model, replacing any earlier one at the path."""
    model.write().overwrite().save(path)
    return path


def _group_solver(p: int):
    """The per-partition solver run by `mapInPandas`.

    It is self-contained (NumPy and pandas only) because Python workers on
    executors need not have this package installed.
    """

    def solve(batches):
        import numpy as np
        import pandas as pd

        names = ["group_key", "trips", "unique", "intercept"] + [f"coef_{i}" for i in range(p)] + ["rmse"]
        for pdf in batches:
            out = []
            for rd in pdf.to_dict("records"):
                n = int(rd["n"])
                row = dict.fromkeys(names)
                row.update(group_key=rd["group_key"], trips=n, unique=False)
                cov = np.array(
                    [[rd[f"c{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)], dtype=float
                )
                ok = n >= p + 1 and bool(np.all(np.isfinite(cov)))
                if ok:
                    d = np.sqrt(np.clip(np.diag(cov), 0.0, None))
                    ok = bool(np.all(d > 0.0)) and int(
                        np.linalg.matrix_rank(cov / np.outer(d, d), tol=1e-10)
                    ) == p
                if ok:
                    b = np.array([rd[f"cy{i}"] for i in range(p)], dtype=float)
                    beta = np.linalg.solve(cov, b)
                    means = np.array([rd[f"m{i}"] for i in range(p)], dtype=float)
                    row.update(unique=True, intercept=float(rd["my"] - means @ beta))
                    row.update({f"coef_{i}": float(beta[i]) for i in range(p)})
                    # What the fit leaves of the label's variance.
                    row["rmse"] = float(np.sqrt(max(0.0, rd["vy"] - 2 * b @ beta + beta @ cov @ beta)))
                out.append(row)
            yield pd.DataFrame(out, columns=names)

    return solve


def grouped_least_squares(
    df: DataFrame,
    group: str,
    features: list[str],
    label: str,
) -> DataFrame:
    """One unregularised least-squares fit with intercept per group.

    All groups are fitted from one grouped aggregation of means and
    covariances (partial aggregates merge per group, so a group holding a
    third of the rows is summed inside each task first); each group's small
    p x p system is then solved with NumPy inside `mapInPandas`. A group with
    fewer than p + 1 rows or dependent features gets NULL coefficients.
    Returns group_key, trips, unique, intercept, coef_0..coef_{p-1} and the
    in-sample rmse.
    """
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(p)]
    aggs += [_comoment(x, i, j).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.covar_pop(x[i], y).alias(f"cy{i}") for i in range(p)]
    stats = df.groupBy(F.col(group).cast("string").alias("group_key")).agg(*aggs)

    coefficients = "".join(f", coef_{i} double" for i in range(p))
    return stats.mapInPandas(
        _group_solver(p), f"group_key string, trips bigint, unique boolean, intercept double{coefficients}, rmse double"
    )
