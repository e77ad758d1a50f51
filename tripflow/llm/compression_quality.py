"""Scores text quality by how well two dictionaries compress it.

One zstandard dictionary is built from good text and one from bad. A text that
the good dictionary compresses better resembles the good samples. The difference
of both sizes, divided by the text's own, is calibrated to a probability by a
logistic curve that is fitted on labelled texts neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import read_table

#: Texts are compressed in short blocks, since a compressor soon learns the text
#: itself and no longer needs the dictionary.
BLOCK_BYTES = 256
LEVEL = 3
ACCEPT_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


#: Gives every text a score of almost 1.
ACCEPT_ALL = QualityModel(b" " * 8, b" " * 8, 0.0, 30.0)


class _Sizer:
    def __init__(self, model_good: bytes, model_bad: bytes):
        self.compress = []
        for content in (model_good, model_bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compress.append(zstandard.ZstdCompressor(dict_data=known, **options).compress)

    def difference(self, text: str | None) -> float:
        """(bad size - good size) / size of the text; 0 without text."""
        data = (text or "").encode("utf-8", "replace")
        if not data:
            return 0.0
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(f(b)) for b in blocks) for f in self.compress)
        return (bad - good) / len(data)


def _logistic(x: np.ndarray, y: np.ndarray, good_share: float) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic curve, by Newton steps.

    Rows are weighted so that good ones make up `good_share` of the whole.
    """
    scale = float(np.std(x)) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    weight = np.where(y == 1, good_share / y.mean(), (1 - good_share) / (1 - y.mean()))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - np.array([0.01, 0.0]) * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([0.01, 1e-9])
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality_model(
    labelled: DataFrame, rows_per_label: int = 3000, max_chars: int = 20_000, dictionary_bytes: int = 112_640
) -> QualityModel:
    """Fits the classifier on labelled text: doc_id, text, quality (1 good, 0 bad).

    At most `rows_per_label` rows of each label, chosen by a hash of their id,
    and only texts up to `max_chars` characters go into the fit, so that the
    sample the driver receives is bounded. Two thirds build the dictionaries,
    the rest calibrates the score. When a label has no rows nothing can be told
    apart, and the model accepts every text.
    """
    usable = labelled.where(F.col("text").isNotNull() & (F.length("text").between(1, max_chars)))
    order = F.xxhash64("doc_id")
    count = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    texts: dict[int, list[str]] = {}
    for label in (1, 0):
        mine = usable.where(F.col("quality") == label)
        # The ids are picked first, so that tasks send no text beyond the sample.
        chosen = [r[0] for r in mine.select("doc_id").distinct().orderBy(order, "doc_id").limit(rows_per_label).collect()]
        ids = labelled.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long")
        rows = mine.join(F.broadcast(ids), "doc_id").select("doc_id", "text").distinct().collect()
        texts[label] = [r["text"] for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
        if not texts[label]:
            return ACCEPT_ALL
    build = {k: [t for i, t in enumerate(v) if i % 3] or v for k, v in texts.items()}
    check = {k: v[::3] for k, v in texts.items()}
    good, bad = (_dictionary(build[label], dictionary_bytes) for label in (1, 0))
    sizer = _Sizer(good, bad)
    x = np.array([sizer.difference(t) for label in (1, 0) for t in check[label]])
    y = np.repeat([1.0, 0.0], [len(check[1]), len(check[0])])
    return QualityModel(good, bad, *_logistic(x, y, count[1] / (count[0] + count[1])))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary; with too few samples to train on, their own text."""
    samples = [b for t in texts for d in [t.encode("utf-8", "replace")] for b in (d[i : i + BLOCK_BYTES] for i in range(0, len(d), BLOCK_BYTES))]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:].rjust(8, b" ")


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """`docs` with one more column: the probability that the text is good.

    Null and empty texts get the score of a text that neither dictionary
    compresses better. The new column replaces one of the same name.
    """
    kept = [c for c in docs.columns if c.lower() != score.lower()]

    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizer = _Sizer(model.good, model.bad)
        for texts in batches:
            x = np.array([sizer.difference(t) for t in texts], dtype="float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    scored = F.pandas_udf(difference, "double")
    return docs.select(*[docs[c] for c in kept], scored(docs["text"]).alias(score))


def is_held_out(doc_id):
    """True for the quarter of ids that no fit may use."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out quarter. A document labelled
    both ways is left out."""
    agreed = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where(F.col("quality") == F.col("most"))
        .select("doc_id", "quality")
    )
    return docs.select("doc_id", "text").join(agreed, "doc_id")


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    docs = read_table(spark, table_dir, "documents")
    model = fit_quality_model(training_rows(docs, read_table(spark, table_dir, "labels")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
