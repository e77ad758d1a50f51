"""Where jobs write intermediate and published tables.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`
(or the SparkContext's checkpoint directory), never under a machine-local
temporary folder: every executor and a restarted driver must see the files.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; raises when unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tripflow/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Writes rows that several passes read, and reads them back.

    Later passes take only the columns they need from the files, and depend
    neither on executors that may be gone by then nor on anything the session
    keeps: new input files are seen by the next run.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(source: DataFrame, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`build(source)`, computed once for the files that `source` reads.

    The result is stored under a digest of the path, length and time of every one of
    these files. As long as they stay the same, later calls read the columns that they
    need from the stored table, in this session or another. A new or changed file gives
    another digest and so a new table. `name` tells results of different rules apart.
    """
    spark = source.sparkSession
    files = [unquote(f) for f in source.inputFiles()]
    if not files:
        return build(source)
    # A listing only: the files' content is not read.
    listed = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    digests = [F.sum(F.xxhash64(F.lit(seed), *listed.columns).cast("decimal(38, 0)")).cast("string") for seed in range(2)]
    entry = "/".join([shared_root(spark), "tripflow", "stored", name, "_".join(listed.agg(*digests).first())])
    try:
        found = spark.read.schema("path string, schema string").parquet(entry).first()
    except AnalysisException:
        found = None
    if found is None:
        built, path = build(source), new_run_dir(spark, name)
        built.write.parquet(path)
        found = {"path": path, "schema": built.schema.json()}
        # Written last, so that no reader finds half a table.
        spark.createDataFrame([(path, found["schema"])], "path string, schema string").coalesce(1).write.mode("overwrite").parquet(entry)
    return spark.read.schema(T.StructType.fromJson(json.loads(found["schema"]))).parquet(found["path"])
