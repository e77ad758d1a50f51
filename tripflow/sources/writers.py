"""Sinks: CSV, chunked CSV, Parquet (optionally partitioned) and a file manifest.

Every writer overwrites its target and lets errors propagate, so a failed
write fails the job instead of reporting success.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("tripflow")
NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header, replacing earlier output; one file per task."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .csv(path)
    )
    return path


def write_single_csv(df: DataFrame, path: str) -> str:
    """One CSV file with a header, replacing earlier output.

    For small report tables only: all rows pass through one task.
    """
    return write_csv(df.coalesce(1), path)


def write_csv_chunks(numbered: DataFrame, path: str, rows: int = 10_000, number: str = "row_number") -> str:
    """Numbered CSV files of `rows` rows each (the last may be smaller), replacing
    earlier output.

    `numbered` holds every row's position in `number`, which is not written. Chunk n
    is one file with a header in the folder `chunk=n`, in the order of the positions,
    so later jobs can read any range of chunks (`read_csv_chunks`).
    """
    chunk = F.floor(F.col(number) / rows).cast("int").alias("chunk")
    (
        numbered.select("*", chunk)
        .repartition("chunk")
        .sortWithinPartitions("chunk", number)
        .drop(number)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .partitionBy("chunk")
        .csv(path)
    )
    return path


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    replace_partitions_only: bool = False,
) -> str:
    """Parquet, optionally partitioned. With `replace_partitions_only`, an
    overwrite replaces only the partitions present in `df` and leaves the
    others unchanged (dynamic partition overwrite)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if replace_partitions_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return path


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Directory, file name, full path and MiB of every data file under a
    folder, read as a listing only (file contents are not loaded).

    Spark's listing skips hidden and `_`-prefixed files such as markers.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length")
    )
    return files.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("filename"),
        F.col("path").alias("full_path"),
        (F.col("length") / F.lit(1_048_576.0)).alias("size_mb"),
    )


def write_reports(reports: dict[str, DataFrame], folder: str) -> None:
    """Writes small reports beside a job's output, one CSV file with a header
    each, and logs where they are."""
    for name, report in reports.items():
        log.info("%s: %s", name, write_single_csv(report, f"{folder}/{name}"))
