"""Readers for trip tables: Parquet, CSV, chunk globs and strict CSV typing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schema as S


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads CSV with a header; types are declared when a schema is given,
    else inferred (an extra pass over the data)."""
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_csv_glob(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads every chunk file matching a glob (`*.csv`, `_1[0-1][0-9].csv`) as
    one table. Headers are checked against the schema, so a file with
    reordered columns fails instead of silently swapping values."""
    return scan_csv(spark, pattern, schema)


def scan_first_available(
    spark: SparkSession,
    candidates: list[str],
    schema: T.StructType | None = None,
    require_rows: bool = False,
) -> tuple[str, DataFrame]:
    """Reads the first candidate path that exists (and, when `require_rows`,
    holds at least one row). Returns the path used and its table. Anything else
    that is wrong with a path, such as a refused access, is raised."""
    last_error: Exception | None = None
    for path in candidates:
        try:
            df = scan_csv(spark, path, schema)
        except AnalysisException as e:
            if not is_missing(e):
                raise
            last_error = e
            continue
        if not (require_rows and df.isEmpty()):
            return path, df
    raise FileNotFoundError(f"none of {candidates} could be read") from last_error


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no such path, or no file in it."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_csv_chunks(
    spark: SparkSession, folder: str, schema: T.StructType, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Rows of the numbered chunks first..last (all by default) that
    `write_csv_chunks` wrote, with their number in `chunk`. Files of other chunks
    are not opened."""
    numbered = T.StructType([*schema.fields, T.StructField("chunk", T.IntegerType())])
    rows = spark.read.option("header", True).option("enforceSchema", False).schema(numbered).csv(folder)
    if first is not None:
        rows = rows.where(F.col("chunk") >= first)
    return rows if last is None else rows.where(F.col("chunk") <= last)


def read_model_chunks(
    spark: SparkSession,
    folder: str,
    first: int,
    last: int,
    fallback: int | None = 0,
    name: str = "taxi_ml_data_chunk_{}.csv",
    schema: T.StructType | None = None,
) -> tuple[str, DataFrame]:
    """Reads only the model chunk files numbered first..last (one glob of
    their exact names), or the fallback chunk when none holds a row."""
    numbers = ",".join(str(n) for n in range(first, last + 1))
    wanted = f"{folder.rstrip('/')}/" + name.format("{" + numbers + "}")
    candidates = [wanted]
    if fallback is not None:
        candidates.append(f"{folder.rstrip('/')}/" + name.format(fallback))
    return scan_first_available(spark, candidates, schema, require_rows=True)


# White space stripped from both ends of CSV fields: ASCII white space, the
# separators U+001C-U+001F, next line U+0085, no-break space U+00A0 and the
# Unicode space characters U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_INT_TEXT = r"^[0-9]+$"
_DOUBLE_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _strip(c: Column) -> Column:
    s = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(s != "", s)


def _typed(field: str, text: Column) -> Column:
    """The typed value of one stripped field; NULL when it does not parse."""
    if field in S.CSV_INT_FIELDS:
        return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    if field in S.CSV_TIMESTAMP_FIELDS:
        return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))


@dataclass
class TypedCsv:
    staged: DataFrame  # every line: typed fields, failed_field (NULL when good), raw_line
    good: DataFrame  # source_file, line_number and the 12 typed fields
    quarantine: DataFrame  # source_file, line_number, raw_line, failed_field


#: CSV writing strips white space around fields unless told otherwise.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def type_trip_csv_rows(rows: DataFrame) -> TypedCsv:
    """Types raw CSV trip lines strictly.

    Fields are stripped of white space (an empty field is NULL). Counts must
    be ASCII digits, amounts an optional minus, digits and an optional
    fraction, timestamps exactly `yyyy-MM-dd HH:mm:ss` naming a real time.
    A line is good when every non-NULL field parses; other lines go to the
    quarantine with their original text and the first failing field.
    Raises when a required column is missing.

    Stripping, typing and the failure test are separate projections, so each
    field is stripped and parsed once per line.
    """
    required = ["source_file", "line_number", *S.CSV_TRIP_FIELDS]
    missing = [c for c in required if c not in rows.columns]
    if missing:
        raise ValueError(f"trip CSV input lacks required columns: {missing}")
    text = {f: f"_t{i}" for i, f in enumerate(S.CSV_TRIP_FIELDS)}
    stripped = rows.select(
        "source_file",
        F.col("line_number").cast("int").alias("line_number"),
        F.to_csv(F.struct(*[F.col(f) for f in S.CSV_TRIP_FIELDS]), KEEP_SPACES).alias("raw_line"),
        *[_strip(F.col(f)).alias(text[f]) for f in S.CSV_TRIP_FIELDS],
    )
    typed = stripped.select(
        "source_file", "line_number", "raw_line",
        *[_typed(f, F.col(text[f])).alias(f) for f in S.CSV_TRIP_FIELDS],
        *[F.col(text[f]).isNull().alias(f"{text[f]}_empty") for f in S.CSV_TRIP_FIELDS],
    )
    first_bad = F.lit(None).cast("string")
    for f in reversed(S.CSV_TRIP_FIELDS):
        ok = F.col(f"{text[f]}_empty") | F.col(f).isNotNull()
        first_bad = F.when(~ok, F.lit(f)).otherwise(first_bad)
    staged = typed.select(
        "source_file", "line_number", *S.CSV_TRIP_FIELDS, first_bad.alias("failed_field"), "raw_line"
    )
    good = staged.filter(F.col("failed_field").isNull()).select("source_file", "line_number", *S.CSV_TRIP_FIELDS)
    bad = staged.filter(F.col("failed_field").isNotNull()).select(
        "source_file", "line_number", "raw_line", "failed_field"
    )
    return TypedCsv(staged, good, bad)


def read_trip_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads trip CSV files as text fields under a declared all-text schema,
    with the file each line came from. (CSV readers do not expose line
    numbers, so `line_number` is NULL here.)"""
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in S.CSV_TRIP_FIELDS])
    df = spark.read.option("header", True).option("enforceSchema", False).schema(text_schema).csv(path)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("int").alias("line_number"),
        *S.CSV_TRIP_FIELDS,
    )
