"""Missing-value handling: NaN in a floating column means missing, like NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.sqltext import quote

_FLOATING = (T.DoubleType, T.FloatType)


def nan_to_null(c: Column) -> Column:
    """NULL where the value is NaN, else the value."""
    return F.when(~F.isnan(c), c)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turns NaN into NULL in every floating column, in one projection."""
    if not any(isinstance(f.dataType, _FLOATING) for f in df.schema.fields):
        return df
    return df.selectExpr(
        *[
            f"CASE WHEN isnan({quote(f.name)}) THEN NULL ELSE {quote(f.name)} END AS {quote(f.name)}"
            if isinstance(f.dataType, _FLOATING)
            else quote(f.name)
            for f in df.schema.fields
        ]
    )


def missing_sql(df: DataFrame, name: str) -> str:
    """SQL test for NULL or, for a floating column, NaN."""
    if isinstance(df.schema[name].dataType, _FLOATING):
        return f"({quote(name)} IS NULL OR isnan({quote(name)}))"
    return f"({quote(name)} IS NULL)"


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the column is NULL or, for a floating column, NaN.

    NaN is only tested on floating columns: `isnan` has no meaning for
    timestamps or text.
    """
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()
