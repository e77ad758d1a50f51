"""Helpers for writing Spark SQL expression text.

Wide reports pass their many expressions to one `selectExpr` call instead of
building each with the Column API, which saves a round trip per function on
the driver.
"""

from __future__ import annotations

import math


def quote(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_or_null(name: str) -> str:
    """The column as double, NaN read as NULL."""
    v = f"CAST({quote(name)} AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def double_literal(v: float | None) -> str:
    """A double literal that round-trips exactly (NULL, infinities and NaN included)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"CAST({float(v)!r} AS DOUBLE)"
