"""Comparing result rows of Spark and DuckDB as multisets, floats within a tolerance."""

from __future__ import annotations

import math
from pathlib import Path


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    """Rows as tuples with NaN read as NULL, sorted on values rounded to
    `digits` significant digits, so two engines' results line up as multisets."""
    out = [tuple(_norm(v, 17) for v in r) for r in rows]

    def key(t):
        return tuple((x is None, str(type(x)), _norm(x, digits) if x is not None else 0) for x in t)

    return sorted(out, key=key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel: float = 1e-9) -> None:
    """Equal multisets of rows, floats within a relative tolerance."""
    g, w = normalized_rows(got), normalized_rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def duck_with_tables(table_dir: Path, names=("trip_records", "trip_csv_rows", "fare_model_rows")):
    import duckdb

    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{table_dir / (n + '.parquet')}')")
    return con
