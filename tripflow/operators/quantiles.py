"""Exact quantiles that scale.

Spark's `percentile` and `median` merge every distinct value of a column into
one aggregation buffer held by a single task. That is fine for cents, but not
for coordinates or ratios over billions of rows. This module finds exact order
statistics by narrowing with histograms instead:

1. one aggregate gives each column's count, its infinite values and the
   range of its finite values;
2. while a wanted rank's bracket holds more than `max_bracket` values, one
   grouped aggregate splits every open bracket into `buckets` equal-width
   buckets and returns the count, minimum and maximum of each bucket (a few
   thousand rows, collected). The bucket holding the rank becomes the new
   bracket, bounded by its own minimum and maximum, with an exact count of
   the values below it. Bucketing is monotone, so no value is misplaced by
   rounding at bucket edges; a bucket whose minimum equals its maximum (a hot
   value such as a flat fare) resolves the rank at once;
3. the values left in the small brackets are counted per distinct value and
   collected (at most `max_bracket` per bracket), and the rank is read off.

Every pass is a hash aggregation with a map-side partial step and generated
code; only per-bucket counts travel to the driver.

Quantile p of n sorted values x0..x(n-1) is the value at position p * (n - 1),
interpolated linearly between its neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.sqltext import double_literal, double_or_null, quote

DEFAULT_BUCKETS = 4096
DEFAULT_MAX_BRACKET = 20_000
MAX_ROUNDS = 12


@dataclass
class _Target:
    column: int  # index of the value column
    rank: int  # 0-based rank among the sorted non-NULL values
    lo: float  # inclusive bracket bounds
    hi: float
    below: int  # values strictly below lo
    inside: int  # values within [lo, hi]
    value: float | None = None
    done: bool = False


def _groups(targets: list[_Target]) -> dict[tuple[int, float, float], int]:
    """Open brackets shared by several targets are scanned once."""
    groups: dict[tuple[int, float, float], int] = {}
    for t in targets:
        groups.setdefault((t.column, t.lo, t.hi), len(groups))
    return groups


def _bracket_entries(values: DataFrame, names: list[str], groups, payload) -> DataFrame:
    """One (g, ...) row per value and open bracket g that holds it.

    The brackets of a column don't overlap, so a value is in one of them at most.
    """
    entries: dict[int, str] = {}
    for (col, lo, hi), g in groups.items():
        v = quote(names[col])
        inside = f"{v} >= {double_literal(lo)} AND {v} <= {double_literal(hi)}"
        entries[col] = entries.get(col, "") + f" WHEN {inside} THEN {payload(g, v, lo, hi)}"
    arr = f"array({', '.join(f'CASE{e} END' for e in entries.values())})"
    return values.selectExpr(f"explode({arr}) AS e").filter("e IS NOT NULL").select("e.*")


def _histogram_round(values: DataFrame, names: list[str], targets: list[_Target], buckets: int) -> None:
    groups = _groups(targets)

    def payload(g, v, lo, hi) -> str:
        width = double_literal((hi - lo) / buckets)
        b = f"CAST(least(greatest(floor(({v} - {double_literal(lo)}) / {width}), 0), {buckets - 1}) AS INT)"
        return f"named_struct('g', {g}, 'b', {b}, 'v', {v})"

    hist = (
        _bracket_entries(values, names, groups, payload)
        .groupBy("g", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .collect()
    )
    by_group: dict[int, list] = {}
    for r in hist:
        by_group.setdefault(r["g"], []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: r["b"])
    for t in targets:
        seen = t.below
        for r in by_group.get(groups[(t.column, t.lo, t.hi)], []):
            if t.rank < seen + r["n"]:
                t.lo, t.hi, t.below, t.inside = r["lo"], r["hi"], seen, r["n"]
                break
            seen += r["n"]


def _value_payload(g, v, lo, hi) -> str:
    return f"named_struct('g', {g}, 'v', {v})"


def _collect_round(values: DataFrame, names: list[str], targets: list[_Target]) -> None:
    """Reads each rank off the (bounded) distinct values of its bracket."""
    groups = _groups(targets)
    counted = _bracket_entries(values, names, groups, _value_payload).groupBy("g", "v").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_group: dict[int, list] = {}
    for r in counted.collect():
        by_group.setdefault(r["g"], []).append((r["v"], r["n"]))
    for rows in by_group.values():
        rows.sort()
    for t in targets:
        seen = t.below
        for v, n in by_group.get(groups[(t.column, t.lo, t.hi)], []):
            if t.rank < seen + n:
                t.value, t.done = v, True
                break
            seen += n


def _window_round(values: DataFrame, names: list[str], targets: list[_Target]) -> None:
    """Fallback for brackets that histograms cannot split (adjacent floats
    repeated many times): a running count per bracket, computed on executors."""
    groups = _groups(targets)

    counted = _bracket_entries(values, names, groups, _value_payload).groupBy("g", "v").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("upto", F.sum("n").over(w))
    for t in targets:
        k = t.rank - t.below
        g = groups[(t.column, t.lo, t.hi)]
        row = (
            ranked.filter((F.col("g") == g) & (F.col("upto") > k) & (F.col("upto") - F.col("n") <= k))
            .select("v")
            .first()
        )
        t.value, t.done = row["v"], True


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probabilities: list[float],
    buckets: int = DEFAULT_BUCKETS,
    max_bracket: int = DEFAULT_MAX_BRACKET,
    counts: dict[str, int] | None = None,
    summary: dict[str, dict] | None = None,
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of several columns at once.

    NaN counts as missing. Returns, per column, one value per probability;
    None where the column has no values. When `summary` is given it is filled
    with each column's count, minimum and maximum from the first pass, so
    callers need no scan of their own for them. (`counts` is accepted for
    callers that already hold the non-NULL counts; the first pass recounts.)
    """
    names = [f"q{i}" for i in range(len(columns))]
    values = df.selectExpr(*[f"{double_or_null(c)} AS {n}" for c, n in zip(columns, names)])
    inf = float("inf")
    pos_inf, neg_inf = double_literal(inf), double_literal(-inf)
    aggs = []
    for n in names:
        finite = f"CASE WHEN {n} <> {pos_inf} AND {n} <> {neg_inf} THEN {n} END"
        aggs += [
            f"count({n}) AS {n}_n",
            f"count_if({n} = {neg_inf}) AS {n}_neg",
            f"count_if({n} = {pos_inf}) AS {n}_pos",
            f"min({finite}) AS {n}_lo",
            f"max({finite}) AS {n}_hi",
        ]
    stats = values.selectExpr(*aggs).first()
    if summary is not None:
        for c, n in zip(columns, names):
            neg, pos = stats[f"{n}_neg"], stats[f"{n}_pos"]
            summary[c] = {
                "n": stats[f"{n}_n"],
                "min": -inf if neg else stats[f"{n}_lo"] if stats[f"{n}_n"] else None,
                "max": inf if pos else stats[f"{n}_hi"] if stats[f"{n}_n"] else None,
            }

    plan: dict[str, list[tuple[int, int, float] | None]] = {}
    targets: dict[tuple[int, int], _Target] = {}
    for i, (c, n) in enumerate(zip(columns, names)):
        total, neg, pos = stats[f"{n}_n"], stats[f"{n}_neg"], stats[f"{n}_pos"]
        plan[c] = []
        for p in probabilities:
            if not total:
                plan[c].append(None)
                continue
            pos_ = p * (total - 1)
            lo_rank, hi_rank = math.floor(pos_), math.ceil(pos_)
            plan[c].append((lo_rank, hi_rank, pos_ - lo_rank))
            for r in (lo_rank, hi_rank):
                if (i, r) in targets:
                    continue
                t = _Target(i, r, stats[f"{n}_lo"], stats[f"{n}_hi"], neg, total - neg - pos)
                if r < neg:
                    t.value, t.done = -inf, True
                elif r >= total - pos:
                    t.value, t.done = inf, True
                targets[(i, r)] = t

    todo = [t for t in targets.values() if not t.done]
    for _ in range(MAX_ROUNDS):
        for t in todo:
            if t.lo == t.hi:
                t.value, t.done = t.lo, True
        todo = [t for t in todo if not t.done]
        wide = [t for t in todo if t.inside > max_bracket and math.isfinite((t.hi - t.lo) / buckets) and (t.hi - t.lo) / buckets > 0]
        if not wide:
            break
        _histogram_round(values, names, wide, buckets)
    todo = [t for t in todo if not t.done]
    small = [t for t in todo if t.inside <= max_bracket]
    if small:
        _collect_round(values, names, small)
    stuck = [t for t in todo if not t.done]
    if stuck:
        _window_round(values, names, stuck)

    result: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        out = []
        for spec in plan[c]:
            if spec is None:
                out.append(None)
                continue
            lo_rank, hi_rank, frac = spec
            a = targets[(i, lo_rank)].value
            b = targets[(i, hi_rank)].value
            out.append(a if frac == 0.0 or a == b else a + (b - a) * frac)
        result[c] = out
    return result


def exact_medians(df: DataFrame, columns: list[str], **kwargs) -> dict[str, float | None]:
    """Exact median of each column (an even count averages the middle two)."""
    return {c: v[0] for c, v in exact_quantiles(df, columns, [0.5], **kwargs).items()}
