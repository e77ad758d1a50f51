"""Profiling and data-quality reports.

Each report is built as few aggregations as possible: one wide aggregate holds
every column's statistics, and its single row is reshaped into one row per
column.
Exact quantiles come from `operators.quantiles`, exact distinct counts from a
long (column, value) form grouped twice, so no single buffer grows with the
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.missing import nans_to_nulls
from tripflow.functions.sqltext import double_literal, double_or_null, quote, string_literal
from tripflow.operators.cleaning import count_copies
from tripflow.operators.quantiles import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns in schema order; booleans and timestamps are left out."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def _rows_of(agg: DataFrame, rows: list[dict[str, str]]) -> DataFrame:
    """Reshapes a one-row aggregate into one output row per dict of SQL
    expressions over the aggregate's columns.

    The aggregate is a single row whatever the data size, so it is projected
    into one struct per output row (one `selectExpr` call), collected, and laid
    out as a small table. (A generator over hundreds of struct fields would
    exceed the limits of generated code.)
    """
    structs = [
        "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in r.items()) + f") AS r{i}"
        for i, r in enumerate(rows)
    ]
    projected = agg.selectExpr(*structs)
    first = projected.schema.fields[0].dataType
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in first.fields])
    one = projected.first()
    data = [tuple(one[i]) for i in range(len(rows))]
    return agg.sparkSession.createDataFrame(data, schema)


_q = quote
_s = string_literal
_dbl_sql = double_or_null
_lit_sql = double_literal


def _missing_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return f"({_q(name)} IS NULL OR isnan({_q(name)}))"
    return f"({_q(name)} IS NULL)"


def _pct_sql(part: str, whole: str) -> str:
    """part / whole * 100, rounded half to even to 2 places; NULL for whole 0."""
    return f"bround(try_divide({part} * 100.0D, {whole}), 2)"


def _melt(df: DataFrame, values: dict[str, str], keep: list[str] = (), chunk: int = 16) -> DataFrame:
    """Long form (kept expressions..., column_name, value) of several SQL value
    expressions of one type. Columns are unpivoted in chunks joined by
    `union`, which keeps each generated operator small however wide the table."""
    parts = []
    items = list(values.items())
    for start in range(0, len(items), chunk):
        pairs = ", ".join(
            f"named_struct('column_name', {_s(name)}, 'value', {v})" for name, v in items[start:start + chunk]
        )
        parts.append(df.selectExpr(*keep, f"inline(array({pairs}))"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def volume_check(df: DataFrame, min_rows: int) -> DataFrame:
    """Whether the row count reaches a threshold; reported, never enforced."""
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("row_count"),
        F.lit(min_rows).cast("bigint").alias("min_rows"),
        (n >= min_rows).alias("meets_minimum"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type, filled and missing counts, missing percentage (NaN is missing)."""
    agg = df.selectExpr(
        "count(1) AS _n", *[f"count_if({_missing_sql(df, c)}) AS m{i}" for i, c in enumerate(df.columns)]
    )
    rows = [
        {
            "column_name": _s(f.name),
            "data_type": _s(f.dataType.simpleString()),
            "non_null_count": f"_n - m{i}",
            "null_count": f"m{i}",
            "null_percentage": f"coalesce({_pct_sql(f'm{i}', '_n')}, 0.0D)",
        }
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_of(agg, rows)


def null_nan_counts(df: DataFrame) -> DataFrame:
    """One wide row: each column's count of NULL or (floating columns only) NaN."""
    return df.selectExpr(*[f"count_if({_missing_sql(df, c)}) AS {_q(c)}" for c in df.columns])


def describe_basic(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as doubles."""
    columns = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        v = _dbl_sql(c)
        aggs += [f"count({v}) AS n{i}", f"avg({v}) AS a{i}", f"stddev_samp({v}) AS s{i}",
                 f"min({v}) AS lo{i}", f"max({v}) AS hi{i}"]
    rows = [
        {"column_name": _s(c), "count": f"n{i}", "mean": f"a{i}", "stddev": f"s{i}", "min": f"lo{i}", "max": f"hi{i}"}
        for i, c in enumerate(columns)
    ]
    return _rows_of(df.selectExpr(*aggs), rows)


def describe_quartiles(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """`describe_basic` plus exact, interpolated quartiles."""
    columns = columns or numeric_columns(df)
    basic = describe_basic(df, columns)
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    lookup = _literal_lookup(q, ["q1", "median", "q3"])
    return basic.selectExpr(
        "column_name", "count", "mean", "stddev", "min",
        *[f"{lookup[name]} AS {name}" for name in ("q1", "median", "q3")],
        "max",
    )


def _literal_lookup(values: dict[str, list[float | None]], names: list[str]) -> dict[str, str]:
    """Per statistic, a SQL expression picking the driver-computed value by column_name."""
    out = {}
    for j, name in enumerate(names):
        cases = " ".join(f"WHEN {_s(c)} THEN {_lit_sql(vals[j])}" for c, vals in values.items())
        out[name] = f"CAST(CASE column_name {cases} END AS DOUBLE)"
    return out


def duplicate_count(df: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Rows that repeat an earlier identical row (NULL equals NULL, NaN equals NaN).
    `sets` is `count_copies(df)`, when a caller has it stored."""
    sets = sets or count_copies(df)
    agg = sets.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("_sets"),
    )
    dup = (F.col("total_rows") - F.col("_sets")).cast("bigint")
    return agg.select(
        "total_rows",
        dup.alias("duplicate_rows"),
        F.coalesce(F.bround(F.try_divide(dup * 100.0, F.col("total_rows")), 2), F.lit(0.0)).alias(
            "duplicate_percentage"
        ),
    )


def _grouped_value(df: DataFrame, name: str) -> str:
    """A column's SQL value for grouping: floating NaN is read as NULL and -0.0 as 0.0."""
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN {_dbl_sql(name)} = 0 THEN 0.0D ELSE {_dbl_sql(name)} END"
    return _q(name)


def _typed_long_forms(df: DataFrame, columns: list[str]) -> list[DataFrame]:
    """Long forms (column_name, value) of the columns, one per data type, so
    values keep their own type: grouping compares them natively instead of
    formatting every value as text."""
    by_type: dict[str, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    return [
        _melt(df, {c: _grouped_value(df, c) for c in cols}).filter(F.col("value").isNotNull())
        for cols in by_type.values()
    ]


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-NULL count per column, as (column_name, unique_values).

    Values go to typed long (column, value) forms, grouped once by pair and
    once by column: the work spreads over the distinct values instead of
    merging all of them in one buffer, and a hot value collapses in each
    task's partial aggregate before the shuffle.
    """
    parts = [
        long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_values"))
        for long in _typed_long_forms(df, columns)
    ]
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("unique_values", F.lit(0)).cast("bigint").alias("unique_values")
    )


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean, exact median, sample std, min, max (rounded half to even to 2
    places) and exact distinct count of each column."""
    basic = describe_basic(df, columns)
    med = _literal_lookup(exact_quantiles(df, columns, [0.5]), ["median"])["median"]
    uniq = distinct_counts(df, columns)
    return basic.join(uniq, "column_name").selectExpr(
        "column_name", "bround(mean, 2) AS mean", f"bround({med}, 2) AS median", "bround(stddev, 2) AS std",
        "bround(min, 2) AS min", "bround(max, 2) AS max", "unique_values",
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present.

    Built from population co-moments (`covar_pop`, which skips incomplete
    pairs). A cheap first pass finds the columns holding NULLs: pairs of
    complete columns share each column's variance, so a table without gaps
    needs one covariance per pair plus one variance per column; only pairs
    touching a column with gaps get variances over their complete rows. A
    constant column or fewer than two complete pairs gives NULL, never a
    division error.
    """
    vals = {c: _dbl_sql(c) for c in columns}
    counts = df.selectExpr("count(1) AS _n", *[f"count({vals[c]}) AS c{i}" for i, c in enumerate(columns)]).first()
    complete = {c: counts[f"c{i}"] == counts["_n"] for i, c in enumerate(columns)}

    def variance(value: str) -> str:
        """The variance, exactly 0 for a constant: merging partial sums can
        leave a trace of variance where there is none."""
        return f"CASE WHEN min({value}) < max({value}) THEN covar_pop({value}, {value}) ELSE 0.0D END"

    aggs = [f"{variance(vals[c])} AS v{i}" for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j <= i:
                continue
            aggs.append(f"covar_pop({vals[a]}, {vals[b]}) AS c{i}_{j}")
            if not (complete[a] and complete[b]):
                # variances over the rows where both values are present
                aggs.append(variance(f"CASE WHEN {vals[b]} IS NOT NULL THEN {vals[a]} END") + f" AS va{i}_{j}")
                aggs.append(variance(f"CASE WHEN {vals[a]} IS NOT NULL THEN {vals[b]} END") + f" AS vb{i}_{j}")

    def corr(i: int, j: int) -> str:
        if i == j:
            return f"CASE WHEN v{i} > 0 THEN 1.0D END"
        lo, hi = min(i, j), max(i, j)
        if complete[columns[lo]] and complete[columns[hi]]:
            va, vb = f"v{lo}", f"v{hi}"
        else:
            va, vb = f"va{lo}_{hi}", f"vb{lo}_{hi}"
        r = f"c{lo}_{hi} / sqrt({va} * {vb})"
        # clamp rounding overshoot into [-1, 1]
        return f"CASE WHEN {va} > 0 AND {vb} > 0 THEN least(greatest({r}, -1.0D), 1.0D) END"

    rows = [
        {"column_1": _s(a), "column_2": _s(b), "correlation": corr(i, j)}
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    return _rows_of(df.selectExpr(*aggs), rows)


def top_correlations(matrix: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """The k strongest correlations between distinct columns, sign kept,
    undefined ones last, ties in column-list order."""
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    pairs = (
        matrix.withColumn("i1", F.element_at(order, F.col("column_1")))
        .withColumn("i2", F.element_at(order, F.col("column_2")))
        .filter(F.col("i1") < F.col("i2"))
    )
    top = pairs.orderBy(F.abs("correlation").desc_nulls_last(), "i1", "i2").limit(k)
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), "i1", "i2")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_1", "column_2", "correlation"
    )


def _quantile_stats(df: DataFrame, columns: list[str], probs: list[float]):
    """Exact quantiles plus each column's count, min and max, from the same passes."""
    summary: dict[str, dict] = {}
    q = exact_quantiles(df, columns, probs, summary=summary)
    row = {}
    for i, c in enumerate(columns):
        row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"] = summary[c]["n"], summary[c]["min"], summary[c]["max"]
    return row, q


def iqr_outliers(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Exact quartiles, IQR fences and the count and share of values beyond them."""
    row, q = _quantile_stats(df, columns, [0.25, 0.75])
    fences = {}
    for c in columns:
        q1, q3 = q[c]
        if q1 is None:
            fences[c] = (None, None, None, None, None)
        else:
            iqr = q3 - q1
            fences[c] = (q1, q3, iqr, q1 - k * iqr, q3 + k * iqr)
    aggs = []
    for i, c in enumerate(columns):
        v = _dbl_sql(c)
        lo_f, hi_f = fences[c][3], fences[c][4]
        out = f"count_if({v} < {_lit_sql(lo_f)} OR {v} > {_lit_sql(hi_f)})" if lo_f is not None else "CAST(0 AS BIGINT)"
        aggs += [f"count({v}) AS n{i}", f"{out} AS o{i}"]
    rows = []
    for i, c in enumerate(columns):
        q1, q3, iqr, lo_f, hi_f = fences[c]
        rows.append(
            {
                "column_name": _s(c),
                "min": _lit_sql(row[f"lo{i}"]),
                "max": _lit_sql(row[f"hi{i}"]),
                "q1": _lit_sql(q1),
                "q3": _lit_sql(q3),
                "iqr": _lit_sql(iqr),
                "lower_fence": _lit_sql(lo_f),
                "upper_fence": _lit_sql(hi_f),
                "outlier_count": f"CAST(o{i} AS BIGINT)",
                "outlier_percentage": _pct_sql(f"o{i}", f"n{i}"),
            }
        )
    return _rows_of(df.selectExpr(*aggs), rows)


def box_stats(df: DataFrame, columns: list[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the most extreme values inside the fences, and
    the counts of values beyond the whiskers."""
    _, q = _quantile_stats(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        v = _dbl_sql(c)
        q1, _, q3 = q[c]
        if q1 is None:
            aggs += [f"CAST(NULL AS DOUBLE) AS lw{i}", f"CAST(NULL AS DOUBLE) AS uw{i}"]
            continue
        lo_f, hi_f = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)
        aggs += [
            f"min(CASE WHEN {v} >= {_lit_sql(lo_f)} THEN {v} END) AS lw{i}",
            f"max(CASE WHEN {v} <= {_lit_sql(hi_f)} THEN {v} END) AS uw{i}",
        ]
    whiskers = df.selectExpr("count(1) AS _n", *aggs).first()
    aggs = []
    for i, c in enumerate(columns):
        v = _dbl_sql(c)
        lw, uw = whiskers[f"lw{i}"], whiskers[f"uw{i}"]
        low = f"count_if({v} < {_lit_sql(lw)})" if lw is not None else "CAST(0 AS BIGINT)"
        high = f"count_if({v} > {_lit_sql(uw)})" if uw is not None else "CAST(0 AS BIGINT)"
        aggs += [f"{low} AS l{i}", f"{high} AS h{i}"]
    rows = [
        {
            "column_name": _s(c),
            "q1": _lit_sql(q[c][0]),
            "median": _lit_sql(q[c][1]),
            "q3": _lit_sql(q[c][2]),
            "lower_whisker": _lit_sql(whiskers[f"lw{i}"]),
            "upper_whisker": _lit_sql(whiskers[f"uw{i}"]),
            "low_outliers": f"CAST(l{i} AS BIGINT)",
            "high_outliers": f"CAST(h{i} AS BIGINT)",
        }
        for i, c in enumerate(columns)
    ]
    return _rows_of(df.selectExpr("count(1) AS _n", *aggs), rows)


def histogram(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max, empty bins included.

    The last bin also holds the maximum; a constant column is widened by 0.5
    on each side; NULLs are not counted; a column without values has no rows.
    """
    row = df.selectExpr(
        *[f"min({_dbl_sql(c)}) AS lo{i}" for i, c in enumerate(columns)],
        *[f"max({_dbl_sql(c)}) AS hi{i}" for i, c in enumerate(columns)],
    ).first()
    ranges = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (lo, (hi - lo) / bins)
    if not ranges:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, bin_start double, bin_end double, count bigint"
        )
    names = list(ranges)

    lo_of = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(ranges[c][0]))])
    w_of = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(ranges[c][1]))])
    lo_c = F.element_at(lo_of, F.col("column_name"))
    w_c = F.element_at(w_of, F.col("column_name"))
    v = F.col("value")
    guess = F.floor((v - lo_c) / w_c)

    def edge(b):
        return lo_c + b.cast("double") * w_c

    # the quotient can land one bin off an edge in floating point; the
    # computed edges lo + b * w decide
    fixed = F.when(v < edge(guess), guess - 1).when(v >= edge(guess + 1), guess + 1).otherwise(guess)
    counts = (
        _melt(df, {c: _dbl_sql(c) for c in names})
        .filter(v.isNotNull())
        .select("column_name", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("column_name", "bin")
        .count()
    )
    grid = df.sparkSession.createDataFrame(
        [(c, b, ranges[c][0] + b * ranges[c][1], ranges[c][0] + (b + 1) * ranges[c][1]) for c in names for b in range(bins)],
        "column_name string, bin int, bin_start double, bin_end double",
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _first_values(
    df: DataFrame, filled: dict[str, int], order_by: str | None, examples: int, rows: int = 100
) -> dict[str, list[str]]:
    """The first `examples` non-NULL values of each column as text, in `order_by` order.

    The first `rows` rows of the order hold them for most columns. A column that has
    more values than were found there gets its own pass. Each pass keeps only its
    first rows in every task, so the table is never sorted.
    """

    key = F.col(_q(order_by)) if order_by else None

    def first(some: DataFrame, n: int) -> DataFrame:
        return some.orderBy(key.asc_nulls_first()).limit(n) if order_by else some.limit(n)

    head = df
    if order_by:
        # Only rows up to the last key that can be among the first are compared whole.
        last = first(df.select(key.alias("key")), rows).agg(F.max("key"))
        head = df.filter(key.isNull() | (key <= last.scalar()))
    texts = {c: f"CAST({_grouped_value(df, c)} AS STRING)" for c in filled}
    seen = first(head, rows).selectExpr(*[f"{v} AS v{i}" for i, v in enumerate(texts.values())]).collect()
    found = {}
    for i, (c, text) in enumerate(texts.items()):
        found[c] = [r[i] for r in seen if r[i] is not None][:examples]
        if len(found[c]) < min(examples, filled[c]):
            found[c] = [r[0] for r in first(df.filter(f"NOT {_missing_sql(df, c)}"), examples).selectExpr(text).collect()]
    return found


def data_dictionary(df: DataFrame, order_by: str | None = None, examples: int = 3) -> DataFrame:
    """Per column: type, fill counts, exact distinct count and the first
    `examples` non-NULL values as text in `order_by` order ("No data" if none)."""
    stats = null_profile(df)
    filled = {r["column_name"]: r["non_null_count"] for r in stats.collect()}
    firsts = _first_values(df, filled, order_by, examples)
    picked = df.sparkSession.createDataFrame(
        [(c, v or ["No data"]) for c, v in firsts.items()], "column_name string, example_values array<string>"
    )
    return (
        stats.join(distinct_counts(df, df.columns), "column_name")
        .join(picked, "column_name")
        .select(
            "column_name", "data_type", "non_null_count", "null_count", "null_percentage",
            "unique_values", "example_values",
        )
    )


def quality_score(df: DataFrame) -> DataFrame:
    """Share of filled cells: (1 - missing / all cells) * 100, NaN counted as missing."""
    ncols = len(df.columns)
    missing = " + ".join(f"count_if({_missing_sql(df, c)})" for c in df.columns) or "0"
    agg = df.selectExpr(f"count(1) * {ncols} AS total_cells", f"CAST({missing} AS BIGINT) AS missing_cells")
    return agg.selectExpr(
        "CAST(total_cells AS BIGINT) AS total_cells",
        "missing_cells",
        "bround((1.0D - try_divide(missing_cells, total_cells)) * 100.0, 2) AS data_quality_score",
    )


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct non-NULL values (NaN is NULL).

    Values go to typed long (column, value) forms with one sketch per column
    group: a single sketch buffer keeps the generated code small however many
    columns the table has, values are hashed in their own type (no text
    formatting), and partial sketches merge per column.
    """
    parts = [
        long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
        for long in _typed_long_forms(df, df.columns)
    ]
    est = parts[0]
    for p in parts[1:]:
        est = est.unionByName(p)
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles and 99th percentile; rank error at most n / accuracy."""
    aggs = []
    for i, c in enumerate(columns):
        v = _dbl_sql(c)
        aggs += [f"count({v}) AS n{i}", f"percentile_approx({v}, array(0.25D, 0.5D, 0.75D, 0.99D), {accuracy}) AS p{i}"]
    rows = [
        {"column_name": _s(c), "n": f"n{i}", "q1": f"p{i}[0]", "median": f"p{i}[1]", "q3": f"p{i}[2]", "p99": f"p{i}[3]"}
        for i, c in enumerate(columns)
    ]
    return _rows_of(df.selectExpr(*aggs), rows)


#: The month in the name of a monthly trip file.
FILE_MONTH = r"(?:tripdata|cab_trips)_(\d{4}-\d{2})"


def source_file_quality(
    df: DataFrame,
    source: str = "source_file",
    pickup: str = "tpep_pickup_datetime",
    month_pattern: str = FILE_MONTH,
) -> DataFrame:
    """Per arriving file: rows, repeats, missing cells, quality score and rows
    whose pickup month is earlier than the month in the file name.

    Rows are first collapsed into sets of equal rows with their copy count
    (map-side partial aggregation absorbs large groups of copies), then summed
    per file.
    """
    clean = nans_to_nulls(df)
    ncols = len(df.columns)
    sets = count_copies(clean)
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    file_month = F.regexp_extract(F.col(source), month_pattern, 1)
    late = (
        (file_month != "")
        & F.col(pickup).isNotNull()
        & (F.date_format(F.col(pickup), "yyyy-MM") < file_month)
    )
    per_file = sets.groupBy(source).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("_sets"),
        F.sum(F.col("copies") * nulls).alias("missing_cells"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late_rows"),
    )
    return per_file.select(
        source,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_sets")).cast("bigint").alias("duplicate_rows"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
        F.bround((F.lit(1.0) - F.col("missing_cells") / (F.col("rows") * ncols)) * 100.0, 2).alias(
            "data_quality_score"
        ),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def late_arrival_lag(trips: DataFrame, source: str = "source_file", pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows per file month and number of months from pickup to file month.

    Negative lags are pickups after the file's month. A file name without a
    month or a missing pickup gives a NULL lag.
    """
    month = F.nullif(F.regexp_extract(F.coalesce(F.col(source), F.lit("")), FILE_MONTH, 1), F.lit(""))
    since_year_0 = F.substring("file_month", 1, 4).cast("int") * 12 + F.substring("file_month", 6, 2).cast("int")
    lag = since_year_0 - F.year(pickup) * 12 - F.month(pickup)
    return (
        trips.select(month.alias("file_month"), pickup)
        .groupBy("file_month", lag.cast("int").alias("months_late"))
        .agg(F.count("*").alias("rows"))
        .orderBy("file_month", "months_late")
    )
