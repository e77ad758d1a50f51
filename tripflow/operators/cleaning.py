"""Cleaning of raw trips and of the model table.

The trip cleaning runs, in this order: drop exact repeats, drop rows missing a
critical value, fill numeric gaps with exact medians (taken before any range
rule), apply the fare, passenger and distance ranges, derive the trip duration
and keep positive durations up to five hours. The order matters: medians taken
after the range rules would differ.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import schema as S
from tripflow.functions.missing import missing_sql, nans_to_nulls
from tripflow.functions.sqltext import double_literal, quote
from tripflow.functions.time import trip_duration_minutes
from tripflow.operators.quantiles import exact_medians
from tripflow.sources.storage import stage


@dataclass(frozen=True)
class RangeRule:
    """Keep rows whose column lies within [lo, hi] (either bound optional)."""

    name: str
    column: str
    lo: float | None = None
    hi: float | None = None
    lo_open: bool = False

    def keeps_sql(self) -> str:
        c = quote(self.column)
        parts = [f"{c} IS NOT NULL"]
        if self.lo is not None:
            parts.append(f"{c} {'>' if self.lo_open else '>='} {double_literal(self.lo)}")
        if self.hi is not None:
            parts.append(f"{c} <= {double_literal(self.hi)}")
        return "(" + " AND ".join(parts) + ")"

    def keeps(self) -> Column:
        return F.expr(self.keeps_sql())


@dataclass(frozen=True)
class TripCleaningRules:
    """Parameters of the trip cleaning; the defaults are the batch job's."""

    critical: tuple[str, ...] = tuple(S.CRITICAL_COLUMNS)
    impute: tuple[str, ...] = tuple(S.IMPUTED_COLUMNS)
    ranges: tuple[RangeRule, ...] = field(
        default_factory=lambda: (
            RangeRule("fare_range", S.FARE, *S.FARE_RANGE),
            RangeRule("passenger_range", S.PASSENGERS, *S.PASSENGER_RANGE),
            RangeRule("distance_range", S.DISTANCE, *S.DISTANCE_RANGE),
        )
    )
    duration: RangeRule = RangeRule(
        "duration_range", S.DURATION, 0.0, S.MAX_DURATION_MINUTES, lo_open=True
    )


DEFAULT_RULES = TripCleaningRules()


def parse_timestamps(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parses text columns that hold times into wall-clock timestamps.

    By default the columns are the text columns whose name contains
    `datetime`, `pickup` or `dropoff`. Those that the name doesn't call a time
    or date, such as `pickup_zone`, stay as they are unless some value is one.
    An unparsable value of a parsed column becomes NULL (and the critical-value
    rule then drops the row).
    """
    if columns is None:
        columns = [
            f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType)
            and any(k in f.name.lower() for k in ("datetime", "pickup", "dropoff"))
        ]
        unsure = [c for c in columns if not any(k in c.lower() for k in ("time", "date"))]
        if unsure:
            parsed = df.agg(*[F.count(_as_time(c)).alias(str(i)) for i, c in enumerate(unsure)]).first()
            columns = [c for c in columns if c not in unsure or parsed[str(unsure.index(c))]]
    return df.withColumns({c: _as_time(c) for c in columns}) if columns else df


def _as_time(column: str) -> Column:
    return F.trim(F.col(quote(column))).try_cast("timestamp_ntz")


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Converts columns to double; values that are not numbers become NULL."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns if c in df.columns})


def cast_features(df: DataFrame, label: str = S.MODEL_LABEL) -> DataFrame:
    """Casts every column except the label to double, in one projection."""
    return df.withColumns({c: F.col(c).cast("double") for c in df.columns if c != label})


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (NULL equals NULL).

    Planned as a hash aggregate on all columns with a map-side partial step,
    so a large group of copies collapses before the shuffle.
    """
    return df.dropDuplicates()


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per set of equal rows with the number of input rows in it."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def merge_missing(sets: DataFrame, name: str = "copies") -> DataFrame:
    """Sets of rows with their copies, from `count_copies`, put together where they
    are equal once NaN is read as NULL. Sets without NaN are not grouped again."""
    tests = [f"isnan({quote(f.name)})" for f in sets.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not tests or not sets.selectExpr(f"count_if({' OR '.join(tests)})").first()[0]:
        return sets
    keys = [quote(c) for c in sets.columns if c != name]
    return stage(nans_to_nulls(sets).groupBy(*keys).agg(F.sum(name).alias(name)), "copies")


def drop_missing_critical(df: DataFrame, columns=S.CRITICAL_COLUMNS) -> DataFrame:
    """Drops rows missing any critical value (NULL, or NaN in a floating column)."""
    tests = [missing_sql(df, c) for c in columns if c in df.columns]
    return df.filter(f"NOT ({' OR '.join(tests)})") if tests else df


def drop_missing_any(df: DataFrame) -> DataFrame:
    """Drops rows with NULL or NaN in any column."""
    return df.na.drop(how="any")


def filter_positive_fare(df: DataFrame, column: str = S.FARE) -> DataFrame:
    """Keeps rows with a fare above 0."""
    return df.filter(F.col(column) > 0)


def impute_with(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fills gaps with the given values; the filled columns become double.

    The fill values are literals, so the fill stays inside one projection and
    needs no join.
    """
    exprs = [
        f"coalesce(CAST({quote(c)} AS DOUBLE), {double_literal(medians[c])}) AS {quote(c)}"
        if c in medians
        else quote(c)
        for c in df.columns
    ]
    return df.selectExpr(*exprs)


def impute_median(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fills gaps in each numeric column with its exact median (NaN counts as
    a gap); the filled columns become double."""
    from tripflow.operators.profiling import numeric_columns

    columns = columns or numeric_columns(df)
    return impute_with(df, exact_medians(df, columns))


def filter_fare_range(df: DataFrame, lo: float = S.FARE_RANGE[0], hi: float = S.FARE_RANGE[1]) -> DataFrame:
    """Keeps lo <= fare_amount <= hi."""
    return df.filter(RangeRule("fare_range", S.FARE, lo, hi).keeps())


def filter_passenger_range(
    df: DataFrame, lo: float = S.PASSENGER_RANGE[0], hi: float = S.PASSENGER_RANGE[1]
) -> DataFrame:
    """Keeps lo <= passenger_count <= hi."""
    return df.filter(RangeRule("passenger_range", S.PASSENGERS, lo, hi).keeps())


def filter_distance_range(
    df: DataFrame, lo: float = S.DISTANCE_RANGE[0], hi: float = S.DISTANCE_RANGE[1]
) -> DataFrame:
    """Keeps lo <= trip_distance <= hi."""
    return df.filter(RangeRule("distance_range", S.DISTANCE, lo, hi).keeps())


def filter_duration_range(df: DataFrame, hi: float = S.MAX_DURATION_MINUTES) -> DataFrame:
    """Keeps 0 < trip_duration_minutes <= hi (the lower bound is open)."""
    return df.filter(RangeRule("duration_range", S.DURATION, 0.0, hi, lo_open=True).keeps())


def with_trip_duration(df: DataFrame, pickup=S.PICKUP, dropoff=S.DROPOFF) -> DataFrame:
    """Adds trip_duration_minutes: elapsed seconds / 60, fraction kept."""
    return df.select("*", trip_duration_minutes(F.col(quote(pickup)), F.col(quote(dropoff))).alias(S.DURATION))


@dataclass
class TripSets:
    """The sets of equal raw trips, stored for all steps that need them."""

    exact: DataFrame  # with copies; NaN and NULL differ
    copies: DataFrame  # with copies; NaN is read as NULL
    medians: dict[str, float | None]  # of the distinct trips with all critical values


def trip_sets(trips: DataFrame, rules: TripCleaningRules = DEFAULT_RULES) -> TripSets:
    """Groups whole trips once, for counting repeats, the audit and the cleaning."""
    exact = stage(count_copies(trips), "copies")
    copies = merge_missing(exact)
    return TripSets(exact, copies, _copies_medians(copies, rules))


def _copies_medians(copies: DataFrame, rules: TripCleaningRules) -> dict[str, float | None]:
    return exact_medians(drop_missing_critical(copies, rules.critical), [c for c in rules.impute if c in copies.columns])


@dataclass
class CleaningStages:
    """The intermediate tables of one trip cleaning run."""

    deduplicated: DataFrame  # after repeats are dropped (NaN already NULL)
    complete: DataFrame  # after rows missing a critical value are dropped
    medians: dict[str, float | None]
    cleaned: DataFrame


def materialized(df: DataFrame, how: str) -> DataFrame:
    """Keeps a table that several passes read.

    "stage" writes it as Parquet under the shared folder, so that later passes
    read only their columns; "checkpoint" writes whole rows to the session's
    checkpoint folder; "none" leaves the plan as it is.
    """
    if how == "stage":
        return stage(df, "cleaning")
    if how == "checkpoint":
        return df.checkpoint(eager=True)
    if how == "none":
        return df
    raise ValueError(f"unknown materialization {how!r}")


def clean_trip_stages(
    trips: DataFrame,
    rules: TripCleaningRules = DEFAULT_RULES,
    materialize: str = "stage",
) -> CleaningStages:
    """Runs the trip cleaning and keeps its intermediate tables.

    The table left after the critical drop is read several times (median
    narrowing, then the final filters), so it is materialized once (see
    `materialized`).
    """
    return clean_distinct_stages(drop_duplicates(nans_to_nulls(trips)), rules, materialize)


def clean_distinct_stages(
    deduplicated: DataFrame,
    rules: TripCleaningRules = DEFAULT_RULES,
    materialize: str = "stage",
    medians: dict[str, float | None] | None = None,
) -> CleaningStages:
    """The trip cleaning of rows without repeats and without NaN. Medians that are
    known already need no passes."""
    complete = materialized(drop_missing_critical(deduplicated, rules.critical), materialize)
    if medians is None:
        medians = exact_medians(complete, [c for c in rules.impute if c in complete.columns])
    out = impute_with(complete, medians)
    present = [r.keeps_sql() for r in rules.ranges if r.column in out.columns]
    if present:
        out = out.filter(" AND ".join(present))
    out = with_trip_duration(out).filter(rules.duration.keeps_sql())
    return CleaningStages(deduplicated, complete, medians, out)


def clean_trips(
    trips: DataFrame, rules: TripCleaningRules = DEFAULT_RULES, materialize: str = "stage", sets: TripSets | None = None
) -> DataFrame:
    """Raw trip records to the cleaned trip table: all input columns, the ten
    imputed ones as double, then `trip_duration_minutes`. `sets` are those of
    `trips`, when a caller has them stored."""
    if sets:
        return clean_distinct_stages(sets.copies.select(*trips.columns), rules, "none", sets.medians).cleaned
    return clean_trip_stages(trips, rules, materialize).cleaned


def clean_model_rows(rows: DataFrame, label: str = S.MODEL_LABEL) -> DataFrame:
    """The model-table cleaning of every training job: drop rows with any
    missing value (NaN included), then keep positive fares. Repeated lines stay."""
    return filter_positive_fare(drop_missing_any(nans_to_nulls(rows)), label)


def _tag_first_failure(trips: DataFrame, rules: TripCleaningRules, keep: list[str] = (), sets: TripSets | None = None):
    """Each set of equal rows with its copy count, the kept raw columns and
    the order number of the first rule that removes it (0 when it survives).

    Returns the tagged table, the rule names in order and the count of rules.
    """
    # The only shuffle of whole rows; the medians are taken from its result.
    copies = sets.copies if sets else stage(count_copies(nans_to_nulls(trips)), "copies")
    medians = sets.medians if sets else _copies_medians(copies, rules)
    tests = [f"{quote(c)} IS NULL" for c in rules.critical if c in trips.columns]
    critical = " OR ".join(tests) if tests else "false"
    raw_keys = [f"{quote(k)} AS {quote('_key_' + k)}" for k in keep]
    imputed = impute_with(copies.selectExpr("*", f"({critical}) AS _critical", *raw_keys), medians)
    imputed = with_trip_duration(imputed)
    first_failure = F.when(F.col("_critical"), F.lit(2))
    order = 3
    for rule in [r for r in rules.ranges if r.column in trips.columns] + [rules.duration]:
        first_failure = first_failure.when(~rule.keeps(), F.lit(order))
        order += 1
    names = ["duplicates", "missing_critical"] + [
        r.name for r in rules.ranges if r.column in trips.columns
    ] + [rules.duration.name]
    tagged = imputed.select(
        *[F.col(f"_key_{k}").alias(k) for k in keep],
        F.col("copies"),
        first_failure.otherwise(F.lit(0)).alias("fail"),
    )
    return tagged, names, order


def cleaning_audit(
    trips: DataFrame, rules: TripCleaningRules = DEFAULT_RULES, sets: TripSets | None = None
) -> DataFrame:
    """Rows entering, removed by and left after each cleaning rule, in order.

    Every deduplicated row is tagged with the first rule that removes it, so
    all rules are counted by a single aggregation after the repeat count.
    """
    tagged, names, order = _tag_first_failure(trips, rules, sets=sets)
    agg = tagged.agg(
        F.sum("copies").alias("total"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_if(F.col("fail") == i).alias(f"f{i}") for i in range(2, order)],
    )
    removed = [F.coalesce(F.col("total"), F.lit(0)) - F.col("distinct_rows")] + [
        F.col(f"f{i}") for i in range(2, order)
    ]
    steps = []
    left = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    for i, (name, rem) in enumerate(zip(names, removed), start=1):
        after = left - rem
        steps.append(
            F.struct(
                F.lit(i).alias("step_order"),
                F.lit(name).alias("rule"),
                left.alias("rows_before"),
                rem.cast("bigint").alias("rows_removed"),
                after.cast("bigint").alias("rows_after"),
            )
        )
        left = after
    total = F.coalesce(F.col("total"), F.lit(0))
    return (
        agg.select(F.inline(F.array(*steps)), total.alias("_total"))
        .withColumn(
            "retained_percentage",
            F.bround(F.try_divide(F.col("rows_after") * 100.0, F.col("_total")), 2),
        )
        .drop("_total")
        .withColumn("step_order", F.col("step_order").cast("int"))
    )


def cleaning_audit_by(trips: DataFrame, key: str, rules: TripCleaningRules = DEFAULT_RULES) -> DataFrame:
    """The cleaning audit per value of a raw column (a NULL value is its own
    group): rows, repeats, rows removed by each later rule, rows kept and the
    share kept. Rows are grouped by their raw value, before any gap filling.

    One grouped aggregation after the repeat count; a key holding a third of
    all rows is summed inside each task first.
    """
    tagged, names, order = _tag_first_failure(trips, rules, keep=[key])
    agg = tagged.groupBy(key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("_sets"),
        *[F.count_if(F.col("fail") == i).alias(f"removed_{names[i - 1]}") for i in range(2, order)],
        F.count_if(F.col("fail") == 0).alias("clean_rows"),
    )
    return agg.select(
        key,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_sets")).cast("bigint").alias("duplicate_rows"),
        *[F.col(f"removed_{n}").cast("bigint").alias(f"removed_{n}") for n in names[1:]],
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        F.bround(F.col("clean_rows") * 100.0 / F.col("rows"), 2).alias("retained_percentage"),
    ).orderBy(F.col(key).asc_nulls_first())
