"""Derived trip features, added one family per projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import schema as S
from tripflow.functions import categories as C
from tripflow.functions import geo, measures
from tripflow.functions import time as TM
from tripflow.operators.quantiles import exact_medians

TIME_FEATURES = [
    "year", "month", "day", "hour", "minute", "day_of_week", "day_name", "is_weekend",
    "time_period", "is_rush_hour", "quarter", "year_quarter", "year_month",
]
CATEGORY_FEATURES = [
    "distance_category", "distance_bin", "fare_category", "duration_category", "group_size_category",
]
MEASURE_FEATURES = [
    "fare_per_mile", "tip_percentage", "is_generous_tipper", "average_speed_mph",
    "fare_per_passenger", "straight_line_distance",
]


def add_time_features(df: DataFrame, pickup: str = S.PICKUP) -> DataFrame:
    """Calendar, weekday, period, rush-hour and quarter features of the pickup."""
    ts = F.col(pickup)
    return df.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
            "hour": F.hour(ts),
            "minute": F.minute(ts),
            "day_of_week": TM.weekday(ts),
            "day_name": TM.day_name(ts),
            "is_weekend": TM.is_weekend(ts),
            "time_period": TM.time_period(F.hour(ts)),
            "is_rush_hour": TM.is_rush_hour(ts),
            "quarter": F.quarter(ts),
            "year_quarter": TM.year_quarter(ts),
            "year_month": TM.year_month(ts),
        }
    )


def add_category_features(df: DataFrame) -> DataFrame:
    """Distance, distance-bin, fare, duration and group-size categories."""
    return df.withColumns(
        {
            "distance_category": C.distance_category(F.col(S.DISTANCE)),
            "distance_bin": C.distance_bin(F.col(S.DISTANCE)),
            "fare_category": C.fare_category(F.col(S.FARE)),
            "duration_category": C.duration_category(F.col(S.DURATION)),
            "group_size_category": C.group_size_category(F.col(S.PASSENGERS)),
        }
    )


def add_measure_features(df: DataFrame) -> DataFrame:
    """Fare per mile, tip percentage, generous flag, speed, fare per passenger
    and straight-line distance.

    A zero distance has no fare per mile; it takes the exact median of the
    ratio over the rows with a positive distance.
    """
    ratio = measures.fare_per_mile_ratio(F.col(S.FARE), F.col(S.DISTANCE))
    with_ratio = df.withColumn("fare_per_mile", ratio)
    median = exact_medians(with_ratio, ["fare_per_mile"])["fare_per_mile"]
    tip_pct = measures.tip_percentage(F.col(S.TIP), F.col(S.FARE))
    return with_ratio.withColumns(
        {
            "fare_per_mile": F.coalesce(F.col("fare_per_mile"), F.lit(median).cast("double")),
            "tip_percentage": tip_pct,
        }
    ).withColumns(
        {
            "is_generous_tipper": measures.is_generous_tipper(F.col("tip_percentage")),
            "average_speed_mph": measures.average_speed_mph(F.col(S.DISTANCE), F.col(S.DURATION)),
            "fare_per_passenger": measures.fare_per_passenger(F.col(S.FARE), F.col(S.PASSENGERS)),
            "straight_line_distance": geo.straight_line_distance(
                F.col(S.PICKUP_LAT), F.col(S.PICKUP_LON), F.col(S.DROPOFF_LAT), F.col(S.DROPOFF_LON)
            ),
        }
    )


def observed_levels(df: DataFrame, categories: list[str], drop_first: bool = True) -> dict[str, list[str]]:
    """The levels present in each category column, sorted, without the
    alphabetically first one when `drop_first`. One aggregate of distinct
    sets; category columns hold a handful of labels, so the sets are small."""
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categories]).first()
    return {c: list(row[c])[1 if drop_first else 0:] for c in categories}


def one_hot(df: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Boolean `<category>_<level>` indicators.

    With fixed `levels` (the default set keeps the schema independent of the
    data); `levels=None` encodes the levels observed in the data instead,
    without each category's alphabetically first level. A NULL category
    gives false everywhere.
    """
    if levels is None:
        levels = observed_levels(df, list(S.ONE_HOT_LEVELS))
    return df.withColumns(
        {
            f"{cat}_{level}": F.coalesce(F.col(cat) == F.lit(level), F.lit(False))
            for cat, lv in levels.items()
            for level in lv
        }
    )


def one_hot_columns(levels: dict[str, list[str]] = S.ONE_HOT_LEVELS) -> list[str]:
    return [f"{cat}_{level}" for cat, lv in levels.items() for level in lv]


def processed_trips(cleaned: DataFrame) -> DataFrame:
    """The 54-column processed table: cleaned trips, time, category and
    measure features, then the indicator columns."""
    out = add_time_features(cleaned)
    out = add_category_features(out)
    out = add_measure_features(out)
    out = one_hot(out, S.ONE_HOT_LEVELS)
    return out.select(
        *cleaned.columns, *TIME_FEATURES, *CATEGORY_FEATURES, *MEASURE_FEATURES, *one_hot_columns()
    )


def select_model_columns(df: DataFrame, features=S.MODEL_FEATURES, label: str = S.MODEL_LABEL) -> DataFrame:
    """Keeps whichever model features exist, in order, then the label."""
    return df.select(*[c for c in features if c in df.columns], label)


def select_feature_group(df: DataFrame, group: str) -> DataFrame:
    """Columns of one feature family: time, distance, fare or encoded."""
    matchers = {
        "time": lambda c: c in TIME_FEATURES,
        "distance": lambda c: "distance" in c or "speed" in c,
        "fare": lambda c: "fare" in c or "tip" in c,
        "encoded": lambda c: any(c.startswith(f"{cat}_") for cat in S.ONE_HOT_LEVELS),
    }
    pick = matchers[group]
    return df.select(*[c for c in df.columns if pick(c)])
