"""Column expressions: each function maps Columns to a Column and stays JVM-side."""

from tripflow.functions.categories import (
    distance_bin,
    distance_category,
    duration_category,
    fare_category,
    group_size_category,
    upper_bound_labels,
)
from tripflow.functions.geo import grid_cell, straight_line_distance
from tripflow.functions.hashing import hash_bucket, hashed_split
from tripflow.functions.measures import (
    average_speed_mph,
    fare_per_mile_ratio,
    fare_per_passenger,
    is_generous_tipper,
    tip_percentage,
)
from tripflow.functions.missing import is_missing, nan_to_null, nans_to_nulls
from tripflow.functions.time import (
    day_name,
    hour_start,
    is_rush_hour,
    is_weekend,
    time_period,
    trip_duration_minutes,
    weekday,
    year_month,
    year_quarter,
)

__all__ = [
    "average_speed_mph", "day_name", "distance_bin", "distance_category",
    "duration_category", "fare_category", "fare_per_mile_ratio", "fare_per_passenger",
    "grid_cell", "group_size_category", "hash_bucket", "hashed_split", "hour_start",
    "is_generous_tipper", "is_missing", "is_rush_hour", "is_weekend", "nan_to_null",
    "nans_to_nulls", "straight_line_distance", "time_period", "tip_percentage",
    "trip_duration_minutes", "upper_bound_labels", "weekday", "year_month", "year_quarter",
]
