"""Per-trip ratios. Division never throws: an undefined ratio is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fare_per_mile_ratio(fare: Column, miles: Column) -> Column:
    """Fare over distance; NULL where the distance is not above 0.

    The cleaning jobs then fill those gaps with the median ratio.
    """
    return F.when(miles > 0, F.try_divide(fare, miles))


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Tip over fare times 100.

    A zero fare gives 0 when the tip is 0 and signed infinity otherwise,
    like floating-point division; a missing input gives 0.
    """
    inf = F.lit(float("inf"))
    on_zero_fare = (
        F.when(tip > 0, inf).when(tip < 0, -inf).otherwise(F.lit(0.0))
    )
    return (
        F.when(tip.isNull() | fare.isNull(), F.lit(0.0))
        .when(fare == 0, on_zero_fare)
        .otherwise(F.try_divide(tip, fare) * 100.0)
    )


def is_generous_tipper(pct: Column, threshold: float = 20.0) -> Column:
    """1 when the tip percentage is strictly above the threshold, infinity included."""
    return F.when(pct > threshold, 1).otherwise(0).cast("int")


def average_speed_mph(miles: Column, minutes: Column) -> Column:
    """Distance over hours; NULL when the duration is not above 0."""
    return F.when(minutes > 0, F.try_divide(miles, minutes / 60.0))


def fare_per_passenger(fare: Column, passengers: Column) -> Column:
    """Fare over passenger count; NULL for zero passengers."""
    return F.try_divide(fare, passengers)
