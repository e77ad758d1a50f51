"""Calendar features of a wall-clock pickup time (timestamp without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schema import RUSH_HOURS


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Elapsed minutes from pickup to dropoff, fraction kept (negative when reversed)."""
    # Subtracting wall-clock times leaves the session's time zone out of it.
    return (dropoff - pickup).cast("interval second").cast("decimal(20, 6)").cast("double") / F.lit(60.0)


def weekday(ts: Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(ts)


def day_name(ts: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0; NULL for a NULL time."""
    return (F.weekday(ts) >= 5).cast("int")


def is_rush_hour(ts: Column, hours: list[int] = RUSH_HOURS) -> Column:
    """1 in the rush hours of a weekday (Monday to Friday), else 0."""
    return (F.hour(ts).isin(hours) & (F.weekday(ts) < 5)).cast("int")


def time_period(hour: Column) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, else Night; NULL stays NULL."""
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when((hour >= 5) & (hour <= 11), "Morning")
        .when((hour >= 12) & (hour <= 16), "Afternoon")
        .when((hour >= 17) & (hour <= 20), "Evening")
        .otherwise("Night")
    )


def year_quarter(ts: Column) -> Column:
    """Period key such as 2024_Q1."""
    return F.format_string("%d_Q%d", F.year(ts), F.quarter(ts))


def year_month(ts: Column) -> Column:
    """Period key such as 2024-01."""
    return F.date_format(ts, "yyyy-MM")


def hour_start(ts: Column) -> Column:
    """The wall-clock time truncated to its whole hour, still without zone.

    `date_trunc` would return a zoned timestamp, so the hour is rebuilt from
    its calendar parts instead.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
