"""A synthetic trip table for running the jobs when no input exists.

Rows are generated on executors from `spark.range`, so the table can be as
large as the cluster allows: a pickup every 5 minutes from 2023-01-01,
15-minute trips, 1 to 5 passengers (probabilities .5, .3, .1, .05, .05),
exponential distances with mean 2.5 miles, uniform positions in the city box,
fares from 5 to 50, tips from 0 to 15 and a total of fare, tip and a 0.5 to 3
surcharge. Every draw is a hash of the seed, the row and the field, so the
same seed gives the same table on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schema as S

START = "2023-01-01 00:00:00"


def _uniform(seed: int, field: int) -> Column:
    """A uniform draw in [0, 1) from a hash of seed, row id and field."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col("id"))
    return (F.abs(h % F.lit(1 << 40)).cast("double")) / F.lit(float(1 << 40))


def generate_trips(spark: SparkSession, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A trip table of `n` rows with the raw trip columns."""
    start = F.lit(START).cast("timestamp_ntz")
    pickup = F.timestamp_add("MINUTE", F.col("id") * 5, start)
    u_pass = _uniform(seed, 1)
    passengers = (
        F.when(u_pass < 0.5, 1).when(u_pass < 0.8, 2).when(u_pass < 0.9, 3).when(u_pass < 0.95, 4).otherwise(5)
    )
    fare = F.lit(5.0) + _uniform(seed, 7) * 45.0
    tip = _uniform(seed, 8) * 15.0
    return spark.range(n).select(
        F.col("id").alias("trip_id"),
        F.lit(None).cast("int").alias("VendorID"),
        pickup.alias(S.PICKUP),
        F.timestamp_add("MINUTE", F.lit(15), pickup).alias(S.DROPOFF),
        passengers.cast("int").alias(S.PASSENGERS),
        (F.lit(-2.5) * F.log(F.lit(1.0) - _uniform(seed, 2))).alias(S.DISTANCE),
        (F.lit(-74.05) + _uniform(seed, 3) * 0.30).alias(S.PICKUP_LON),
        (F.lit(40.63) + _uniform(seed, 4) * 0.22).alias(S.PICKUP_LAT),
        (F.lit(-74.05) + _uniform(seed, 5) * 0.30).alias(S.DROPOFF_LON),
        (F.lit(40.63) + _uniform(seed, 6) * 0.22).alias(S.DROPOFF_LAT),
        fare.alias(S.FARE),
        tip.alias(S.TIP),
        (fare + tip + F.lit(0.5) + _uniform(seed, 9) * 2.5).alias(S.TOTAL),
        F.lit("synthetic").alias(S.SOURCE_FILE),
    )
