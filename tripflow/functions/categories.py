"""Category labels for trip measures.

All category rules here are upper-bound chains: a value takes the first
label whose inclusive upper bound it does not exceed, and the last label
above that. A NULL input gives a NULL label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds and labels of each category rule.
DISTANCE_CATEGORY_BOUNDS = [(1.0, "Short"), (5.0, "Medium"), (15.0, "Long")]
DISTANCE_CATEGORY_TOP = "Very_Long"
FARE_CATEGORY_BOUNDS = [(10.0, "Budget"), (25.0, "Standard"), (50.0, "Premium")]
FARE_CATEGORY_TOP = "Luxury"
DURATION_CATEGORY_BOUNDS = [(10.0, "Quick"), (30.0, "Normal"), (60.0, "Long")]
DURATION_CATEGORY_TOP = "Very_Long"
# Right-closed distance bins (0, 1], (1, 3], (3, 5], (5, 10], then above 10.
DISTANCE_BIN_EDGES = [0.0, 1.0, 3.0, 5.0, 10.0]


def upper_bound_labels(value: Column, bounds: list[tuple[float, str]], top: str) -> Column:
    """Label of the first inclusive upper bound that `value` does not exceed."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in bounds:
        expr = expr.when(value <= bound, label)
    return expr.otherwise(top)


def distance_category(miles: Column) -> Column:
    """Short up to 1 mile, Medium up to 5, Long up to 15, else Very_Long."""
    return upper_bound_labels(miles, DISTANCE_CATEGORY_BOUNDS, DISTANCE_CATEGORY_TOP)


def fare_category(fare: Column) -> Column:
    """Budget up to $10, Standard up to $25, Premium up to $50, else Luxury."""
    return upper_bound_labels(fare, FARE_CATEGORY_BOUNDS, FARE_CATEGORY_TOP)


def duration_category(minutes: Column) -> Column:
    """Quick up to 10 minutes, Normal up to 30, Long up to 60, else Very_Long."""
    return upper_bound_labels(minutes, DURATION_CATEGORY_BOUNDS, DURATION_CATEGORY_TOP)


def distance_bin(miles: Column, edges: list[float] = DISTANCE_BIN_EDGES) -> Column:
    """Right-closed bins named `lo-hi`, the top one `hi+`; NULL at or below the first edge."""
    expr = F.when(miles.isNull() | (miles <= edges[0]), F.lit(None).cast("string"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(miles <= hi, f"{lo:g}-{hi:g}")
    return expr.otherwise(f"{edges[-1]:g}+")


def group_size_category(passengers: Column) -> Column:
    """Solo for exactly 1, Couple for exactly 2, other values up to 4 Small_Group, else Large_Group."""
    return (
        F.when(passengers.isNull(), F.lit(None).cast("string"))
        .when(passengers == 1, "Solo")
        .when(passengers == 2, "Couple")
        .when(passengers <= 4, "Small_Group")
        .otherwise("Large_Group")
    )
