"""Coordinates: grid cells and the planar straight-line distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_DEGREE = 111.0


def grid_cell(degrees: Column, cells_per_degree: int = 100) -> Column:
    """Integer cell index of a coordinate: floor(degrees * cells_per_degree)."""
    return F.floor(degrees * F.lit(float(cells_per_degree))).cast("bigint")


def straight_line_distance(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Planar distance in km: sqrt(dlat^2 + dlon^2) * 111, with no latitude correction."""
    dlat = lat2 - lat1
    dlon = lon2 - lon1
    return F.sqrt(dlat * dlat + dlon * dlon) * F.lit(KM_PER_DEGREE)
