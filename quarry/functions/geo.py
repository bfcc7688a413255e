"""Geographic column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inner edges of the five equal longitude bands, west to east.
LONGITUDE_BAND_EDGES = (-108.0, -36.0, 36.0, 108.0)


def longitude_band(lon: Column) -> Column:
    """'area 1' .. 'area 5' for five left-closed bands of longitude; NULL stays NULL.

    Band 5 also holds 180.
    """
    e1, e2, e3, e4 = LONGITUDE_BAND_EDGES
    return (
        F.when(lon.isNull(), F.lit(None).cast("string"))
        .when(lon < e1, "area 1")
        .when(lon < e2, "area 2")
        .when(lon < e3, "area 3")
        .when(lon < e4, "area 4")
        .otherwise("area 5")
    )


def in_box(lon: Column, lat: Column, west: float, south: float, east: float, north: float) -> Column:
    """True when the point lies inside the box, edges included; NULL coordinates give false."""
    inside = lon.between(west, east) & lat.between(south, north)
    return F.coalesce(inside, F.lit(False))
