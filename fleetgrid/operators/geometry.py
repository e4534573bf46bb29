"""Table-level geometry jobs built from the column expressions: distances,
reprojection, point-to-segment distance and grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.geo import (haversine_m, mercator_x, mercator_y, segment_distance,
                                     wgs84_lat, wgs84_lon)
from fleetgrid.operators.grid import Extent, with_cells


def with_distance(df: DataFrame, a_lon: str, a_lat: str, b_lon: str, b_lat: str,
                  swap_axes: bool = False, out: str = "dist_m") -> DataFrame:
    """Adds the great-circle distance in metres between two positions of each row."""
    return df.withColumn(out, haversine_m(a_lon, a_lat, b_lon, b_lat, swap_axes))


def to_mercator(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Adds Web Mercator x and y in metres (null outside -90 < lat < 90)."""
    return df.withColumn("x", mercator_x(lon, lat)).withColumn("y", mercator_y(lon, lat))


def to_wgs84(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Adds lon and lat in degrees for Web Mercator x and y."""
    return df.withColumn("lon", wgs84_lon(x)).withColumn("lat", wgs84_lat(y))


def with_segment_distance(pairs: DataFrame, px: str = "x", py: str = "y", ax: str = "ax",
                          ay: str = "ay", bx: str = "bx", by: str = "by",
                          out: str = "dist_m") -> DataFrame:
    """Adds the planar distance from a point to a segment for each point-segment row."""
    return pairs.withColumn(out, segment_distance(px, py, ax, ay, bx, by))


def with_grid_cell(df: DataFrame, extent: Extent, n: int = 10, lon: str = "lon",
                   lat: str = "lat") -> DataFrame:
    """Adds cell_x, cell_y and cell_id of an n x n grid over ``extent``."""
    return with_cells(df, extent, n, lon, lat)
