"""Row filters over fix tables: plan lookup, rectangle and circle range queries.

All predicates are plain column comparisons, so Catalyst pushes them into the
Parquet scan (row-group statistics skip data). The circle query adds a
conservative bounding box in front of the trigonometric test because a
distance predicate by itself cannot be pushed down.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.geo import EARTH_RADIUS_M, haversine_m


def filter_by_plan(df: DataFrame, plan_no: str, col: str = "plan_no") -> DataFrame:
    """Rows whose plan number equals ``plan_no`` exactly (case and spaces count)."""
    return df.filter(F.col(col) == F.lit(plan_no))


def in_box(lon: Column, lat: Column, lon_min: float, lon_max: float,
           lat_min: float, lat_max: float) -> Column:
    """Inclusive box test; null positions never qualify, reversed bounds match nothing."""
    return (lon >= lon_min) & (lon <= lon_max) & (lat >= lat_min) & (lat <= lat_max)


def range_rect(df: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float,
               lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows inside the box, all four edges inclusive, with no wrap at 180 degrees."""
    return df.filter(in_box(F.col(lon), F.col(lat), lon_min, lon_max, lat_min, lat_max))


def _out_of_range(lon: Column, lat: Column) -> Column:
    """Positions beyond the degree range: the distance formulas wrap them round the globe."""
    return (lon < -180) | (lon > 180) | (lat < -90) | (lat > 90)


def circle_prefilter(center_lon: float, center_lat: float, radius_m: float,
                     lon: Column, lat: Column) -> Column | None:
    """A box that contains every position closer than ``radius_m`` to the centre.

    Padded by 0.1% plus a metre so that rounding never cuts off a qualifying row.
    Positions out of degree range always pass. Returns None when the circle covers
    half the globe; circles over a pole or across 180 degrees are bounded by latitude only.
    """
    delta = (radius_m * 1.001 + 1.0) / EARTH_RADIUS_M
    if delta >= math.pi / 2:
        return None
    dlat = math.degrees(delta)
    lat_lo, lat_hi = center_lat - dlat, center_lat + dlat
    box = (lat >= lat_lo) & (lat <= lat_hi)
    if lat_lo > -90 and lat_hi < 90:
        # Widest longitude span at the latitude of the circle's edge nearest a pole.
        s = math.sin(delta) / math.cos(math.radians(max(abs(lat_lo), abs(lat_hi))))
        if s < 1:
            dlon = math.degrees(math.asin(s)) * 1.001 + 1e-6
            lon_lo, lon_hi = center_lon - dlon, center_lon + dlon
            if lon_lo >= -180 and lon_hi <= 180:
                box = box & (lon >= lon_lo) & (lon <= lon_hi)
    return box | _out_of_range(lon, lat)


def swapped_prefilter(center_lon: float, center_lat: float, radius_m: float,
                      lon: Column, lat: Column) -> Column | None:
    """A box that contains every position whose axis-swapped distance is below ``radius_m``.

    There longitude plays latitude, so the poles lie at 90 degrees east and west.
    Beyond a pole the far side of the other axis is near too, which positions in
    degree range cannot reach; those out of range always pass. Returns None when
    the region touches a pole or the end of an axis.
    """
    delta = (radius_m * 1.001 + 1.0) / EARTH_RADIUS_M
    from_pole = math.radians(abs(abs(center_lon) - 90)) - delta
    if from_pole <= 0 or math.sin(delta / 2) >= math.sin(from_pole):
        return None
    dlon = math.degrees(delta)
    dlat = math.degrees(2 * math.asin(math.sin(delta / 2) / math.sin(from_pole))) * 1.001 + 1e-6
    if abs(center_lon) + dlon >= 180 or abs(center_lat) + dlat >= 90:
        return None
    return (in_box(lon, lat, center_lon - dlon, center_lon + dlon, center_lat - dlat, center_lat + dlat)
            | _out_of_range(lon, lat))


def range_circle(df: DataFrame, center_lon: float, center_lat: float, radius_m: float,
                 swap_axes: bool = False, lon: str = "lon", lat: str = "lat",
                 dist_col: str | None = "dist_m") -> DataFrame:
    """Rows strictly closer than ``radius_m`` metres to the centre.

    ``swap_axes=True`` uses the legacy distance in which longitude and latitude
    trade roles; its region is an ellipse with a bounding box of its own.
    When ``dist_col`` is given the distance is kept in that column.
    """
    lon_c, lat_c = F.col(lon), F.col(lat)
    prefilter = swapped_prefilter if swap_axes else circle_prefilter
    box = prefilter(center_lon, center_lat, radius_m, lon_c, lat_c)
    if box is not None:
        df = df.filter(box)
    dist = haversine_m(F.lit(center_lon), F.lit(center_lat), lon_c, lat_c, swap_axes=swap_axes)
    name = dist_col or "_dist_m"
    out = df.withColumn(name, dist).filter(F.col(name) < F.lit(float(radius_m)))
    return out if dist_col else out.drop(name)


def with_distance(df: DataFrame, to_lon: float, to_lat: float, lon: str = "lon",
                  lat: str = "lat", dist_col: str = "dist_m", swap_axes: bool = False) -> DataFrame:
    """Adds the great-circle distance in metres from each row to a fixed point."""
    return df.withColumn(dist_col, haversine_m(F.col(lon), F.col(lat), F.lit(to_lon), F.lit(to_lat),
                                               swap_axes=swap_axes))
