"""Geodesy and planar geometry as Spark column expressions.

Every function takes and returns ``Column`` objects, so the maths runs inside
whole-stage generated code and can be reused in filters, projections and join
conditions alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius (metres) of the great-circle distance the jobs report.
EARTH_RADIUS_M = 6370996.81
# Semi-major axis (metres) of the spherical Web Mercator projection.
MERCATOR_A = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon1, lat1, lon2, lat2, swap_axes: bool = False) -> Column:
    """Great-circle distance in metres between two lon/lat positions in degrees.

    ``swap_axes=True`` gives the legacy formula in which longitude and latitude
    trade roles (cosines of the longitudes), which draws an ellipse instead of a
    circle around a centre.
    """
    lon1, lat1, lon2, lat2 = (F.radians(_col(c)) for c in (lon1, lat1, lon2, lat2))
    if swap_axes:
        lon1, lat1, lon2, lat2 = lat1, lon1, lat2, lon2
    h = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    # Rounding can push h a hair above 1; asin would then return NaN.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def mercator_x(lon, lat) -> Column:
    """Web Mercator x in metres; null when the latitude is not strictly inside (-90, 90)."""
    lon, lat = _col(lon), _col(lat)
    return F.when(F.abs(lat) < 90, F.lit(MERCATOR_A) * F.radians(lon))


def mercator_y(lon, lat) -> Column:
    """Web Mercator y in metres; null when the latitude is not strictly inside (-90, 90)."""
    lon, lat = _col(lon), _col(lat)
    y = F.lit(MERCATOR_A) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.when(lon.isNotNull() & (F.abs(lat) < 90), y)


def wgs84_lon(x) -> Column:
    """Longitude in degrees of a Web Mercator x."""
    return F.degrees(_col(x) / F.lit(MERCATOR_A))


def wgs84_lat(y) -> Column:
    """Latitude in degrees of a Web Mercator y."""
    return F.degrees(2 * F.atan(F.exp(_col(y) / F.lit(MERCATOR_A))) - F.lit(math.pi / 2))


def segment_distance_sql(px: str, py: str, ax: str, ay: str, bx: str, by: str) -> str:
    """SQL text of ``segment_distance`` over column names (one expression to parse)."""
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    raw_t = f"((({px} - {ax}) * {dx} + ({py} - {ay}) * {dy}) / {len2})"
    t = (f"(CASE WHEN {len2} > 0 THEN CASE WHEN {raw_t} < 0 THEN 0.0D WHEN {raw_t} > 1 THEN 1.0D "
         f"ELSE {raw_t} END ELSE 0.0D END)")
    ex = f"({px} - {ax} - {t} * {dx})"
    ey = f"({py} - {ay} - {t} * {dy})"
    return f"sqrt({ex} * {ex} + {ey} * {ey})"


def segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Planar distance from point P to segment AB.

    The foot of the perpendicular is clamped to the segment, so a point beyond
    either end measures to that endpoint; a zero-length segment measures to its
    single point.
    """
    names = (px, py, ax, ay, bx, by)
    if all(isinstance(c, str) for c in names):
        return F.expr(segment_distance_sql(*(f"`{c}`" if "." not in c else c for c in names)))
    px, py, ax, ay, bx, by = (_col(c) for c in names)
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    raw_t = ((px - ax) * dx + (py - ay) * dy) / F.when(len2 > 0, len2)
    t = F.when(len2 > 0, F.when(raw_t < 0, 0.0).when(raw_t > 1, 1.0).otherwise(raw_t)).otherwise(0.0)
    ex = px - ax - t * dx
    ey = py - ay - t * dy
    return F.sqrt(ex * ex + ey * ey)


def grid_index(value, lo: float, hi: float, n: int) -> Column:
    """Cell index of ``value`` on an axis from ``lo`` to ``hi`` cut into ``n`` cells.

    The index truncates toward zero and is not clamped: a value a little below
    ``lo`` still lands in cell 0 and the far edge lands in cell ``n``. A
    zero-width axis puts everything in cell 0.
    """
    value = _col(value)
    width = hi - lo
    if width == 0:
        return F.when(value.isNotNull(), F.lit(0).cast("long"))
    q = (value - F.lit(lo)) / F.lit(width / n)
    return F.when(~F.isnan(q), q.cast("long"))


def cell_label(cell_x, cell_y) -> Column:
    """Display id of a grid cell, ``cell_x * 191 + cell_y`` (not unique across cells)."""
    return _col(cell_x) * 191 + _col(cell_y)
