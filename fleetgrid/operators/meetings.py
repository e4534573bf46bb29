"""Meetings of trucks: when two were close to each other, and how close.

Close pairs are found with a grid over space and time. Positions are points on the
globe in metres from its centre, so cells are cubes of the same size everywhere and
there is no seam at the date line. One side of the join is put into its own cell,
the other into every cell that can hold a partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.geo import EARTH_RADIUS_M, haversine_m
from fleetgrid.functions.wallclock import wall_micros
from fleetgrid.operators.tracks import SECOND, located

AXES = ["_x", "_y", "_z"]


def _on_globe(fixes: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return (fixes.withColumn("_x", EARTH_RADIUS_M * F.cos(lat) * F.cos(lon))
            .withColumn("_y", EARTH_RADIUS_M * F.cos(lat) * F.sin(lon))
            .withColumn("_z", EARTH_RADIUS_M * F.sin(lat)).withColumn("_t", wall_micros(F.col("ts"))))


def _cells(value: str, below: float, above: float, size: float) -> Column:
    """All cells of an axis between ``value - below`` and ``value + above``."""
    return F.explode(F.sequence(F.floor((F.col(value) - below) / size), F.floor((F.col(value) + above) / size)))


def contacts(fixes: DataFrame, radius_m: float, seconds: int) -> DataFrame:
    """``truck_a, truck_b, ts, dist_m``: for two trucks and the later time of two fixes at
    most ``seconds`` apart and closer than ``radius_m``, their least distance."""
    # Larger cells need fewer copies of a fix, which cost more than the further pairs to compare.
    size, span = 4 * radius_m, 4 * seconds * SECOND
    margin = radius_m + 0.01  # coordinates are rounded
    fixes = _on_globe(fixes.filter(located()).select("truck_no", "ts", "lat", "lon").distinct())
    # One number stands for a cell. Should two cells share it, the pairs are still compared exactly.
    number = F.xxhash64(*[f"{axis}c" for axis in AXES], "_tc").alias("_cell")
    cells = [F.floor(F.col(axis) / size).alias(f"{axis}c") for axis in AXES] + [F.floor(F.col("_t") / span).alias("_tc")]
    earlier = fixes.select("*", *cells).select(number, F.col("truck_no").alias("_truck"), F.col("ts").alias("_ts"),
                                               F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    later = fixes
    for axis in AXES:
        later = later.select("*", _cells(axis, margin, margin, size).alias(f"{axis}c"))
    later = (later.select("*", _cells("_t", seconds * SECOND, 0, span).alias("_tc"))
             .select(number, "truck_no", "ts", "lat", "lon"))
    # Of two fixes at the same time, the smaller truck's counts as the earlier one.
    in_order = (F.col("_ts") < F.col("ts")) | ((F.col("_ts") == F.col("ts")) & (F.col("_truck") < F.col("truck_no")))
    apart = wall_micros(F.col("ts")) - wall_micros(F.col("_ts"))
    close = (later.join(earlier, "_cell")
             .filter((F.col("_truck") != F.col("truck_no")) & in_order & (apart <= seconds * SECOND))
             .withColumn("dist_m", haversine_m("lon", "lat", "_lon", "_lat")).filter(F.col("dist_m") < radius_m))
    return (close.groupBy(F.least("truck_no", "_truck").alias("truck_a"), F.greatest("truck_no", "_truck").alias("truck_b"), "ts")
            .agg(F.min("dist_m").alias("dist_m")))


def meetings(fixes: DataFrame, radius_m: float = 200.0, seconds: int = 120, gap_seconds: int = 600) -> DataFrame:
    """When trucks met and how close they came.

    Two fixes of different trucks at most ``seconds`` apart and closer than
    ``radius_m`` are a contact at the later of their times. The contacts of two
    trucks belong to one meeting while each comes at most ``gap_seconds`` after the
    one before. One row per meeting: ``truck_a`` and ``truck_b`` (in binary order),
    ``first_ts, last_ts, min_dist_m``. Repeated rows change nothing; fixes without
    truck, time or position are left out.
    """
    gap, pair = gap_seconds * SECOND, ["truck_a", "truck_b"]
    slices = (contacts(fixes, radius_m, seconds).groupBy(*pair, F.floor(wall_micros(F.col("ts")) / gap).alias("_slice"))
              .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.min("dist_m").alias("_dist")))
    in_order = Window.partitionBy(*pair).orderBy("_slice")
    away = wall_micros(F.col("_first")) - wall_micros(F.lag("_last").over(in_order))
    return (slices.withColumn("_new", F.coalesce((away > gap).cast("long"), F.lit(1)))
            .withColumn("_meeting", F.sum("_new").over(in_order)).groupBy(*pair, "_meeting")
            .agg(F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"), F.min("_dist").alias("min_dist_m"))
            .drop("_meeting"))
