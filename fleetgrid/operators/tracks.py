"""Trajectories cut from GPS fixes, and where trucks stood at a given moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.wallclock import wall_micros

SECOND = 1_000_000


def located() -> Column:
    """A truck, a time and a position that is not the (0, 0) of a receiver without signal."""
    return (F.col("truck_no").isNotNull() & F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def build_trajectories(fixes: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """The unbroken runs of at least two fixes of each plan and truck.

    A run goes on while each fix comes at most ``gap_seconds`` after the one before.
    Of several fixes of a truck at one time the one received last counts (ties to
    the greatest latitude, then longitude); fixes without truck, time or usable
    position are left out. One row per run: ``traj_id`` (unique, but another one in
    every run of the job), ``plan_no, truck_no, first_ts, last_ts`` and ``points``
    in time order.

    Fixes are first combined into slices as long as the gap, which never hold a
    border of two runs, so only slices are put in order for each truck.
    """
    gap = gap_seconds * SECOND
    truck = ["plan_no", "truck_no"]
    slice_no = F.floor(wall_micros(F.col("ts")) / gap)
    slices = (fixes.filter(located() & (F.abs("lat") < 90)).withColumn("_slice", slice_no)
              .groupBy(*truck, "_slice", "ts").agg(F.max(F.struct("received_at", "lat", "lon")).alias("_best"))
              .groupBy(*truck, "_slice")
              .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                   F.array_sort(F.collect_list(F.struct("ts", "_best.lon", "_best.lat"))).alias("_fixes")))
    in_order = Window.partitionBy(*truck).orderBy("_slice")
    away = wall_micros(F.col("_first")) - wall_micros(F.lag("_last").over(in_order))
    runs = (slices.withColumn("_new", F.coalesce((away > gap).cast("long"), F.lit(1)))
            .withColumn("_run", F.sum("_new").over(in_order))
            .groupBy(*truck, "_run")
            .agg(F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
                 F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_slice", "_fixes"))), lambda s: s["_fixes"])).alias("_fixes")))
    points = F.transform("_fixes", lambda f: F.struct(f["lon"].alias("lon"), f["lat"].alias("lat")))
    return (runs.filter(F.size("_fixes") > 1)
            .select(F.monotonically_increasing_id().alias("traj_id"), *truck, "first_ts", "last_ts", points.alias("points")))


def positions_at(fixes: DataFrame, moment: str, hours: int = 24) -> DataFrame:
    """Where each truck stood at ``moment``, by the fixes received until then.

    A truck stands at its latest fix (ties to the one received last, then to the
    greatest latitude and longitude) of the ``hours`` before; trucks without one
    have no row. Returns ``truck_no, ts, lat, lon``.
    """
    then = F.lit(moment).cast("timestamp_ntz")
    known = fixes.filter(located() & (F.col("received_at") <= then)
                         & F.col("ts").between(then - F.make_dt_interval(hours=F.lit(hours)), then))
    return (known.groupBy("truck_no").agg(F.max(F.struct("ts", "received_at", "lat", "lon")).alias("_latest"))
            .select("truck_no", "_latest.ts", "_latest.lat", "_latest.lon"))
