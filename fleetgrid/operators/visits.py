"""Visits to an area, and stops: runs of fixes that are close together in time.

Neither puts a whole plan into one task. Visits depend on times alone, so fixes
are first combined into slices as long as the gap: two fixes of one slice are
always of one visit. Stops depend on the order of speeds; their runs are built
within an hour of each truck, and only runs that touch the border of an hour are
compared across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.geo import mercator_x, mercator_y
from fleetgrid.functions.wallclock import millis_between, wall_micros

SECOND = 1_000_000


def visits(fixes: DataFrame, gap_seconds: int = 600, key: str = "plan_no", ts: str = "ts") -> DataFrame:
    """Splits the fixes of each key into visits more than ``gap_seconds`` apart.

    A difference of exactly the gap stays in the visit. Rows without a time are
    ignored, repeated rows count. One row per visit: the key, ``visit_no`` (from 1
    in time order), ``first_ts``, ``last_ts``, ``n_fixes`` and ``dwell_ms``.
    """
    gap = gap_seconds * SECOND
    slices = (fixes.filter(F.col(ts).isNotNull())
              .groupBy(key, F.floor(wall_micros(F.col(ts)) / gap).alias("_slice"))
              .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")))
    in_order = Window.partitionBy(key).orderBy("_slice")
    away = wall_micros(F.col("_first")) - wall_micros(F.lag("_last").over(in_order))
    return (slices.withColumn("_new", F.coalesce((away > gap).cast("long"), F.lit(1)))
            .withColumn("visit_no", F.sum("_new").over(in_order))
            .groupBy(key, "visit_no")
            .agg(F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"), F.sum("_n").alias("n_fixes"))
            .withColumn("dwell_ms", millis_between(F.col("first_ts"), F.col("last_ts"))))


def _one_per_second(fixes: DataFrame, keys: list[str]) -> DataFrame:
    """The fix received last for each truck and time (ties to the greatest position, then speed)."""
    ok = (F.col("truck_no").isNotNull() & F.col("ts").isNotNull() & F.col("lon").isNotNull()
          & (F.abs("lat") < 90) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    best = F.max(F.struct("received_at", "lat", "lon", "speed")).alias("_best")
    return (fixes.filter(ok).groupBy(*keys, "ts").agg(best)
            .select(*keys, "ts", "_best.lat", "_best.lon", "_best.speed"))


def stops(fixes: DataFrame, gap_seconds: int = 600, least_seconds: int = 180) -> DataFrame:
    """Where and how long trucks stood still.

    A stop is an unbroken run of fixes of one plan and truck with speed 0, each at
    most ``gap_seconds`` after the one before, that lasts ``least_seconds`` or more.
    Fixes without truck, time or usable position are left out, as are those with
    no or negative speed; of several fixes of a truck at one time the one received
    last counts. One row per stop: ``plan_no, truck_no, first_ts, last_ts, n_fixes``
    and ``x, y``, the mean position in Web Mercator metres.
    """
    gap = gap_seconds * SECOND
    truck = ["plan_no", "truck_no"]
    hour = F.floor(wall_micros(F.col("ts")) / max(3600 * SECOND, gap))
    fixes = _one_per_second(fixes.withColumn("_hour", hour), [*truck, "_hour"]).filter(F.col("speed") >= 0)
    within = Window.partitionBy(*truck, "_hour").orderBy("ts")

    def far(now: Column, before: Column) -> Column:
        return wall_micros(now) - wall_micros(before) > gap

    starts = F.lag("ts").over(within).isNull() | (F.lag("speed").over(within) > 0) | far(F.col("ts"), F.lag("ts").over(within))
    runs = (fixes.withColumn("_new", starts.cast("int")).withColumn("_opens", F.lag("ts").over(within).isNull())
            .withColumn("_closes", F.lead("ts").over(within).isNull())
            .withColumn("_run", F.sum("_new").over(within)).filter(F.col("speed") == 0)
            .withColumn("x", mercator_x("lon", "lat")).withColumn("y", mercator_y("lon", "lat"))
            .groupBy(*truck, "_hour", "_run")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_fixes"),
                 F.sum("x").alias("x"), F.sum("y").alias("y"),
                 F.max("_opens").alias("_opens"), F.max("_closes").alias("_closes")))

    # Runs at the border of an hour go on in the next one unless a fix lies between.
    across = Window.partitionBy(*truck).orderBy("first_ts")
    goes_on = F.col("_opens") & F.lag("_closes").over(across) & ~far(F.col("first_ts"), F.lag("last_ts").over(across))
    border = (runs.filter("_opens or _closes")
              .withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(across))
              .groupBy(*truck, "_run")
              .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                   F.sum("n_fixes").alias("n_fixes"), F.sum("x").alias("x"), F.sum("y").alias("y")))
    found = border.unionByName(runs.filter("not (_opens or _closes)").select(*border.columns))
    return (found.filter(wall_micros(F.col("last_ts")) - wall_micros(F.col("first_ts")) >= least_seconds * SECOND)
            .select(*truck, "first_ts", "last_ts", "n_fixes", (F.col("x") / F.col("n_fixes")).alias("x"),
                    (F.col("y") / F.col("n_fixes")).alias("y")))
