"""Jobs over the typed fix table: lookups, range queries, dwell, distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.geo import mercator_x, mercator_y
from fleetgrid.functions.wallclock import hour_start
from fleetgrid.operators import dedup, dwell, filters, meetings, paths, tracks, visits
from fleetgrid.plans.params import (BOX, DEPOT_LAT, DEPOT_LON, DISPATCH_TIME, PREVIEW_ROWS, RADIUS_M, TOP_K,
                                   YARD_PLAN)
from fleetgrid.session import new_scratch_path
from fleetgrid.sources import sinks
from fleetgrid.sources.tables import FIX_COLUMNS, read_table


def _fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fixes")


def fixes_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fixes of the catch-all yard plan, by exact plan number."""
    return filters.filter_by_plan(_fixes(spark, tables_dir), YARD_PLAN)


def fixes_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes inside the inspection box, edges inclusive."""
    return filters.range_rect(_fixes(spark, tables_dir), **BOX)


def fixes_in_circle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes strictly closer than the radius to the depot, with their distance."""
    return filters.range_circle(_fixes(spark, tables_dir), DEPOT_LON, DEPOT_LAT, RADIUS_M)


def fixes_in_circle_swapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The circle query with the legacy axis-swapped distance (an ellipse)."""
    return filters.range_circle(_fixes(spark, tables_dir), DEPOT_LON, DEPOT_LAT, RADIUS_M,
                                swap_axes=True)


def fix_distance_to_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix with its great-circle distance to the depot."""
    return filters.with_distance(_fixes(spark, tables_dir), DEPOT_LON, DEPOT_LAT)


def fixes_to_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix with its Web Mercator x and y in metres."""
    return (_fixes(spark, tables_dir)
            .withColumn("x", mercator_x("lon", "lat"))
            .withColumn("y", mercator_y("lon", "lat")))


def dwell_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last fix time per plan and the span between them."""
    return dwell.dwell_by_plan(_fixes(spark, tables_dir))


def top_dwell_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten plans whose fixes inside the box span the longest time."""
    return dwell.top_dwell(filters.range_rect(_fixes(spark, tables_dir), **BOX), k=TOP_K)


def top_dwell_noon_as_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dwell top ten with noon-hour times read as the midnight hour."""
    shifted = _fixes(spark, tables_dir).withColumn("ts", dwell.noon_as_midnight(F.col("ts")))
    return dwell.top_dwell(filters.range_rect(shifted, **BOX), k=TOP_K)


def top_dwell_in_circle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten plans whose fixes inside the depot circle span the longest time."""
    inside = filters.range_circle(_fixes(spark, tables_dir), DEPOT_LON, DEPOT_LAT, RADIUS_M,
                                  dist_col=None)
    return dwell.top_dwell(inside, k=TOP_K)


def plans_visiting_circle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans with a fix inside the depot circle: count, first and last time inside."""
    inside = filters.range_circle(_fixes(spark, tables_dir), DEPOT_LON, DEPOT_LAT, RADIUS_M,
                                  dist_col=None)
    return (inside.groupBy("plan_no")
            .agg(F.count(F.lit(1)).alias("n_inside"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def fix_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fixes in arrival order, with a repeatable tie order."""
    order = [F.col(c).asc_nulls_first() for c in
             ("received_at", "plan_no", "ts", "truck_no", "lat", "lon", "speed")]
    top = dwell.rank_top(_fixes(spark, tables_dir), order, PREVIEW_ROWS, rank_col="pos")
    return top.select("pos", *FIX_COLUMNS)


def fixes_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fix per plan and second, the latest received winning."""
    return dedup.latest_per_key(_fixes(spark, tables_dir))


def same_second_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan-and-second keys carrying more than one distinct fix."""
    return dedup.same_second_conflicts(_fixes(spark, tables_dir))


def plan_path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle length of each plan's path through its distinct located fixes."""
    pts = (_fixes(spark, tables_dir)
           .filter(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .filter(~((F.col("lat") == 0) & (F.col("lon") == 0)))
           .select("plan_no", "ts", "lat", "lon").distinct())
    return paths.path_length(pts)


def approx_dwell_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-plan dwell (relative error 1e-4)."""
    probs = [0.5, 0.9, 0.99]
    spans = dwell.dwell_by_plan(_fixes(spark, tables_dir))
    q = spans.agg(F.percentile_approx("dwell_ms", probs, 10000).alias("q"))
    return _percentile_rows(q, probs)


def _percentile_rows(q: DataFrame, probs: list[float]) -> DataFrame:
    rows = [F.struct(F.lit(p).alias("p"), F.get(F.col("q"), i).cast("long").alias("dwell_ms"))
            for i, p in enumerate(probs)]
    return q.select(F.explode(F.array(*rows)).alias("r")).select("r.p", "r.dwell_ms")


def hourly_box_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and distinct plans inside the inspection box per clock hour of fix time."""
    inside = filters.range_rect(_fixes(spark, tables_dir).filter(F.col("ts").isNotNull()), **BOX)
    start = hour_start(F.col("ts"))
    return (inside.groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("plan_no").alias("n_plans"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "n_fixes", "n_plans"))


def fix_visits_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate visits of each plan to the inspection box: a visit ends where the
    next fix inside comes more than ten minutes later."""
    return visits.visits(filters.range_rect(_fixes(spark, tables_dir), **BOX), gap_seconds=600)


def stops_from_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where trucks stood still for three minutes or more, and for how long."""
    return visits.stops(_fixes(spark, tables_dir), gap_seconds=600, least_seconds=180)


def build_trajectories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns fixes into the trajectories that the map matchers read, cut where the signal
    was lost for more than ten minutes. Writes them as a table and as text lines."""
    base = new_scratch_path(spark, "built_trajectories")
    table = sinks.write_table(tracks.build_trajectories(_fixes(spark, tables_dir)), f"{base}/table")
    sinks.write_text(table, sinks.points_line(F.col("points")), f"{base}/text")
    return table


def nearest_trucks_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten trucks nearest to the depot at dispatch time, by the fixes received until then."""
    standing = filters.with_distance(tracks.positions_at(_fixes(spark, tables_dir), DISPATCH_TIME), DEPOT_LON, DEPOT_LAT)
    return (dwell.rank_top(standing, [F.col("dist_m").asc(), F.col("truck_no").asc()], TOP_K)
            .select("rank", "truck_no", "ts", "lat", "lon", "dist_m"))


def truck_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trucks met, when, and how close they came."""
    return meetings.meetings(_fixes(spark, tables_dir))
