"""Map-matching jobs: the road grid, candidate roads, exact and grid matchers,
their disagreement, and matching of GPS fixes grouped by plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.functions.geo import mercator_x, mercator_y, segment_distance
from fleetgrid.operators import grid, matching, percentiles, routes
from fleetgrid.session import new_scratch_path
from fleetgrid.sources import sinks
from fleetgrid.sources.tables import FIX_COLUMNS, read_table

COARSE_GRID = 10
FINE_GRID = 100


def _roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roads")


def trajectory_points(trajectories: DataFrame) -> DataFrame:
    """Long form: traj_id, seq (0-based list position), lon, lat; empty lists give no rows."""
    return (trajectories.select("traj_id", F.posexplode("points").alias("seq", "p"))
            .select("traj_id", "seq", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")))


def _located_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = trajectory_points(read_table(spark, tables_dir, "trajectories"))
    return pts.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def _with_xy(df: DataFrame) -> DataFrame:
    return df.withColumn("x", mercator_x("lon", "lat")).withColumn("y", mercator_y("lon", "lat"))


def road_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of all endpoints of roads with complete coordinates."""
    return grid.road_extent(_roads(spark, tables_dir))


def road_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each road under the 10 x 10 grid cells of its two endpoints."""
    roads = _roads(spark, tables_dir)
    return grid.road_cells(roads, grid.fetch_extent(roads), COARSE_GRID)


def fix_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located fix with its 10 x 10 grid cell over the road extent."""
    extent = grid.fetch_extent(_roads(spark, tables_dir))
    return grid.with_cells(read_table(spark, tables_dir, "fixes"), extent, COARSE_GRID)


def fix_density_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and distinct plans per grid cell."""
    cells = fix_grid_cells(spark, tables_dir)
    return (cells.groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("plan_no").alias("n_plans")))


def approx_distinct_plans_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct plans per grid cell (1% relative std. error)."""
    cells = fix_grid_cells(spark, tables_dir)
    return (cells.groupBy("cell_x", "cell_y")
            .agg(F.approx_count_distinct("plan_no", 0.01).cast("double").alias("n_plans_approx")))


def trajectory_points_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trajectory point with its list position."""
    return trajectory_points(read_table(spark, tables_dir, "trajectories"))


def trajectory_candidate_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct roads listed in the grid cells a trajectory visits."""
    roads = _roads(spark, tables_dir)
    extent = grid.fetch_extent(roads)
    return grid.candidate_roads(_located_points(spark, tables_dir),
                                grid.road_cells(roads, extent, COARSE_GRID), extent, COARSE_GRID)


def point_road_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point scored against each candidate road of its trajectory."""
    roads = _roads(spark, tables_dir)
    extent = grid.fetch_extent(roads)
    pts = _located_points(spark, tables_dir)
    rows = _with_xy(pts).select("traj_id", "seq", "x", "y").join(grid.visited_cells(pts, extent, COARSE_GRID), "traj_id")
    pairs = grid.pair_with_candidates(rows, grid.road_cells(roads, extent, COARSE_GRID), COARSE_GRID,
                                      matching.roads_mercator(roads))
    return pairs.select("traj_id", "seq", "road_id",
                        segment_distance("x", "y", "ax", "ay", "bx", "by").alias("dist_m"))


def _exact_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    roads_m = matching.roads_mercator(_roads(spark, tables_dir))
    pts = _with_xy(_located_points(spark, tables_dir))
    return matching.nearest_road(pts, roads_m)


def nearest_road_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trajectory point with its nearest road over the whole network."""
    return _exact_points(spark, tables_dir).select("traj_id", "seq", "road_id", "dist_m")


def _nearest_grid(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    roads = _roads(spark, tables_dir)
    pts = _with_xy(_located_points(spark, tables_dir))
    return matching.nearest_in_visited_cells(pts, roads, grid.fetch_extent(roads), n, "traj_id")


def nearest_road_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trajectory point with its nearest candidate road of the 10 x 10 grid."""
    return _nearest_grid(spark, tables_dir, COARSE_GRID).select("traj_id", "seq", "road_id", "dist_m")


def matcher_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points where the grid matcher's road is missing or differs from the exact one."""
    exact = _exact_points(spark, tables_dir).select(
        "traj_id", "seq", F.col("road_id").alias("exact_road_id"), F.col("dist_m").alias("exact_dist_m"))
    approx = _nearest_grid(spark, tables_dir, COARSE_GRID).select(
        "traj_id", "seq", F.col("road_id").alias("grid_road_id"), F.col("dist_m").alias("grid_dist_m"))
    both = exact.join(approx, ["traj_id", "seq"], "left")
    return both.filter(F.col("grid_road_id").isNull()
                       | ~F.col("grid_road_id").eqNullSafe(F.col("exact_road_id")))


def _road_sets(spark: SparkSession, tables_dir: str, matched: DataFrame) -> DataFrame:
    sets = (matched.filter(F.col("road_id").isNotNull()).groupBy("traj_id")
            .agg(F.array_sort(F.collect_set("road_id")).alias("road_ids")))
    ids = read_table(spark, tables_dir, "trajectories").select("traj_id")
    return (ids.join(sets, "traj_id", "left")
            .select("traj_id", F.coalesce("road_ids", F.array().cast("array<bigint>")).alias("road_ids")))


def _write_routes(spark: SparkSession, routes: DataFrame, label: str) -> DataFrame:
    base = new_scratch_path(spark, label)
    table = sinks.write_table(routes, f"{base}/table")
    sinks.write_text(table, sinks.id_list_line(F.col("road_ids")), f"{base}/text")
    return table


def grid_map_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid map matching on the 10 x 10 grid: the sorted set of matched roads per trajectory."""
    routes = _road_sets(spark, tables_dir, _nearest_grid(spark, tables_dir, COARSE_GRID))
    return _write_routes(spark, routes, "grid_map_matching")


def grid_map_matching_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid map matching on a 100 x 100 grid."""
    return _road_sets(spark, tables_dir, _nearest_grid(spark, tables_dir, FINE_GRID))


def exact_map_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact map matching: the nearest road of every point, in point order, repeats kept."""
    matched = nearest_road_exact(spark, tables_dir).filter(F.col("road_id").isNotNull())
    routes = (matched.groupBy("traj_id")
              .agg(F.array_sort(F.collect_list(F.struct("seq", "road_id"))).alias("_r"))
              .select("traj_id", F.col("_r.road_id").alias("road_ids")))
    ids = read_table(spark, tables_dir, "trajectories").select("traj_id")
    routes = (ids.join(routes, "traj_id", "left")
              .select("traj_id", F.coalesce("road_ids", F.array().cast("array<bigint>")).alias("road_ids")))
    return _write_routes(spark, routes, "exact_map_matching")


def _snapped_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    roads_m = matching.roads_mercator(_roads(spark, tables_dir))
    fixes = read_table(spark, tables_dir, "fixes").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return matching.nearest_road(_with_xy(fixes), roads_m).drop("x", "y")


def fix_nearest_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located fix snapped to its nearest road; written as a table."""
    snapped = _snapped_fixes(spark, tables_dir).select(*FIX_COLUMNS, "road_id", "dist_m")
    return sinks.write_table(snapped, new_scratch_path(spark, "fix_nearest_road"))


def road_fix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes and distinct plans matched to each road."""
    snapped = _snapped_fixes(spark, tables_dir).filter(F.col("road_id").isNotNull())
    return (snapped.groupBy("road_id")
            .agg(F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("plan_no").alias("n_plans")))


def match_plan_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan's fixes in time order matched to their nearest roads; written as a table.

    The route of a plan is one array, so a plan's whole route lands in one row.
    """
    roads_m = matching.roads_mercator(_roads(spark, tables_dir))
    fixes = (read_table(spark, tables_dir, "fixes")
             .filter(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("plan_no", "ts", "lon", "lat"))
    snapped = matching.nearest_road(_with_xy(fixes), roads_m)
    routes = (snapped.groupBy("plan_no")
              .agg(F.count(F.lit(1)).alias("n_fixes"),
                   F.array_sort(F.collect_list(F.struct("ts", "lon", "lat", "road_id"))).alias("_r"))
              .select("plan_no", "n_fixes",
                      F.filter(F.col("_r.road_id"), lambda v: v.isNotNull()).alias("road_ids")))
    return sinks.write_table(routes, new_scratch_path(spark, "match_plan_fixes"))


def plan_route_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan's fixes in time order with their nearest roads, one row per fix; written as a table.

    Fixes are numbered within a day of their plan first, and each day then starts
    where the one before it ended, so no task sorts a whole plan.
    """
    fixes = _snapped_fixes(spark, tables_dir).filter(F.col("ts").isNotNull())
    fixes = fixes.select("plan_no", "ts", "lon", "lat", "road_id", F.to_date("ts").alias("_day"))
    days = fixes.groupBy("plan_no", "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("plan_no").orderBy("_day")) - F.col("_n")
    place = F.row_number().over(Window.partitionBy("plan_no", "_day").orderBy("ts", "lon", "lat"))
    routes = (fixes.withColumn("_place", place).join(days.select("plan_no", "_day", before.alias("_before")), ["plan_no", "_day"])
              .select("plan_no", (F.col("_before") + F.col("_place") - 1).alias("seq"), "road_id"))
    return sinks.write_table(routes, new_scratch_path(spark, "plan_route_long"))


def match_plan_fixes_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid map matching of each plan's fixes: the sorted set of roads a trip used.

    A fix's match depends only on its plan and position, so the matcher runs on
    distinct (plan, position) pairs.
    """
    roads = _roads(spark, tables_dir)
    pos = (read_table(spark, tables_dir, "fixes")
           .filter(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .select("plan_no", "lon", "lat").distinct())
    matched = matching.nearest_in_visited_cells(_with_xy(pos), roads, grid.fetch_extent(roads), COARSE_GRID, "plan_no")
    return (matched.groupBy("plan_no").agg(F.array_sort(F.collect_set("road_id")).alias("road_ids")))


def road_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile speed of the fixes on each road, by hour of day.

    Fixes that mark a missing speed or position (negative, or exactly 0, 0) are left out.
    """
    usable = ((F.abs("lat") < 90) & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
              & F.col("ts").isNotNull() & (F.col("speed") >= 0))
    fixes = read_table(spark, tables_dir, "fixes").filter(usable).select("lon", "lat", "speed", F.hour("ts").alias("hour"))
    snapped = matching.nearest_road(_with_xy(fixes), matching.roads_mercator(_roads(spark, tables_dir)))
    return percentiles.exact_percentiles(snapped.filter(F.col("road_id").isNotNull()), ["road_id", "hour"], "speed",
                                         {"median_speed": 0.5, "p90_speed": 0.9}, count="n_fixes")


def most_similar_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each trajectory the other one whose set of roads is most like its own."""
    used = _exact_points(spark, tables_dir).filter(F.col("road_id").isNotNull()).select("traj_id", "road_id")
    return routes.most_similar(used, "traj_id", "road_id").select(
        "traj_id", F.col("similar_id").alias("similar_traj_id"), "n_shared", "similarity")
