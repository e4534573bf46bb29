"""Clustering jobs: seeded k-means over stop locations and over fix positions,
one assignment and one update step, the cost per round, and labelling fixes
with learned stop-area centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.geo import mercator_x, mercator_y, wgs84_lat, wgs84_lon
from fleetgrid.functions.wallclock import millis_between
from fleetgrid.operators import kmeans, percentiles
from fleetgrid.session import new_scratch_path
from fleetgrid.sources import sinks
from fleetgrid.sources.tables import FIX_COLUMNS, read_table

ROUNDS = 20


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans.clean_points(read_table(spark, tables_dir, "cluster_points"))


def _seeds(spark: SparkSession, tables_dir: str) -> list[kmeans.Center]:
    return kmeans.seeds_of(read_table(spark, tables_dir, "seed_centers"))


def _fix_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes with a usable position (not null, not the (0, 0) marker, |lat| < 90) in Mercator metres."""
    fixes = read_table(spark, tables_dir, "fixes")
    ok = (F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.abs(F.col("lat")) < 90)
          & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    return (fixes.filter(ok).withColumn("x", mercator_x("lon", "lat"))
            .withColumn("y", mercator_y("lon", "lat")))


def assign_to_seed_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop location labelled with its nearest seed and the squared distance."""
    return kmeans.assign(_points(spark, tables_dir), _seeds(spark, tables_dir)).select(
        "point_id", "cluster_id", "d2")


def centers_from_seed_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means update from the seeds: mean position and size of each non-empty cluster."""
    assigned = kmeans.assign(_points(spark, tables_dir), _seeds(spark, tables_dir))
    return kmeans.update(assigned).select("cluster_id", "x", "y", "n")


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the 20th assignment of seeded k-means; also written as ``point_id,cluster_id`` lines."""
    pts = _points(spark, tables_dir)
    result = kmeans.run(pts, _seeds(spark, tables_dir), ROUNDS)
    labels = kmeans.assign(pts, result.centers_by_round[-1]).select("point_id", "cluster_id")
    base = new_scratch_path(spark, "kmeans_labels")
    table = sinks.write_table(labels, f"{base}/table")
    sinks.write_text(table, F.concat_ws(",", F.col("point_id").cast("string"),
                                        F.col("cluster_id").cast("string")), f"{base}/text")
    return table


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres after the 20th update with their point counts."""
    result = kmeans.run(_points(spark, tables_dir), _seeds(spark, tables_dir), ROUNDS)
    return kmeans.centers_frame(spark, result.final_centers, result.final_counts)


def kmeans_cost_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared distances of each round's assignment and the centres it used."""
    result = kmeans.run(_points(spark, tables_dir), _seeds(spark, tables_dir), ROUNDS)
    rows = [(i + 1, cost, len(c)) for i, (cost, c) in
            enumerate(zip(result.cost_by_round, result.centers_by_round))]
    return spark.createDataFrame(rows, "round int, cost double, n_centers int")


def kmeans_fix_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded k-means over the Mercator positions of all usable fixes (repeats counted)."""
    result = kmeans.run(_fix_points(spark, tables_dir), _seeds(spark, tables_dir), ROUNDS)
    return kmeans.centers_frame(spark, result.final_centers, result.final_counts)


def label_fixes_by_learned_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns stop-area centres from the stop locations, keeps them as a table and
    writes every usable fix labelled with its nearest centre as a table."""
    result = kmeans.run(_points(spark, tables_dir), _seeds(spark, tables_dir), ROUNDS)
    base = new_scratch_path(spark, "fix_stop_areas")
    model = sinks.write_table(kmeans.centers_frame(spark, result.final_centers, result.final_counts),
                              f"{base}/centers")
    centers = kmeans.seeds_of(model)
    labelled = kmeans.assign(_fix_points(spark, tables_dir), centers).select(*FIX_COLUMNS, "cluster_id")
    return sinks.write_table(labelled, f"{base}/labelled_fixes")


def cluster_points_to_wgs84(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop locations reprojected from Web Mercator metres back to degrees."""
    pts = read_table(spark, tables_dir, "cluster_points")
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    return pts.select("point_id", "x", "y", F.when(ok, wgs84_lon(F.col("x"))).alias("lon"),
                      F.when(ok, wgs84_lat(F.col("y"))).alias("lat"))


def stop_dwell_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long all plans together stayed in each learned stop area."""
    labelled = label_fixes_by_learned_centers(spark, tables_dir).filter(F.col("ts").isNotNull())
    spans = labelled.groupBy("cluster_id", "plan_no").agg(millis_between(F.min("ts"), F.max("ts")).alias("dwell_ms"))
    return spans.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_plans"), F.sum("dwell_ms").alias("total_dwell_ms"))


def trips_between_stop_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many plans ran from one learned stop area to another, and their median duration."""
    labelled = label_fixes_by_learned_centers(spark, tables_dir).filter(F.col("ts").isNotNull())
    place = F.struct("ts", "lon", "lat", "cluster_id")
    trips = labelled.groupBy("plan_no").agg(F.min(place).alias("a"), F.max(place).alias("b")).select(
        F.col("a.cluster_id").alias("from_cluster"), F.col("b.cluster_id").alias("to_cluster"),
        millis_between(F.col("a.ts"), F.col("b.ts")).alias("ms"))
    return percentiles.exact_percentiles(trips, ["from_cluster", "to_cluster"], "ms", {"median_ms": 0.5}, count="n_plans")
