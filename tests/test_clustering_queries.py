import pytest

from fleetgrid.operators import kmeans
from fleetgrid.plans import clustering_queries
from tests.oracle import assert_same

CASES = ["assign_to_seed_centers", "centers_from_seed_assignment", "kmeans_job", "kmeans_centers",
         "kmeans_cost_by_round", "kmeans_fix_positions", "label_fixes_by_learned_centers",
         "stop_dwell_by_cluster", "trips_between_stop_areas"]


def test_cost_never_rises(spark, sf001):
    costs = [r["cost"] for r in clustering_queries.kmeans_cost_by_round(spark, sf001).orderBy("round").collect()]
    assert len(costs) == 20
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_small_case_ties_and_empty_cluster(spark):
    pts = spark.createDataFrame([(1, 0, 0), (2, 0, 2), (3, 10, 0), (4, 10, 2), (5, 5, 1)],
                                "point_id long, x long, y long")
    seeds = [(0, 0.0, 1.0), (1, 10.0, 1.0), (2, 100.0, 100.0)]
    first = {r["point_id"]: r["cluster_id"] for r in kmeans.assign(kmeans.clean_points(pts), seeds).collect()}
    assert first[5] == 0
    result = kmeans.run(kmeans.clean_points(pts), seeds, 20)
    assert [c[0] for c in result.final_centers] == [0, 1]
    (c0, x0, y0), (c1, x1, y1) = result.final_centers
    assert abs(x0 - 5 / 3) < 1e-12 and y0 == 1.0 and (x1, y1) == (10.0, 1.0)
    labels = {r["point_id"]: r["cluster_id"]
              for r in kmeans.assign(kmeans.clean_points(pts), result.centers_by_round[-1]).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0}


def test_wgs84_matches_sql_and_round_trips(spark, sf001):
    from pyspark.sql import functions as F

    from fleetgrid.functions.geo import mercator_x, mercator_y
    df = clustering_queries.cluster_points_to_wgs84(spark, sf001)
    assert_same(df, sf001, "cluster_points_to_wgs84")
    back = df.filter(F.col("lon").isNotNull()).select(
        (F.abs(mercator_x("lon", "lat") - F.col("x"))).alias("dx"),
        (F.abs(mercator_y("lon", "lat") - F.col("y"))).alias("dy"))
    worst = back.agg(F.max("dx"), F.max("dy")).first()
    assert worst[0] < 1e-6 and worst[1] < 1e-6
