import math
import random

import pytest
from pyspark.sql import functions as F

from fleetgrid.operators import routes
from fleetgrid.plans import matching_queries

CASES = [
    "road_extent", "road_cells", "fix_grid_cells", "fix_density_per_cell",
    "trajectory_points_long", "trajectory_candidate_roads", "point_road_distances",
    "nearest_road_exact", "nearest_road_grid", "matcher_disagreement", "grid_map_matching_job",
    "grid_map_matching_fine", "exact_map_matching_job", "fix_nearest_road", "road_fix_counts",
    "match_plan_fixes", "match_plan_fixes_grid", "road_speed_profile", "most_similar_route",
]


def test_approx_plans_within_five_percent(spark, sf001):
    exact = matching_queries.fix_density_per_cell(spark, sf001)
    approx = matching_queries.approx_distinct_plans_per_cell(spark, sf001)
    joined = exact.join(approx, ["cell_x", "cell_y"], "full")
    assert joined.count() == exact.count()
    bad = joined.filter(F.abs(F.col("n_plans_approx") - F.col("n_plans")) > 0.05 * F.col("n_plans"))
    assert bad.count() == 0


def _small_network(spark):
    roads = spark.createDataFrame(
        [(1, "x", 0.0, 0.0, 10.0, 0.0), (2, "x", 5.25, 0.75, 5.75, 0.75), (3, "x", 9.5, 9.5, 10.0, 10.0)],
        "road_id long, road_class string, start_lon double, start_lat double, end_lon double, end_lat double")
    trajs = spark.createDataFrame(
        [(1, [(5.5, 0.125)]), (2, [(0.5, 0.125), (5.5, 0.125), (5.5, 0.625)]), (3, [(3.5, 3.5)]),
         (4, [(-0.5, 0.125)])],
        "traj_id long, points array<struct<lon:double,lat:double>>")
    return roads, trajs


def test_best_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    sets = {i: {rng.randrange(rng.choice([5, 40])) for _ in range(rng.randrange(0, 12))} for i in range(120)}
    sets |= {200: {1, 2, 3}, 201: {1, 2, 3}, 202: {1, 2, 3}, 203: {999}, 204: {1000, 0}, 205: set()}
    rows = spark.createDataFrame([(i, m) for i, s in sets.items() for m in s] + [(1, None), (200, 1)], "id long, m long")
    want = {}
    for i, s in sets.items():
        scored = [(-len(s & t) / len(s | t), j, len(s & t)) for j, t in sets.items() if j != i and s & t]
        if scored:
            best = min(scored)
            want[i] = (best[1], best[2], round(-best[0], 9))
    got = {r.id: (r.similar_id, r.n_shared, round(r.similarity, 9)) for r in routes.most_similar(rows, "id", "m").collect()}
    assert got == want
    assert routes.most_similar(rows.limit(0), "id", "m").count() == 0
