"""Seeded k-means (Lloyd's algorithm) with a fixed number of rounds.

Centres live on the driver as k small tuples and enter each round's plan as
literals, so the plan never grows with the round count. A round is an
assignment (a per-row ``array_min`` over the k squared distances: no shuffle)
followed by one keyless aggregate of conditional sums per centre, which sends
a single partial row per task; its k results are the next centres. The points are persisted once and re-read from memory each round.

Rules: ties go to the lowest cluster id; a centre that gets no points is
dropped for good; cluster ids stay those of the seeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Center = tuple[int, float, float]


@dataclass
class KMeansRun:
    """Outcome of a run: centres before each assignment, per-round cost and the
    final centres (after the last update) with their point counts."""
    centers_by_round: list[list[Center]] = field(default_factory=list)
    cost_by_round: list[float] = field(default_factory=list)
    final_centers: list[Center] = field(default_factory=list)
    final_counts: dict[int, int] = field(default_factory=dict)


def clean_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Points with both coordinates, as doubles."""
    return (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
            .withColumn(x, F.col(x).cast("double")).withColumn(y, F.col(y).cast("double")))


def assign(points: DataFrame, centers: list[Center], x: str = "x", y: str = "y") -> DataFrame:
    """Adds cluster_id (int) and d2 (squared distance to that centre)."""
    options = [F.struct((F.pow(F.col(x) - F.lit(cx), 2) + F.pow(F.col(y) - F.lit(cy), 2)).alias("d2"),
                        F.lit(cid).cast("int").alias("cluster_id"))
               for cid, cx, cy in centers]
    best = F.array_min(F.array(*options))
    return (points.withColumn("_best", best)
            .withColumn("cluster_id", F.col("_best.cluster_id"))
            .withColumn("d2", F.col("_best.d2")).drop("_best"))


def update(assigned: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """cluster_id, x, y (means of the assigned points), n and cost (sum of d2)."""
    return (assigned.groupBy("cluster_id")
            .agg((F.sum(x) / F.count(F.lit(1))).alias(x), (F.sum(y) / F.count(F.lit(1))).alias(y),
                 F.count(F.lit(1)).alias("n"), F.sum("d2").alias("cost")))


def update_stats(assigned: DataFrame, centers: list[Center], x: str = "x",
                 y: str = "y") -> list[tuple[int, float, float, int, float]]:
    """(cluster_id, mean x, mean y, n, cost) of every non-empty cluster.

    One keyless aggregate with a conditional sum and count per centre: each
    task sends a single partial row, so a round needs no keyed shuffle.
    """
    aggs = []
    for cid, _, _ in centers:
        hit = F.col("cluster_id") == F.lit(cid)
        aggs += [F.sum(F.when(hit, F.col(x))).alias(f"sx{cid}"), F.sum(F.when(hit, F.col(y))).alias(f"sy{cid}"),
                 F.count(F.when(hit, 1)).alias(f"n{cid}"), F.sum(F.when(hit, F.col("d2"))).alias(f"c{cid}")]
    row = assigned.agg(*aggs).first()
    out = []
    for cid, _, _ in centers:
        n = row[f"n{cid}"]
        if n:
            out.append((cid, row[f"sx{cid}"] / n, row[f"sy{cid}"] / n, n, row[f"c{cid}"]))
    return out


def seeds_of(df: DataFrame) -> list[Center]:
    """Seed centres (cluster_id, x, y) of a small table, in cluster_id order."""
    return [(int(r["cluster_id"]), float(r["x"]), float(r["y"]))
            for r in df.orderBy("cluster_id").collect()]


def run(points: DataFrame, seeds: list[Center], rounds: int = 20, x: str = "x",
        y: str = "y") -> KMeansRun:
    """Runs exactly ``rounds`` assignments and updates from ``seeds``."""
    pts = points.select(x, y).persist(StorageLevel.MEMORY_AND_DISK)
    out = KMeansRun()
    centers = list(seeds)
    try:
        for _ in range(rounds):
            out.centers_by_round.append(centers)
            if not centers:
                out.cost_by_round.append(0.0)
                out.final_centers, out.final_counts = [], {}
                continue
            stats = update_stats(assign(pts, centers, x, y), centers, x, y)
            new_centers = [(cid, float(mx), float(my)) for cid, mx, my, _, _ in stats]
            out.cost_by_round.append(float(sum(cost for *_, cost in stats)))
            out.final_centers = new_centers
            out.final_counts = {cid: int(n) for cid, _, _, n, _ in stats}
            centers = new_centers
    finally:
        pts.unpersist()
    return out


def centers_frame(spark, centers: list[Center], counts: dict[int, int] | None = None) -> DataFrame:
    """A small DataFrame of centres: cluster_id, x, y (and n when counts are given)."""
    if counts is None:
        return spark.createDataFrame(centers, "cluster_id int, x double, y double")
    rows = [(cid, cx, cy, counts.get(cid, 0)) for cid, cx, cy in centers]
    return spark.createDataFrame(rows, "cluster_id int, x double, y double, n long")
