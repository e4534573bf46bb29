"""A tree of road cells, searched from coarse to fine for the nearest road.

Roads are cut into pieces no longer than a leaf cell, and each piece belongs to
the cell of its midpoint. Four by four cells form a cell of the next level, up to
a single root. Every cell knows the box around its pieces, which bounds the
distance to its roads from below, and one of its roads, which bounds the least
distance from above.

Positions close together have much the same roads around them, so they are gathered
in tiles, and the tree is searched once per tile for all roads that can be nearest to
any of its positions. A search starts at the root and opens, level by level, only
cells that can still hold such a road. All levels join on the number of the cell
above, so no two tables are paired in full, and a tile far from every road opens about
as many cells as one beside a road. The search is one chain of joins over tiles that
were dealt out once; the road tree is broadcast where its size allows. In the end
every position is compared with the few roads of its tile.

A forest holds one tree per group of roads, for searches among some groups only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.geo import segment_distance
from fleetgrid.session import fan_out_partitions, new_scratch_path
from fleetgrid.sources.sinks import write_table

FAN = 4                     # cells per side that form a cell of the next level
MAX_LEAVES = 1 << 20        # leaf cells per axis
GEOMETRY = ["road_id", "ax", "ay", "bx", "by"]
# Largest table of cells or roads that is broadcast, in bytes, and the rough size of a row.
BROADCAST_BYTES = 256 << 20
ROW_BYTES = 128
TIE_M = 0.002               # roads this much farther than the nearest can still tie with it
TILES = 2                   # tiles per side of a leaf cell


class RoadForest:
    """The trees over ``roads`` (``road_id, ax, ay, bx, by`` in Web Mercator metres).

    With ``tree`` the roads also carry that column, a whole number from 0 that tells
    which trees they belong to (one row per road and tree). The tables are written
    once; they depend on the road network alone, never on the positions.
    """

    def __init__(self, roads: DataFrame, tree: str | None = None):
        self.spark = roads.sparkSession
        roads = roads.select(*GEOMETRY, (F.col(tree) if tree else F.lit(0)).cast("long").alias("tree"))
        at = F.percentile_approx("ax", [0.01, 0.99]), F.percentile_approx("ay", [0.01, 0.99])
        row = roads.agg(F.count("*"), F.min(F.least("ax", "bx")), F.max(F.greatest("ax", "bx")), F.min(F.least("ay", "by")),
                        F.max(F.greatest("ay", "by")), *at).first()
        self.count, x0, x1, y0, y1, mid_x, mid_y = row
        if not self.count:
            return
        # Leaves hold a few roads each where most roads are; stray roads don't widen them.
        area = max(mid_x[1] - mid_x[0], 1.0) * max(mid_y[1] - mid_y[0], 1.0)
        extent = max(x1 - x0, y1 - y0, 1.0)
        leaf = max(2 * math.sqrt(area / self.count), 50.0, extent / (MAX_LEAVES - 1))
        self.leaf = leaf
        self.depth = max(1, math.ceil(math.log(extent / leaf + 1, FAN)))
        self.bits = 2 * self.depth
        pieces = self._pieces(roads, leaf, x0, y0)
        self.members = write_table(pieces.select(self._cell(0).alias("cell"), *GEOMETRY).distinct(),
                                   new_scratch_path(self.spark, "road-leaves"))
        boxes = pieces.select(F.explode(F.array(*[F.struct(F.lit(k).alias("level"), self._cell(k).alias("cell"),
                                                           self._cell(k + 1).alias("above")) for k in range(self.depth)]))
                              .alias("c"), "lx", "ly", "hx", "hy", *GEOMETRY)
        nodes = boxes.groupBy("c.level", "c.cell", "c.above").agg(
            *[F.min(c).alias(c) for c in ("lx", "ly")], *[F.max(c).alias(c) for c in ("hx", "hy")],
            F.min(F.struct(*GEOMETRY)).alias("road"))
        self.nodes = write_table(nodes.select("level", "cell", "above", "lx", "ly", "hx", "hy", "road.ax", "road.ay", "road.bx", "road.by"),
                                 new_scratch_path(self.spark, "road-cells"))
        self.small = self.members.count() * ROW_BYTES <= BROADCAST_BYTES

    def _pieces(self, roads: DataFrame, leaf: float, x0: float, y0: float) -> DataFrame:
        """Pieces with their box and the leaf column and row of their midpoint."""
        length = F.sqrt(F.pow(F.col("bx") - F.col("ax"), 2) + F.pow(F.col("by") - F.col("ay"), 2))
        parts = roads.withColumn("_of", F.greatest(F.lit(1), F.ceil(length / leaf).cast("int"))) \
            .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_of") - 1)))

        def along(axis: str, step: Column) -> Column:
            return F.col(f"a{axis}") + step / F.col("_of") * (F.col(f"b{axis}") - F.col(f"a{axis}"))

        ends = parts.select("tree", *GEOMETRY, *[along(a, F.col("_k") + k).alias(f"_{a}{k}") for a in "xy" for k in (0, 1)])
        return ends.select(
            "tree", *GEOMETRY, F.least("_x0", "_x1").alias("lx"), F.greatest("_x0", "_x1").alias("hx"),
            F.least("_y0", "_y1").alias("ly"), F.greatest("_y0", "_y1").alias("hy"),
            F.floor(((F.col("_x0") + F.col("_x1")) / 2 - x0) / leaf).alias("_i"),
            F.floor(((F.col("_y0") + F.col("_y1")) / 2 - y0) / leaf).alias("_j"))

    def _cell(self, level: int) -> Column:
        """Number of a piece's cell: its tree, column and row. At the top only the tree is left."""
        up = 2 * level
        return (F.shiftleft("tree", 2 * self.bits) + F.shiftleft(F.shiftright("_i", up), self.bits)
                + F.shiftright("_j", up))

    def _side(self, table: DataFrame) -> DataFrame:
        return F.broadcast(table) if self.small else table

    def nearest(self, positions: DataFrame, keys: list[str], trees: Column | None = None) -> DataFrame:
        """``keys, road_id, dist_m`` of the nearest road: the least distance rounded to
        the millimetre, then the smallest ``road_id``.

        ``positions`` has one row for each value of ``keys``, among them ``x, y``, and what
        ``trees`` reads: the list of trees to search, which must follow from the other keys
        (all roads are in tree 0 by default). Positions without any road in their trees have no row.
        """
        if not self.count:
            return positions.limit(0).select(*keys, F.lit(0).cast("long").alias("road_id"), F.lit(0.0).alias("dist_m"))
        tile = [*(k for k in keys if k not in ("x", "y")), "_column", "_row"]
        # Numbers of tiles stay doubles: a position may lie anywhere.
        placed = positions.withColumns({c: F.rint(F.col(a) * TILES / self.leaf) for c, a in (("_column", "x"), ("_row", "y"))})
        listed = F.array(F.lit(0).cast("long")) if trees is None else F.first(trees)
        tiles = placed.groupBy(*tile).agg(*[f(a).alias(f"_{f.__name__}_{a}") for f in (F.min, F.max) for a in "xy"], listed.alias("_trees"))
        scored = placed.select(*keys, "_column", "_row").join(self._around(tiles, tile), tile).select(
            *keys, "road_id", segment_distance("x", "y", "ax", "ay", "bx", "by").alias("_d"))
        best = F.min(F.struct(F.round(F.col("_d") * 1000).alias("mm"), "road_id", F.col("_d").alias("dist_m"))).alias("_best")
        return scored.groupBy(*keys).agg(best).select(*keys, "_best.road_id", "_best.dist_m")

    def _around(self, tiles: DataFrame, tile: list[str]) -> DataFrame:
        """``tile`` and the geometry of every road that can be nearest to a position in it.

        No position is farther from the middle of its tile than half the diagonal of the
        box around the tile's positions. So the road nearest to any of them is at most a
        whole diagonal farther from the middle than the road nearest to the middle.
        """
        middle = [((F.col(f"_min_{a}") + F.col(f"_max_{a}")) / 2).alias(a) for a in "xy"]
        diagonal = F.expr("sqrt(pow(_max_x - _min_x, 2) + pow(_max_y - _min_y, 2))")
        keep = ["_key", *tile, "x", "y", "_slack"]
        # A key of whole numbers lets all steps below share this one shuffle.
        live = (tiles.select(F.xxhash64(*tile).alias("_key"), *tile, *middle, (diagonal + TIE_M).alias("_slack"), "_trees")
                .repartition(fan_out_partitions(self.spark), "_key")
                .select(*keep, F.explode("_trees").alias("_tree"))
                .select(*keep, F.shiftleft("_tree", 2 * self.bits).alias("_at")))
        place = Window.partitionBy("_key", *tile)
        below = F.expr("sqrt(pow(greatest(lx - x, 0D, x - hx), 2) + pow(greatest(ly - y, 0D, y - hy), 2))")
        for level in range(self.depth - 1, -1, -1):
            cells = self._side(self.nodes.filter(F.col("level") == level).drop("level"))
            live = (live.join(cells, F.col("_at") == F.col("above"))
                    .select(*keep, "cell", below.alias("_least"), segment_distance("x", "y", "ax", "ay", "bx", "by").alias("_known"))
                    .withColumn("_bound", F.min("_known").over(place))
                    .filter(~(F.col("_least") > F.col("_bound") + F.col("_slack"))).select(*keep, F.col("cell").alias("_at")))
        near = (live.join(self._side(self.members), F.col("_at") == F.col("cell"))
                .select(*keep, *GEOMETRY, segment_distance("x", "y", "ax", "ay", "bx", "by").alias("_known"))
                .withColumn("_bound", F.min("_known").over(place)))
        return near.filter(~(F.col("_known") > F.col("_bound") + F.col("_slack"))).select(*tile, *GEOMETRY)
