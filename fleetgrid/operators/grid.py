"""The road-extent grid of the grid map matcher.

The extent is the bounding box of all road endpoints, cut into ``n`` x ``n``
cells. A position's cell index truncates toward zero and is not clamped, so
positions just outside the extent share the edge cells and the far edge is
cell ``n``. Each road is listed under the cells of its two endpoints only.

The extent is a single aggregate row over the (bounded) road network; it is
fetched once and the cell arithmetic then runs on literals, which keeps every
cell expression inside generated code and lets filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions.geo import cell_label, grid_index
from fleetgrid.session import fan_out_partitions

BLOCK_ROADS = 8192          # roads of a cell that one task pairs at a time, about
ROAD_COORDS = ["start_lon", "start_lat", "end_lon", "end_lat"]


@dataclass(frozen=True)
class Extent:
    min_lon: float | None
    min_lat: float | None
    max_lon: float | None
    max_lat: float | None

    @property
    def empty(self) -> bool:
        return self.min_lon is None


def valid_roads(roads: DataFrame) -> DataFrame:
    """Roads whose four endpoint coordinates are all present."""
    cond = F.lit(True)
    for c in ROAD_COORDS:
        cond = cond & F.col(c).isNotNull()
    return roads.filter(cond)


def road_extent(roads: DataFrame) -> DataFrame:
    """One row: min_lon, min_lat, max_lon, max_lat over all endpoints of valid roads."""
    r = valid_roads(roads)
    return r.agg(F.min(F.least("start_lon", "end_lon")).alias("min_lon"),
                 F.min(F.least("start_lat", "end_lat")).alias("min_lat"),
                 F.max(F.greatest("start_lon", "end_lon")).alias("max_lon"),
                 F.max(F.greatest("start_lat", "end_lat")).alias("max_lat"))


def fetch_extent(roads: DataFrame) -> Extent:
    """The extent as four numbers (one aggregate row over the road network)."""
    row = road_extent(roads).first()
    return Extent(row["min_lon"], row["min_lat"], row["max_lon"], row["max_lat"])


def cell_columns(lon, lat, extent: Extent, n: int):
    """(cell_x, cell_y) column expressions of positions over ``extent``."""
    if extent.empty:
        return F.lit(None).cast("long"), F.lit(None).cast("long")
    return (grid_index(lon, extent.min_lon, extent.max_lon, n),
            grid_index(lat, extent.min_lat, extent.max_lat, n))


def with_cells(df: DataFrame, extent: Extent, n: int = 10, lon: str = "lon", lat: str = "lat",
               label: bool = True) -> DataFrame:
    """Adds cell_x, cell_y (and cell_id when ``label``) for rows with a position."""
    cx, cy = cell_columns(F.col(lon), F.col(lat), extent, n)
    out = df.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull()) \
        .withColumn("cell_x", cx).withColumn("cell_y", cy)
    if label:
        out = out.withColumn("cell_id", cell_label(F.col("cell_x"), F.col("cell_y")))
    return out


def road_cells(roads: DataFrame, extent: Extent, n: int = 10) -> DataFrame:
    """road_id, cell_x, cell_y, cell_id: each valid road under its endpoint cells."""
    r = valid_roads(roads)
    sx, sy = cell_columns(F.col("start_lon"), F.col("start_lat"), extent, n)
    ex, ey = cell_columns(F.col("end_lon"), F.col("end_lat"), extent, n)
    cells = F.array_distinct(F.array(F.struct(sx.alias("x"), sy.alias("y")),
                                     F.struct(ex.alias("x"), ey.alias("y"))))
    return (r.select("road_id", F.explode(cells).alias("c"))
            .select("road_id", F.col("c.x").alias("cell_x"), F.col("c.y").alias("cell_y"))
            .withColumn("cell_id", cell_label(F.col("cell_x"), F.col("cell_y"))))


def visited_cells(points: DataFrame, extent: Extent, n: int = 10, group: str = "traj_id") -> DataFrame:
    """``group, _cells``: the numbers of the grid cells that hold a point of the group,
    of those that can hold roads (at most (n + 1) ** 2)."""
    return (with_cells(points.select(group, "lon", "lat"), extent, n, label=False)
            .filter(F.col("cell_x").between(0, n) & F.col("cell_y").between(0, n))
            .groupBy(group).agg(F.collect_set(_number(n)).alias("_cells")))


def _number(n: int) -> Column:
    return F.col("cell_x") * (n + 1) + F.col("cell_y")


def pair_with_candidates(rows: DataFrame, cells_of_roads: DataFrame, n: int = 10, details: DataFrame | None = None) -> DataFrame:
    """Pairs each row with every road listed in one of its ``_cells`` (see ``visited_cells``).

    Adds ``road_id`` and, with ``details``, that table's columns of the road. There
    are many more pairs than rows and roads, so the pairs are never moved or
    compared: a road listed in several of a row's cells is paired in the first one
    only. Cells with many roads are cut into blocks, which tasks work on apart.
    """
    roads = cells_of_roads.groupBy("road_id").agg(F.array_sort(F.collect_set(_number(n))).alias("_listed"))
    tasks = fan_out_partitions(rows.sparkSession)
    blocks = max(-(-roads.count() // (BLOCK_ROADS * n * n)), -(-4 * tasks // (n * n)))
    if details is not None:
        roads = roads.join(details, "road_id")
    columns = [c for c in roads.columns if c != "_listed"]
    roads = (roads.select(*columns, "_listed", F.posexplode("_listed").alias("_i", "_cell"))
             .select(*columns, "_cell", "_i", F.slice("_listed", F.lit(1), F.col("_i")).alias("_before"),
                     F.pmod(F.xxhash64("road_id"), F.lit(blocks)).cast("int").alias("_block")))
    spread = (rows.select("*", F.explode("_cells").alias("_cell"))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
              .repartition(tasks, "_cell", "_block"))
    return (spread.join(roads, ["_cell", "_block"]).filter((F.col("_i") == 0) | ~F.arrays_overlap("_before", "_cells"))
            .select(*[c for c in rows.columns if c != "_cells"], *columns))


def candidate_roads(points: DataFrame, cells_of_roads: DataFrame, extent: Extent, n: int = 10,
                    group: str = "traj_id") -> DataFrame:
    """(group, road_id): distinct roads listed in any cell holding a point of the group."""
    return pair_with_candidates(visited_cells(points, extent, n, group), cells_of_roads, n)
