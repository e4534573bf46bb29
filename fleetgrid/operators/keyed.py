"""The keyed fix store: rows keyed ``<plan_no>_<yyyy-MM-dd HH:mm:ss>`` with
three column groups (``spatio_temporal``, ``attribute``, ``others``).

Upserts are expressed as one range-partitioned pass: existing and incoming
rows are unioned, range-partitioned on ``row_key``, the winner per key is
picked by a window inside each partition, and the same partitions are written
sorted by key. Range partitioning serves both the window and the sorted
output, so the merge costs a single shuffle and readers can skip row groups
by key afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.wallclock import to_second
from fleetgrid.sources.exports import parse_time

STORE_COLUMNS = ["row_key", "spatio_temporal", "attribute", "others"]


def row_key(plan_no: Column, ts: Column) -> Column:
    return F.concat(plan_no, F.lit("_"), to_second(ts))


def to_keyed_rows(fixes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Builds keyed rows from typed fixes (plan_no, truck_no, ts, lat, lon, speed).

    Columns named in ``carry`` are passed through after the store columns.
    """
    return fixes.select(
        row_key(F.col("plan_no"), F.col("ts")).alias("row_key"),
        F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude"),
                 F.col("ts").alias("timestamp")).alias("spatio_temporal"),
        F.struct(F.col("speed").alias("speed")).alias("attribute"),
        F.struct(F.col("plan_no").alias("plan_no"), F.col("truck_no").alias("truck_no")).alias("others"),
        *[F.col(c) for c in carry or []])


def merge(existing: DataFrame, incoming: DataFrame, incoming_order: list[Column],
          num_partitions: int | None = None) -> DataFrame:
    """Upsert: per row_key the incoming row greatest in ``incoming_order`` wins;
    keys without incoming rows keep their existing row.

    ``incoming`` carries the store columns plus whatever ``incoming_order``
    refers to. The result is range-partitioned and sorted by row_key.
    """
    order_cols = [f"_o{i}" for i in range(len(incoming_order))]
    inc = incoming.select(*STORE_COLUMNS, F.lit(1).alias("_src"),
                          *[c.alias(n) for c, n in zip(incoming_order, order_cols)])
    old = existing.select(*STORE_COLUMNS, F.lit(0).alias("_src"),
                          *[F.lit(None).cast(inc.schema[n].dataType).alias(n) for n in order_cols])
    both = inc.unionByName(old)
    parts = [num_partitions] if num_partitions else []
    both = both.repartitionByRange(*parts, "row_key")
    w = Window.partitionBy("row_key").orderBy(F.col("_src").desc(),
                                              *[F.col(n).desc_nulls_last() for n in order_cols])
    return (both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*STORE_COLUMNS).sortWithinPartitions("row_key"))


def newest_per_key(incoming: DataFrame, order: list[str], keep_order: bool = False) -> DataFrame:
    """Per row_key the row greatest in ``order``, nulls lowest: its store columns, and with
    ``keep_order`` those of the order too."""
    best = F.max(F.struct(*order, *STORE_COLUMNS[1:])).alias("_best")
    kept = [*STORE_COLUMNS[1:], *order * keep_order]
    return incoming.groupBy("row_key").agg(best).select("row_key", *[f"_best.{c}" for c in kept])


def changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """What an upsert of ``incoming`` (one row per key) adds to the store or alters.

    One row per new or altered key: ``row_key``, ``change`` (``added`` or
    ``changed``) and the store columns as the upsert leaves them. Nulls equal nulls,
    so a row that the store already holds gives none.
    """
    old = existing.select("row_key", F.struct(*STORE_COLUMNS[1:]).alias("_old"))
    same = F.struct(*STORE_COLUMNS[1:]).eqNullSafe(F.col("_old"))
    return (incoming.join(old, "row_key", "left").filter(F.col("_old").isNull() | ~same)
            .select("row_key", F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
                    *STORE_COLUMNS[1:]))


def scan_positions(store: DataFrame) -> DataFrame:
    """row_key, lon and lat of every stored row (reads only those nested fields)."""
    return store.select("row_key", F.col("spatio_temporal.longitude").alias("lon"),
                        F.col("spatio_temporal.latitude").alias("lat"))


def plan_time_scan(store: DataFrame, plan_no: str, start: str, end: str) -> DataFrame:
    """Stored rows of one plan with key time in [start, end], by row-key range.

    The key range is a plain string range on the sorted key, pushed into the
    Parquet scan; the exact key layout is checked afterwards.
    """
    prefix = plan_no + "_"
    key = F.col("row_key")
    return (store.filter((key >= F.lit(prefix + start)) & (key <= F.lit(prefix + end)))
            .filter(key.startswith(prefix) & (F.length(key) == len(prefix) + 19))
            .withColumn("ts", parse_time(F.substring(key, len(prefix) + 1, 19)))
            .filter(F.col("ts").isNotNull())
            .select("row_key", "ts",
                    F.col("spatio_temporal.longitude").alias("lon"),
                    F.col("spatio_temporal.latitude").alias("lat"),
                    F.col("attribute.speed").alias("speed")))
