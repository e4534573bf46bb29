"""Path length of each plan through its fixes in time order.

A window partitioned by plan alone would put a whole plan in one task, and one
plan may hold a large share of all rows. The path is therefore cut into time
buckets: consecutive distances are summed inside each (plan, bucket) window,
and the small per-bucket summaries are chained per plan to add the hops
between buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.wallclock import wall_micros

from fleetgrid.functions.geo import haversine_m



def path_length(points: DataFrame, key: str = "plan_no", ts: str = "ts", lon: str = "lon",
                lat: str = "lat", bucket_seconds: int = 3600) -> DataFrame:
    """Per key: n_points and path_m, the great-circle length through the points.

    Points are ordered by ts, then lon, then lat; every input row is a point
    (de-duplicate beforehand if repeats should count once).
    """
    order = [F.col(ts), F.col(lon), F.col(lat)]
    pts = points.select(key, ts, lon, lat).withColumn(
        "_bucket", F.floor(wall_micros(F.col(ts)) / (bucket_seconds * 1_000_000)))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    hops = pts.withColumn("_hop", haversine_m(F.lag(lon).over(w), F.lag(lat).over(w),
                                              F.col(lon), F.col(lat)))
    first = F.min(F.struct(ts, lon, lat))
    last = F.max(F.struct(ts, lon, lat))
    buckets = (hops.groupBy(key, "_bucket")
               .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("_hop"), F.lit(0.0)).alias("_inner"),
                    first.alias("_first"), last.alias("_last")))
    wb = Window.partitionBy(key).orderBy("_bucket")
    prev = F.lag("_last").over(wb)
    gaps = buckets.withColumn(
        "_gap", F.coalesce(haversine_m(prev.getField(lon), prev.getField(lat),
                                       F.col("_first").getField(lon), F.col("_first").getField(lat)),
                           F.lit(0.0)))
    return (gaps.groupBy(key)
            .agg(F.sum("_n").alias("n_points"), (F.sum("_inner") + F.sum("_gap")).alias("path_m")))
