"""Exact percentiles from counted values.

Values are counted before anything is ordered, so repeated ones cost one row per
task, and the running count over the distinct values tells which of them hold the
wanted places. No group is gathered into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, wanted: dict[str, float],
                      count: str = "n") -> DataFrame:
    """Per group: the number of rows with a value, and one column per percentile.

    Percentile ``p`` of n ascending values lies at place ``p * (n - 1)``, counted
    from 0, and is interpolated linearly between its neighbours. Null values are ignored.
    """
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = (counted.withColumn("_upto", F.sum("_n").over(group.orderBy(value)))
              .withColumn("_total", F.sum("_n").over(group)))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") > place, F.col(value)))

    aggs = [F.max("_total").alias(count)]
    for name, p in wanted.items():
        place = F.lit(p) * (F.col("_total") - 1)
        aggs += [at(F.floor(place)).alias(f"_lo_{name}"), at(F.ceil(place)).alias(f"_hi_{name}")]
    found = placed.groupBy(*keys).agg(*aggs)

    def between(name: str, p: float) -> Column:
        place = F.lit(p) * (F.col(count) - 1)
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        return (lo + (place - F.floor(place)) * (hi - lo)).alias(name)

    return found.select(*keys, count, *[between(name, p) for name, p in wanted.items()])
