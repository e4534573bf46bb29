"""Dwell time per plan and the dwell ranking.

Dwell is the span between a plan's earliest and latest fix; time spent
outside an area between visits counts, as the ranking is defined on the fixes
that pass the area filter. min/max/count are combinable, so the aggregation
runs partially before the shuffle and a hot plan costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.functions.wallclock import millis_between


def noon_as_midnight(ts: Column) -> Column:
    """Moves times in the 12:xx hour back to 00:xx of the same day (legacy 12-hour parsing)."""
    return F.when(F.hour(ts) == 12, ts - F.expr("INTERVAL 12 HOURS")).otherwise(ts)


def dwell_by_plan(df: DataFrame, key: str = "plan_no", ts: str = "ts") -> DataFrame:
    """One row per plan: first_ts, last_ts, n_fixes (non-null times) and dwell_ms."""
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(key)
            .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                 F.count(F.lit(1)).alias("n_fixes"))
            .withColumn("dwell_ms", millis_between(F.col("first_ts"), F.col("last_ts"))))


def rank_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The limit is planned as TakeOrderedAndProject (a per-task heap of k rows), so
    only k rows per task reach the single final task that numbers them.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_dwell(df: DataFrame, k: int = 10, key: str = "plan_no", ts: str = "ts") -> DataFrame:
    """The ``k`` plans with the longest dwell, ties by plan number (binary order)."""
    spans = (df.filter(F.col(ts).isNotNull()).groupBy(key)
             .agg(millis_between(F.min(ts), F.max(ts)).alias("dwell_ms")))
    return rank_top(spans, [F.col("dwell_ms").desc(), F.col(key).asc()], k).select(key, "dwell_ms", "rank")
