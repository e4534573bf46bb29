"""Per-key de-duplication and conflict checks for fix batches.

The key of a fix is (plan_no exactly as stored, ts). Both operators are
aggregations keyed on that pair; the catch-all plan spreads over many
seconds, so no single key is hot, and repeated rows collapse map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.sources.tables import FIX_COLUMNS

KEY = ["plan_no", "ts"]


def latest_per_key(fixes: DataFrame) -> DataFrame:
    """One row per (plan_no, ts): the greatest received_at wins.

    Ties on received_at go to the row greatest in truck_no, then lat, lon and
    speed, nulls lowest; struct ordering in ``max`` gives exactly that rule.
    Rows with a null ts are ignored.
    """
    rest = [c for c in FIX_COLUMNS if c not in KEY and c != "received_at"]
    best = F.max(F.struct("received_at", *rest)).alias("_best")
    return (fixes.filter(F.col("ts").isNotNull())
            .groupBy(*KEY).agg(best)
            .select(*[F.col(c) if c in KEY else F.col(f"_best.{c}").alias(c) for c in FIX_COLUMNS]))


def same_second_conflicts(fixes: DataFrame) -> DataFrame:
    """Keys carrying at least two distinct versions (truck_no, lat, lon, speed).

    Nulls compare equal inside a version; received_at is not part of it.
    """
    versions = (fixes.filter(F.col("ts").isNotNull())
                .groupBy(*KEY, "truck_no", "lat", "lon", "speed")
                .agg(F.count(F.lit(1)).alias("_rows")))
    return (versions.groupBy(*KEY)
            .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_versions") >= 2))
