"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    table = write_table(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        new_scratch_path(links.sparkSession, "links"))
    return table, tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in the links ``a, b`` that isn't itself the
    smallest of its component, which names the component.

    Each round ties every id's larger neighbours, then its smaller ones, to the
    smallest of them, until only stars are left; the number of rounds grows with
    the logarithm of the longest path. Links stay in tables, never on the driver.
    """
    table, state = _stored(links)
    while True:
        both = table.union(table.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        table, changed = _stored(small)
        if changed == state:
            return table.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = changed
