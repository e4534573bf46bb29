"""Numbering rows in a given order without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table


def number_rows(rows: DataFrame, order: list[Column | str], within: list[str] | None = None,
                position: str = "position") -> DataFrame:
    """Adds each row's place in the order, from 0 without gaps, counted anew for each
    value of the columns ``within``, which must come first in the order and hold no nulls.

    Rows are dealt out by ranges and sorted there. The place is the row's number in
    its range and the number of rows in earlier ranges, of which there is one sum per
    range. ``rows`` is read twice, so it should be a stored table.
    """
    within = within or []
    dealt = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", 33)))
    dealt = write_table(dealt, new_scratch_path(rows.sparkSession, "ordered-rows"))
    sizes = dealt.groupBy("_range", *within).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("_range", *within, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (dealt.join(shifts, ["_range", *within]).withColumn(position, F.col("_id") + F.col("_shift"))
            .select(*rows.columns, position))
