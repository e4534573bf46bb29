"""Writing job results: Parquet tables and text part files.

Writers never overwrite: a target that already exists fails the job, so a
rerun can never clobber an earlier result. ``write_table`` returns the table
read back, which cuts the lineage of whatever produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as a new Parquet table and returns it read back.

    With ``sort_by`` the table is range-partitioned and sorted on those columns,
    so row-group statistics let later scans skip by key.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text(df: DataFrame, line: Column, path: str) -> None:
    """Writes one text line per row into a new folder of part files."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def id_list_line(ids: Column) -> Column:
    """Formats an array of ids as ``[1, 2, 3]`` (``[]`` when empty)."""
    return F.concat(F.lit("["), F.array_join(ids.cast("array<string>"), ", "), F.lit("]"))


def pair_line(key: Column, value: Column) -> Column:
    """Formats a key and a count as ``(key,count)``."""
    return F.concat(F.lit("("), key, F.lit(","), value.cast("string"), F.lit(")"))


def points_line(points: Column) -> Column:
    """Formats positions as ``lon lat,lon lat``, the layout of trajectory files."""
    return F.array_join(F.transform(points, lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string"))), ",")
