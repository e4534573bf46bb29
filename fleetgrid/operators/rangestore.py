"""A keyed table kept in ranges of its key, so that an upsert rewrites only the
ranges it touches.

Every range has a folder of its own. A version of the table is a short list of
ranges, each with its first key, its folder and its number of rows; an upsert
writes new folders for the ranges that receive rows and a new list that keeps the
others as they are. Ranges that have grown to twice their size are cut. Nothing is
overwritten or deleted, so readers of an earlier version are never disturbed and
an upsert that died half-way is simply ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetgrid.streaming.versioned import BatchLog

RANGE = "range_no"


def _range_of(key: Column, first_keys: list[str], rows: DataFrame) -> DataFrame:
    """Adds the number of the range that the key falls in, by binary search."""
    bounds = F.array(*[F.lit(k) for k in first_keys])
    rows = rows.withColumn(RANGE, F.lit(0))
    step = 1 << (len(first_keys).bit_length() - 1)
    while step:
        ahead = F.get(bounds, F.col(RANGE) + step)
        rows = rows.withColumn(RANGE, F.col(RANGE) + F.when(ahead <= key, step).otherwise(0))
        step //= 2
    return rows


class RangeStore:
    """``key`` is a text column without nulls; it is unique in the table."""

    def __init__(self, spark: SparkSession, root: str, key: str = "row_key", rows_per_range: int = 1_000_000):
        self.spark, self.root, self.key, self.rows_per_range = spark, root.rstrip("/"), key, rows_per_range
        self.versions = BatchLog(spark, f"{self.root}/ranges")

    def ranges(self, version: int | None = None) -> list[Row]:
        """``first_key, folder, n`` of every range in key order; the latest version by default."""
        listed = self.versions.read(version)
        return [] if listed is None else sorted(listed.select("first_key", "folder", "n").collect(), key=lambda r: r.first_key.encode())

    def exists(self) -> bool:
        return bool(self.versions.entries())

    def _load(self, folders: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame:
        ranges = self.ranges(version)
        schema = self.versions.read(version).select("example").schema["example"].dataType
        return self._load([r.folder for r in ranges if r.n], schema)

    def _write(self, rows: DataFrame) -> list[tuple[str, str, int, int]]:
        """Writes rows that carry their range, and returns the first key, folder, size and number of each range."""
        folder = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(RANGE).parquet(folder)
        sizes = (self.spark.read.schema(rows.schema).parquet(folder).groupBy(RANGE)
                 .agg(F.min(self.key).alias("first"), F.count("*").alias("n")).collect())
        return [(r["first"], f"{folder}/{RANGE}={r[RANGE]}", r["n"], r[RANGE]) for r in sizes]

    def _deal(self, rows: DataFrame, n: int) -> list[tuple[str, str, int]]:
        """Writes rows as new ranges of about equal size."""
        pieces = max(1, round(n / self.rows_per_range))
        dealt = rows.repartitionByRange(pieces, self.key).sortWithinPartitions(self.key)
        return [w[:3] for w in self._write(dealt.withColumn(RANGE, F.spark_partition_id()))]

    def _log(self, ranges: list[tuple[str, str, int]], schema, version: int) -> None:
        """The list of ranges; the first one also takes all smaller keys."""
        ranges = sorted(ranges, key=lambda r: r[0].encode()) or [("", "", 0)]
        ranges[0] = ("", *ranges[0][1:])
        listed = self.spark.createDataFrame(ranges, "first_key string, folder string, n long")
        example = F.lit(None).cast(schema)  # keeps the columns of the table, also when it is empty
        self.versions.write(listed.coalesce(1).withColumn("example", example), version)

    def create(self, rows: DataFrame) -> None:
        """Writes version 0."""
        self._log(self._deal(rows, rows.count()), rows.schema, 0)

    def upsert(self, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int,
               base: int | None = None) -> list[str]:
        """Writes ``version`` from version ``base``, by default the number before it, and
        returns the folders that stayed as they were.

        ``merge(stored, incoming)`` gives the rows that the touched ranges shall hold:
        one per key, among them every stored key. ``incoming`` has the table's columns.
        """
        before = self.ranges(version - 1 if base is None else base)
        first_keys = [r.first_key for r in before]
        touched = {r[0] for r in _range_of(F.col(self.key), first_keys, incoming.select(self.key)).select(RANGE).distinct().collect()}
        stored = self._load([before[i].folder for i in touched if before[i].n], incoming.schema)
        merged = _range_of(F.col(self.key), first_keys, merge(stored, incoming).select(*incoming.columns))
        kept = [tuple(r) for i, r in enumerate(before) if i not in touched]
        after = []
        if touched:
            for first, folder, n, number in self._write(merged.repartitionByRange(self.key).sortWithinPartitions(self.key)):
                if n < 2 * self.rows_per_range:
                    after.append((first_keys[number], folder, n))
                else:
                    cut = sorted(self._deal(self._load([folder], incoming.schema), n), key=lambda r: r[0].encode())
                    after += [(first_keys[number], *cut[0][1:]), *cut[1:]]
        self._log(kept + after, incoming.schema, version)
        return [folder for _, folder, n in kept if n]
