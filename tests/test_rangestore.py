"""Upserts that rewrite only the ranges they touch, with answers worked out by hand.
All rows are made up for the tests."""

from pyspark.sql import functions as F
from fleetgrid.operators.rangestore import RangeStore

ROW = "row_key string, v int"


def newest(stored, incoming):
    """Incoming rows win over stored ones, the greatest value among incoming ones."""
    best = incoming.groupBy("row_key").agg(F.max("v").alias("v"))
    return stored.join(best, "row_key", "left_anti").unionByName(best)


def rows_of(table):
    return sorted((r.row_key, r.v) for r in table.collect())


def test_an_upsert_rewrites_only_the_ranges_it_touches(spark, tmp_out):
    keys = [f"k{i:03d}" for i in range(100)]
    store = RangeStore(spark, f"{tmp_out}/store", rows_per_range=10)
    store.create(spark.createDataFrame([(k, 0) for k in keys], ROW))
    assert rows_of(store.read()) == [(k, 0) for k in keys]
    before = store.ranges()
    assert len(before) > 5 and before[0].first_key == ""
    changed = spark.createDataFrame([("k000", 1), ("k000", 3), ("k000", 2), ("a", 5), ("k0005", 7)], ROW)
    kept = store.upsert(changed, newest, 1)
    assert len(kept) == len(before) - 1 and set(kept) < {r.folder for r in before}
    want = sorted([(k, 0) for k in keys[1:]] + [("a", 5), ("k000", 3), ("k0005", 7)])
    assert rows_of(store.read()) == want
    assert rows_of(store.read(0)) == [(k, 0) for k in keys]
    store.upsert(changed, newest, 2)
    assert rows_of(store.read()) == want
    store.upsert(changed.limit(0), newest, 3)
    assert rows_of(store.read()) == want


def test_ranges_that_grew_are_cut(spark, tmp_out):
    store = RangeStore(spark, f"{tmp_out}/store", rows_per_range=10)
    store.create(spark.createDataFrame([], ROW))
    assert rows_of(store.read()) == []
    store.upsert(spark.createDataFrame([("é", 1), ("m", 1)], ROW), newest, 1)
    store.upsert(spark.createDataFrame([(f"n{i}", i) for i in range(60)], ROW), newest, 2)
    assert len(store.ranges()) > 3 and max(r.n for r in store.ranges()) < 30
    assert rows_of(store.read()) == sorted([("é", 1), ("m", 1)] + [(f"n{i}", i) for i in range(60)])
    kept = store.upsert(spark.createDataFrame([("zz", 9), ("n0", 100)], ROW), newest, 3)
    assert kept and ("n0", 100) in rows_of(store.read()) and len(rows_of(store.read())) == 63
