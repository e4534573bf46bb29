import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgrid.functions.geo import haversine_m, mercator_x, mercator_y, wgs84_lat, wgs84_lon
from fleetgrid.operators import dwell, filters


def _points(spark, seed, center_lon, center_lat, spread):
    rnd = random.Random(seed)
    rows = [(i, max(-180.0, min(180.0, center_lon + rnd.uniform(-spread, spread))),
             max(-89.9, min(89.9, center_lat + rnd.uniform(-spread, spread)))) for i in range(300)]
    return spark.createDataFrame(rows, "id long, lon double, lat double")


@settings(max_examples=8, deadline=None)
@given(lon=st.floats(-179.9, 179.9), lat=st.floats(-89.5, 89.5), radius=st.floats(0, 400000),
       seed=st.integers(0, 1000))
def test_circle_box_never_cuts_rows(spark, lon, lat, radius, seed):
    pts = _points(spark, seed, lon, lat, 5.0)
    with_box = {r["id"] for r in filters.range_circle(pts, lon, lat, radius).collect()}
    dist = haversine_m(F.lit(lon), F.lit(lat), F.col("lon"), F.col("lat"))
    plain = {r["id"] for r in pts.filter(dist < radius).collect()}
    assert with_box == plain


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 1000))
def test_haversine_symmetric_and_mercator_round_trip(spark, seed):
    pts = _points(spark, seed, 0.0, 0.0, 80.0)
    other = pts.select(F.col("id"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2")) \
        .withColumn("id", (F.col("id") + 1) % 300)
    pairs = pts.join(other, "id")
    d = pairs.select((haversine_m("lon", "lat", "lon2", "lat2") - haversine_m("lon2", "lat2", "lon", "lat"))
                     .alias("asym")).agg(F.max(F.abs("asym"))).first()[0]
    assert d < 1e-6
    back = pts.select("lon", "lat", mercator_x("lon", "lat").alias("x"), mercator_y("lon", "lat").alias("y")) \
        .select((F.abs(wgs84_lon("x") - F.col("lon"))).alias("dl"), (F.abs(wgs84_lat("y") - F.col("lat"))).alias("dp"))
    worst = back.agg(F.max("dl"), F.max("dp")).first()
    assert worst[0] < 1e-9 and worst[1] < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    fixes = spark.read.parquet(f"{sf001}/fixes.parquet")
    one = dwell.dwell_by_plan(fixes.coalesce(1))
    many = dwell.dwell_by_plan(fixes.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    top1 = [tuple(r) for r in dwell.top_dwell(fixes.coalesce(1), 10).collect()]
    top2 = [tuple(r) for r in dwell.top_dwell(fixes.repartition(13), 10).collect()]
    assert sorted(top1) == sorted(top2)
