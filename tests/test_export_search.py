"""Searching folders of export files with the caller's own parameters and output
folder. The export lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fleetgrid.functions.geo import haversine_m
from fleetgrid.operators import filters

HEADER = '"plan_no","truck_no","utc","lat","lon","speed"'
FIRST = [HEADER, '"P1","T1","2021-03-04 11:50:00","36.55","118.54","0"\r', '"P2","T2","2021-03-04 08:00:00","36.55","118.55","30"']
SECOND = ['"P2","T2","2021-03-04 09:00:00","37.0","119.0","60"', HEADER, '"P2","T2","2021-03-04 13:00:00","36.56","118.54","25"']


@pytest.mark.parametrize("center", [(113.55, 34.80), (-20.0, -60.0), (89.0, 10.0), (91.5, 0.0), (179.5, 5.0), (10.0, 89.9)])
@pytest.mark.parametrize("radius", [0.0, 3000.0, 100_000.0])
def test_swapped_box_never_cuts_rows(spark, center, radius):
    lon, lat = center
    near = spark.range(10_000).select((F.lit(lon) + (F.col("id") % 100 - 50) / 40).alias("lon"),
                                      (F.lit(lat) + (F.floor(F.col("id") / 100) - 50) / 40).alias("lat"))
    wide = spark.range(65_000).select((F.col("id") % 361 - 180).cast("double").alias("lon"),
                                      (F.floor(F.col("id") / 361) - 90).cast("double").alias("lat"))
    rows = near.union(wide)
    plain = rows.filter(haversine_m(F.lit(lon), F.lit(lat), "lon", "lat", swap_axes=True) < radius)
    assert filters.range_circle(rows, lon, lat, radius, swap_axes=True).count() == plain.count()
