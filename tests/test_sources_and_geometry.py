import math

from fleetgrid.operators import geometry, grid


def test_geometry_cases(spark):
    df = spark.createDataFrame([(118.54, 36.55, 118.54659, 36.55667), (118.54, 36.55, 118.55, 36.55),
                                (118.54, 36.55, 118.54, 36.56)], "a_lon double, a_lat double, b_lon double, b_lat double")
    true_d = [r["dist_m"] for r in geometry.with_distance(df, "a_lon", "a_lat", "b_lon", "b_lat").collect()]
    swap_d = [r["dist_m"] for r in geometry.with_distance(df, "a_lon", "a_lat", "b_lon", "b_lat", True).collect()]
    assert [round(d, 3) for d in true_d] == [946.874, 893.270, 1111.949]
    assert [round(d, 3) for d in swap_d] == [813.970, 1111.949, 531.258]
    m = geometry.to_mercator(spark.createDataFrame([(118.54, 36.55), (180.0, 0.0), (0.0, 90.0)], "lon double, lat double")).collect()
    assert round(m[0]["x"], 3) == 13195812.439 and round(m[0]["y"], 3) == 4376566.835
    assert round(m[1]["x"], 3) == 20037508.343 and m[2]["x"] is None
    segs = spark.createDataFrame([(5.0, 3.0, 0.0, 0.0, 10.0, 0.0), (-3.0, 4.0, 0.0, 0.0, 10.0, 0.0),
                                  (13.0, 4.0, 0.0, 0.0, 10.0, 0.0), (0.0, 0.0, 0.0, 0.0, 10.0, 0.0),
                                  (4.0, 0.0, 0.0, 0.0, 10.0, 0.0), (3.0, 4.0, 0.0, 0.0, 0.0, 0.0)],
                                 "x double, y double, ax double, ay double, bx double, by double")
    assert [r["dist_m"] for r in geometry.with_segment_distance(segs).collect()] == [3, 5, 5, 0, 0, 5]
    cells = geometry.with_grid_cell(spark.createDataFrame([(10.0, 10.0), (-0.5, 0.1)], "lon double, lat double"),
                                    grid.Extent(0.0, 0.0, 10.0, 10.0)).collect()
    assert (cells[0]["cell_x"], cells[0]["cell_y"]) == (10, 10) and cells[1]["cell_x"] == 0
    back = geometry.to_wgs84(geometry.to_mercator(spark.createDataFrame([(113.5, 34.8)], "lon double, lat double")
                                                  ).select("x", "y")).first()
    assert math.isclose(back["lon"], 113.5, abs_tol=1e-9) and math.isclose(back["lat"], 34.8, abs_tol=1e-9)
