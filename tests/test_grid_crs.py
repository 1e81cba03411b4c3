"""Grid arithmetic and reprojection: known anchors, round trips and laws."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lidarmap.functions import crs, grid


def test_mercator_of_a_known_point(spark):
    row = spark.range(1).select(
        grid.mercator_x(F.lit(-90.2528)).alias("x"), grid.mercator_y(F.lit(29.343032)).alias("y")
    ).first()
    assert math.isclose(row.x, -10046895.738667, abs_tol=1e-5)
    assert math.isclose(row.y, 3419379.191706, abs_tol=1e-5)


def test_utm_forward_matches_published_value():
    e, n = crs.lonlat_to_utm(-90.2528, 29.343032, 15)
    assert abs(e - 766742.36) < 0.01 and abs(n - 3249126.83) < 0.01


def test_utm_inverse_round_trips_to_a_millimetre(spark):
    pts = [(-90.2528, 29.343032, 15, False), (-93.0, 0.5, 15, False), (-95.9, 45.0, 15, False),
           (151.2, -33.9, 56, True), (3.0, 60.0, 31, False), (-87.5, 10.0, 16, False)]
    rows = []
    for lon, lat, zone, south in pts:
        e, n = crs.lonlat_to_utm(lon, lat, zone, south)
        rows.append((lon, lat, e, n, zone, south))
    df = spark.createDataFrame(rows, "lon double, lat double, e double, n double, zone int, south boolean")
    lon, lat = crs.utm_to_lonlat(F.col("e"), F.col("n"), F.col("zone"), F.col("south"))
    for r in df.select("lon", "lat", lon.alias("lon2"), lat.alias("lat2")).collect():
        # 1e-8 degrees is about a millimetre.
        assert abs(r.lon - r.lon2) < 1e-8 and abs(r.lat - r.lat2) < 1e-8, r


def test_reprojection_by_code(spark):
    e, n = crs.lonlat_to_utm(-90.2528, 29.343032, 15)
    df = spark.createDataFrame(
        [(e, n, 26915), (e, n, 32615), (-90.2528, 29.343032, 4326), (-10046895.738667, 3419379.191706, 3857), (1.0, 2.0, 2154)],
        "x double, y double, crs int",
    )
    mx, my = crs.to_web_mercator(F.col("x"), F.col("y"), F.col("crs"))
    out = df.select(mx.alias("mx"), my.alias("my")).collect()
    for r in out[:4]:
        assert abs(r.mx - -10046895.738667) < 0.01 and abs(r.my - 3419379.191706) < 0.01
    assert out[4].mx is None and out[4].my is None


def test_wkt_code_is_the_last_authority(spark):
    wkt = 'PROJCS["x",GEOGCS["y",AUTHORITY["EPSG","4269"]],AUTHORITY["EPSG","26915"]]'
    df = spark.createDataFrame([(None, wkt), (3857, wkt), (2154, None), (None, None), (None, 'AUTHORITY["EPSG","99999999999999"]')],
                               "epsg int, wkt string")
    got = [r[0] for r in df.select(crs.resolve_crs(F.col("epsg"), F.col("wkt"))).collect()]
    assert got == [26915, 3857, None, None, None]


def test_zorder_examples(spark):
    df = spark.createDataFrame([(65351, 108704), (8168, 13588), (0, 0)], "c long, r long")
    got = [r[0] for r in df.select(grid.zorder_key("c", "r")).collect()]
    assert got == [12311697429, 192370272, 0]


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 2**26 - 1), st.integers(0, 2**26 - 1))
def test_zorder_parent_law(spark, col, row):
    df = spark.createDataFrame([(col, row)], "c long, r long")
    r = df.select(grid.zorder_key("c", "r").alias("z"),
                  grid.zorder_key(F.col("c") / 2 - F.col("c") % 2 / 2, F.col("r") / 2 - F.col("r") % 2 / 2).alias("zp")).first()
    assert r.zp == r.z >> 2


def test_cells_at_world_edges_are_clamped(spark):
    df = spark.createDataFrame([(grid.HALF_WORLD, -grid.HALF_WORLD), (-grid.HALF_WORLD, grid.HALF_WORLD)], "x double, y double")
    r = df.select(grid.cell_x("x", 0).alias("gx"), grid.cell_y("y", 0).alias("gy")).collect()
    assert (r[0].gx, r[0].gy) == (255, 255) and (r[1].gx, r[1].gy) == (0, 0)


def test_staged_reprojection_equals_expression(spark):
    rows = [(e, n, code) for lon, lat in ((-90.2528, 29.343032), (-91.0, 30.1), (-89.4, 28.9))
            for code in (26915, 32615) for e, n in [crs.lonlat_to_utm(lon, lat, 15)]]
    rows += [(151.2, -33.9, 4326), (-10046895.7, 3419379.2, 3857), (1.0, 2.0, 2154), (500000.0, 1000.0, 32756)]
    df = spark.createDataFrame(rows, "x double, y double, crs int")
    mx, my = crs.to_web_mercator(F.col("x"), F.col("y"), F.col("crs"))
    expected = [(r.mx, r.my) for r in df.select(mx.alias("mx"), my.alias("my")).collect()]
    got = [(r.x, r.y) for r in crs.reproject_to_web_mercator(df).select("x", "y").collect()]
    assert got == expected
    assert crs.reproject_to_web_mercator(df).columns == df.columns
