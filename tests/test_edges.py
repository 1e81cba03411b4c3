"""Edge cases of stored levels, images, request paths, halos and viewsheds, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lidarmap.functions.grid import HALF_WORLD
from lidarmap.operators import raster
from lidarmap.sources import catalog
from lidarmap.streaming.request_counts import classify_requests

TILES = "tile_col long, tile_row long, values array<double>"


def test_replacing_a_level_with_no_tiles_is_refused(spark, tmp_path):
    tiles = spark.createDataFrame([(1, 2, [1.0] * 65536)], TILES)
    catalog.replace_layer(spark, tiles, str(tmp_path), "dem", 18)
    with pytest.raises(catalog.EmptyLevelError):
        catalog.replace_layer(spark, tiles.limit(0), str(tmp_path), "dem", 18)
    assert catalog.read_layer(spark, str(tmp_path), "dem", 18).count() == 1


def test_request_hours_do_not_depend_on_the_time_zone(spark):
    at = dt.datetime(2026, 1, 1, 10, 40, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame([(1, "/tiles/dem/18/1/2", at, at)], "request_id long, path string, requested_at timestamp, received_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hour = classify_requests(requests).select(F.unix_seconds("window_start")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hour == int(at.replace(minute=0).timestamp())


def test_each_pyramid_level_is_the_mean_of_the_one_below(spark):
    cells = spark.createDataFrame([("dem", 18, x, 0, float(x)) for x in range(4)], "layer string, zoom int, gx long, gy long, v double")
    levels = {(r["zoom"], r["gx"]): r["v"] for r in raster.build_pyramid(cells, 18, 16).collect()}
    assert (levels[17, 0], levels[17, 1], levels[16, 0]) == (0.5, 2.5, 1.5)
