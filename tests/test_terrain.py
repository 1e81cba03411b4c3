"""Terrain jobs against reference SQL and planes whose slope is known."""

from __future__ import annotations

import math

import pytest

from lidarmap.functions.grid import BASE_ZOOM, cell_size
from lidarmap.plans import survey, survey_sql, terrain, terrain_sql
from tests.conftest import assert_frames_match, duck, oracle, to_pandas

EQUATOR = 1 << 25


def test_elevation_change(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW catalog_tiles AS SELECT * FROM read_parquet('{sf001}/catalog_tiles.parquet')")
    expected = con.sql(terrain_sql.ELEVATION_CHANGE).df()
    assert expected["compared"].sum() > 0
    assert_frames_match(to_pandas(terrain.elevation_change(spark, sf001)), expected, ["tile_col", "tile_row"], rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize(("east", "north", "aspect"), [(1, 0, 270.0), (-1, 0, 90.0), (0, 1, 180.0), (0, -1, 0.0), (0, 0, None)])
def test_slope_of_planes_across_a_tile_corner(spark, east, north, aspect):
    side = cell_size(BASE_ZOOM)
    cells = [(EQUATOR + x, EQUATOR + y, side * (east * x - north * y)) for x in range(-2, 2) for y in range(-2, 2)]
    rows = terrain.slope(spark.createDataFrame(cells, "gx long, gy long, v double")).collect()
    assert {(r.gx - EQUATOR, r.gy - EQUATOR) for r in rows} == {(x, y) for x in (-1, 0) for y in (-1, 0)}
    for row in rows:
        assert math.isclose(row.slope, 45.0 if aspect is not None else 0.0, abs_tol=1e-6)
        assert row.aspect == aspect if aspect is None else math.isclose(row.aspect, aspect, abs_tol=1e-6)


def test_classes_by_tile(spark, sf001):
    actual = to_pandas(survey.classify_points_by_tile(spark, sf001))
    assert_frames_match(actual, oracle(sf001, survey_sql.CLASSIFY_POINTS_BY_TILE), ["tile_col", "tile_row"])
