"""Holes of a layer against a flood fill, and heights above ground against single triangles."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lidarmap.functions.grid import HALF_WORLD
from lidarmap.operators import gaps
from lidarmap.plans import terrain
from lidarmap.sources import catalog as C
from tests.conftest import data_dir


def _flood(tiles: dict) -> set:
    """Holes of ``tiles`` (key to 256 x 256 array, NaN for gaps), one cell after the other."""
    left = set()
    for (col, row), values in tiles.items():
        ys, xs = np.nonzero(np.isnan(values))
        left |= set(zip((col * 256 + xs).tolist(), (row * 256 + ys).tolist(), strict=True))
    holes = set()
    while left:
        cells, enclosed = [left.pop()], True
        for x, y in cells:
            for near in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if (near[0] // 256, near[1] // 256) not in tiles:
                    enclosed = False
                elif near in left:
                    left.remove(near)
                    cells.append(near)
        gy, gx = min((y, x) for x, y in cells)
        holes.add((gx, gy, len(cells), len({(x // 256, y // 256) for x, y in cells}), enclosed))
    return holes


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.booleans(), min_size=7, max_size=7), min_size=7, max_size=7))
def test_labels_are_first_cells(rows):
    gap = np.array(rows)
    labels = gaps.label_gaps(gap)
    assert ((labels >= 0) == gap).all()
    for y, x in zip(*np.nonzero(gap), strict=True):
        for v, u in ((y, x + 1), (y + 1, x)):
            if v < 7 and u < 7 and gap[v, u]:
                assert labels[y, x] == labels[v, u]
    names, first = np.unique(labels.ravel(), return_index=True)
    assert all(n == -1 or n == f for n, f in zip(names, first, strict=True))


def test_hole_that_winds_through_tiles(spark):
    # Made-up tiles: a channel that leaves and enters the same tiles again and again, a lake and a leak.
    tiles = {(c, r): np.ones((256, 256)) for c in range(10, 13) for r in range(20, 22)}
    whole = np.ones((512, 768))
    for turn in range(0, 240, 8):
        whole[turn, 100:700] = whole[turn + 4, 100:700] = np.nan
        whole[turn : turn + 5, 699 if turn % 16 else 100] = np.nan
        whole[turn + 4 : turn + 9, 100 if turn % 16 else 699] = np.nan
    whole[300:320, 250:260] = whole[400, 760:] = whole[330, 5] = whole[331, 6] = np.nan
    for (c, r), values in tiles.items():
        values[:] = whole[(r - 20) * 256 : (r - 19) * 256, (c - 10) * 256 : (c - 9) * 256]
    rows = [(c, r, [None if np.isnan(v) else float(v) for v in values.ravel()]) for (c, r), values in tiles.items()]
    df = spark.createDataFrame(rows, "tile_col long, tile_row long, values array<double>")
    found = [tuple(r) for r in gaps.gap_regions(df).collect()]
    assert len(found) == len(set(found)) and set(found) == _flood(tiles)
    assert max(r[3] for r in found) == 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gap_regions(spark, scale):
    folder = data_dir(scale)
    tiles = terrain._base_level(spark, folder, "coastal-dem").collect()
    arrays = {(t.tile_col, t.tile_row): np.array(t["values"], float).reshape(256, 256) for t in tiles}
    assert {tuple(r) for r in terrain.data_gap_regions(spark, folder).collect()} == _flood(arrays)
    assert terrain.data_gap_regions(spark, folder, "no such layer").count() == 0


def _flattened(tiles: dict) -> dict:
    """``tiles`` with each hole at the least height beside it, one cell after the other."""
    heights = {(c * 256 + x, r * 256 + y): v for (c, r), values in tiles.items() for (y, x), v in np.ndenumerate(values)}
    left = {cell for cell, v in heights.items() if np.isnan(v)}
    flat = {key: values.copy() for key, values in tiles.items()}
    while left:
        cells, beside = [left.pop()], []
        for x, y in cells:
            for near in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if near in left:
                    left.remove(near)
                    cells.append(near)
                elif not np.isnan(heights.get(near, np.nan)):
                    beside.append(heights[near])
        for x, y in cells:
            flat[x // 256, y // 256][y % 256, x % 256] = min(beside, default=np.nan)
    return flat


def test_holes_are_filled_at_their_lowest_bank(spark):
    # Made-up heights: scattered gaps, a lake over four tiles, a lake whose lowest bank is in the next tile, an empty tile.
    rng = np.random.default_rng(8)
    whole = rng.uniform(5, 9, (512, 512))
    whole[rng.random((512, 512)) < 0.3] = np.nan
    whole[200:300, 200:300] = np.nan
    whole[10:20, 250:256], whole[10:20, 249], whole[15, 256] = np.nan, 8.0, 1.0
    tiles = {(10 + c, 20 + r): whole[r * 256 : (r + 1) * 256, c * 256 : (c + 1) * 256] for c in (0, 1) for r in (0, 1)}
    tiles[40, 40] = np.full((256, 256), np.nan)
    rows = [(c, r, [None if np.isnan(v) else float(v) for v in values.ravel()]) for (c, r), values in tiles.items()]
    schema = "tile_col long, tile_row long, values array<double>"
    filled = gaps.fill_gaps(spark.createDataFrame(rows, schema)).collect()
    expected = _flattened(tiles)
    assert len(filled) == len(expected) == 5
    for tile in filled:
        np.testing.assert_array_equal(np.array(tile["values"], float).reshape(256, 256), expected[tile.tile_col, tile.tile_row])
    again = gaps.fill_gaps(spark.createDataFrame(filled, schema)).collect()
    assert sorted(again, key=str) == sorted(filled, key=str)


def test_flattened_layer_is_stored_on_every_zoom(spark, tmp_path):
    folder, catalog = data_dir("sf0.001"), str(tmp_path / "catalog")
    tiles = terrain.flatten_water(spark, folder, catalog=catalog).cache()
    assert {r.zoom for r in tiles.select("zoom").distinct().collect()} == set(range(19))
    before = {(t.tile_col, t.tile_row): np.array(t["values"], float).reshape(256, 256) for t in terrain._base_level(spark, folder, "coastal-dem").collect()}
    expected = _flattened(before)
    for tile in tiles.where("zoom = 18").collect():
        np.testing.assert_array_equal(np.array(tile["values"], float).reshape(256, 256), expected[tile.tile_col, tile.tile_row])
    assert C.load_histograms(spark, catalog).agg(F.sum("n")).first()[0] == sum(int((~np.isnan(v)).sum()) for v in expected.values())
