"""Survey points over zoom levels: every cell that has points left takes one."""

from __future__ import annotations

import numpy as np
import pytest

from lidarmap.functions.grid import HALF_WORLD
from lidarmap.operators import point_pyramid as PP
from lidarmap.plans import survey
from lidarmap.sources.point_tiles import read_point_tile
from tests.conftest import data_dir, to_pandas


def _check(placed, cells):
    """``placed``: the zoom of every point; ``cells``: its cell at zoom 18. Follows the rule zoom by zoom."""
    assert set(placed) == set(cells)
    for zoom in range(18):
        left = {}
        for point, (gx, gy) in cells.items():
            if placed[point] >= zoom:
                left.setdefault((gx >> 18 - zoom, gy >> 18 - zoom), []).append(placed[point])
        assert all(zooms.count(zoom) == 1 for zooms in left.values()), zoom


def test_every_cell_takes_one_point(spark):
    rng = np.random.default_rng(3)
    # Made-up points: some all over the world, a dense patch, and many at one position.
    spots = np.concatenate([rng.uniform(-HALF_WORLD, HALF_WORLD, (200, 2)), 5e5 + rng.uniform(0, 40, (1500, 2)), np.full((60, 2), 7e5)])
    points = spark.createDataFrame([(i, float(x), float(y), 1.0) for i, (x, y) in enumerate(spots)], "point_id long, x double, y double, z double")
    got = to_pandas(PP.point_pyramid(points))
    cells = {r.point_id: (r.gx, r.gy) for r in PP.assign_tiles(points).collect()}
    _check(dict(zip(got.point_id, got.zoom, strict=True)), cells)
    for row in got.itertuples():
        gx, gy = cells[row.point_id]
        assert (row.tile_col, row.tile_row) == (gx >> 18 - row.zoom >> 8, gy >> 18 - row.zoom >> 8)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_survey_is_stored_by_tile(spark, tmp_path, scale):
    folder = str(tmp_path / "points")
    got = to_pandas(survey.build_point_pyramid(spark, data_dir(scale), folder))
    cells = {r.point_id: (r.gx, r.gy) for r in survey.assign_tiles(spark, data_dir(scale)).collect()}
    assert got.point_id.is_unique
    _check(dict(zip(got.point_id, got.zoom, strict=True)), cells)
    (zoom, col, row), own = max(got.groupby(["zoom", "tile_col", "tile_row"]), key=lambda group: len(group[1]))
    read = read_point_tile(spark, folder, int(zoom), int(col), int(row))
    assert sorted(r.point_id for r in read.collect()) == sorted(own.point_id)
