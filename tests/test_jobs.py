"""End-to-end jobs: ingest, viewshed on the ingested DEM, rendering of stored layers."""

from __future__ import annotations

import numpy as np
import pytest

from lidarmap.operators import raster as R
from lidarmap.plans import jobs
from lidarmap.session import run_dir
from lidarmap.sources import catalog as C
from lidarmap.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    folder = data_dir("sf0.001")
    cat = str(tmp_path_factory.mktemp("ingest") / "cat")
    tiles = jobs.ingest_dem(spark, folder, catalog=cat).cache()
    return folder, cat, tiles


def test_ingest_refuses_to_overwrite(spark, ingested):
    folder, cat, _ = ingested
    with pytest.raises(C.LevelExistsError):
        jobs.ingest_dem(spark, folder, catalog=cat)


def test_viewshed_on_ingested_dem(spark, tmp_path):
    folder = data_dir("sf0.001")
    got = jobs.viewshed_on_ingested_dem(spark, folder, catalog=str(tmp_path / "cat")).collect()
    assert got and all(r.n_seen >= 1 for r in got)


def test_updated_layer_equals_a_full_ingest(spark, sf0001):
    headers, points = read_table(spark, sf0001, "las_headers"), read_table(spark, sf0001, "las_points")
    catalog = run_dir(spark, "catalog")
    updated = {r[1:4]: r for r in jobs.update_dem_layer(spark, sf0001, catalog=catalog).collect()}
    whole = {r[1:4]: r["values"] for r in jobs.ingest_dem(spark, sf0001).collect()}
    assert updated.keys() == whole.keys()
    for key, values in whole.items():
        np.testing.assert_allclose(np.array(updated[key]["values"], float), np.array(values, float), atol=1e-9)
    base = [r["changed"] for r in updated.values() if r["zoom"] == 18]
    assert 0 < sum(base) < len(base), "tiles far from the new deliveries stay as stored"
    assert updated[(0, 0, 0)]["changed"]

    # Applying the same deliveries again changes nothing.
    assert jobs.update_survey(spark, headers, points, catalog).count() == 0
    histogram = C.load_histograms(spark, catalog).drop("layer").collect()
    cells = R.unpack_tiles(C.read_layer(spark, catalog, "survey-dem", 18))
    assert sorted(histogram) == sorted(R.layer_histogram(cells).drop("layer").collect())


def test_tile_pyramid_equals_the_cell_pyramid(spark, sf0001):
    tiles = R.distinct_tiles(read_table(spark, sf0001, "dem_tiles"))
    by_cell = R.build_pyramid(R.unpack_tiles(tiles), 18, 14)
    by_tile = R.unpack_tiles(R.build_tile_pyramid(R.nan_to_null(tiles), 18, 14))
    key = ["layer", "zoom", "gx", "gy"]
    joined = by_cell.join(by_tile.withColumnRenamed("v", "w"), key, "full")
    assert joined.where("v IS NULL OR w IS NULL OR abs(v - w) > 1e-9").count() == 0
    assert joined.count() > 65536
