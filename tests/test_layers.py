"""Layer jobs over stored tiles and the catalog, checked against the reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lidarmap.operators import raster as R
from lidarmap.plans import layers
from lidarmap.plans import layers_sql as Q
from lidarmap.sources import catalog as C
from tests.conftest import assert_frames_match, data_dir, oracle, to_pandas

TILE = ["layer", "zoom", "tile_col", "tile_row"]
CASES = [
    (layers.read_layer, Q.READ_LAYER, TILE),
    (layers.write_layer, Q.WRITE_LAYER, TILE),
    (layers.replace_layer, Q.WRITE_LAYER, TILE),
    (layers.list_layers, Q.LIST_LAYERS, ["layer"]),
    (layers.key_bounds, Q.KEY_BOUNDS, ["layer", "zoom"]),
    (layers.layer_metadata, Q.LAYER_METADATA, ["layer", "zoom"]),
    (layers.tile_extents, Q.TILE_EXTENTS, TILE),
    (layers.zorder_keys, Q.ZORDER_KEY, TILE),
    (layers.unpack_tiles, Q.UNPACK_TILES, ["layer", "zoom", "gx", "gy"]),
    (layers.pack_tiles, Q.PACK_TILES, TILE),
    (layers.dem_coverage_per_tile, Q.DEM_COVERAGE_PER_TILE, TILE),
    (layers.downsample, Q.DOWNSAMPLE, ["layer", "zoom", "gx", "gy"]),
    (layers.build_pyramid, Q.BUILD_PYRAMID, ["layer", "zoom", "gx", "gy"]),
    (layers.layer_histogram, Q.LAYER_HISTOGRAM, ["layer", "bucket"]),
    (layers.store_layer_histogram, Q.STORE_LAYER_HISTOGRAM, ["layer", "bucket"]),
    (layers.quantile_breaks, Q.QUANTILE_BREAKS, ["layer", "i"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    folder = data_dir(scale)
    actual = to_pandas(job(spark, folder))
    expected = oracle(folder, sql)
    assert_frames_match(actual, expected, key, rel=1e-9, abs_tol=1e-9)


def _cells(spark, rows):
    return spark.createDataFrame(rows, "layer string, zoom int, gx long, gy long, v double")


def test_partial_parent_is_the_mean_of_children_with_data(spark):
    cells = _cells(spark, [("a", 18, 10, 20, 1.0), ("a", 18, 11, 21, 3.0)])
    out = R.downsample(cells).collect()
    assert [(r.zoom, r.gx, r.gy, r.v) for r in out] == [(17, 5, 10, 2.0)]


def test_constant_layer_has_one_bucket_and_equal_breaks(spark):
    cells = _cells(spark, [("v", 18, i, 0, 1.0) for i in range(7)])
    h = R.layer_histogram(cells).collect()
    assert [(r.bucket, r.lo, r.hi, r.n) for r in h] == [(0, 1.0, 1.0, 7)]
    b = R.quantile_breaks(R.layer_histogram(cells), 20).collect()
    assert len(b) == 20 and {r["break"] for r in b} == {1.0}


def test_pack_then_unpack_gives_the_cells_back(spark):
    rows = [("a", 18, 256 * 3 + 5, 256 * 7 + 9, 2.5), ("a", 18, 256 * 3 + 255, 256 * 7, -1.0), ("a", 18, 0, 0, 4.0)]
    cells = _cells(spark, rows)
    tiles = R.pack_tiles(cells)
    assert tiles.count() == 2
    back = sorted(tuple(r) for r in R.unpack_tiles(tiles).collect())
    assert back == sorted(rows)


def test_adaptive_histogram_is_exact_in_total_and_bounded_in_rank(spark):
    folder = data_dir("sf0.01")
    cells = layers.base_cells(spark, folder)
    h = to_pandas(R.adaptive_histogram(cells))
    v = to_pandas(cells)
    import numpy as np
    for layer, g in h.groupby("layer"):
        vals = np.sort(v[v.layer == layer].v.to_numpy())
        g = g.sort_values("bucket")
        assert len(g) <= 20 and g.n.sum() == len(vals)
        assert g.lo.min() >= vals[0] and g.lo.max() <= vals[-1]
        c = g.lo.to_numpy()
        xs = np.unique(np.concatenate([vals, np.linspace(vals[0], vals[-1], 1001)]))
        true = np.searchsorted(vals, xs, side="right")
        # Cumulative counts placed at the centroids, through and up to half of each.
        for cum in (np.cumsum(g.n.to_numpy()), np.cumsum(g.n.to_numpy()) - g.n.to_numpy() / 2):
            if len(c) == 1 and cum[0] < len(vals):
                continue
            est = np.interp(xs, c, cum, left=0, right=len(vals))
            assert np.max(np.abs(est - true)) <= 0.05 * len(vals), layer


def test_approx_breaks_are_within_the_rank_bound(spark):
    folder = data_dir("sf0.01")
    import numpy as np
    cells = layers.base_cells(spark, folder).where(F.col("layer") == "coastal-dem")
    b = to_pandas(R.approx_quantile_breaks(cells)).sort_values("i")
    vals = np.sort(to_pandas(cells).v.to_numpy())
    assert b["break"].is_monotonic_increasing and b["break"].iloc[-1] == vals[-1]
    for i, br in zip(b.i, b["break"]):
        share = np.searchsorted(vals, br, side="right") / len(vals)
        assert abs(share - i / 20) <= 0.05


def test_write_layer_refuses_an_existing_level_and_replace_is_isolated(spark, tmp_path):
    folder = data_dir("sf0.001")
    cat = str(tmp_path / "catalog")
    tiles = R.nan_to_null(layers.level_tiles(spark, folder, "coastal-dem", 18))
    C.write_layer(spark, tiles, cat, "coastal-dem", 18)
    C.write_layer(spark, tiles.limit(1), cat, "coastal-dem", 17)
    before = sorted(tuple(r) for r in C.read_layer(spark, cat, "coastal-dem", 18).select("tile_col", "tile_row", "zkey").collect())
    with pytest.raises(C.LevelExistsError):
        C.write_layer(spark, tiles.limit(1), cat, "coastal-dem", 18)
    after = sorted(tuple(r) for r in C.read_layer(spark, cat, "coastal-dem", 18).select("tile_col", "tile_row", "zkey").collect())
    assert before == after
    z17 = sorted(str(p) for p in (tmp_path / "catalog" / "tiles" / "layer=coastal-dem" / "zoom=17").iterdir())
    C.replace_layer(spark, tiles.limit(1), cat, "coastal-dem", 18)
    C.replace_layer(spark, tiles.limit(1), cat, "coastal-dem", 18)
    assert C.read_layer(spark, cat, "coastal-dem", 18).count() == 1
    assert sorted(str(p) for p in (tmp_path / "catalog" / "tiles" / "layer=coastal-dem" / "zoom=17").iterdir()) == z17
    md = C.read_metadata(spark, cat).where("zoom = 18").collect()
    assert len(md) == 1 and md[0].tiles == 1
    with pytest.raises(C.EmptyLevelError):
        C.write_layer(spark, tiles.limit(0), cat, "empty", 18)
    layers_listed = {r.layer: list(r.zooms) for r in C.list_layers(spark, cat).collect()}
    assert layers_listed == {"coastal-dem": [17, 18]}


def test_tiles_are_stored_in_zorder(spark, tmp_path):
    folder = data_dir("sf0.1")
    cat = str(tmp_path / "catalog")
    tiles = R.nan_to_null(layers.level_tiles(spark, folder, "coastal-dem", 18))
    C.write_layer(spark, tiles, cat, "coastal-dem", 18)
    import pyarrow.parquet as pq
    import glob
    for f in glob.glob(f"{cat}/tiles/layer=coastal-dem/zoom=18/*.parquet"):
        z = pq.read_table(f, columns=["zkey"]).column("zkey").to_pylist()
        assert z == sorted(z)


def test_store_histogram_replaces_only_its_layer(spark, tmp_path):
    cat = str(tmp_path / "catalog")
    h1 = spark.createDataFrame([("a", 0, 1.0, 2.0, 3), ("b", 0, 5.0, 5.0, 1)], "layer string, bucket int, lo double, hi double, n long")
    C.store_histograms(h1, cat)
    h2 = spark.createDataFrame([("a", 1, 7.0, 8.0, 9)], "layer string, bucket int, lo double, hi double, n long")
    C.store_histograms(h2, cat)
    got = sorted(tuple(r) for r in C.load_histograms(spark, cat).collect())
    assert got == [("a", 1, 7.0, 8.0, 9), ("b", 0, 5.0, 5.0, 1)]


def test_read_layer_prunes_to_one_level(spark, tmp_path):
    folder = data_dir("sf0.001")
    cat = str(tmp_path / "catalog")
    tiles = R.nan_to_null(layers.level_tiles(spark, folder, "coastal-dem", 18))
    C.write_layer(spark, tiles, cat, "coastal-dem", 18)
    C.write_layer(spark, tiles, cat, "other", 18)
    df = C.read_layer(spark, cat, "coastal-dem", 18)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pf = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "coastal-dem" in pf and "18" in pf
    assert df.count() == tiles.count()
