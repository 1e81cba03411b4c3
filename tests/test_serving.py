"""Tiles served by key from a stored catalog with all its zoom levels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from lidarmap.plans import layers
from lidarmap.sources import catalog as C
from lidarmap.sources.tables import read_table

TILE = "layer string, zoom int, tile_col long, tile_row long, values array<double>"
COL, ROW = 40_000, 90_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two layers, a tile without data, a copy, and requests made up for the test."""
    folder = str(tmp_path_factory.mktemp("serving"))
    low, high = [1.0] * 65_536, [1.0] * 32_768 + [9.0] * 32_768
    tiles = [
        ("007", 18, COL, ROW, high), ("007", 18, COL, ROW, high), ("007", 18, COL + 900, ROW, low),
        ("007", 18, COL + 1, ROW, [None] * 65_536), ("other", 18, 5, 6, low),
    ]
    spark.createDataFrame(tiles, TILE).write.parquet(f"{folder}/catalog_tiles.parquet")
    paths = [
        f"/tiles/007/18/{COL}/{ROW}", f"/tiles/007/18/{COL}/{ROW}", f"/tiles/007/17/{COL // 2}/{ROW // 2}", "/tiles/007/0/0/0",
        f"/tiles/007/18/{COL + 1}/{ROW}", f"/tiles/007/18/{COL + 2}/{ROW}", "/tiles/007/19/1/1", "/tiles/none/18/5/6", "/tiles/007/x/1/1",
    ]
    requests = spark.createDataFrame(list(enumerate(paths)), "request_id long, path string")
    times = [F.to_timestamp(F.lit("2024-05-01 10:00:00")).alias(n) for n in ("requested_at", "received_at")]
    requests.select("*", *times, F.lit("s").alias("session_id")).write.parquet(f"{folder}/tile_requests.parquet")
    ramps = [(ramp, i, color) for ramp in ("viridis", "inferno") for i, color in enumerate((0x0000FFFF, 0xFF0000FF))]
    spark.createDataFrame(ramps, "ramp string, position int, rgba long").write.parquet(f"{folder}/color_ramps.parquet")
    return folder


def test_lookup_reads_only_the_levels_and_keys_asked_for(spark, tables, tmp_path):
    catalog = str(tmp_path / "catalog")
    stored = spark.read.parquet(f"{tables}/catalog_tiles.parquet")
    layers.store_pyramids(spark, stored, catalog)
    keys = spark.createDataFrame([("007", 18, COL, ROW), ("007", 18, -1, ROW)], "layer string, zoom int, tile_col long, tile_row long")
    found = C.find_tiles(spark, catalog, keys)
    assert [(r.tile_col, r.tile_row) for r in found.collect()] == [(COL, ROW)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "zkey" in line)
    assert "zoom" in scan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "GreaterThanOrEqual(zkey" in scan.split("PushedFilters")[1]
    assert C.find_tiles(spark, catalog, keys.where("zoom = 3")).count() == 0
    with pytest.raises(AnalysisException):
        C.create_catalog(spark, stored, catalog)
