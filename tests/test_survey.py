"""Survey jobs over the LAS tables, checked against the reference SQL."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from lidarmap.functions.crs import reproject_to_web_mercator
from lidarmap.operators import points as P
from lidarmap.plans import survey
from lidarmap.plans import survey_sql as Q
from lidarmap.sources import las_tables as L
from tests.conftest import assert_frames_match, data_dir, oracle, to_pandas

CASES = [
    (survey.read_las_headers, Q.READ_LAS_HEADERS, ["file_id"]),
    (survey.validate_las_files, Q.VALIDATE_LAS_FILES, ["file_id"]),
    (survey.current_las_files, Q.CURRENT_LAS_FILES, ["path"]),
    (survey.read_las_points, Q.READ_LAS_POINTS, ["point_id"]),
    (survey.upsert_survey_points, Q.UPSERT_SURVEY_POINTS, ["point_id"]),
    (survey.header_record_reconciliation, Q.HEADER_RECORD_RECONCILIATION, ["file_id"]),
    (survey.count_points, Q.COUNT_POINTS, ["n"]),
    (survey.count_points_per_file, Q.COUNT_POINTS_PER_FILE, ["file_id"]),
    (survey.select_dimensions, Q.SELECT_DIMENSIONS, ["point_id"]),
    (survey.reproject_points, Q.REPROJECT_POINTS, ["point_id"]),
    (survey.assign_tiles, Q.ASSIGN_TILES, ["point_id"]),
    (survey.drop_sparse_tiles, Q.DROP_SPARSE_TILES, ["point_id"]),
    (survey.tile_point_stats, Q.TILE_POINT_STATS, ["tile_col", "tile_row"]),
    (survey.file_tile_index, Q.FILE_TILE_INDEX, ["file_id", "tile_col", "tile_row"]),
    (survey.merge_coincident_points, Q.MERGE_COINCIDENT_POINTS, ["x", "y"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    actual = to_pandas(job(spark, folder))
    expected = oracle(folder, sql)
    assert_frames_match(actual, expected, key, rel=1e-12, abs_tol=1e-6)


def test_group_points_by_tile_is_a_multiset_of_the_tiles_points(spark, sf0001):
    grouped = survey.group_points_by_tile(spark, sf0001).collect()
    tiled = survey._tiled(spark, sf0001).select("tile_col", "tile_row", "x", "y", "z").collect()
    expect: dict = {}
    for r in tiled:
        expect.setdefault((r.tile_col, r.tile_row), []).append((r.x, r.y, r.z))
    assert len(grouped) == len(expect)
    for g in grouped:
        pts = sorted((p.x, p.y, p.z) for p in g.points)
        assert g.n == len(pts)
        assert pts == sorted(expect[(g.tile_col, g.tile_row)])


def test_select_dimensions_names_are_case_insensitive(spark, sf0001):
    df = survey.select_dimensions(spark, sf0001, ["x", "Intensity", "GPSTIME"])
    assert df.columns == ["point_id", "file_id", "x", "intensity", "gps_time"]
    with pytest.raises(ValueError):
        survey.select_dimensions(spark, sf0001, ["Colour"])


def test_points_in_extent_is_a_closed_box(spark, sf0001):
    pts = survey.reproject_points(spark, sf0001)
    b = pts.agg({"x": "min", "y": "max"}).first()
    inside = survey.points_in_extent(spark, sf0001, b[0], -1e9, b[0] + 50.0, b[1])
    rows = inside.collect()
    assert rows and all(b[0] <= r.x <= b[0] + 50.0 and r.y <= b[1] for r in rows)
    full = [r for r in pts.collect() if b[0] <= r.x <= b[0] + 50.0 and r.y <= b[1]]
    assert sorted(r.point_id for r in rows) == sorted(r.point_id for r in full)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flight_line_offsets(spark, scale):
    folder = data_dir(scale)
    points = L.survey_points(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("las_headers", "las_points")))
    rows = P.assign_tiles(reproject_to_web_mercator(points.where("classification = 2"))).select("gx", "gy", "point_source_id", "z").collect()
    cells = defaultdict(lambda: defaultdict(list))
    for gx, gy, line, z in rows:
        cells[gx, gy][line].append(z)
    offsets = defaultdict(list)
    for lines in cells.values():
        heights = sorted((line, sum(z) / len(z)) for line, z in lines.items())
        for (a, low), (b, high) in combinations(heights, 2):
            offsets[a, b].append(high - low)
    found = {(r.line_a, r.line_b): r for r in survey.flight_line_offsets(spark, folder).collect()}
    assert found.keys() == offsets.keys() and found
    for pair, differences in offsets.items():
        assert found[pair].cells == len(differences)
        assert found[pair].mean_offset == pytest.approx(sum(differences) / len(differences), abs=1e-9)
        assert found[pair].rms_offset == pytest.approx((sum(d * d for d in differences) / len(differences)) ** 0.5, abs=1e-9)


def test_merging_starts_from_a_copy_of_the_points(spark, tmp_path):
    # Made-up points: two at one place, one beside them, and one alone in its tile.
    rows = [(5.0, 5.0, 2.0), (5.0, 5.0, 1.0), (6.0, 5.0, 3.0), (5000.0, 5.0, 4.0)]
    spark.createDataFrame(rows, "x double, y double, z double").write.parquet(str(tmp_path / "points"))
    merged = P.merge_dense_points(P.assign_tiles(spark.read.parquet(str(tmp_path / "points"))))
    assert sorted((r.x, r.z, r.n) for r in merged.collect()) == [(5.0, 1.0, 2), (6.0, 3.0, 1)]
    assert merged.inputFiles() == [], "tiles are computed once, not again in the grouping keys"


def test_points_are_decoded_once_to_drop_sparse_tiles(spark):
    assert survey.drop_sparse_tiles(spark, data_dir("sf0.001")).inputFiles() == []


def test_retried_records_are_removed_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(L, "TASK_RECORDS", 100)
    records = spark.range(2000, numPartitions=1).selectExpr("id AS point_id", "id * 2 AS xi")
    found = L.distinct_records(records.union(records.where("point_id < 50")).coalesce(1))
    assert sorted(map(tuple, found.collect())) == [(i, 2 * i) for i in range(2000)]
    assert max(found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) < 300
