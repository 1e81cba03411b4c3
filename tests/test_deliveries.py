"""Jobs on binary LAS files, on files made up for the tests and on the delivered ones."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from lidarmap.plans import deliveries
from lidarmap.sources import las_deliveries as D
from lidarmap.sources.las_files import read_las_files
from lidarmap.sources.las_source import LasPointSource

SCHEMA = "delivery_id long, path string, landed_at timestamp, content binary"


def _las(points, epsg=3857, claimed=None, point_format=0, extra=b""):
    """A LAS 1.2 file with the given integer positions, two bytes more a record than needed."""
    keys = struct.pack("<8H", 1, 1, 0, 1, 3072, 0, 1, epsg)
    vlr = struct.pack("<H16sHH32s", 0, b"LASF_Projection", 34735, len(keys), b"") + keys
    head = bytearray(227)
    head[0:4], head[24], head[25] = b"LASF", 1, 2
    count = len(points) if claimed is None else claimed
    struct.pack_into("<HIIBHI", head, 94, 227, 227 + len(vlr), 1, point_format, 22, count)
    struct.pack_into("<6d", head, 131, 0.5, 0.5, 0.25, 100.0, 200.0, -1.0)
    records = [struct.pack("<iiiHBBbBHH", *p, 7, 0b010001, 128 + 2, -3, 0, 9, 0) for p in points]
    return bytes(head) + vlr + b"".join(records) + extra


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    good = [(2, 4, 8), (-2, 0, 4), (1, 1, 1)]
    contents = [
        _las(good, extra=b"notes"), b"<html>not found</html>", b"", _las(good)[:240], _las(good, point_format=128),
        _las(good, point_format=11), _las(good, epsg=9999), _las(good)[:-1], _las([]),
    ]
    rows = [(i, "a.las", None, content) for i, content in enumerate(contents)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/las_files.parquet")
    return folder


def test_every_file_gets_a_verdict(spark, files):
    rows = deliveries.count_las_folder(spark, files).orderBy("delivery_id").collect()
    assert [(r.points, r.crs, r.reason) for r in rows] == [
        (3, 3857, None), (None, None, "bad_signature"), (None, None, "bad_signature"), (None, None, "broken_header"),
        (None, 3857, "compressed"), (None, 3857, "unsupported_format"), (3, None, "unknown_crs"), (2, 3857, "truncated"),
        (0, 3857, None),
    ]


def test_dimensions_of_valid_files(spark, files):
    rows = deliveries.read_las_file_dimensions(spark, files, ["x", "Y", "z", "Classification", "ScanAngleRank", "GpsTime"])
    assert [tuple(r) for r in rows.orderBy("record_index").collect()] == [
        (0, 0, 101.0, 202.0, 1.0, 2, -3.0, None), (0, 1, 99.0, 200.0, 0.0, 2, -3.0, None), (0, 2, 100.5, 200.5, -0.75, 2, -3.0, None),
    ]
    with pytest.raises(ValueError):
        deliveries.read_las_file_dimensions(spark, files, ["Colour"])


def test_ranges_hold_every_point_once(spark, sf001):
    table = spark.read.parquet(f"{sf001}/las_files.parquet")
    headers = D.read_headers(table)
    points = D.read_points(table, headers, ["x"], range_bytes=5000)
    per_file = points.groupBy("delivery_id").agg(F.count("*"), F.count_distinct("record_index"), F.max("record_index") + 1)
    expected = headers.where("reason is null and points > 0").select("delivery_id", "points").collect()
    assert expected and {tuple(r) for r in per_file.collect()} == {(i, n, n, n) for i, n in expected}


@pytest.fixture(scope="module")
def las_folder(tmp_path_factory):
    """Made-up LAS files in nested folders: a long one, short ones, and some that cannot be read."""
    folder = tmp_path_factory.mktemp("las")
    (folder / "more").mkdir()
    long = [(i, -i, 2 * i) for i in range(1000)]
    files = {"long.las": _las(long), "one.LAS": _las([(1, 2, 3)]), "more/none.las": _las([]), "more/few.las": _las(long[:7]),
             "bad.las": b"<html>", "cut.las": _las(long)[:-1], "more/packed.laz": _las(long, point_format=128), "notes.txt": b"LASF"}
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("split_bytes", [100, 4096, 1 << 20])
def test_data_source_gives_the_rows_of_the_reader(spark, las_folder, split_bytes):
    spark.dataSource.register(LasPointSource)
    points = spark.read.format("las_points").option("splitBytes", split_bytes).load(las_folder)
    _, expected = read_las_files(spark, las_folder)
    assert points.schema == expected.schema
    assert sorted(map(tuple, points.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert points.count() == 1008


def test_chosen_columns_of_a_folder(spark, las_folder):
    spark.dataSource.register(LasPointSource)
    source = spark.read.format("las_points")
    _, expected = read_las_files(spark, las_folder, columns=["z", "record_index"])
    got = source.schema("z double, record_index long").load(las_folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(Exception, match="no column colour"):
        source.schema("colour int").load(las_folder).collect()
    with pytest.raises(Exception, match=r"(bad|cut).las: truncated|packed.laz: compressed"):
        spark.read.format("las_points").option("mode", "failfast").load(las_folder).collect()
