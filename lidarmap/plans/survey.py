"""Survey jobs over the delivered LAS tables (``las_headers``, ``las_points``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that maintain stored tables write them under a fresh folder in
the session's shared folder and return what they stored, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.functions.crs import reproject_to_web_mercator
from lidarmap.functions.grid import BASE_ZOOM
from lidarmap.operators import points as P
from lidarmap.operators.point_pyramid import point_pyramid
from lidarmap.session import materialize, run_dir
from lidarmap.sources import las_tables as L
from lidarmap.sources import point_store
from lidarmap.sources.point_tiles import read_point_tiles, write_point_tiles
from lidarmap.sources.tables import read_table


def _tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "las_headers"), read_table(spark, tables, "las_points")


def read_las_headers(spark: SparkSession, tables: str) -> DataFrame:
    """One decoded header row per delivered file."""
    headers, _ = _tables(spark, tables)
    return L.read_las_headers(headers)


def validate_las_files(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """A verdict for every delivered file; invalid files are written to a quarantine table."""
    headers, pts = _tables(spark, tables)
    verdicts = L.validate_las_files(headers, pts)
    target = quarantine or f"{run_dir(spark, 'quarantine')}/las_files"
    verdicts.where(~F.col("valid")).write.mode("overwrite").parquet(target)
    return verdicts


def current_las_files(spark: SparkSession, tables: str) -> DataFrame:
    """The delivery of each path the survey uses."""
    return L.current_las_files(*_tables(spark, tables))


def read_las_points(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records of every valid delivery."""
    return L.read_las_points(*_tables(spark, tables))


def upsert_survey_points(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Bring the point store up to date with all deliveries and return its contents."""
    headers, pts = _tables(spark, tables)
    store = store or run_dir(spark, "survey-points")
    point_store.upsert_deliveries(spark, headers, pts, store)
    return point_store.read_points(spark, store)


def header_record_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Header point counts and bounds against the records."""
    return L.header_record_reconciliation(*_tables(spark, tables))


def count_points(spark: SparkSession, tables: str) -> DataFrame:
    """Total point records over all valid files (0 when there are none)."""
    pts = L.read_las_points(*_tables(spark, tables))
    return pts.agg(F.count(F.lit(1)).cast("long").alias("n"))


def count_points_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Point records per valid file."""
    headers, pts = _tables(spark, tables)
    per_file = L.read_las_points(headers, pts).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    files = L.validate_las_files(headers, pts).where("valid").select("file_id", "path")
    return files.join(per_file, "file_id", "left").select(
        "file_id", "path", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


# Point dimensions a reader can be asked for, by their LAS names.
DIMENSIONS = {
    "x": "x", "y": "y", "z": "z", "intensity": "intensity", "returnnumber": "return_number",
    "numberofreturns": "number_of_returns", "classification": "classification",
    "scananglerank": "scan_angle", "pointsourceid": "point_source_id", "gpstime": "gps_time",
}


def dimension_columns(dims: Sequence[str]) -> list[str]:
    """Column names of point dimensions given by their LAS names, in any case."""
    unknown = [d for d in dims if d.lower() not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown point dimensions {unknown}; known: {', '.join(DIMENSIONS)}")
    return [DIMENSIONS[d.lower()] for d in dims]


def select_dimensions(spark: SparkSession, tables: str, dims: Sequence[str] = ("X", "Y", "Z")) -> DataFrame:
    """Only the named point dimensions (case-insensitive LAS names) with point and file ids."""
    columns = dimension_columns(dims)
    return L.read_las_points(*_tables(spark, tables)).select("point_id", "file_id", *columns)


def survey_mercator(spark: SparkSession, tables: str) -> DataFrame:
    """Current survey points in Web Mercator: point_id, file_id, path, x, y, z."""
    return L.survey_points_mercator(*_tables(spark, tables))


def reproject_points(spark: SparkSession, tables: str) -> DataFrame:
    """Current survey points reprojected from each file's CRS to Web Mercator."""
    return survey_mercator(spark, tables).select("point_id", "file_id", "x", "y", "z")


def assign_tiles(spark: SparkSession, tables: str, zoom: int = BASE_ZOOM) -> DataFrame:
    """Cell and tile of every survey point at ``zoom``."""
    pts = P.assign_tiles(survey_mercator(spark, tables), zoom)
    return pts.select("point_id", "gx", "gy", "tile_col", "tile_row")


def _tiled(spark: SparkSession, tables: str) -> DataFrame:
    return P.assign_tiles(survey_mercator(spark, tables), BASE_ZOOM)


def drop_sparse_tiles(spark: SparkSession, tables: str, min_points: int = 3) -> DataFrame:
    """Survey points of tiles holding at least ``min_points`` points."""
    # Counted and then filtered: without a copy, every point would be decoded and reprojected twice.
    tiled = materialize(_tiled(spark, tables).select("point_id", "tile_col", "tile_row", "x", "y", "z"))
    return P.drop_sparse_tiles(tiled, min_points).select("point_id", "tile_col", "tile_row", "x", "y", "z")


def tile_point_stats(spark: SparkSession, tables: str, min_points: int = 3) -> DataFrame:
    """Points and elevation range per non-sparse zoom-18 tile."""
    return P.tile_point_stats(_tiled(spark, tables), min_points)


def classify_points_by_tile(spark: SparkSession, tables: str) -> DataFrame:
    """Share of ground, vegetation and building returns among all survey points of each zoom-18 tile."""
    pts = L.survey_points(*_tables(spark, tables)).select("crs", "x", "y", "classification")
    tiled = P.assign_tiles(reproject_to_web_mercator(pts), BASE_ZOOM)

    def share(*classes: int) -> Column:
        return F.avg(F.col("classification").isin(*classes).cast("int"))

    return tiled.groupBy("tile_col", "tile_row").agg(
        F.count(F.lit(1)).alias("n"),
        share(2).alias("ground_share"), share(3, 4, 5).alias("vegetation_share"), share(6).alias("building_share"),
    )


def group_points_by_tile(spark: SparkSession, tables: str) -> DataFrame:
    """All points of each zoom-18 tile in one row."""
    return P.group_points_by_tile(_tiled(spark, tables))


def file_tile_index(spark: SparkSession, tables: str) -> DataFrame:
    """Zoom-18 tiles touched by each current file, from its records."""
    return P.file_tile_index(_tiled(spark, tables))


def points_in_extent(
    spark: SparkSession, tables: str,
    xmin: float | None = None, ymin: float | None = None,
    xmax: float | None = None, ymax: float | None = None,
) -> DataFrame:
    """Survey points inside a closed Web Mercator rectangle.

    Without a rectangle, the central half (in each direction) of the survey's
    extent is used, so the clip always cuts through the data.
    """
    pts = survey_mercator(spark, tables).select("point_id", "file_id", "x", "y", "z")
    if None in (xmin, ymin, xmax, ymax):
        b = pts.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
        if b[0] is None:
            return pts.limit(0)
        dx, dy = (b[2] - b[0]) / 4, (b[3] - b[1]) / 4
        xmin, ymin, xmax, ymax = b[0] + dx, b[1] + dy, b[2] - dx, b[3] - dy
    return P.points_in_extent(pts, xmin, ymin, xmax, ymax)


def merge_coincident_points(spark: SparkSession, tables: str, min_points: int = 3) -> DataFrame:
    """Distinct map positions after dropping sparse tiles, keeping the lowest z."""
    return P.merge_dense_points(_tiled(spark, tables), min_points)


def flight_line_offsets(spark: SparkSession, tables: str, ground_class: int = 2) -> DataFrame:
    """Height offsets between flight lines on the ground cells that they share, to find misaligned passes."""
    survey = L.survey_points(*_tables(spark, tables))
    ground = survey.where(F.col("classification") == ground_class).select("crs", "x", "y", "z", F.col("point_source_id").alias("line"))
    return P.line_offsets(P.assign_tiles(reproject_to_web_mercator(ground)))


def build_point_pyramid(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Store every survey point at one zoom level, few at coarse ones and the rest at zoom 18, and return them."""
    folder = folder or run_dir(spark, "point-tiles")
    write_point_tiles(point_pyramid(survey_mercator(spark, tables)), folder)
    return read_point_tiles(spark, folder).drop("zkey")
