"""Point-cloud operators on Web Mercator points: tiling, sparse-tile removal, grouping.

Every aggregate here runs as partial + final aggregation, so a tile that holds a
large share of all points (a mobile scan along a levee, say) is pre-aggregated on
the map side and never lands whole in one task, except in
:func:`group_points_by_tile`, whose output is by definition one row per tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.functions.grid import BASE_ZOOM, cell_x, cell_y, tile_of
from lidarmap.session import materialize


def assign_tiles(points: DataFrame, zoom: int = BASE_ZOOM, x: str = "x", y: str = "y") -> DataFrame:
    """Add the global cell (gx, gy) and tile (tile_col, tile_row) of each point."""
    return points.withColumns({"gx": cell_x(x, zoom), "gy": cell_y(y, zoom)}).withColumns(
        {"tile_col": tile_of("gx"), "tile_row": tile_of("gy")}
    )


def tile_counts(points: DataFrame) -> DataFrame:
    """Points per tile; repeated positions each count."""
    return points.groupBy("tile_col", "tile_row").agg(F.count(F.lit(1)).alias("n"))


def drop_sparse_tiles(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Keep the points whose tile holds at least ``min_points`` points.

    The per-tile counts are a partial aggregate; the semi join back is sized by
    adaptive execution (broadcast when the count table is small, a skew-aware
    shuffle join otherwise).
    """
    dense = tile_counts(points).where(F.col("n") >= min_points).select("tile_col", "tile_row")
    return points.join(dense, ["tile_col", "tile_row"], "left_semi")


def tile_point_stats(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Points per tile and their elevation range, for tiles that are not sparse.

    Sparse tiles are dropped after the aggregate, which is equivalent to dropping
    their points first and needs no join.
    """
    stats = points.groupBy("tile_col", "tile_row").agg(
        F.count(F.lit(1)).alias("n"), F.min("z").alias("min_z"), F.max("z").alias("max_z")
    )
    return stats.where(F.col("n") >= min_points)


def group_points_by_tile(points: DataFrame) -> DataFrame:
    """One row per tile with all its points as an array of (x, y, z) structs."""
    return points.groupBy("tile_col", "tile_row").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_list(F.struct("x", "y", "z")).alias("points"),
    )


def file_tile_index(points: DataFrame) -> DataFrame:
    """Which tiles each file's points fall in, with the count per (file, tile)."""
    return points.groupBy("file_id", "path", "tile_col", "tile_row").agg(F.count(F.lit(1)).alias("n"))


def points_in_extent(points: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Points inside a closed map rectangle."""
    return points.where(F.col("x").between(xmin, xmax) & F.col("y").between(ymin, ymax))


def merge_coincident_points(points: DataFrame) -> DataFrame:
    """One row per distinct (x, y): the lowest z and how many points were merged."""
    return points.groupBy("x", "y").agg(
        F.min("z").alias("z"),
        F.count(F.lit(1)).alias("n"),
        F.first("tile_col").alias("tile_col"),
        F.first("tile_row").alias("tile_row"),
    )


def merge_dense_points(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Distinct positions of the tiles holding at least ``min_points`` points, lowest z kept.

    Equal to ``merge_coincident_points(drop_sparse_tiles(points))``: a tile is
    dropped whole and a position lies in one tile, so positions can be merged
    first and tiles judged on the summed counts. Merging first shrinks the
    data before any join, and both branches of the semi join start from the
    same aggregate, whose shuffle is reused, so the upstream (decoding and
    reprojection of every point) runs once instead of twice.
    """
    # A copy keeps the reprojection out of the grouping keys, where it would be computed again for each of them.
    merged = materialize(points.select("tile_col", "tile_row", "x", "y", "z")).groupBy("tile_col", "tile_row", "x", "y").agg(
        F.min("z").alias("z"), F.count(F.lit(1)).alias("n"),
    )
    dense = (merged.groupBy("tile_col", "tile_row").agg(F.sum("n").alias("total"))
             .where(F.col("total") >= min_points).select("tile_col", "tile_row"))
    return merged.join(dense, ["tile_col", "tile_row"], "left_semi").select("x", "y", "z", "n", "tile_col", "tile_row")


def line_offsets(points: DataFrame) -> DataFrame:
    """How much higher each flight line (``line``) lies than another where both cover the same cells.

    ``points`` have their cell (gx, gy), ``line`` and ``z``. Each line's points in a cell are
    first averaged, so a cell pairs its lines, of which there are few, and never its points.
    """
    heights = points.groupBy("gx", "gy", "line").agg(F.avg("z").alias("height"))
    cells = heights.groupBy("gx", "gy").agg(F.sort_array(F.collect_list(F.struct("line", "height"))).alias("lines")).where(F.size("lines") > 1)
    first = cells.select("lines", F.posexplode("lines").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("lines", F.col("at") + 2, F.size("lines"))).alias("b"))
    offset = F.col("b.height") - F.col("a.height")
    return pairs.groupBy(F.col("a.line").alias("line_a"), F.col("b.line").alias("line_b")).agg(
        F.count("*").alias("cells"), F.avg(offset).alias("mean_offset"), F.sqrt(F.avg(offset * offset)).alias("rms_offset")
    )
