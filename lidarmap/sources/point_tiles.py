"""The stored point pyramid: survey points by zoom and tile, for viewers that load a tile at a time.

Each zoom is a partition, and its rows are sorted by the Z-order key of their tile, so reading
one tile of one zoom skips the other zooms and nearly all row groups of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.functions.grid import zorder_key

COLUMNS = ["zoom", "tile_col", "tile_row", "point_id", "x", "y", "z"]


def write_point_tiles(points: DataFrame, folder: str) -> None:
    """Store ``points`` (``COLUMNS``) in a new folder."""
    keyed = points.withColumn("zkey", zorder_key("tile_col", "tile_row"))
    # The point id lets a tile with very many points spread over several files.
    ranged = keyed.repartitionByRange("zoom", "zkey", "point_id").sortWithinPartitions("zoom", "zkey")
    ranged.write.partitionBy("zoom").parquet(folder)


def read_point_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(*COLUMNS, "zkey")


def read_point_tile(spark: SparkSession, folder: str, zoom: int, tile_col: int, tile_row: int) -> DataFrame:
    """The points of one tile of one zoom."""
    wanted = zorder_key(F.lit(tile_col), F.lit(tile_row))
    return read_point_tiles(spark, folder).where((F.col("zoom") == zoom) & (F.col("zkey") == wanted)).drop("zkey")
