"""The layer catalog: Parquet tables of tiles, level metadata and histograms under one folder.

Layout::

    <catalog>/tiles/layer=<name>/zoom=<z>/       tiles of a level, range-partitioned and sorted by zkey
    <catalog>/metadata/layer=<name>/zoom=<z>/    one metadata row per level, written after its tiles
    <catalog>/histograms/layer=<name>/           one histogram per layer

Levels are Hive-style partitions, so reading one level prunes every other
directory, and replacing a level is a dynamic partition overwrite that leaves
every other level's files untouched. Within a level, tiles are sorted by their
Z-order key, so Parquet row-group statistics on ``zkey``, ``tile_col`` and
``tile_row`` skip most of the level when one tile is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lidarmap.functions.grid import zorder_key
from lidarmap.operators.raster import TILE_KEY, layer_metadata
from lidarmap.session import broadcast_if_small, materialize, read_arrays_by_row

STORED_TILES_SCHEMA = T.StructType([
    T.StructField("tile_col", T.LongType()),
    T.StructField("tile_row", T.LongType()),
    T.StructField("zkey", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("layer", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
])

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("layer", T.StringType()),
])

METADATA_SCHEMA = T.StructType([
    T.StructField("cell_type", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("layout_xmin", T.DoubleType()),
    T.StructField("layout_ymax", T.DoubleType()),
    T.StructField("cell_size", T.DoubleType()),
    T.StructField("tile_size", T.IntegerType()),
    T.StructField("min_col", T.LongType()),
    T.StructField("min_row", T.LongType()),
    T.StructField("max_col", T.LongType()),
    T.StructField("max_row", T.LongType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("tiles", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
])

TILE_COLUMNS = ["layer", "zoom", "tile_col", "tile_row", "zkey", "values"]


class LevelExistsError(RuntimeError):
    """The catalog already holds the level that was to be written."""


class EmptyLevelError(ValueError):
    """A level with no tiles cannot be stored."""


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_tiles(spark: SparkSession, catalog: str) -> DataFrame:
    """All stored tiles of all levels (prune with filters on layer and zoom)."""
    read_arrays_by_row(spark)
    return _read(spark, f"{catalog}/tiles", STORED_TILES_SCHEMA).select(*TILE_COLUMNS)


def read_layer(spark: SparkSession, catalog: str, layer: str, zoom: int) -> DataFrame:
    """One level of a named layer; only that level's directory is read."""
    return read_tiles(spark, catalog).where((F.col("layer") == layer) & (F.col("zoom") == zoom))


def find_tiles(spark: SparkSession, catalog: str, keys: DataFrame) -> DataFrame:
    """Stored tiles with the keys in ``keys`` (layer, zoom, tile_col, tile_row; other columns are ignored).

    The level metadata drops keys that cannot be stored, such as unknown layers. The
    range of Z-order keys left at each zoom then goes into the scan, which skips the
    other levels and most row groups of the levels it reads.
    """
    levels = broadcast_if_small(read_metadata(spark, catalog).select("layer", "zoom", "min_col", "max_col", "min_row", "max_row"))
    inside = F.col("tile_col").between(F.col("min_col"), F.col("max_col")) & F.col("tile_row").between(F.col("min_row"), F.col("max_row"))
    possible = keys.select(*TILE_KEY).distinct().join(levels, ["layer", "zoom"]).where(inside)
    wanted = broadcast_if_small(possible.select(*TILE_KEY, zorder_key("tile_col", "tile_row").alias("zkey")))
    in_range = F.lit(False)
    # One row for each stored zoom, so at most 19.
    for r in wanted.groupBy("zoom").agg(F.min("zkey").alias("low"), F.max("zkey").alias("high")).collect():
        in_range |= (F.col("zoom") == r.zoom) & F.col("zkey").between(r.low, r.high)
    return read_tiles(spark, catalog).where(in_range).join(wanted.select(*TILE_KEY), TILE_KEY, "left_semi")


def read_metadata(spark: SparkSession, catalog: str) -> DataFrame:
    cols = ["layer", "zoom"] + [f.name for f in METADATA_SCHEMA.fields if f.name not in ("layer", "zoom")]
    return _read(spark, f"{catalog}/metadata", METADATA_SCHEMA).select(*cols)


def list_layers(spark: SparkSession, catalog: str) -> DataFrame:
    """Stored layer names with their zoom levels, from the level metadata."""
    md = read_metadata(spark, catalog)
    return md.groupBy("layer").agg(
        F.sort_array(F.collect_set("zoom")).alias("zooms"), F.sum("tiles").cast("long").alias("tiles")
    )


def _prepare(tiles: DataFrame) -> DataFrame:
    """Tiles (with their layer and zoom) keyed and ordered by level and Z-order key.

    Range partitioning on (layer, zoom, zkey) gives each output file a compact key
    range of one level, and the sort within partitions orders the rows in it.
    """
    return (
        tiles.select(
            "tile_col", "tile_row", zorder_key("tile_col", "tile_row").alias("zkey"), "values",
            "layer", F.col("zoom").cast("int").alias("zoom"),
        )
        .repartitionByRange("layer", "zoom", "zkey")
        .sortWithinPartitions("layer", "zoom", "zkey")
    )


def _write_levels(spark: SparkSession, tiles: DataFrame, catalog: str, layer: str, zooms: list[int], mode: str) -> list[int]:
    """Write the levels ``zooms`` of ``tiles`` (one job), then their metadata (one more)."""
    tiles = tiles.where(F.col("zoom").isin(zooms))
    if mode == "overwrite":
        # Levels may be computed from the catalog they replace, so they are frozen first. An
        # overwrite leaves levels without new tiles as they were, so those are refused.
        tiles = materialize(tiles)
        missing = set(zooms) - {r.zoom for r in tiles.select(F.col("zoom").cast("int")).distinct().collect()}
        if missing:
            raise EmptyLevelError(f"layer {layer!r} has no tiles to store at zooms {sorted(missing)}")
    (_prepare(tiles.withColumn("layer", F.lit(layer))).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("layer", "zoom").parquet(f"{catalog}/tiles"))
    # Metadata is computed from the levels as stored, and written after them.
    stored = read_tiles(spark, catalog).where((F.col("layer") == layer) & F.col("zoom").isin(zooms))
    md = layer_metadata(stored.select("layer", "zoom", "tile_col", "tile_row")).checkpoint(eager=True)
    zooms = sorted(r.zoom for r in md.select("zoom").collect())
    if not zooms:
        raise EmptyLevelError(f"layer {layer!r} has no tiles to store")
    (md.select(*[f.name for f in METADATA_SCHEMA.fields]).coalesce(1)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("layer", "zoom")
     .parquet(f"{catalog}/metadata"))
    return zooms


def create_catalog(spark: SparkSession, tiles: DataFrame, catalog: str) -> None:
    """Store every layer and level of ``tiles`` (which carry both) in a new catalog; fails if it already has tiles."""
    _prepare(tiles).write.mode("errorifexists").partitionBy("layer", "zoom").parquet(f"{catalog}/tiles")
    metadata = layer_metadata(read_tiles(spark, catalog).select(*TILE_KEY))
    (metadata.select(*[f.name for f in METADATA_SCHEMA.fields]).coalesce(1)
     .write.mode("errorifexists").partitionBy("layer", "zoom").parquet(f"{catalog}/metadata"))


def require_new_levels(spark: SparkSession, catalog: str, layer: str, zooms: list[int]) -> None:
    """Fail if the catalog already holds any of the levels."""
    existing = read_tiles(spark, catalog).where((F.col("layer") == layer) & F.col("zoom").isin(zooms))
    if existing.limit(1).count() > 0:
        raise LevelExistsError(f"layer {layer!r} already has some of zooms {zooms} in {catalog}")


def write_levels(spark: SparkSession, tiles: DataFrame, catalog: str, layer: str, zooms: list[int]) -> None:
    """Store several levels of a layer (``tiles`` carry their zoom); fails, touching nothing, if any exists."""
    require_new_levels(spark, catalog, layer, zooms)
    _write_levels(spark, tiles, catalog, layer, zooms, "append")


def replace_levels(spark: SparkSession, tiles: DataFrame, catalog: str, layer: str, zooms: list[int]) -> None:
    """Store the levels ``zooms`` of ``tiles`` (which carry their zoom), replacing exactly those levels."""
    _write_levels(spark, tiles, catalog, layer, zooms, "overwrite")


def write_layer(spark: SparkSession, tiles: DataFrame, catalog: str, layer: str, zoom: int) -> None:
    """Store one level in Z-order; fails, touching nothing, if the level exists or is empty."""
    write_levels(spark, tiles.withColumn("zoom", F.lit(zoom)), catalog, layer, [zoom])


def replace_layer(spark: SparkSession, tiles: DataFrame, catalog: str, layer: str, zoom: int) -> None:
    """Store one level, replacing that level only; re-running gives the same catalog."""
    replace_levels(spark, tiles.withColumn("zoom", F.lit(zoom)), catalog, layer, [zoom])


def store_histograms(hist: DataFrame, catalog: str) -> None:
    """Store the histograms of the layers present in ``hist``, replacing only those layers."""
    (hist.select("bucket", "lo", "hi", "n", "layer").repartition("layer")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("layer")
     .parquet(f"{catalog}/histograms"))


def load_histograms(spark: SparkSession, catalog: str) -> DataFrame:
    """Every stored layer histogram."""
    return _read(spark, f"{catalog}/histograms", HISTOGRAM_SCHEMA).select("layer", "bucket", "lo", "hi", "n")
