"""Layer jobs over stored elevation tiles (``dem_tiles``) and the layer catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.functions.grid import BASE_ZOOM, tile_extent_columns, zorder_key
from lidarmap.operators import raster as R
from lidarmap.session import materialize, run_dir
from lidarmap.sources import catalog as C
from lidarmap.sources.tables import read_table

DEM_LAYER = "coastal-dem"


def stored_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """The stored tiles table as delivered (copies and NaN included)."""
    return read_table(spark, tables, "dem_tiles")


def level_tiles(spark: SparkSession, tables: str, layer: str, zoom: int) -> DataFrame:
    """Distinct stored tiles of one level; the layer and zoom filters reach the Parquet scan."""
    t = stored_tiles(spark, tables).where((F.col("layer") == layer) & (F.col("zoom") == zoom))
    return R.distinct_tiles(t)


def level_cells(spark: SparkSession, tables: str, layer: str, zoom: int = BASE_ZOOM) -> DataFrame:
    """Data cells of one stored level."""
    return R.unpack_tiles(level_tiles(spark, tables, layer, zoom))


def base_cells(spark: SparkSession, tables: str, zoom: int = BASE_ZOOM) -> DataFrame:
    """Data cells of every layer at the base zoom."""
    t = stored_tiles(spark, tables).where(F.col("zoom") == zoom)
    return R.unpack_tiles(R.distinct_tiles(t))


def _stored_level(spark: SparkSession, tables: str, layer: str, zoom: int, catalog: str | None, replace: bool) -> DataFrame:
    catalog = catalog or run_dir(spark, "catalog")
    tiles = R.nan_to_null(level_tiles(spark, tables, layer, zoom))
    if replace:
        C.replace_layer(spark, tiles, catalog, layer, zoom)
    else:
        C.write_layer(spark, tiles, catalog, layer, zoom)
    return C.read_layer(spark, catalog, layer, zoom)


def write_layer(spark: SparkSession, tables: str, layer: str = DEM_LAYER, zoom: int = BASE_ZOOM, catalog: str | None = None) -> DataFrame:
    """Store a level in Z-order in the catalog (failing if it exists) and read it back."""
    return _stored_level(spark, tables, layer, zoom, catalog, replace=False)


def replace_layer(spark: SparkSession, tables: str, layer: str = DEM_LAYER, zoom: int = BASE_ZOOM, catalog: str | None = None) -> DataFrame:
    """Store a level, replacing it if present, and read it back."""
    return _stored_level(spark, tables, layer, zoom, catalog, replace=True)


def read_layer(spark: SparkSession, tables: str, layer: str = DEM_LAYER, zoom: int = BASE_ZOOM) -> DataFrame:
    """Distinct stored tiles of one level, values as stored."""
    return level_tiles(spark, tables, layer, zoom).select("layer", "zoom", "tile_col", "tile_row", "values")


def store_pyramids(spark: SparkSession, tiles: DataFrame, catalog: str) -> None:
    """A new catalog with every layer of ``tiles``: the base zoom as given, all coarser zooms, and histograms."""
    base = materialize(R.nan_to_null(R.distinct_tiles(tiles.where(F.col("zoom") == BASE_ZOOM))).select(*R.TILE_KEY, "values"))
    cells = R.unpack_tiles(base)
    coarser = R.build_pyramid(cells, BASE_ZOOM, 0).where(F.col("zoom") < BASE_ZOOM)
    C.create_catalog(spark, base.unionByName(R.pack_tiles(coarser)), catalog)
    C.store_histograms(R.layer_histogram(cells), catalog)


def _keys(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct tile keys; the values column is never read."""
    return stored_tiles(spark, tables).select(*R.TILE_KEY).distinct()


def list_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Layer names, their zoom levels and distinct tile counts."""
    return _keys(spark, tables).groupBy("layer").agg(
        F.sort_array(F.collect_set("zoom")).alias("zooms"), F.count(F.lit(1)).alias("tiles")
    )


def key_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Key bounds of each stored level."""
    return R.key_bounds(stored_tiles(spark, tables).select(*R.TILE_KEY))


def layer_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Metadata record of each stored level."""
    return R.layer_metadata(stored_tiles(spark, tables).select(*R.TILE_KEY))


def tile_extents(spark: SparkSession, tables: str) -> DataFrame:
    """Map rectangle of every stored tile key."""
    k = _keys(spark, tables)
    return k.select(*R.TILE_KEY, *[c.alias(n) for n, c in tile_extent_columns("tile_col", "tile_row", "zoom").items()])


def zorder_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Z-order key of every stored tile key."""
    return _keys(spark, tables).withColumn("zkey", zorder_key("tile_col", "tile_row"))


def layer_histogram(spark: SparkSession, tables: str, buckets: int = 20) -> DataFrame:
    """Equal-width histogram of each layer's zoom-18 data cells."""
    return R.layer_histogram(base_cells(spark, tables), buckets)


def adaptive_layer_histogram(spark: SparkSession, tables: str, buckets: int = 20) -> DataFrame:
    """At most ``buckets`` weighted centroids per layer."""
    return R.adaptive_histogram(base_cells(spark, tables), buckets)


def store_layer_histogram(spark: SparkSession, tables: str, catalog: str | None = None, buckets: int = 20) -> DataFrame:
    """Store every layer's histogram in the catalog and load them all back."""
    catalog = catalog or run_dir(spark, "catalog")
    C.store_histograms(R.layer_histogram(base_cells(spark, tables), buckets), catalog)
    return C.load_histograms(spark, catalog)


def dem_coverage_per_tile(spark: SparkSession, tables: str) -> DataFrame:
    """Coverage and value range of every stored tile, with its number of copies."""
    return R.tile_coverage(stored_tiles(spark, tables))


def unpack_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """One row per data cell of every distinct stored tile."""
    return R.unpack_tiles(R.distinct_tiles(stored_tiles(spark, tables)))


def pack_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of every stored tile packed back into dense tiles."""
    return R.pack_tiles(unpack_tiles(spark, tables))


def downsample(spark: SparkSession, tables: str, layer: str = DEM_LAYER) -> DataFrame:
    """One resampling step of a layer's zoom-18 cells to zoom 17."""
    return R.downsample(level_cells(spark, tables, layer))


def build_pyramid(spark: SparkSession, tables: str, layer: str = DEM_LAYER, from_zoom: int = BASE_ZOOM, to_zoom: int = 0) -> DataFrame:
    """Every level of a layer from its base zoom to ``to_zoom``."""
    return R.build_pyramid(level_cells(spark, tables, layer, from_zoom), from_zoom, to_zoom)


def quantile_breaks(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Class breaks of each layer from its 20-bucket histogram."""
    return R.quantile_breaks(layer_histogram(spark, tables), n)


def approx_quantile_breaks(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Class breaks of each layer from a quantile sketch of its cells."""
    return R.approx_quantile_breaks(base_cells(spark, tables), n)
