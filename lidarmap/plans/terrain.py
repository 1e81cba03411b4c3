"""Terrain jobs on the layers of a map catalog (``catalog_tiles``): change between surveys, and slope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.functions.grid import BASE_ZOOM, EARTH_RADIUS, TILE_SIZE, cell_center_y, cell_size
from lidarmap.operators import gaps
from lidarmap.operators import raster as R
from lidarmap.session import materialize, run_dir
from lidarmap.sources import catalog as C
from lidarmap.sources.tables import read_table


def _ground_cell(gy: Column | str) -> Column:
    """True side of a zoom-18 cell on the ground: the map stretches it by 1 / cos(latitude)."""
    return F.lit(cell_size(BASE_ZOOM)) / F.cosh(cell_center_y(gy, BASE_ZOOM) / F.lit(EARTH_RADIUS))


def _base_level(spark: SparkSession, tables: str, layer: str) -> DataFrame:
    tiles = read_table(spark, tables, "catalog_tiles")
    return R.nan_to_null(R.distinct_tiles(tiles.where((F.col("layer") == layer) & (F.col("zoom") == BASE_ZOOM))))


def elevation_change(
    spark: SparkSession, tables: str, before: str = "coastal-dem-2029", after: str = "coastal-dem"
) -> DataFrame:
    """How much each tile rose or sank between two surveys, and the volume gained and lost.

    Tiles are joined whole, so cells never cross a shuffle. A tile that only one survey
    holds counts its cells in ``only_before`` or ``only_after``.
    """
    key = ["tile_col", "tile_row"]
    old = _base_level(spark, tables, before).select(*key, F.col("values").alias("old"))
    new = _base_level(spark, tables, after).select(*key, F.col("values").alias("new"))
    empty = F.array_repeat(F.lit(None).cast("double"), R.CELLS_PER_TILE)
    pairs = old.join(new, key, "full").select(
        *key, F.posexplode(F.arrays_zip(F.coalesce("old", empty).alias("old"), F.coalesce("new", empty).alias("new"))).alias("k", "cell")
    )
    side = _ground_cell(F.col("tile_row") * TILE_SIZE + F.floor(F.col("k") / TILE_SIZE))
    cells = pairs.select(*key, "cell.old", "cell.new", (F.col("cell.new") - F.col("cell.old")).alias("d"), (side * side).alias("area"))
    volume = F.col("d") * F.col("area")
    return (
        cells.where("old is not null or new is not null")
        .groupBy(*key)
        .agg(
            F.count("d").alias("compared"),
            F.count_if(F.col("new").isNull()).alias("only_before"),
            F.count_if(F.col("old").isNull()).alias("only_after"),
            F.avg("d").alias("mean_change"),
            F.coalesce(F.sum(F.when(F.col("d") > 0, volume)), F.lit(0.0)).alias("raised_m3"),
            F.coalesce(F.sum(F.when(F.col("d") < 0, -volume)), F.lit(0.0)).alias("lowered_m3"),
        )
    )


def slope(cells: DataFrame) -> DataFrame:
    """Slope and aspect (degrees) of zoom-18 cells (``gx``, ``gy``, ``v``) by Horn's 3 x 3 weights.

    Every cell sends its height to the nine windows it lies in, whatever tile they
    belong to, so there are no seams. Windows that lack a height have no row.
    """
    places = {name: (i % 3 - 1, i // 3 - 1) for i, name in enumerate("abcdefghi")}
    sent = F.array(*[
        F.struct((F.col("gx") - dx).alias("gx"), (F.col("gy") - dy).alias("gy"), F.lit(name).alias("place"))
        for name, (dx, dy) in places.items()
    ])
    windows = (
        cells.select("v", F.explode(sent).alias("to"))
        .groupBy("to.gx", "to.gy")
        .agg(*[F.max(F.when(F.col("to.place") == name, F.col("v"))).alias(name) for name in places])
        .dropna(subset=list(places))
    )
    a, b, c, d, _, f, g, h, i = (F.col(name) for name in places)
    span = 8 * _ground_cell("gy")
    both = windows.select(
        "gx", "gy",
        (((c + 2 * f + i) - (a + 2 * d + g)) / span).alias("east"),
        (((a + 2 * b + c) - (g + 2 * h + i)) / span).alias("north"),
    )
    east, north = F.col("east"), F.col("north")
    towards = F.degrees(F.atan2(-east, -north))
    return both.select(
        "gx", "gy",
        F.degrees(F.atan(F.sqrt(east * east + north * north))).alias("slope"),
        F.when((east != 0) | (north != 0), F.when(towards < 0, towards + 360).otherwise(towards) % 360).alias("aspect"),
    )


def terrain_slope(spark: SparkSession, tables: str, layer: str = "coastal-dem") -> DataFrame:
    """Steepness and facing of the ground at every cell of a layer that has all its neighbours."""
    return slope(R.unpack_tiles(_base_level(spark, tables, layer)))


def data_gap_regions(spark: SparkSession, tables: str, layer: str = "coastal-dem") -> DataFrame:
    """Connected holes of a layer, across tile borders: their first cell, size, tiles and whether data encloses them."""
    return gaps.gap_regions(_base_level(spark, tables, layer))


def flatten_water(
    spark: SparkSession, tables: str, layer: str = "coastal-dem", out_layer: str = "coastal-dem-flat", catalog: str | None = None
) -> DataFrame:
    """Store a copy of a layer in which water lies flat instead of leaving holes, on every zoom level, and return its tiles."""
    catalog = catalog or run_dir(spark, "catalog")
    filled = gaps.fill_gaps(_base_level(spark, tables, layer)).where(F.exists("values", lambda v: v.isNotNull()))
    base = materialize(filled.select(F.lit(out_layer).alias("layer"), F.lit(BASE_ZOOM).alias("zoom"), "tile_col", "tile_row", "values"))
    C.replace_levels(spark, R.build_tile_pyramid(base), catalog, out_layer, list(range(BASE_ZOOM + 1)))
    C.store_histograms(R.layer_histogram(R.unpack_tiles(base)), catalog)
    return C.read_tiles(spark, catalog).where(F.col("layer") == out_layer).select(*R.TILE_KEY, "values")
