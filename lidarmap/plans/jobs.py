"""The end-to-end jobs: ingest a survey into a layer pyramid, compute a viewshed layer, render tiles.

They run in order over one catalog folder, as the map's three programs do:
ingest writes ``survey-dem`` from the LAS deliveries, the viewshed job writes
a visibility layer from a stored elevation level and observers, and rendering
turns every stored tile into a PNG with its layer's colour map.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.functions.crs import reproject_to_web_mercator
from lidarmap.functions.grid import BASE_ZOOM
from lidarmap.operators import raster as R
from lidarmap.operators.points import assign_tiles
from lidarmap.operators import render as V
from lidarmap.operators import visibility as VIS
from lidarmap.plans import deliveries, rendering, surface, visibility
from lidarmap.session import materialize, run_dir
from lidarmap.sources import catalog as C
from lidarmap.sources import las_deliveries, point_store
from lidarmap.sources.tables import read_table

KEY = ["zoom", "tile_col", "tile_row"]
SURVEY_LAYER = "survey-dem"
FOLDER_LAYER = "folder-dem"
SURVEY_VIEWSHED_LAYER = "survey-viewshed"


def ingest_survey(
    spark: SparkSession, headers: DataFrame, points: DataFrame, catalog: str, layer: str = SURVEY_LAYER,
    max_radius: float | None = None,
) -> None:
    """LAS deliveries to a stored elevation layer with every zoom from 18 to 0, metadata and histogram.

    Deliveries are validated (invalid ones quarantined) and upserted into the
    catalog's point store; the DEM is built from the store's current points.
    Each level is written in Z-order and fails if it already exists. An empty
    layer is an error and writes no level.
    """
    C.require_new_levels(spark, catalog, layer, list(range(BASE_ZOOM + 1)))
    store = f"{catalog}/survey-points"
    point_store.upsert_deliveries(spark, headers, points, store)
    stored = point_store.read_points(spark, store)
    store_surface(spark, stored, catalog, layer, max_radius)


def store_surface(
    spark: SparkSession, points: DataFrame, catalog: str, layer: str, max_radius: float | None = None
) -> None:
    """Points (``crs``, ``x``, ``y``, ``z``) to a stored elevation layer with all zooms, metadata and histogram."""
    merc = reproject_to_web_mercator(points.select("crs", "x", "y", "z")).select("x", "y", "z")
    cells = surface.dem_cells(merc, max_radius or surface.tin.DEFAULT_MAX_RADIUS)
    base = materialize(cells.select(
        F.lit(layer).alias("layer"), F.lit(BASE_ZOOM).cast("int").alias("zoom"), "gx", "gy", "v"
    ))
    if base.limit(1).count() == 0:
        raise C.EmptyLevelError(f"layer {layer!r} has no cells")
    pyramid = R.build_tile_pyramid(materialize(R.pack_tiles(base)))
    C.write_levels(spark, pyramid, catalog, layer, list(range(BASE_ZOOM + 1)))
    C.store_histograms(R.layer_histogram(base), catalog)


def _around(tiles: DataFrame, rings: int) -> DataFrame:
    """The tiles (``tile_col``, ``tile_row``) and those up to ``rings`` tiles away from them."""
    def near(name: str) -> Column:
        return F.explode(F.sequence(F.col(name) - rings, F.col(name) + rings)).alias(name)

    return tiles.select(near("tile_col"), "tile_row").select("tile_col", near("tile_row")).distinct()


def _judge_tiles(stored: DataFrame, keys: DataFrame, fresh: DataFrame) -> DataFrame:
    """The tiles ``keys`` with their fresh ``values`` (null: none), and whether they ``changed`` from the stored ones.

    Tiles agree if the same cells hold data, within a micrometre.
    """
    old = stored.join(keys, KEY, "left_semi").select(*KEY, F.col("values").alias("old"))
    compared = keys.join(fresh.select(*KEY, "values"), KEY, "left").join(old, KEY, "left").where("values IS NOT NULL OR old IS NOT NULL")
    differs = F.zip_with("old", "values", lambda a, b: (a.isNull() != b.isNull()) | (F.abs(a - b) > 1e-6))
    return materialize(compared.select(*KEY, "values", F.coalesce(F.exists(differs, lambda d: F.coalesce(d, F.lit(False))), F.lit(True)).alias("changed")))


def update_survey(
    spark: SparkSession, headers: DataFrame, points: DataFrame, catalog: str, layer: str = SURVEY_LAYER
) -> DataFrame:
    """Apply new deliveries to a stored elevation layer; returns the keys (zoom, column, row) of tiles that changed.

    The layer ends up as ``ingest_survey`` would make it from all deliveries together.
    A delivery changes points only in the tiles it covers or that the one it replaces
    covered. Triangles have a circumradius of at most half a tile, so cells change up to
    one tile further, and depend on points up to two tiles further. Only those points
    are triangulated, and only the tiles above changed ones are computed again.
    Deliveries that were applied before change nothing.
    """
    store = f"{catalog}/survey-points"
    before = materialize(point_store.current_deliveries(spark, store).select("path", "file_id"))
    point_store.index_tiles(spark, store)
    point_store.upsert_deliveries(spark, headers, points, store)
    index = point_store.index_tiles(spark, store)
    after = materialize(point_store.current_deliveries(spark, store).select("path", "file_id"))
    replaced = before.exceptAll(after).union(after.exceptAll(before))
    touched = materialize(index.join(replaced, ["path", "file_id"], "left_semi").select("tile_col", "tile_row").distinct())
    if touched.isEmpty():
        return spark.createDataFrame([], "zoom int, tile_col long, tile_row long")

    affected = materialize(_around(touched, 1))
    needed = _around(touched, 2)
    paths = index.join(after, ["path", "file_id"], "left_semi").join(needed, ["tile_col", "tile_row"], "left_semi").select("path").distinct()
    near = point_store.read_points(spark, store).join(paths, "path", "left_semi")
    merc = assign_tiles(reproject_to_web_mercator(near.select("crs", "x", "y", "z")), BASE_ZOOM)
    cells = surface.dem_cells(merc.join(needed, ["tile_col", "tile_row"], "left_semi").select("x", "y", "z"))
    layered = cells.select(F.lit(layer).alias("layer"), F.lit(BASE_ZOOM).alias("zoom"), "gx", "gy", "v")
    fresh = R.pack_tiles(layered).join(affected, ["tile_col", "tile_row"], "left_semi")
    stored = _layer_tiles(spark, catalog, layer)
    base = _judge_tiles(stored, affected.withColumn("zoom", F.lit(BASE_ZOOM)), fresh)

    # Every tile above a changed one is made again, from changed tiles and from stored ones beside them.
    up = F.lit(BASE_ZOOM) - F.col("to_zoom")
    changed = base.where("changed").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(BASE_ZOOM - 1))).alias("to_zoom")
    ).select(F.col("to_zoom").alias("zoom"), *[F.call_function("shiftright", F.col(n), up).alias(n) for n in ("tile_col", "tile_row")])
    above = materialize(changed.distinct())
    parent = [F.col("zoom") - 1, F.shiftright("tile_col", 1), F.shiftright("tile_row", 1)]
    under = stored.select("*", *[c.alias(f"above_{n}") for c, n in zip(parent, KEY, strict=True)])
    beside = materialize(
        under.join(above.toDF(*[f"above_{n}" for n in KEY]), [f"above_{n}" for n in KEY], "left_semi")
        .select(*R.TILE_KEY, "values")
        .join(above.unionByName(base.where("changed").select(*KEY)), KEY, "left_anti")
    )
    level = base.where("changed AND values IS NOT NULL").select(F.lit(layer).alias("layer"), *KEY, "values")
    coarser = []
    for zoom in range(BASE_ZOOM, 0, -1):
        level = materialize(R.downsample_tiles(level.unionByName(beside.where(F.col("zoom") == zoom))))
        coarser.append(level)
    judged = materialize(base.unionByName(_judge_tiles(stored, above, reduce(DataFrame.unionByName, coarser))).where("changed"))
    if not judged.isEmpty():
        kept = stored.join(judged, KEY, "left_anti")
        made = judged.where("values IS NOT NULL").select(F.lit(layer).alias("layer"), *KEY, "values")
        C.replace_levels(spark, kept.unionByName(made), catalog, layer, list(range(BASE_ZOOM + 1)))
        C.store_histograms(R.layer_histogram(R.unpack_tiles(C.read_layer(spark, catalog, layer, BASE_ZOOM))), catalog)
    return judged.where("values IS NOT NULL").select(*KEY)


def _layer_tiles(spark: SparkSession, catalog: str, layer: str) -> DataFrame:
    return C.read_tiles(spark, catalog).where(F.col("layer") == layer).select(
        "layer", "zoom", "tile_col", "tile_row", "values"
    )


def render_catalog(spark: SparkSession, catalog: str, ramps: DataFrame, layer_names: list[str] | None = None) -> None:
    """Render every stored tile (of the named layers, or of all) with colour maps from the stored histograms."""
    hist = C.load_histograms(spark, catalog)
    tiles = C.read_tiles(spark, catalog)
    if layer_names is not None:
        hist = hist.where(F.col("layer").isin(layer_names))
        tiles = tiles.where(F.col("layer").isin(layer_names))
    cm = rendering.color_maps_from_histograms(hist, ramps)
    rendering.write_images(V.render_png(tiles.select(*R.TILE_KEY, "values"), cm), f"{catalog}/images")


def ingest_dem(spark: SparkSession, tables: str, layer: str = SURVEY_LAYER, catalog: str | None = None) -> DataFrame:
    """Whole ingest job; returns the stored tiles of the layer, zooms 18 to 0."""
    catalog = catalog or run_dir(spark, "catalog")
    ingest_survey(spark, read_table(spark, tables, "las_headers"), read_table(spark, tables, "las_points"), catalog, layer)
    return _layer_tiles(spark, catalog, layer)


def update_dem_layer(
    spark: SparkSession, tables: str, layer: str = SURVEY_LAYER, since: str = "2031-04-15 00:00:00", catalog: str | None = None
) -> DataFrame:
    """Ingest the deliveries that landed before ``since`` (UTC), then update the layer with all others.

    Returns the stored tiles, zooms 18 to 0, and whether the update ``changed`` them.
    """
    catalog = catalog or run_dir(spark, "catalog")
    headers, points = read_table(spark, tables, "las_headers"), read_table(spark, tables, "las_points")
    early = F.col("landed_at") < F.lit(since).cast("timestamp")
    try:
        ingest_survey(spark, headers.where(early), points, catalog, layer)
    except C.EmptyLevelError:
        pass  # no layer yet; the update makes it
    changed = update_survey(spark, headers.where(~early), points, catalog, layer).withColumn("changed", F.lit(True))
    tiles = _layer_tiles(spark, catalog, layer).join(changed, ["zoom", "tile_col", "tile_row"], "left")
    return tiles.select("layer", "zoom", "tile_col", "tile_row", "values", F.coalesce("changed", F.lit(False)).alias("changed"))


def ingest_las_folder(spark: SparkSession, tables: str, layer: str = FOLDER_LAYER, catalog: str | None = None) -> DataFrame:
    """Whole ingest job on binary LAS files (``las_files``); returns the stored tiles, zooms 18 to 0.

    Unreadable files are quarantined; of each path the latest valid delivery counts.
    """
    catalog = catalog or run_dir(spark, "catalog")
    C.require_new_levels(spark, catalog, layer, list(range(BASE_ZOOM + 1)))
    files = read_table(spark, tables, "las_files")
    headers = las_deliveries.read_headers(files)
    deliveries.quarantine_files(headers, run_dir(spark, "las-quarantine"))
    points = las_deliveries.read_points(files, las_deliveries.current_deliveries(headers), ["x", "y", "z"])
    store_surface(spark, points, catalog, layer)
    return _layer_tiles(spark, catalog, layer)


def viewshed_on_ingested_dem(spark: SparkSession, tables: str, catalog: str | None = None) -> DataFrame:
    """The demo's chain: the DEM from the survey points, stored, then what the observers see on it."""
    catalog = catalog or run_dir(spark, "catalog")
    headers, pts = read_table(spark, tables, "las_headers"), read_table(spark, tables, "las_points")
    cells = surface.points_to_dem_cells(headers, pts)
    level = cells.select(F.lit(SURVEY_LAYER).alias("layer"), F.lit(BASE_ZOOM).alias("zoom"), "gx", "gy", "v")
    C.write_layer(spark, R.pack_tiles(level).select("tile_col", "tile_row", "values"), catalog, SURVEY_LAYER, BASE_ZOOM)
    dem = C.read_layer(spark, catalog, SURVEY_LAYER, BASE_ZOOM)
    placed = VIS.place_observers(VIS.validate_observers(read_table(spark, tables, "observers"), dem))
    return VIS.count_in_tiles(dem, placed)


def render_ingested_dem_tiles(spark: SparkSession, tables: str, catalog: str | None = None) -> DataFrame:
    """Ingest the survey into a layer pyramid, then render every tile of it."""
    catalog = catalog or run_dir(spark, "catalog")
    ingest_dem(spark, tables, SURVEY_LAYER, catalog)
    render_catalog(spark, catalog, read_table(spark, tables, "color_ramps"), [SURVEY_LAYER])
    return rendering.read_images(spark, f"{catalog}/images").where(F.col("layer") == SURVEY_LAYER)


def render_computed_viewshed_tiles(spark: SparkSession, tables: str, catalog: str | None = None) -> DataFrame:
    """Compute the viewshed layer of the stored DEM and render its tiles as the map's overlay."""
    catalog = catalog or run_dir(spark, "catalog")
    visibility.compute_viewshed(spark, tables, catalog=catalog)
    render_catalog(spark, catalog, read_table(spark, tables, "color_ramps"), [visibility.VIEWSHED_LAYER])
    return rendering.read_images(spark, f"{catalog}/images").where(F.col("layer") == visibility.VIEWSHED_LAYER)


def refresh_map_catalog(spark: SparkSession, tables: str, catalog: str | None = None) -> DataFrame:
    """The three programs in order over one catalog: ingest, viewshed on the new DEM, render every tile."""
    catalog = catalog or run_dir(spark, "catalog")
    ingest_dem(spark, tables, SURVEY_LAYER, catalog)
    dem = C.read_layer(spark, catalog, SURVEY_LAYER, BASE_ZOOM).select(*R.TILE_KEY, "values")
    visibility.compute_viewshed_layer(spark, dem, read_table(spark, tables, "observers"), catalog, SURVEY_VIEWSHED_LAYER)
    render_catalog(spark, catalog, read_table(spark, tables, "color_ramps"))
    return rendering.read_images(spark, f"{catalog}/images")
