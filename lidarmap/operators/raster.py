"""Raster operators on cells (one row per data cell) and tiles (dense 256 x 256 arrays).

``cells`` rows are ``(layer, zoom, gx, gy, v)`` with global cell indices and no
row for NoData; ``tiles`` rows are ``(layer, zoom, tile_col, tile_row, values)``
with 65,536 values row-major from the north-west corner and null for NoData.
Cells let Catalyst run histograms, pyramids and colouring as relational plans;
tiles are the compact stored form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lidarmap.functions.grid import HALF_WORLD, TILE_SIZE, cell_size
from lidarmap.session import broadcast_if_small, materialize

CELLS_PER_TILE = TILE_SIZE * TILE_SIZE
TILE_KEY = ["layer", "zoom", "tile_col", "tile_row"]

TILES_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("tile_col", T.LongType()),
    T.StructField("tile_row", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def is_data(v) -> F.Column:
    """True for a cell value that holds data (neither null nor NaN)."""
    return v.isNotNull() & ~F.isnan(v)


def distinct_tiles(tiles: DataFrame) -> DataFrame:
    """One row per stored tile key; stored copies are identical, so any copy will do.

    De-duplication is an aggregate with map-side partial aggregation, so copies
    are dropped before the 512 KiB arrays cross the shuffle.
    """
    return tiles.dropDuplicates(TILE_KEY)


def nan_to_null(tiles: DataFrame) -> DataFrame:
    """Turn NaN cells into nulls, the one NoData marker of stored tiles."""
    return tiles.withColumn("values", F.transform("values", lambda x: F.when(~F.isnan(x), x)))


def unpack_tiles(tiles: DataFrame) -> DataFrame:
    """One row per data cell of each tile (tiles should be distinct)."""
    exploded = tiles.select("layer", "zoom", "tile_col", "tile_row", F.posexplode("values").alias("k", "v"))
    return exploded.where(is_data(F.col("v"))).select(
        "layer", "zoom",
        (F.col("tile_col") * TILE_SIZE + F.col("k") % TILE_SIZE).cast("long").alias("gx"),
        (F.col("tile_row") * TILE_SIZE + F.floor(F.col("k") / TILE_SIZE)).cast("long").alias("gy"),
        "v",
    )


def _scatter_tile(table: pa.Table) -> pa.Table:
    """Arrow kernel: the cells of one tile into a dense 65,536-value array."""
    gx = table.column("gx").to_numpy()
    gy = table.column("gy").to_numpy()
    v = table.column("v").to_numpy(zero_copy_only=False)
    dense = np.full(CELLS_PER_TILE, np.nan)
    dense[(gy % TILE_SIZE) * TILE_SIZE + (gx % TILE_SIZE)] = v
    values = pa.array(dense, mask=np.isnan(dense))
    offsets = pa.array([0, CELLS_PER_TILE], type=pa.int32())
    return pa.table({
        "layer": pa.array([table.column("layer")[0].as_py()], pa.string()),
        "zoom": pa.array([table.column("zoom")[0].as_py()], pa.int32()),
        "tile_col": pa.array([int(gx[0]) // TILE_SIZE], pa.int64()),
        "tile_row": pa.array([int(gy[0]) // TILE_SIZE], pa.int64()),
        "values": pa.ListArray.from_arrays(offsets, values),
    })


def pack_tiles(cells: DataFrame) -> DataFrame:
    """Dense tiles from data cells: one row per tile with at least one cell.

    Each group is one tile, so it holds at most 65,536 cells whatever the data
    size; NumPy scatters them, since Spark has no constant-time array writes.
    """
    keyed = cells.select(
        "layer", F.col("zoom").cast("int").alias("zoom"),
        F.floor(F.col("gx") / TILE_SIZE).cast("long").alias("tile_col"),
        F.floor(F.col("gy") / TILE_SIZE).cast("long").alias("tile_row"),
        "gx", "gy", F.col("v").cast("double").alias("v"),
    )
    return keyed.groupBy(*TILE_KEY).applyInArrow(_scatter_tile, TILES_SCHEMA)


def downsample(cells: DataFrame) -> DataFrame:
    """One step to the next coarser zoom: each parent is the mean of its children with data.

    A parent's centre is the shared corner of its four children, so bilinear
    resampling weighs them equally.
    """
    return cells.groupBy(
        "layer", (F.col("zoom") - 1).cast("int").alias("zoom"),
        F.shiftright("gx", 1).alias("gx"), F.shiftright("gy", 1).alias("gy"),
    ).agg(F.avg("v").alias("v"))


def build_pyramid(cells: DataFrame, from_zoom: int = 18, to_zoom: int = 0) -> DataFrame:
    """The base cells and every coarser level down to ``to_zoom``, each from the one below.

    Each level is materialized once and the next one starts from it, so no
    level is computed twice.
    """
    level = cells.where(F.col("zoom") == from_zoom).select("layer", "zoom", "gx", "gy", "v")
    out = level
    for _ in range(from_zoom - 1, to_zoom - 1, -1):
        level = materialize(downsample(level))
        out = out.unionByName(level)
    return out


HALF = TILE_SIZE // 2


def _quarter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow kernel: each tile at half its resolution, keyed by the tile above and its quarter there."""
    for batch in batches:
        for row in range(batch.num_rows):
            tile = {n: batch.column(n)[row] for n in batch.schema.names}
            cells = tile["values"].values.to_numpy(zero_copy_only=False).reshape(HALF, 2, HALF, 2)
            data = ~np.isnan(cells)
            north, south = (np.where(data, cells, 0.0)[:, half].sum(axis=2) for half in (0, 1))
            with np.errstate(invalid="ignore"):
                mean = ((north + south) / data.sum(axis=(1, 3))).ravel()
            col, line = tile["tile_col"].as_py(), tile["tile_row"].as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([tile["layer"].as_py()], pa.string()), pa.array([tile["zoom"].as_py() - 1], pa.int32()),
                    pa.array([col >> 1], pa.int64()), pa.array([line >> 1], pa.int64()),
                    pa.array([(line & 1) * 2 + (col & 1)], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(mean)], pa.int32()), pa.array(mean, mask=np.isnan(mean))),
                ],
                names=[*TILE_KEY, "quarter", "values"],
            )


def _join_quarters(quarters: pa.Table) -> pa.Table:
    """Arrow kernel: the up to four quarters of one tile."""
    dense = np.full((TILE_SIZE, TILE_SIZE), np.nan)
    for quarter, values in zip(quarters.column("quarter").to_pylist(), quarters.column("values"), strict=True):
        down, right = divmod(quarter, 2)
        part = values.values.to_numpy(zero_copy_only=False).reshape(HALF, HALF)
        dense[down * HALF : (down + 1) * HALF, right * HALF : (right + 1) * HALF] = part
    flat = dense.ravel()
    values = pa.ListArray.from_arrays(pa.array([0, CELLS_PER_TILE], pa.int32()), pa.array(flat, mask=np.isnan(flat)))
    return quarters.slice(0, 1).select(TILE_KEY).append_column("values", values)


def downsample_tiles(tiles: DataFrame) -> DataFrame:
    """One step to the next coarser zoom, like ``downsample`` but on whole tiles (which must be distinct).

    Cells are averaged inside the arrays, and each tile sends a quarter tile to the one
    above it, so no single cells are shuffled.
    """
    schema = T.StructType([*TILES_SCHEMA.fields[:4], T.StructField("quarter", T.IntegerType()), TILES_SCHEMA.fields[4]])
    quarters = tiles.select(*TILE_KEY, "values").mapInArrow(_quarter_tiles, schema)
    return quarters.groupBy(*TILE_KEY).applyInArrow(_join_quarters, TILES_SCHEMA)


def build_tile_pyramid(tiles: DataFrame, from_zoom: int = 18, to_zoom: int = 0) -> DataFrame:
    """The tiles of ``from_zoom`` and of every coarser level down to ``to_zoom``, each computed once from the one below."""
    level = tiles.select(*TILE_KEY, "values")
    out = level
    for _ in range(from_zoom - 1, to_zoom - 1, -1):
        level = materialize(downsample_tiles(level))
        out = out.unionByName(level)
    return out


def layer_histogram(cells: DataFrame, buckets: int = 20) -> DataFrame:
    """Equal-width histogram of each layer's values; only non-empty buckets have rows."""
    stats = broadcast_if_small(cells.groupBy("layer").agg(F.min("v").alias("lo_v"), F.max("v").alias("hi_v")))
    w = (F.col("hi_v") - F.col("lo_v")) / F.lit(float(buckets))
    bucket = F.when(F.col("hi_v") == F.col("lo_v"), F.lit(0)).otherwise(
        F.least(F.lit(buckets - 1), F.floor((F.col("v") - F.col("lo_v")) / w))
    ).cast("int")
    counted = (
        cells.select("layer", "v").join(stats, "layer")
        .groupBy("layer", bucket.alias("bucket"), "lo_v", "hi_v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    constant = F.col("hi_v") == F.col("lo_v")
    return counted.select(
        "layer", "bucket",
        F.when(constant, F.col("lo_v")).otherwise(F.col("lo_v") + F.col("bucket") * w).alias("lo"),
        F.when(constant, F.col("lo_v")).otherwise(F.col("lo_v") + (F.col("bucket") + 1) * w).alias("hi"),
        "n",
    )


def adaptive_histogram(cells: DataFrame, buckets: int = 20, accuracy: int = 10000) -> DataFrame:
    """At most ``buckets`` weighted centroids per layer, each standing for a similar share of cells.

    A mergeable quantile sketch (``percentile_approx``, built with partial
    aggregation) cuts each layer into ``buckets`` groups of about equal count;
    each group becomes one centroid, the mean of its values, with its exact
    count. Outliers therefore never get a centroid of their own, and
    interpolating the cumulative counts between centroids tracks the true
    distribution to about half a group's share.
    """
    from pyspark.sql import Window

    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    cuts = broadcast_if_small(cells.groupBy("layer").agg(F.percentile_approx("v", probs, accuracy).alias("cuts")))
    group = F.size(F.filter("cuts", lambda c: c < F.col("v")))
    grouped = (
        cells.select("layer", "v").join(cuts, "layer")
        .groupBy("layer", group.alias("g"))
        .agg(F.avg("v").alias("c"), F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("layer").orderBy("c")
    return grouped.select(
        "layer", (F.row_number().over(order) - 1).cast("int").alias("bucket"),
        F.col("c").alias("lo"), F.col("c").alias("hi"), "n",
    )


def quantile_breaks(hist: DataFrame, n: int = 20) -> DataFrame:
    """Class breaks of each layer from its histogram, interpolated within buckets."""
    from pyspark.sql import Window

    w = Window.partitionBy("layer").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn("before", F.col("cum") - F.col("n"))
    totals = cum.groupBy("layer").agg(F.max("cum").alias("total"))
    targets = totals.select(
        "layer", "total", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i")
    ).withColumn("t", F.col("total") * F.col("i") / F.lit(float(n)))
    hit = targets.join(cum, "layer").where((F.col("before") < F.col("t")) & (F.col("t") <= F.col("cum")))
    return hit.select(
        "layer", F.col("i").cast("int").alias("i"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("t") - F.col("before")) / F.col("n")).alias("break"),
    )


def approx_quantile_breaks(cells: DataFrame, n: int = 20, accuracy: int = 10000) -> DataFrame:
    """Class breaks from a mergeable quantile sketch, rank error at most 1/accuracy."""
    probs = F.array(*[F.lit(i / n) for i in range(1, n + 1)])
    q = cells.groupBy("layer").agg(F.percentile_approx("v", probs, accuracy).alias("q"))
    return q.select("layer", F.posexplode("q").alias("i", "break")).select(
        "layer", (F.col("i") + 1).cast("int").alias("i"), "break"
    )


def key_bounds(tiles: DataFrame) -> DataFrame:
    """Smallest and largest tile column and row of each layer level."""
    return tiles.groupBy("layer", "zoom").agg(
        F.min("tile_col").alias("min_col"), F.min("tile_row").alias("min_row"),
        F.max("tile_col").alias("max_col"), F.max("tile_row").alias("max_row"),
    )


def layer_metadata(tiles: DataFrame) -> DataFrame:
    """Metadata of each layer level: cell type, CRS, layout, key bounds, tile-aligned extent."""
    b = tiles.groupBy("layer", "zoom").agg(
        F.min("tile_col").alias("min_col"), F.min("tile_row").alias("min_row"),
        F.max("tile_col").alias("max_col"), F.max("tile_row").alias("max_row"),
        F.count_distinct("tile_col", "tile_row").alias("tiles"),
    )
    c = F.lit(2.0 * HALF_WORLD) / (F.lit(float(TILE_SIZE)) * F.pow(F.lit(2.0), F.col("zoom")))
    s = c * F.lit(float(TILE_SIZE))
    return b.select(
        "layer", "zoom", F.lit("float64").alias("cell_type"), F.lit(3857).alias("epsg"),
        F.lit(-HALF_WORLD).alias("layout_xmin"), F.lit(HALF_WORLD).alias("layout_ymax"),
        c.alias("cell_size"), F.lit(TILE_SIZE).alias("tile_size"),
        "min_col", "min_row", "max_col", "max_row",
        (F.lit(-HALF_WORLD) + F.col("min_col") * s).alias("xmin"),
        (F.lit(HALF_WORLD) - (F.col("max_row") + 1) * s).alias("ymin"),
        (F.lit(-HALF_WORLD) + (F.col("max_col") + 1) * s).alias("xmax"),
        (F.lit(HALF_WORLD) - F.col("min_row") * s).alias("ymax"),
        F.col("tiles").cast("long").alias("tiles"),
    )


def tile_coverage(tiles: DataFrame) -> DataFrame:
    """Data, null and NaN cell counts, value range and copies of every stored tile.

    The statistics are computed per row before the shuffle, so only small rows
    move; copies are counted by the aggregate.
    """
    data = F.filter("values", lambda x: x.isNotNull() & ~F.isnan(x))
    stats = tiles.select(
        *TILE_KEY,
        F.size(data).cast("long").alias("data_cells"),
        F.size(F.filter("values", lambda x: x.isNull())).cast("long").alias("null_cells"),
        F.size(F.filter("values", lambda x: F.isnan(x))).cast("long").alias("nan_cells"),
        F.array_min(data).alias("min_v"), F.array_max(data).alias("max_v"),
        (F.aggregate(data, F.lit(0.0), lambda acc, x: acc + x) / F.size(data)).alias("mean_v"),
    )
    return stats.groupBy(*TILE_KEY).agg(
        *[F.first(c).alias(c) for c in ("data_cells", "null_cells", "nan_cells", "min_v", "max_v", "mean_v")],
        F.count(F.lit(1)).alias("copies"),
    ).withColumn("mean_v", F.when(F.col("data_cells") > 0, F.col("mean_v")))
