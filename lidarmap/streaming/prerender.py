"""Keep the rendered-image cache warm: render each stored tile the first time it is requested.

Each micro-batch of the request log records, under its batch id, the distinct
valid keys it asked for with their earliest receive time, and renders the
stored tiles among them that no earlier batch has rendered. Images are kept
under the batch id that rendered them, so a replayed batch replaces its own
images and a key is never stored twice. A key's first request time is the
minimum over all batches, whatever order the lines arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lidarmap.operators import render as V
from lidarmap.operators.raster import TILE_KEY
from lidarmap.operators.requests import requested_tiles
from lidarmap.session import materialize
from lidarmap.sources.request_log import valid_requests
from lidarmap.streaming.batches import read_batches, start, write_batch_partition

KEY_SCHEMA = "layer string, zoom int, tile_col bigint, tile_row bigint"


def _rendered_keys(spark: SparkSession, cache: str, except_batch: int) -> DataFrame:
    images = read_batches(spark, f"{cache}/images", f"{KEY_SCHEMA}, png binary")
    return images.where(F.col("batch_id") != except_batch).select(*TILE_KEY)


def write_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tiles: DataFrame, color_maps: DataFrame, cache: str) -> None:
    """Apply one micro-batch of raw request lines to the cache."""
    firsts = valid_requests(batch).groupBy(*TILE_KEY).agg(F.min("received_at").alias("first_received_at"))
    firsts = materialize(firsts)
    write_batch_partition(firsts, batch_id, f"{cache}/requests")
    new_keys = firsts.select(*TILE_KEY).join(_rendered_keys(spark, cache, batch_id), TILE_KEY, "left_anti")
    images = V.render_png(requested_tiles(new_keys, tiles), color_maps)
    write_batch_partition(images, batch_id, f"{cache}/images")


def start_prerender(
    spark: SparkSession, requests: DataFrame, tiles: DataFrame, color_maps: DataFrame, cache: str,
    checkpoint: str, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Start warming the cache at ``cache`` from the request stream ``requests``.

    ``tiles`` are the stored tiles and ``color_maps`` their colour maps (one
    small row per layer); the colour maps are frozen once for the whole run.
    """
    frozen = materialize(color_maps)
    return start(requests, lambda b, i: write_batch(spark, b, i, tiles, frozen, cache), checkpoint,
                 available_now=available_now, interval=interval)


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """One row per cached image with the earliest time its tile was requested."""
    images = read_batches(spark, f"{cache}/images", f"{KEY_SCHEMA}, png binary").drop("batch_id")
    firsts = read_batches(spark, f"{cache}/requests", f"{KEY_SCHEMA}, first_received_at timestamp")
    first = firsts.groupBy(*TILE_KEY).agg(F.min("first_received_at").alias("first_received_at"))
    return images.join(first, TILE_KEY).select(
        "layer", F.col("zoom").cast("int").alias("zoom"), "tile_col", "tile_row", "first_received_at", "png"
    )
