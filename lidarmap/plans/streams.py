"""Streaming jobs over the delivered tables, read as landing folders.

Each job runs its stream to the end of what has landed (an ``availableNow``
trigger), with progress in a checkpoint under the job's folder, and returns
the table it maintains. Running it again with the same folder resumes from
the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.plans import layers, rendering
from lidarmap.session import run_dir
from lidarmap.sources import point_store
from lidarmap.sources.tables import read_table, read_table_stream
from lidarmap.streaming import las_ingest, prerender, request_counts

INGEST_COLUMNS = ["path", "point_id", "file_id", "x", "y", "z", "classification"]


def stream_ingest_las_files(
    spark: SparkSession, tables: str, folder: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every landed delivery into the point store under ``folder`` and return the store."""
    folder = folder or run_dir(spark, "las-ingest")
    headers = read_table_stream(spark, tables, "las_headers", max_files_per_trigger)
    points = read_table(spark, tables, "las_points")
    query = las_ingest.start_las_ingest(spark, headers, points, f"{folder}/store", f"{folder}/checkpoint")
    query.awaitTermination()
    return point_store.read_points(spark, f"{folder}/store").select(*INGEST_COLUMNS)


def stream_tile_request_counts(
    spark: SparkSession, tables: str, folder: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count every landed request line into hourly tile counts under ``folder`` and return them."""
    folder = folder or run_dir(spark, "request-counts")
    requests = read_table_stream(spark, tables, "tile_requests", max_files_per_trigger)
    query = request_counts.start_request_counts(spark, requests, f"{folder}/counts", f"{folder}/checkpoint")
    query.awaitTermination()
    return request_counts.read_counts(spark, f"{folder}/counts")


def compact_request_counts(
    spark: SparkSession, tables: str, folder: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count what has landed, fold the closed hours into one row per tile, and return the table of counts.

    ``closed`` tells which hours can no longer change.
    """
    folder = folder or run_dir(spark, "request-counts")
    stream_tile_request_counts(spark, tables, folder, max_files_per_trigger)
    latest = read_table(spark, tables, "tile_requests").agg(F.max("received_at")).first()[0]
    request_counts.compact_counts(spark, f"{folder}/counts", latest)
    return request_counts.read_compacted_counts(spark, f"{folder}/counts")


def stream_prerender_requested_tiles(
    spark: SparkSession, tables: str, folder: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Render every requested stored tile once into the image cache under ``folder`` and return it."""
    folder = folder or run_dir(spark, "image-cache")
    requests = read_table_stream(spark, tables, "tile_requests", max_files_per_trigger)
    tiles = layers.stored_tiles(spark, tables)
    query = prerender.start_prerender(
        spark, requests, tiles, rendering.build_color_maps(spark, tables), f"{folder}/cache", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return prerender.read_cache(spark, f"{folder}/cache").where(F.col("png").isNotNull())
