"""Loading the survey's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lidarmap.session import read_arrays_by_row

SURVEY_TABLES = ("las_headers", "las_points", "dem_tiles", "observers", "tile_requests", "color_ramps")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, ``<folder>/<name>.parquet``."""
    if name.endswith("_tiles"):
        read_arrays_by_row(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream: files landing in it are picked up oldest first.

    The path is given as a glob so that it works both for a folder of Parquet
    parts and for a single Parquet file. The schema comes from the table's
    footers; a stream never infers it.
    """
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
