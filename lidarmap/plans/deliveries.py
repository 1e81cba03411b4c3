"""Jobs on binary LAS files as delivered (``las_files``): verdicts, point counts and chosen dimensions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.plans.survey import dimension_columns
from lidarmap.session import run_dir
from lidarmap.sources import las_deliveries as D
from lidarmap.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def quarantine_files(headers: DataFrame, folder: str) -> None:
    """Write the files that cannot be used, with the reason, to a table of their own."""
    headers.where("reason is not null").select("delivery_id", "path", "reason").write.parquet(folder)


def count_las_folder(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Point records and verdict of every delivered file; the total over valid files is logged."""
    headers = D.read_headers(read_table(spark, tables, "las_files"))
    quarantine_files(headers, quarantine or run_dir(spark, "las-quarantine"))
    total = headers.where("reason is null").agg(F.coalesce(F.sum("points"), F.lit(0))).first()[0]
    _LOG.info("%d point records in valid LAS files", total)
    return headers.select("delivery_id", "path", "points", "crs", "reason")


def read_las_file_dimensions(spark: SparkSession, tables: str, dims: Sequence[str] = ("X", "Y", "Z")) -> DataFrame:
    """Only the named dimensions (LAS names, in any case) of every point in the valid files."""
    columns = dimension_columns(dims)
    files = read_table(spark, tables, "las_files")
    return D.read_points(files, D.read_headers(files), columns).select("delivery_id", "record_index", *columns)
