"""Helpers shared by the corpus operators: table access, Arrow kernels and shared scratch tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.session import run_dir

#: Documents handled at once in a Python worker, which bounds its memory.
ROWS = 1000


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A Parquet table of a folder, through Spark's own reader."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later jobs start from the files, so a lost executor costs a re-read and not
    a recomputation, and every job sees the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``kernel`` to Arrow batches of at most ``ROWS`` rows; ``None`` means no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                out = kernel(batch.slice(at, ROWS))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [b"" if text is None else text for text in column.cast(kind).to_pylist()]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def groups_for(rows: int, per_group: int) -> int:
    """How many groups of about ``per_group`` rows hold ``rows`` rows."""
    return max(1, math.ceil(rows / per_group))
