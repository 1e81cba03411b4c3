"""Helpers shared by the streaming jobs: triggers and per-batch idempotent tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch_partition(df: DataFrame, batch_id: int, folder: str) -> None:
    """Store one micro-batch's rows under ``batch_id=N``, replacing what a failed attempt left there."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(folder))


def read_parquet_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet table in ``folder``, without rows while nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch_partition`` (empty when nothing was written yet)."""
    return read_parquet_or_empty(spark, folder, f"{schema}, batch_id long")


def start(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
    name: str | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Start ``apply`` on every micro-batch of ``stream`` with progress kept in ``checkpoint``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query runs continuously, every ``interval`` when given.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
