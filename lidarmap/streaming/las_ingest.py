"""Continuous LAS ingest: header rows of landed deliveries, upserted into the point store.

Each micro-batch of ``las_headers`` is a set of deliveries whose records are
already in the record table. ``point_store.upsert_deliveries`` validates them
(invalid ones go to the store's quarantine), picks the newest valid delivery
of each path in the batch and applies it only when it is newer than the
path's applied delivery. Because that rule is order-free and the store keeps
its own log of applied deliveries, a batch replayed after a stop is a no-op
and a delivery that lands late never overrides a newer one: the final store
is the same as one batch upsert over all deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lidarmap.sources import point_store
from lidarmap.streaming.batches import start


def start_las_ingest(
    spark: SparkSession, headers: DataFrame, points: DataFrame, store: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Start the ingest of the header stream ``headers`` into the point store at ``store``.

    ``points`` is the (static) record table; each batch reads only the records
    of its own deliveries through a semi join on ``file_id``.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        point_store.upsert_deliveries(spark, batch, points, store)

    return start(headers, apply, checkpoint, available_now=available_now, interval=interval)
