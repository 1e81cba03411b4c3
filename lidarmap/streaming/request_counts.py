"""Live hourly request counts per tile, with a fixed allowance for late log lines.

A request belongs to the UTC hour of its ``requested_at``. It counts only when
its line was received no later than two hours after the end of that hour;
later lines go to a side output of late lines, malformed ones to the
quarantine. The rule depends on the line alone, never on what else a
micro-batch holds, so the counts do not change with batch boundaries or with
restarts.

Each micro-batch writes its partial counts (a map-side combine of the batch)
under its own batch id; a replayed batch overwrites its own partition, so no
line is counted twice. The live table is the sum of the partials per key.

``compact_counts`` keeps that table small on a long-running stream::

    <out>/partials-0, partials-1   partial counts by batch; one of the two is in use
    <out>/final/fold=N             one row per key for the windows that fold N closed
    <out>/folds/fold=N             one row, written last: the fold is done

A fold adds only the windows closed since the last one, so earlier hours are never
rewritten, and moves the open windows to the other table of partial counts. Until its
row in ``folds`` exists, nobody reads what it wrote and the tables it read are whole, so
a fold that stops halfway changes no count and is simply run again.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lidarmap.operators.raster import TILE_KEY
from lidarmap.sources.request_log import parse_request_paths
from lidarmap.streaming.batches import read_batches, read_parquet_or_empty, start, write_batch_partition

WINDOW = "1 hour"
# Lines received up to this long after the end of their window still count.
ALLOWED_LATENESS_HOURS = 2

COUNTS_SCHEMA = "layer string, zoom int, tile_col bigint, tile_row bigint, window_start timestamp, n bigint"
COUNT_COLUMNS = ["layer", "zoom", "tile_col", "tile_row", "window_start", "n"]


def classify_requests(requests: DataFrame) -> DataFrame:
    """Parsed requests with their hour window and whether they arrived too late to count."""
    parsed = parse_request_paths(requests)
    # Whole hours since the epoch, whatever the session's time zone.
    window_start = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3600) * 3600)
    deadline = window_start + F.make_dt_interval(F.lit(0), F.lit(1 + ALLOWED_LATENESS_HOURS))
    return parsed.withColumns({
        "window_start": window_start,
        "late": F.col("reason").isNull() & (F.col("received_at") > deadline),
    })


def hourly_counts(classified: DataFrame) -> DataFrame:
    """Counted requests per tile and hour."""
    counted = classified.where(F.col("reason").isNull() & ~F.col("late"))
    return counted.groupBy(*TILE_KEY, "window_start").agg(F.count(F.lit(1)).alias("n"))


class Fold(NamedTuple):
    """The last finished compaction: its number and the last micro-batch it took in."""

    number: int
    batch: int

    def partials(self, out: str) -> str:
        """The table that holds the partial counts since this fold."""
        return f"{out}/partials-{self.number % 2}"


def last_fold(spark: SparkSession, out: str) -> Fold:
    folds = read_parquet_or_empty(spark, f"{out}/folds", "batch bigint, fold int")
    last = folds.agg(F.max(F.struct("fold", "batch")).alias("last")).first()["last"]
    return Fold(last["fold"], last["batch"]) if last else Fold(0, -1)


def write_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Apply one micro-batch: quarantine, late lines and partial counts, each under the batch id."""
    fold = last_fold(batch.sparkSession, out)
    classified = classify_requests(batch).persist()
    try:
        write_batch_partition(
            classified.where(F.col("reason").isNotNull()).select("request_id", "path", "received_at", "reason"),
            batch_id, f"{out}/quarantine",
        )
        write_batch_partition(
            classified.where(F.col("late")).select("request_id", *TILE_KEY, "window_start", "requested_at", "received_at"),
            batch_id, f"{out}/late",
        )
        # A replayed batch that a fold has taken in already must not count again.
        if batch_id > fold.batch:
            write_batch_partition(hourly_counts(classified), batch_id, fold.partials(out))
    finally:
        classified.unpersist()


def start_request_counts(
    spark: SparkSession, requests: DataFrame, out: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Start counting the request stream ``requests`` into the tables under ``out``."""
    return start(requests, lambda b, i: write_batch(b, i, out), checkpoint,
                 available_now=available_now, interval=interval)


def stored_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts as stored: one row per key for closed windows, one or more for open ones."""
    fold = last_fold(spark, out)
    final = read_parquet_or_empty(spark, f"{out}/final", f"{COUNTS_SCHEMA}, fold int").where(F.col("fold") <= fold.number)
    partials = read_batches(spark, fold.partials(out), COUNTS_SCHEMA)
    return final.select(*COUNT_COLUMNS, F.lit(True).alias("closed")).union(
        partials.select(*COUNT_COLUMNS, F.lit(False).alias("closed"))
    )


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The live counts: one row per tile and hour with at least one counted request."""
    return read_compacted_counts(spark, out).drop("closed")


def read_compacted_counts(spark: SparkSession, out: str) -> DataFrame:
    """The live counts, with whether a compaction has closed the hour."""
    summed = stored_counts(spark, out).groupBy(*TILE_KEY, "window_start").agg(
        F.sum("n").cast("long").alias("n"), F.bool_or("closed").alias("closed")
    )
    return summed.select(*COUNT_COLUMNS, "closed")


def compact_counts(spark: SparkSession, out: str, latest: dt.datetime | None) -> None:
    """Fold the partial counts of closed windows into one final row per key.

    ``latest`` is the latest ``received_at`` of the log (null: nothing is closed). A window
    is closed when that is past its end and the allowance, since the log comes in the order
    of ``received_at``. Should a line for a closed window follow all the same, it is counted
    in a row of a later fold. Run this between micro-batches: after the stream has stopped,
    or from the stream itself.
    """
    fold = last_fold(spark, out)
    partials = read_batches(spark, fold.partials(out), COUNTS_SCHEMA)
    through = max(fold.batch, partials.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
    following = Fold(fold.number + 1, through)
    closed = F.lit(latest).cast("timestamp") > F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1 + ALLOWED_LATENESS_HOURS))
    summed = partials.groupBy(*TILE_KEY, "window_start").agg(F.sum("n").cast("long").alias("n")).select(*COUNT_COLUMNS)

    (summed.where(closed).withColumn("fold", F.lit(following.number))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fold").parquet(f"{out}/final"))
    still_open = summed.where(~F.coalesce(closed, F.lit(False))).withColumn("batch_id", F.lit(through).cast("long"))
    _replace(still_open, following.partials(out))
    done = spark.range(1).select(F.lit(through).cast("long").alias("batch"), F.lit(following.number).alias("fold"))
    done.coalesce(1).write.mode("append").partitionBy("fold").parquet(f"{out}/folds")
    # From here on the folded partial counts are no longer read.
    _replace(partials.limit(0), fold.partials(out))


def _replace(counts: DataFrame, folder: str) -> None:
    """Make ``counts`` the whole content of a table of partial counts."""
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(folder))


def read_late(spark: SparkSession, out: str) -> DataFrame:
    """Valid lines that arrived after their window's allowance (the late side output)."""
    return read_batches(
        spark, f"{out}/late",
        "request_id bigint, layer string, zoom int, tile_col bigint, tile_row bigint, "
        "window_start timestamp, requested_at timestamp, received_at timestamp",
    ).drop("batch_id")
