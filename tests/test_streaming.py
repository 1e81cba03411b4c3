"""Streaming jobs: landing folders fed in chunks, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from lidarmap.sources.tables import read_table
from lidarmap.streaming import  request_counts


def _land(df, folder: str, chunks: int, order: str) -> list[str]:
    """Split ``df`` by ``order`` into ``chunks`` Parquet files staged next to ``folder``."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order, df.columns[0])))
    files = []
    for i in range(chunks):
        staged = f"{folder}-staged-{i}"
        ranked.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.parquet(staged)
        part = next(n for n in os.listdir(staged) if n.endswith(".parquet"))
        os.replace(os.path.join(staged, part), os.path.join(staged, "data.parquet"))
        files.append(os.path.join(folder, f"part-{i:03d}.parquet"))
    return files


def _release(files: list[str]) -> None:
    """Move staged files into the landing folder whole, as a delivery appears."""
    for f in files:
        i = int(os.path.basename(f)[5:8])
        os.replace(f"{os.path.dirname(f)}-staged-{i}/data.parquet", f)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def _replay_last_batch(checkpoint: str) -> None:
    """Forget that the last batch committed, as if the job had died right after applying it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


COUNT_KEY = ["layer", "zoom", "tile_col", "tile_row", "window_start"]


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])
def test_a_compaction_stopped_at_any_write_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, stop_at):
    out = str(tmp_path / "out")
    hours = [dt.datetime(2024, 1, 1, h) for h in (8, 9, 14)]

    def add(batch_id):  # made-up log lines: one request for one tile in each hour
        rows = [(h, "/tiles/a/3/1/2.png", t, t) for h, t in enumerate(hours)]
        batch = spark.createDataFrame(rows, "request_id long, path string, requested_at timestamp, received_at timestamp")
        request_counts.write_batch(batch, batch_id, out)

    def counts():
        return [r.n for r in request_counts.read_counts(spark, out).orderBy("window_start").collect()]

    add(0)
    add(1)
    writes, write = [], DataFrameWriter.parquet

    def failing(writer, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == stop_at:
            raise RuntimeError("stopped")
        return write(writer, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", failing)
        with pytest.raises(RuntimeError, match="stopped"):
            request_counts.compact_counts(spark, out, hours[-1])
    assert counts() == [2, 2, 2]
    add(1)
    add(2)
    assert counts() == [3, 3, 3]
    request_counts.compact_counts(spark, out, hours[-1])
    assert counts() == [3, 3, 3]


def test_late_rule_is_per_line(spark):
    t = dt.datetime
    rows = [  # made-up log lines around the two-hour allowance of the 10:00 window
        (1, "/tiles/a/3/1/2.png", t(2024, 1, 1, 10, 30), t(2024, 1, 1, 13, 0)),
        (2, "/tiles/a/3/1/2.png", t(2024, 1, 1, 10, 59, 59), t(2024, 1, 1, 13, 0, 1)),
        (3, "/tiles/a/3/1/2.png", t(2024, 1, 1, 11, 0), t(2024, 1, 1, 11, 0)),
        (4, "/ping", t(2024, 1, 1, 11, 0), t(2024, 1, 1, 11, 0)),
    ]
    df = spark.createDataFrame(rows, "request_id long, path string, requested_at timestamp, received_at timestamp")
    got = {r.request_id: (r.reason, r.late) for r in request_counts.classify_requests(df).collect()}
    assert got == {1: (None, False), 2: (None, True), 3: (None, False), 4: ("not_tile", False)}
    counts = {(r.window_start.hour, r.n) for r in request_counts.hourly_counts(request_counts.classify_requests(df)).collect()}
    assert counts == {(10, 1), (11, 1)}
