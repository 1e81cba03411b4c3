"""Session helpers: a configured SparkSession and the shared working folder.

Jobs that must cut lineage or persist intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so a lost executor never takes a needed intermediate with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "lidarmap", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.sources.partitionOverwriteMode",
    ):
        spark.conf.set(key, _DEFAULTS[key])


def read_arrays_by_row(spark: SparkSession) -> None:
    """Have Parquet tables with array columns read row by row in this session.

    A stored tile is an array of 65,536 values, and a column batch of thousands of them would fill an executor's memory.
    """
    spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local session (tests, a laptop) gets a fresh
    temporary folder; a cluster session must name a shared folder instead.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lidarmap-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Materialize a table of one short row per layer, and broadcast it if it has at most ``max_rows``.

    A join on the layer alone would otherwise send a whole layer to one task.
    """
    df = materialize(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
