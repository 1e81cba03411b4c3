"""LAS files that lie in a table: one row per delivery, with the file's bytes in ``content``.

Only the bytes before the point data are sent to Python to read a header. The point
data of valid files is then cut into record ranges inside Spark, and each range is
decoded on its own, so one large file is shared out over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidarmap.functions.crs import resolve_crs
from lidarmap.session import broadcast_if_small, materialize
from lidarmap.sources import las_files as LF

#: Point dimensions and their types.
DIMENSION_TYPES = {
    "x": "double", "y": "double", "z": "double", "intensity": "int", "return_number": "int",
    "number_of_returns": "int", "classification": "int", "scan_angle": "double",
    "point_source_id": "int", "gps_time": "double",
}
_LAYOUT = (
    "point_format int, record_length int, point_count bigint, data_offset bigint, epsg int, wkt string, "
    "scale_x double, scale_y double, scale_z double, offset_x double, offset_y double, offset_z double"
)
_LAYOUT_NAMES = [field.split()[0] for field in _LAYOUT.split(", ")]
_SCALING = ["scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z"]


def _data_offset(content: Column) -> Column:
    """Where the point data begins: bytes 96 to 99 of the file, little-endian; null in a shorter file."""
    parts = [F.conv(F.hex(F.substring(content, 97 + i, 1)), 16, 10).cast("long") * 256**i for i in range(4)]
    return F.when(F.length(content) >= 100, sum(parts[1:], parts[0]))


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for head, length in zip(batch.column("head"), batch.column("length").to_pylist(), strict=True):
            fields = LF.parse_header(head.as_py() or b"", length or 0)
            rows.append([fields.get(name) for name in _LAYOUT_NAMES])
        kinds = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
        types = [kinds[field.split()[1]] for field in _LAYOUT.split(", ")]
        layout = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
        kept = [batch.column(name) for name in ("delivery_id", "path", "landed_at", "length", "is_las")]
        yield pa.RecordBatch.from_arrays([*kept, *layout], ["delivery_id", "path", "landed_at", "length", "is_las", *_LAYOUT_NAMES])


def read_headers(files: DataFrame) -> DataFrame:
    """A verdict and the record layout of every file.

    ``reason`` is null for a valid file, else the first of ``bad_signature``,
    ``broken_header`` (the file ends before its point data begins, or its records are
    shorter than their format), ``compressed``, ``unsupported_format``, ``unknown_crs``
    and ``truncated``. ``points`` counts the claimed records that are present; it is
    null where they cannot be told.
    """
    content, offset = F.col("content"), _data_offset(F.col("content"))
    is_las = F.substring(content, 1, 4) == F.lit(b"LASF")
    head = F.substring(content, F.lit(1), F.least(offset, F.length(content)).cast("int"))
    heads = files.select(
        "delivery_id", "path", "landed_at", F.length(content).cast("long").alias("length"), is_las.alias("is_las"),
        F.when(is_las, head).alias("head"),
    ).where(content.isNotNull())
    read = heads.mapInArrow(
        _header_batches, f"delivery_id bigint, path string, landed_at timestamp, length bigint, is_las boolean, {_LAYOUT}"
    )
    base = F.col("point_format").bitwiseAND(F.lit(LF.COMPRESSED_BIT - 1))
    least_length = F.element_at(F.create_map(*[F.lit(v) for pair in LF.MIN_RECORD_LENGTH.items() for v in pair]), base)
    early = (
        F.when(~F.col("is_las"), "bad_signature")
        .when(F.col("data_offset").isNull() | (F.col("length") < F.col("data_offset")), "broken_header")
        .when(F.col("point_format") >= LF.COMPRESSED_BIT, "compressed")
        .when(~base.isin(list(LF.MIN_RECORD_LENGTH)), "unsupported_format")
        .when(F.col("record_length") < least_length, "broken_header")
    )
    whole = F.floor((F.col("length") - F.col("data_offset")) / F.nullif(F.col("record_length"), F.lit(0)))
    judged = read.withColumn("early", early).withColumns({
        "crs": F.when(F.coalesce("early", F.lit("")).isin("bad_signature", "broken_header"), None).otherwise(
            resolve_crs(F.col("epsg"), F.col("wkt"))
        ),
        "points": F.when(F.col("early").isNull(), F.least("point_count", whole)).cast("long"),
    })
    reason = F.coalesce(
        "early", F.when(F.col("crs").isNull(), "unknown_crs").when(F.col("points") < F.col("point_count"), "truncated")
    )
    return materialize(judged.withColumn("reason", reason).drop("early", "epsg", "wkt", "is_las"))


def current_deliveries(headers: DataFrame) -> DataFrame:
    """Of each path the latest valid delivery; a later invalid one replaces nothing."""
    latest = headers.where("reason is null").groupBy("path").agg(
        F.max(F.struct("landed_at", "delivery_id")).alias("latest")
    )
    return headers.join(latest.select(F.col("latest.delivery_id").alias("delivery_id")), "delivery_id", "left_semi")


def _dimension(records: np.ndarray, point_format: int, name: str, scaling: dict) -> pa.Array:
    legacy = point_format < 6
    if name in ("x", "y", "z"):
        return pa.array(records[f"{name}i"] * scaling[f"scale_{name}"] + scaling[f"offset_{name}"])
    if name == "return_number":
        values = records["returns"] & (7 if legacy else 15)
    elif name == "number_of_returns":
        values = (records["returns"] >> 3) & 7 if legacy else records["returns"] >> 4
    elif name == "classification":
        values = records["classification"] & (31 if legacy else 255)
    elif name == "scan_angle":
        return pa.array(records["scan_angle"] * (1.0 if legacy else 0.006))
    elif name == "gps_time":
        known = point_format in LF.GPS_TIME_OFFSET
        return pa.array(records["gps_time"].astype(np.float64)) if known else pa.nulls(len(records), pa.float64())
    else:
        values = records[name]
    return pa.array(values.astype(np.int32))


def read_points(files: DataFrame, headers: DataFrame, dimensions: Sequence[str], range_bytes: int = 4 << 20) -> DataFrame:
    """Points of the files in ``headers`` that have no ``reason``, with only the named dimensions.

    Returns ``delivery_id``, ``record_index`` (place in the file, from 0), ``crs`` and the
    dimensions (keys of ``DIMENSION_TYPES``), coordinates in the file's own CRS.
    """
    dimensions = list(dict.fromkeys(dimensions))
    valid = headers.where("reason is null and points > 0").select(
        "delivery_id", "crs", "point_format", "record_length", "data_offset", "points", *_SCALING
    )
    per_range = F.greatest(F.lit(1), F.floor(F.lit(range_bytes) / F.col("record_length")))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("points") - 1, per_range.cast("long")))
    ranges = files.select("delivery_id", "content").join(broadcast_if_small(valid), "delivery_id").select("*", first.alias("first"))
    start = (F.col("data_offset") + F.col("first") * F.col("record_length") + 1).cast("int")
    size = (F.least(per_range, F.col("points") - F.col("first")) * F.col("record_length")).cast("int")
    cut = ranges.select(
        "delivery_id", "crs", "point_format", "record_length", "first", *_SCALING, F.substring("content", start, size).alias("records")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                records = np.frombuffer(row["records"], LF.record_dtype(row["point_format"], row["record_length"]))
                count = len(records)
                columns = [
                    pa.array(np.full(count, row["delivery_id"], np.int64)),
                    pa.array(np.arange(row["first"], row["first"] + count, dtype=np.int64)),
                    pa.array(np.full(count, row["crs"], np.int32)),
                    *[_dimension(records, row["point_format"], name, row) for name in dimensions],
                ]
                yield pa.RecordBatch.from_arrays(columns, ["delivery_id", "record_index", "crs", *dimensions])

    types = ", ".join(f"{name} {DIMENSION_TYPES[name]}" for name in dimensions)
    schema = "delivery_id bigint, record_index bigint, crs int" + (f", {types}" if types else "")
    return cut.repartition("delivery_id", "first").mapInArrow(decode, schema)
