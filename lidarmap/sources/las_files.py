"""Binary LAS 1.0-1.4 files read straight into header rows and point rows.

The layout is the public ASPRS LAS specification: a fixed header (227 bytes in
1.0-1.2, 235 in 1.3, 375 in 1.4), variable length records (VLRs) carrying the
coordinate system, then fixed-length point records. Because every record has
the same length, a file splits into record ranges that separate tasks read
with ranged reads, so one large file never lands in one task.

The job is three Spark steps:

1. ``binaryFile`` lists the folder; only ``path`` and ``length`` are selected,
   so no file content is loaded.
2. ``mapInArrow`` reads each file's header and VLRs (a few KiB) and gives the
   file a verdict; unreadable files keep a ``reason`` instead of failing the job.
3. Each readable file is exploded into record ranges of about
   ``split_bytes``, the ranges are spread over tasks by an explicit
   repartition, and ``mapInArrow`` decodes them with NumPy into Arrow batches.

Files are opened through ``pyarrow.fs``, so the same code reads local, HDFS or
object-store paths.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header sizes of the LAS versions, by minor version (1.0-1.2 share the first).
HEADER_SIZE = {0: 227, 1: 227, 2: 227, 3: 235, 4: 375}
# Smallest record length of each point data record format 0-10.
MIN_RECORD_LENGTH = {0: 20, 1: 28, 2: 26, 3: 34, 4: 57, 5: 63, 6: 30, 7: 36, 8: 38, 9: 59, 10: 67}
# Point formats that carry a GPS time, with its byte offset in the record.
GPS_TIME_OFFSET = {1: 20, 3: 20, 4: 20, 5: 20, 6: 22, 7: 22, 8: 22, 9: 22, 10: 22}
# GeoTIFF keys in the LASF_Projection GeoKeyDirectoryTag record (id 34735).
GEOKEY_DIRECTORY = 34735
PROJECTED_CS_KEY = 3072
GEOGRAPHIC_TYPE_KEY = 2048
# The OGC WKT coordinate system record of LAS 1.4.
WKT_RECORD = 2112
VLR_HEADER_SIZE = 54
COMPRESSED_BIT = 128

HEADER_SCHEMA = pa.schema([
    ("path", pa.string()), ("length", pa.int64()), ("signature", pa.string()), ("version", pa.string()),
    ("point_format", pa.int32()), ("record_length", pa.int32()), ("point_count", pa.int64()),
    ("data_offset", pa.int64()), ("epsg", pa.int32()), ("wkt", pa.string()),
    ("scale_x", pa.float64()), ("scale_y", pa.float64()), ("scale_z", pa.float64()),
    ("offset_x", pa.float64()), ("offset_y", pa.float64()), ("offset_z", pa.float64()),
    ("min_x", pa.float64()), ("max_x", pa.float64()), ("min_y", pa.float64()), ("max_y", pa.float64()),
    ("min_z", pa.float64()), ("max_z", pa.float64()),
    ("creation_year", pa.int32()), ("creation_doy", pa.int32()), ("software", pa.string()),
    ("reason", pa.string()),
])

POINT_SCHEMA = pa.schema([
    ("path", pa.string()), ("record_index", pa.int64()),
    ("xi", pa.int32()), ("yi", pa.int32()), ("zi", pa.int32()),
    ("x", pa.float64()), ("y", pa.float64()), ("z", pa.float64()),
    ("intensity", pa.int32()), ("return_number", pa.int32()), ("number_of_returns", pa.int32()),
    ("classification", pa.int32()), ("scan_angle", pa.int32()), ("point_source_id", pa.int32()),
    ("gps_time", pa.float64()),
])

SPARK_HEADER_SCHEMA = (
    "path string, length bigint, signature string, version string, point_format int, record_length int, "
    "point_count bigint, data_offset bigint, epsg int, wkt string, scale_x double, scale_y double, "
    "scale_z double, offset_x double, offset_y double, offset_z double, min_x double, max_x double, "
    "min_y double, max_y double, min_z double, max_z double, creation_year int, creation_doy int, "
    "software string, reason string"
)
SPARK_POINT_SCHEMA = (
    "path string, record_index bigint, xi int, yi int, zi int, x double, y double, z double, "
    "intensity int, return_number int, number_of_returns int, classification int, scan_angle int, "
    "point_source_id int, gps_time double"
)


def filesystem_of(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a Spark file URI (``file:/...``, ``hdfs://...``, ``s3a://...``) and the path in it."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path)
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_las(path: str) -> pa.NativeFile:
    """A random-access file for a Spark file URI."""
    filesystem, inner = filesystem_of(path)
    return filesystem.open_input_file(inner)


def _text(raw: bytes) -> str:
    return raw.split(b"\0", 1)[0].decode("ascii", "replace").strip()


def parse_header(head: bytes, length: int) -> dict:
    """Header fields of one file from its first bytes (header and VLRs), with a verdict."""
    out: dict = {"length": length, "reason": None}
    if len(head) < 227:
        out["signature"] = _text(head[:4]) if len(head) >= 4 else None
        out["reason"] = "truncated"
        return out
    out["signature"] = head[:4].decode("ascii", "replace")
    major, minor = head[24], head[25]
    out["version"] = f"{major}.{minor}"
    out["software"] = _text(head[58:90])
    out["creation_doy"], out["creation_year"], header_size = struct.unpack_from("<HHH", head, 90)
    data_offset, n_vlr = struct.unpack_from("<II", head, 96)
    fmt, rec_len, legacy_count = struct.unpack_from("<BHI", head, 104)
    sx, sy, sz, ox, oy, oz = struct.unpack_from("<6d", head, 131)
    max_x, min_x, max_y, min_y, max_z, min_z = struct.unpack_from("<6d", head, 179)
    count = legacy_count
    if minor >= 4 and len(head) >= 255:
        (count,) = struct.unpack_from("<Q", head, 247)
    out.update(
        point_format=fmt, record_length=rec_len, point_count=count, data_offset=data_offset,
        scale_x=sx, scale_y=sy, scale_z=sz, offset_x=ox, offset_y=oy, offset_z=oz,
        min_x=min_x, max_x=max_x, min_y=min_y, max_y=max_y, min_z=min_z, max_z=max_z,
    )
    out["epsg"], out["wkt"] = _crs_from_vlrs(head, header_size, n_vlr)
    base = fmt & (COMPRESSED_BIT - 1)
    if out["signature"] != "LASF":
        out["reason"] = "bad_signature"
    elif major != 1 or minor > 4:
        out["reason"] = "unsupported_version"
    elif fmt & COMPRESSED_BIT:
        out["reason"] = "compressed"
    elif base not in MIN_RECORD_LENGTH:
        out["reason"] = "unsupported_format"
    elif rec_len < MIN_RECORD_LENGTH[base]:
        out["reason"] = "short_records"
    elif length < data_offset + count * rec_len:
        out["reason"] = "truncated"
    return out


def _crs_from_vlrs(head: bytes, header_size: int, n_vlr: int) -> tuple[int | None, str | None]:
    """EPSG code from the GeoKey directory and WKT text from the WKT record, when present."""
    epsg, wkt, pos = None, None, header_size
    for _ in range(n_vlr):
        if pos + VLR_HEADER_SIZE > len(head):
            break
        user = _text(head[pos + 2:pos + 18])
        record_id, size = struct.unpack_from("<HH", head, pos + 18)
        body = head[pos + VLR_HEADER_SIZE:pos + VLR_HEADER_SIZE + size]
        pos += VLR_HEADER_SIZE + size
        if user != "LASF_Projection":
            continue
        if record_id == GEOKEY_DIRECTORY and len(body) >= 8:
            keys = np.frombuffer(body[:len(body) // 2 * 2], dtype="<u2")
            for k in range(1, min(int(keys[3]), len(keys) // 4 - 1) + 1):
                key_id, location, _, value = (int(v) for v in keys[4 * k:4 * k + 4])
                if location == 0 and key_id in (PROJECTED_CS_KEY, GEOGRAPHIC_TYPE_KEY) and value not in (0, 32767):
                    epsg = value if key_id == PROJECTED_CS_KEY or epsg is None else epsg
        elif record_id == WKT_RECORD:
            wkt = body.split(b"\0", 1)[0].decode("utf-8", "replace") or None
    return epsg, wkt


def read_head(file, length: int) -> bytes:
    """A file's header followed by its CRS records only, however many others stand between them."""
    head = file.read_at(min(length, 375), 0)
    if head[:4] != b"LASF" or len(head) < 104:
        return head
    header_size, data_offset, n_vlr = struct.unpack_from("<HII", head, 94)
    found, pos = [], header_size
    for _ in range(n_vlr):
        if pos + VLR_HEADER_SIZE > min(length, data_offset):
            break
        vlr = file.read_at(VLR_HEADER_SIZE, pos)
        (size,) = struct.unpack_from("<H", vlr, 20)
        if _text(vlr[2:18]) == "LASF_Projection":
            found.append(vlr + (file.read_at(size, pos + VLR_HEADER_SIZE) if size else b""))
        pos += VLR_HEADER_SIZE + size
    short = bytearray(head[:header_size])
    struct.pack_into("<I", short, 100, len(found))
    return bytes(short) + b"".join(found)


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow kernel: one header row per listed file."""
    for batch in batches:
        rows = []
        for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            with open_las(path) as f:
                head = read_head(f, length)
            row = parse_header(head, length)
            row["path"] = path
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema=HEADER_SCHEMA)


def list_las_files(spark: SparkSession, folder: str, pattern: str = "*.[lL][aA][sSzZ]") -> DataFrame:
    """Paths and sizes of the LAS files, compressed ones too, under ``folder`` (contents are not read)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "length")


def read_las_file_headers(spark: SparkSession, folder: str, crs: int | None = None) -> DataFrame:
    """One header row per LAS file, with ``reason`` set for files that cannot be read as points.

    ``crs`` overrides the EPSG code found in the files.
    """
    headers = list_las_files(spark, folder).mapInArrow(_header_batches, SPARK_HEADER_SCHEMA)
    if crs is not None:
        headers = headers.withColumn("epsg", F.lit(crs).cast("int"))
    return headers


def record_dtype(fmt: int, record_length: int) -> np.dtype:
    """Where the fields stand in a point record; bytes beyond them are skipped."""
    names = ["xi", "yi", "zi", "intensity", "returns"]
    formats = ["<i4", "<i4", "<i4", "<u2", "u1"]
    offsets = [0, 4, 8, 12, 14]
    if fmt < 6:
        names += ["classification", "scan_angle", "point_source_id"]
        formats += ["u1", "i1", "<u2"]
        offsets += [15, 16, 18]
    else:
        names += ["classification", "scan_angle", "point_source_id"]
        formats += ["u1", "<i2", "<u2"]
        offsets += [16, 18, 20]
    if fmt in GPS_TIME_OFFSET:
        names.append("gps_time")
        formats.append("<f8")
        offsets.append(GPS_TIME_OFFSET[fmt])
    return np.dtype({"names": names, "formats": formats, "offsets": offsets, "itemsize": record_length})


def _decode(raw: bytes, first: int, header: dict, columns: Sequence[str]) -> pa.RecordBatch:
    """The named columns of consecutive point records, the first of which has the number ``first``."""
    fmt = header["point_format"]
    rec = np.frombuffer(raw, dtype=record_dtype(fmt, header["record_length"]))
    # Return numbers take three bits each up to format 5, and four bits from 6 on.
    bits = 3 if fmt < 6 else 4

    def column(name: str) -> pa.Array | np.ndarray:
        if name == "path":
            return pa.repeat(header["path"], len(rec))
        if name == "record_index":
            return np.arange(first, first + len(rec))
        if name in ("x", "y", "z"):
            return rec[f"{name}i"] * header[f"scale_{name}"] + header[f"offset_{name}"]
        if name == "return_number":
            return rec["returns"] & ((1 << bits) - 1)
        if name == "number_of_returns":
            return (rec["returns"] >> bits) & ((1 << bits) - 1)
        if name == "gps_time" and fmt not in GPS_TIME_OFFSET:
            return pa.nulls(len(rec), pa.float64())
        return rec[name]

    schema = pa.schema([POINT_SCHEMA.field(name) for name in columns])
    found = [column(field.name) for field in schema]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(found, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def decode_records(
    file: pa.NativeFile, header: dict, start: int, stop: int, columns: Sequence[str], batch_records: int = 1 << 16,
) -> Iterator[pa.RecordBatch]:
    """The named columns of the records [start, stop) of an open file, read a batch at a time."""
    length = header["record_length"]
    for first in range(start, stop, batch_records):
        count = min(batch_records, stop - first)
        yield _decode(file.read_at(count * length, header["data_offset"] + first * length), first, header, columns)


def record_splits(headers: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Record ranges [start, stop) of about ``split_bytes`` each, for every readable file."""
    ok = headers.where(F.col("reason").isNull() & (F.col("point_count") > 0))
    per_split = F.greatest(F.lit(1), F.floor(F.lit(split_bytes) / F.col("record_length"))).cast("long")
    n_splits = ((F.col("point_count") + per_split - 1) / per_split).cast("long")
    splits = ok.withColumn("_per", per_split).withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), n_splits - 1)))
    start = F.col("_k") * F.col("_per")
    return splits.select(
        "path", "point_format", "record_length", "data_offset",
        "scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z",
        start.alias("start"), F.least(start + F.col("_per"), F.col("point_count")).alias("stop"),
    )


def read_las_file_points(
    headers: DataFrame, split_bytes: int = 64 << 20, parallelism: int | None = None, columns: Sequence[str] = POINT_SCHEMA.names,
) -> DataFrame:
    """Every point record of the readable files in ``headers``: raw fields and scaled x, y, z, or only ``columns``.

    The record ranges are hash-partitioned into an explicit number of
    partitions (by default one per range), so the tiny split rows are not
    coalesced into a single task.
    """
    splits = record_splits(headers, split_bytes)
    if parallelism is None:
        parallelism = max(1, splits.count())
    spread = splits.repartition(parallelism, "path", "start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                with open_las(split["path"]) as f:
                    yield from decode_records(f, split, split["start"], split["stop"], columns)

    types = dict(field.split() for field in SPARK_POINT_SCHEMA.split(", "))
    return spread.mapInArrow(decode, ", ".join(f"{name} {types[name]}" for name in columns))


def unreadable_files(headers: DataFrame, limit: int = 20) -> list[tuple[str, str]]:
    """Up to ``limit`` files that cannot be read, with why, for an error message."""
    bad = headers.where(F.col("reason").isNotNull()).select("path", "reason").limit(limit).collect()
    return [(r.path, r.reason) for r in bad]


def read_las_files(
    spark: SparkSession, folder: str, crs: int | None = None, strict: bool = False, split_bytes: int = 64 << 20,
    columns: Sequence[str] = POINT_SCHEMA.names,
) -> tuple[DataFrame, DataFrame]:
    """Header rows and point rows (with only ``columns``) of the LAS files under ``folder``.

    With ``strict``, any file with a bad signature, compressed or truncated
    records raises an error naming it; otherwise such files keep their header
    row with a ``reason`` and contribute no points.
    """
    headers = read_las_file_headers(spark, folder, crs)
    if strict:
        bad = unreadable_files(headers)
        if bad:
            total = headers.where(F.col("reason").isNotNull()).count()
            raise ValueError(f"{total} unreadable LAS files, among them " + ", ".join(f"{p} ({r})" for p, r in bad))
    return headers, read_las_file_points(headers, split_bytes, columns=columns)
