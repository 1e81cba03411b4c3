"""LAS deliveries as decoded tables: headers, verdicts, current files and points.

Input is two tables as a LAS reader hands them out: ``las_headers`` (one row per
delivered file) and ``las_points`` (one row per raw point record, integer
coordinates). Everything here is declarative DataFrame code; the only shuffles
are the per-file aggregates and the de-duplication of retried records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.functions.crs import reproject_to_web_mercator, resolve_crs

# Point record formats defined by the LAS 1.0-1.4 specification.
MAX_POINT_FORMAT = 10
COMPRESSED_BIT = 128

HEADER_COLUMNS = [
    "file_id", "path", "landed_at", "signature_ok", "version", "base_format", "compressed",
    "record_length", "point_count", "crs", "scale_x", "scale_y", "scale_z",
    "offset_x", "offset_y", "offset_z", "min_x", "max_x", "min_y", "max_y",
]


def read_las_headers(headers: DataFrame) -> DataFrame:
    """One row per delivered file with its record layout, scaling and resolved CRS."""
    return headers.select(
        "file_id", "path", "landed_at",
        (F.col("signature") == F.lit("LASF")).alias("signature_ok"),
        "version",
        F.col("point_format").bitwiseAND(F.lit(COMPRESSED_BIT - 1)).alias("base_format"),
        (F.col("point_format").bitwiseAND(F.lit(COMPRESSED_BIT)) != 0).alias("compressed"),
        "record_length", "point_count",
        resolve_crs(F.col("epsg"), F.col("wkt")).alias("crs"),
        "scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z",
        "min_x", "max_x", "min_y", "max_y",
    )


#: Records that one task compares when the copies of retried ones are removed.
TASK_RECORDS = 100_000


def distinct_records(points: DataFrame) -> DataFrame:
    """The records without the copies of retried ones, which are equal in ``point_id``.

    Copies are rare, so nothing is gained by looking for them before the shuffle: a task would keep
    all records of its part of the table in memory. They are looked for in parts of bounded size instead.
    """
    return points.repartition(points.count() // TASK_RECORDS + 1, "point_id").dropDuplicates(["point_id"])


def record_counts(points: DataFrame) -> DataFrame:
    """Distinct record positions actually present per file (retried rows count once)."""
    return points.groupBy("file_id").agg(F.countDistinct("record_index").alias("records"))


def validate_las_files(headers: DataFrame, points: DataFrame) -> DataFrame:
    """A verdict for every delivered file, judged on its own header and records only."""
    h = read_las_headers(headers)
    counts = record_counts(points)
    joined = h.join(counts, "file_id", "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    fmt = headers.select("file_id", "point_format")
    joined = joined.join(fmt, "file_id")
    reason = (
        F.when(~F.col("signature_ok"), F.lit("bad_signature"))
        .when(F.col("compressed"), F.lit("compressed"))
        .when(~F.col("point_format").between(0, MAX_POINT_FORMAT), F.lit("unsupported_format"))
        .when(F.col("crs").isNull(), F.lit("unknown_crs"))
        .when(F.col("records") < F.col("point_count"), F.lit("truncated"))
        .when(F.col("records") > F.col("point_count"), F.lit("extra_records"))
    )
    return joined.select(
        "file_id", "path", "records", reason.isNull().alias("valid"), reason.alias("reason"),
    )


def current_las_files(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Per path, the newest valid delivery; a newer invalid one never replaces it."""
    verdicts = validate_las_files(headers, points).select("file_id", "valid")
    h = headers.select("file_id", "path", "landed_at").join(verdicts, "file_id")
    per_path = h.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        F.max_by(F.struct("file_id", "landed_at"), F.when(F.col("valid"), F.struct("landed_at", "file_id"))).alias("cur"),
    )
    return per_path.where(F.col("cur").isNotNull()).select(
        "path", F.col("cur.file_id").alias("file_id"), F.col("cur.landed_at").alias("landed_at"),
        "deliveries", "rejected",
    )


def _decoded_points(points: DataFrame, files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scale raw records of the given files (columns of read_las_headers) into typed points.

    ``keep`` names further file columns to carry onto every point.
    """
    p = distinct_records(points)
    f = files.select("file_id", "crs", "base_format", "scale_x", "scale_y", "scale_z",
                     "offset_x", "offset_y", "offset_z", *keep)
    j = p.join(f, "file_id")
    legacy = F.col("base_format") < 6
    return j.select(
        "point_id", "file_id", "record_index", "crs",
        (F.col("xi") * F.col("scale_x") + F.col("offset_x")).alias("x"),
        (F.col("yi") * F.col("scale_y") + F.col("offset_y")).alias("y"),
        (F.col("zi") * F.col("scale_z") + F.col("offset_z")).alias("z"),
        "intensity", "return_number", "number_of_returns",
        F.when(legacy, F.col("classification").bitwiseAND(F.lit(31))).otherwise(F.col("classification")).alias("classification"),
        (legacy & (F.col("classification").bitwiseAND(F.lit(128)) != 0)).alias("withheld"),
        F.when(legacy, F.col("scan_angle").cast("double")).otherwise(F.col("scan_angle") * F.lit(0.006)).alias("scan_angle"),
        "point_source_id",
        F.when(F.col("base_format") == 0, F.lit(None).cast("double")).otherwise(F.col("gps_time")).alias("gps_time"),
        *keep,
    )


def valid_files(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Decoded headers of the files that pass validation."""
    ok = validate_las_files(headers, points).where("valid").select("file_id")
    return read_las_headers(headers).join(ok, "file_id", "left_semi")


def read_las_points(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Every record of every valid delivery, scaled and typed; retried rows collapse to one."""
    return _decoded_points(points, valid_files(headers, points))


def survey_points(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Points of the current delivery of each path, with the path."""
    current = current_las_files(headers, points).select("file_id")
    files = read_las_headers(headers).join(current, "file_id")
    # The path rides along with the file's scaling, so the points are joined to file data only once.
    return _decoded_points(points, files, keep=("path",))


def survey_points_mercator(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Current survey points reprojected to Web Mercator: point_id, file_id, path, x, y, z."""
    sp = survey_points(headers, points).select("point_id", "file_id", "path", "crs", "x", "y", "z")
    return reproject_to_web_mercator(sp).select("point_id", "file_id", "path", "x", "y", "z")


def header_record_reconciliation(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Header claims against the records: count and bounding box."""
    h = headers.where((F.col("signature") == "LASF") & (F.col("point_format").bitwiseAND(F.lit(COMPRESSED_BIT)) == 0))
    p = distinct_records(points).join(
        h.select("file_id", "scale_x", "scale_y", "scale_z", "offset_x", "offset_y", "offset_z",
                 F.col("min_x").alias("hx0"), F.col("max_x").alias("hx1"),
                 F.col("min_y").alias("hy0"), F.col("max_y").alias("hy1")),
        "file_id",
    )
    x = F.col("xi") * F.col("scale_x") + F.col("offset_x")
    y = F.col("yi") * F.col("scale_y") + F.col("offset_y")
    z = F.col("zi") * F.col("scale_z") + F.col("offset_z")
    # Distinct records: one row per (file, record_index) position.
    rec = p.select("file_id", "record_index", x.alias("x"), y.alias("y"), z.alias("z"), "hx0", "hx1", "hy0", "hy1")
    per_file = rec.groupBy("file_id").agg(
        F.countDistinct("record_index").alias("records"),
        F.min("x").alias("rec_min_x"), F.max("x").alias("rec_max_x"),
        F.min("y").alias("rec_min_y"), F.max("y").alias("rec_max_y"),
        F.min("z").alias("rec_min_z"), F.max("z").alias("rec_max_z"),
        F.count(F.when(~(F.col("x").between(F.col("hx0"), F.col("hx1")) & F.col("y").between(F.col("hy0"), F.col("hy1"))), 1)).alias("outside"),
    )
    out = h.select("file_id", "point_count").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        (F.col("point_count") - F.coalesce("records", F.lit(0))).cast("long").alias("missing"),
        "rec_min_x", "rec_max_x", "rec_min_y", "rec_max_y", "rec_min_z", "rec_max_z",
        F.coalesce("outside", F.lit(0)).cast("long").alias("outside"),
    )
