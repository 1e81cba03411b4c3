"""Reference SQL (DuckDB dialect) for the survey jobs, used to test them.

Each constant states in plain SQL what one job of :mod:`lidarmap.plans.survey`
returns, over views named after the tables. They share common table
expressions for header decoding, file verdicts, current deliveries and the
reprojection to Web Mercator.
"""

from __future__ import annotations

from lidarmap.functions.crs import _BETA, _DELTA, _RECTIFYING, UTM_SCALE
from lidarmap.functions.grid import HALF_WORLD, cell_size

_CODE = (
    "coalesce(CAST(epsg AS BIGINT), TRY_CAST(nullif(regexp_extract(wkt, "
    "'(?s).*AUTHORITY\\[\"EPSG\",\"(\\d+)\"\\]', 1), '') AS BIGINT))"
)
_SUPPORTED = (
    "(code IN (4326, 3857) OR code BETWEEN 32601 AND 32660 OR code BETWEEN 32701 AND 32760 "
    "OR code BETWEEN 26901 AND 26923)"
)

# Headers with the resolved CRS code, record counts and the verdict of each file.
VERDICT_CTES = f"""
hdr AS (
  SELECT *, {_CODE} AS code FROM las_headers
), hdr2 AS (
  SELECT *, CASE WHEN {_SUPPORTED} THEN CAST(code AS INTEGER) END AS crs FROM hdr
), rec AS (
  SELECT file_id, count(DISTINCT record_index) AS records FROM las_points GROUP BY file_id
), verdict AS (
  SELECT hdr2.*, CAST(coalesce(rec.records, 0) AS BIGINT) AS records,
         CASE WHEN signature <> 'LASF' THEN 'bad_signature'
              WHEN (point_format & 128) <> 0 THEN 'compressed'
              WHEN point_format NOT BETWEEN 0 AND 10 THEN 'unsupported_format'
              WHEN crs IS NULL THEN 'unknown_crs'
              WHEN coalesce(rec.records, 0) < point_count THEN 'truncated'
              WHEN coalesce(rec.records, 0) > point_count THEN 'extra_records'
         END AS reason
  FROM hdr2 LEFT JOIN rec USING (file_id)
), cur AS (
  SELECT path, arg_max(file_id, (landed_at, file_id)) FILTER (WHERE reason IS NULL) AS file_id,
         max(landed_at) FILTER (WHERE reason IS NULL) AS landed_at0,
         count(*) AS deliveries, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM verdict GROUP BY path
), pts AS (
  SELECT DISTINCT ON (point_id) * FROM las_points
), decoded AS (
  SELECT p.point_id, p.file_id, p.record_index, v.crs,
         p.xi * v.scale_x + v.offset_x AS x, p.yi * v.scale_y + v.offset_y AS y,
         p.zi * v.scale_z + v.offset_z AS z,
         p.intensity, p.return_number, p.number_of_returns,
         CASE WHEN (v.point_format & 127) < 6 THEN p.classification & 31 ELSE p.classification END AS classification,
         (v.point_format & 127) < 6 AND (p.classification & 128) <> 0 AS withheld,
         CASE WHEN (v.point_format & 127) < 6 THEN CAST(p.scan_angle AS DOUBLE) ELSE p.scan_angle * 0.006 END AS scan_angle,
         p.point_source_id,
         CASE WHEN (v.point_format & 127) = 0 THEN NULL ELSE p.gps_time END AS gps_time
  FROM pts p JOIN verdict v ON p.file_id = v.file_id AND v.reason IS NULL
)"""


def _tm_inverse_sql() -> str:
    k0a = UTM_SCALE * _RECTIFYING
    xi = f"((y - CASE WHEN crs BETWEEN 32701 AND 32760 THEN 10000000.0 ELSE 0.0 END) / {k0a!r})"
    eta = f"((x - 500000.0) / {k0a!r})"
    xi_p = xi + "".join(f" - {b!r} * sin({2 * j}.0 * {xi}) * cosh({2 * j}.0 * {eta})" for j, b in enumerate(_BETA, 1))
    eta_p = eta + "".join(f" - {b!r} * cos({2 * j}.0 * {xi}) * sinh({2 * j}.0 * {eta})" for j, b in enumerate(_BETA, 1))
    return xi_p, eta_p


_XI_P, _ETA_P = _tm_inverse_sql()
_PHI = "chi" + "".join(f" + {d!r} * sin({2 * j}.0 * chi)" for j, d in enumerate(_DELTA, 1))
_R = 6378137.0
_MERC_Y = f"{_R!r} * ln(tan(pi() / 4 + radians(least(greatest(lat, -85.0511287798), 85.0511287798)) / 2))"

# Current survey points reprojected to Web Mercator (mx, my) with zoom-18 cells and tiles.
SURVEY_CTES = VERDICT_CTES + f""",
survey AS (
  SELECT d.*, c.path FROM decoded d JOIN cur c ON d.file_id = c.file_id
), tm AS (
  SELECT *, {_XI_P} AS xi_p, {_ETA_P} AS eta_p FROM survey
), tm2 AS (
  SELECT *, asin(sin(xi_p) / cosh(eta_p)) AS chi FROM tm
), ll AS (
  SELECT *, CASE WHEN crs = 4326 THEN x ELSE degrees(radians((crs % 100) * 6 - 183) + atan2(sinh(eta_p), cos(xi_p))) END AS lon,
            CASE WHEN crs = 4326 THEN y ELSE degrees({_PHI}) END AS lat
  FROM tm2
), merc AS (
  SELECT point_id, file_id, path, z,
         CASE WHEN crs = 3857 THEN x ELSE {_R!r} * radians(lon) END AS mx,
         CASE WHEN crs = 3857 THEN y ELSE {_MERC_Y} END AS my
  FROM ll
), tiled AS (
  SELECT *, CAST(least(greatest(floor((mx + {HALF_WORLD!r}) / {cell_size(18)!r}), 0), 67108863) AS BIGINT) AS gx,
            CAST(least(greatest(floor(({HALF_WORLD!r} - my) / {cell_size(18)!r}), 0), 67108863) AS BIGINT) AS gy
  FROM merc
), tiled2 AS (
  SELECT *, CAST(floor(gx / 256) AS BIGINT) AS tile_col, CAST(floor(gy / 256) AS BIGINT) AS tile_row FROM tiled
), dense AS (
  SELECT * FROM tiled2 WHERE (tile_col, tile_row) IN (
    SELECT (tile_col, tile_row) FROM tiled2 GROUP BY tile_col, tile_row HAVING count(*) >= 3)
)"""

READ_LAS_HEADERS = f"""WITH {VERDICT_CTES}
SELECT file_id, path, landed_at, signature = 'LASF' AS signature_ok, version,
       point_format & 127 AS base_format, (point_format & 128) <> 0 AS compressed,
       record_length, point_count, crs, scale_x, scale_y, scale_z, offset_x, offset_y, offset_z,
       min_x, max_x, min_y, max_y
FROM hdr2"""

VALIDATE_LAS_FILES = f"""WITH {VERDICT_CTES}
SELECT file_id, path, records, reason IS NULL AS valid, reason FROM verdict"""

CURRENT_LAS_FILES = f"""WITH {VERDICT_CTES}
SELECT c.path, c.file_id, h.landed_at, c.deliveries, c.rejected
FROM cur c JOIN las_headers h ON c.file_id = h.file_id
WHERE c.file_id IS NOT NULL"""

READ_LAS_POINTS = f"""WITH {VERDICT_CTES}
SELECT * FROM decoded"""

UPSERT_SURVEY_POINTS = f"""WITH {VERDICT_CTES}
SELECT c.path, d.point_id, d.file_id, d.record_index, d.crs, d.x, d.y, d.z, d.classification, d.withheld, d.gps_time
FROM decoded d JOIN cur c ON d.file_id = c.file_id"""

HEADER_RECORD_RECONCILIATION = """WITH pts AS (SELECT DISTINCT ON (point_id) * FROM las_points),
h AS (SELECT * FROM las_headers WHERE signature = 'LASF' AND (point_format & 128) = 0),
r AS (
  SELECT h.file_id, p.record_index,
         p.xi * h.scale_x + h.offset_x AS x, p.yi * h.scale_y + h.offset_y AS y, p.zi * h.scale_z + h.offset_z AS z,
         h.min_x, h.max_x, h.min_y, h.max_y
  FROM pts p JOIN h ON p.file_id = h.file_id
), agg AS (
  SELECT file_id, count(DISTINCT record_index) AS records, min(x) AS rec_min_x, max(x) AS rec_max_x,
         min(y) AS rec_min_y, max(y) AS rec_max_y, min(z) AS rec_min_z, max(z) AS rec_max_z,
         count(*) FILTER (WHERE NOT (x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y)) AS outside
  FROM r GROUP BY file_id
)
SELECT h.file_id, CAST(coalesce(records, 0) AS BIGINT) AS records,
       CAST(h.point_count - coalesce(records, 0) AS BIGINT) AS missing,
       rec_min_x, rec_max_x, rec_min_y, rec_max_y, rec_min_z, rec_max_z,
       CAST(coalesce(outside, 0) AS BIGINT) AS outside
FROM h LEFT JOIN agg USING (file_id)"""

COUNT_POINTS = f"""WITH {VERDICT_CTES}
SELECT CAST(count(*) AS BIGINT) AS n FROM decoded"""

COUNT_POINTS_PER_FILE = f"""WITH {VERDICT_CTES}
SELECT v.file_id, v.path, CAST(count(d.point_id) AS BIGINT) AS n
FROM verdict v LEFT JOIN decoded d ON v.file_id = d.file_id
WHERE v.reason IS NULL GROUP BY v.file_id, v.path"""

SELECT_DIMENSIONS = f"""WITH {VERDICT_CTES}
SELECT point_id, file_id, x, y, z FROM decoded"""

REPROJECT_POINTS = f"""WITH {SURVEY_CTES}
SELECT point_id, file_id, mx AS x, my AS y, z FROM merc"""

ASSIGN_TILES = f"""WITH {SURVEY_CTES}
SELECT point_id, gx, gy, tile_col, tile_row FROM tiled2"""

DROP_SPARSE_TILES = f"""WITH {SURVEY_CTES}
SELECT point_id, tile_col, tile_row, mx AS x, my AS y, z FROM dense"""

TILE_POINT_STATS = f"""WITH {SURVEY_CTES}
SELECT tile_col, tile_row, count(*) AS n, min(z) AS min_z, max(z) AS max_z FROM dense GROUP BY tile_col, tile_row"""

FILE_TILE_INDEX = f"""WITH {SURVEY_CTES}
SELECT file_id, path, tile_col, tile_row, count(*) AS n FROM tiled2 GROUP BY file_id, path, tile_col, tile_row"""

MERGE_COINCIDENT_POINTS = f"""WITH {SURVEY_CTES}
SELECT mx AS x, my AS y, min(z) AS z, count(*) AS n, min(tile_col) AS tile_col, min(tile_row) AS tile_row
FROM dense GROUP BY mx, my"""

CLASSIFY_POINTS_BY_TILE = f"""WITH {SURVEY_CTES}
SELECT t.tile_col, t.tile_row, count(*) AS n,
       count(*) FILTER (WHERE d.classification = 2) / count(*) AS ground_share,
       count(*) FILTER (WHERE d.classification IN (3, 4, 5)) / count(*) AS vegetation_share,
       count(*) FILTER (WHERE d.classification = 6) / count(*) AS building_share
FROM tiled2 t JOIN decoded d USING (point_id) GROUP BY t.tile_col, t.tile_row"""
