"""Reference SQL (DuckDB dialect) for the layer jobs, used to test them.

Each constant states what one job of :mod:`lidarmap.plans.layers` returns,
over views named after the tables.
"""

from __future__ import annotations

import math

_H = math.pi * 6378137.0

# Z-order key of (tile_col, tile_row): bit i of the column to bit 2i, of the row to bit 2i + 1.
ZKEY = " + ".join(
    f"(((tile_col >> {i}) & 1) << {2 * i}) + (((tile_row >> {i}) & 1) << {2 * i + 1})" for i in range(31)
)

DISTINCT_TILES = "SELECT DISTINCT ON (layer, zoom, tile_col, tile_row) * FROM dem_tiles"

# Data cells of every distinct stored tile.
CELLS_CTE = f"""dt AS ({DISTINCT_TILES}),
cells AS (
  SELECT layer, zoom, CAST(tile_col * 256 + (k - 1) % 256 AS BIGINT) AS gx,
         CAST(tile_row * 256 + (k - 1) // 256 AS BIGINT) AS gy, v
  FROM (SELECT layer, zoom, tile_col, tile_row, unnest(values) AS v, generate_subscripts(values, 1) AS k FROM dt)
  WHERE v IS NOT NULL AND NOT isnan(v)
)"""

HIST_CTE = CELLS_CTE + """,
st AS (SELECT layer, min(v) AS lo_v, max(v) AS hi_v FROM cells WHERE zoom = 18 GROUP BY layer),
hist AS (
  SELECT layer, bucket,
         CASE WHEN hi_v = lo_v THEN lo_v ELSE lo_v + bucket * ((hi_v - lo_v) / 20e0) END AS lo,
         CASE WHEN hi_v = lo_v THEN lo_v ELSE lo_v + (bucket + 1) * ((hi_v - lo_v) / 20e0) END AS hi,
         n
  FROM (SELECT c.layer, lo_v, hi_v,
               CAST(CASE WHEN hi_v = lo_v THEN 0 ELSE least(19, floor((v - lo_v) / ((hi_v - lo_v) / 20e0))) END AS INTEGER) AS bucket,
               count(*) AS n
        FROM cells c JOIN st USING (layer) WHERE zoom = 18 GROUP BY ALL)
)"""

READ_LAYER = f"""SELECT layer, zoom, tile_col, tile_row, values FROM ({DISTINCT_TILES})
WHERE layer = 'coastal-dem' AND zoom = 18"""

WRITE_LAYER = f"""SELECT layer, zoom, tile_col, tile_row, {ZKEY} AS zkey,
       list_transform(values, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS values
FROM ({DISTINCT_TILES}) WHERE layer = 'coastal-dem' AND zoom = 18"""

LIST_LAYERS = f"""SELECT layer, list_sort(list_distinct(list(zoom))) AS zooms, count(*) AS tiles
FROM ({DISTINCT_TILES}) GROUP BY layer"""

KEY_BOUNDS = """SELECT layer, zoom, min(tile_col) AS min_col, min(tile_row) AS min_row,
       max(tile_col) AS max_col, max(tile_row) AS max_row
FROM dem_tiles GROUP BY layer, zoom"""

LAYER_METADATA = f"""SELECT layer, zoom, 'float64' AS cell_type, 3857 AS epsg, {-_H!r} AS layout_xmin, {_H!r} AS layout_ymax,
       {2 * _H!r} / (256 * pow(2, zoom)) AS cell_size, 256 AS tile_size,
       min(tile_col) AS min_col, min(tile_row) AS min_row, max(tile_col) AS max_col, max(tile_row) AS max_row,
       {-_H!r} + min(tile_col) * ({2 * _H!r} / pow(2, zoom)) AS xmin,
       {_H!r} - (max(tile_row) + 1) * ({2 * _H!r} / pow(2, zoom)) AS ymin,
       {-_H!r} + (max(tile_col) + 1) * ({2 * _H!r} / pow(2, zoom)) AS xmax,
       {_H!r} - min(tile_row) * ({2 * _H!r} / pow(2, zoom)) AS ymax,
       count(DISTINCT (tile_col, tile_row)) AS tiles
FROM dem_tiles GROUP BY layer, zoom"""

TILE_EXTENTS = f"""SELECT layer, zoom, tile_col, tile_row,
       {-_H!r} + tile_col * ({2 * _H!r} / pow(2, zoom)) AS xmin,
       ({_H!r} - tile_row * ({2 * _H!r} / pow(2, zoom))) - ({2 * _H!r} / pow(2, zoom)) AS ymin,
       {-_H!r} + tile_col * ({2 * _H!r} / pow(2, zoom)) + ({2 * _H!r} / pow(2, zoom)) AS xmax,
       {_H!r} - tile_row * ({2 * _H!r} / pow(2, zoom)) AS ymax
FROM (SELECT DISTINCT layer, zoom, tile_col, tile_row FROM dem_tiles)"""

ZORDER_KEY = f"""SELECT layer, zoom, tile_col, tile_row, {ZKEY} AS zkey
FROM (SELECT DISTINCT layer, zoom, tile_col, tile_row FROM dem_tiles)"""

UNPACK_TILES = f"""WITH {CELLS_CTE}
SELECT * FROM cells"""

PACK_TILES = f"""SELECT layer, zoom, tile_col, tile_row,
       list_transform(values, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS values
FROM ({DISTINCT_TILES})
WHERE len(list_filter(values, lambda x: x IS NOT NULL AND NOT isnan(x))) > 0"""

DEM_COVERAGE_PER_TILE = """WITH c AS (
  SELECT layer, zoom, tile_col, tile_row, count(*) AS copies, any_value(values) AS values
  FROM dem_tiles GROUP BY ALL
), d AS (
  SELECT *, list_filter(values, lambda x: x IS NOT NULL AND NOT isnan(x)) AS data FROM c
)
SELECT layer, zoom, tile_col, tile_row, CAST(len(data) AS BIGINT) AS data_cells,
       CAST(len(values) - list_count(values) AS BIGINT) AS null_cells,
       CAST(len(list_filter(values, lambda x: isnan(x))) AS BIGINT) AS nan_cells,
       list_min(data) AS min_v, list_max(data) AS max_v,
       CASE WHEN len(data) > 0 THEN list_sum(data) / len(data) END AS mean_v, copies
FROM d"""

DOWNSAMPLE = f"""WITH {CELLS_CTE}
SELECT layer, CAST(zoom - 1 AS INTEGER) AS zoom, gx >> 1 AS gx, gy >> 1 AS gy, avg(v) AS v
FROM cells WHERE layer = 'coastal-dem' AND zoom = 18 GROUP BY ALL"""

BUILD_PYRAMID = f"""WITH RECURSIVE {CELLS_CTE},
lv(layer, zoom, gx, gy, v) AS (
  SELECT layer, zoom, gx, gy, v FROM cells WHERE layer = 'coastal-dem' AND zoom = 18
  UNION ALL
  SELECT layer, CAST(zoom - 1 AS INTEGER), gx >> 1, gy >> 1, avg(v) FROM lv WHERE zoom > 0 GROUP BY ALL
)
SELECT * FROM lv"""

LAYER_HISTOGRAM = f"""WITH {HIST_CTE}
SELECT * FROM hist"""

STORE_LAYER_HISTOGRAM = LAYER_HISTOGRAM

QUANTILE_BREAKS = f"""WITH {HIST_CTE},
cum AS (
  SELECT *, sum(n) OVER (PARTITION BY layer ORDER BY bucket) AS c FROM hist
), tot AS (SELECT layer, max(c) AS total FROM cum GROUP BY layer),
tg AS (SELECT layer, total, i, total * i / 20e0 AS t FROM tot, range(1, 21) r(i))
SELECT tg.layer, CAST(tg.i AS INTEGER) AS i, lo + (hi - lo) * (t - (c - n)) / n AS "break"
FROM tg JOIN cum ON tg.layer = cum.layer AND c - n < t AND t <= c"""
