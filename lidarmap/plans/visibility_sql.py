"""Reference SQL (DuckDB dialect) for the observer jobs, used to test them."""

from __future__ import annotations

import math

_R = 6378137.0
_H = math.pi * _R
_C = 2 * _H / 2**26

VALIDATE_OBSERVERS = f"""WITH o AS (
  SELECT observer_id, lon, lat, coalesce(height, 1.5e0) AS height,
         lat BETWEEN -85.0511287798 AND 85.0511287798 AND lon BETWEEN -180 AND 180 AS ok
  FROM observers
), c AS (
  SELECT *,
    CASE WHEN ok THEN CAST(least(greatest(floor(({_R!r} * radians(lon) + {_H!r}) / {_C!r}), 0), 67108863) AS BIGINT) END AS gx,
    CASE WHEN ok THEN CAST(least(greatest(floor(({_H!r} - {_R!r} * ln(tan(pi() / 4 + radians(lat) / 2))) / {_C!r}), 0), 67108863) AS BIGINT) END AS gy
  FROM o
), t AS (
  SELECT DISTINCT ON (tile_col, tile_row) tile_col, tile_row, values FROM dem_tiles WHERE layer = 'coastal-dem' AND zoom = 18
), j AS (
  SELECT c.*, t.tile_col IS NOT NULL AS on_layer,
         t.values[CAST((c.gy % 256) * 256 + c.gx % 256 AS BIGINT) + 1] AS cell
  FROM c LEFT JOIN t ON t.tile_col = c.gx // 256 AND t.tile_row = c.gy // 256
), r AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_coordinates' WHEN NOT on_layer THEN 'off_layer'
                 WHEN cell IS NULL OR isnan(cell) THEN 'no_data' END AS reason
  FROM j
)
SELECT observer_id, gx, gy, height, CASE WHEN reason IS NULL THEN cell END AS ground,
       reason IS NULL AS valid, reason
FROM r"""

PLACE_OBSERVERS = f"""WITH v AS ({VALIDATE_OBSERVERS})
SELECT observer_id, gx, gy, ground + height AS eye FROM v WHERE valid"""

LONLAT_TO_MERCATOR = f"""SELECT observer_id, {_R!r} * radians(lon) AS x,
       {_R!r} * ln(tan(pi() / 4 + radians(least(greatest(lat, -85.0511287798), 85.0511287798)) / 2)) AS y
FROM observers"""
