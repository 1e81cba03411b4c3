"""Reference SQL (DuckDB dialect) for the rendering jobs, used to test them."""

from __future__ import annotations

from lidarmap.plans.layers_sql import HIST_CTE

# Distinct class breaks per layer (from the 20-bucket histogram) joined to the layer's ramp stops.
COLOR_MAP_CTES = HIST_CTE + """,
cum AS (
  SELECT *, sum(n) OVER (PARTITION BY layer ORDER BY bucket) AS c FROM hist
), tot AS (SELECT layer, max(c) AS total FROM cum GROUP BY layer),
tg AS (SELECT layer, total, i, total * i / 20e0 AS t FROM tot, range(1, 21) r(i)),
brk AS (
  SELECT tg.layer, lo + (hi - lo) * (t - (c - n)) / n AS b
  FROM tg JOIN cum ON tg.layer = cum.layer AND c - n < t AND t <= c
), lb AS (
  SELECT layer, list_sort(list_distinct(list(b))) AS breaks,
         CASE WHEN contains(layer, 'viewshed') THEN 'inferno' ELSE 'viridis' END AS ramp
  FROM brk GROUP BY layer
), stops AS (
  SELECT ramp, list(rgba ORDER BY position) AS st
  FROM (SELECT DISTINCT ramp, position, rgba FROM color_ramps) GROUP BY ramp
), sampled AS (
  SELECT lb.layer, lb.ramp, lb.breaks, stops.st, j, len(lb.breaks) AS k, len(stops.st) AS s,
         CASE WHEN len(lb.breaks) = 1 THEN len(stops.st) - 1e0
              ELSE j * (len(stops.st) - 1) / (len(lb.breaks) - 1e0) END AS pos
  FROM lb JOIN stops USING (ramp), range(0, 20) r(j)
  WHERE j < len(lb.breaks)
), sampled2 AS (
  SELECT *, least(CAST(floor(pos) AS BIGINT), s - 1) AS i0 FROM sampled
), sampled3 AS (
  SELECT *, st[i0 + 1] AS c0, st[least(i0 + 1, s - 1) + 1] AS c1, pos - i0 AS f FROM sampled2
), colored AS (
  SELECT layer, ramp, breaks, st, j,
         (CAST(floor(((c0 >> 24) & 255) + (((c1 >> 24) & 255) - ((c0 >> 24) & 255)) * f + 0.5e0) AS BIGINT) << 24)
       | (CAST(floor(((c0 >> 16) & 255) + (((c1 >> 16) & 255) - ((c0 >> 16) & 255)) * f + 0.5e0) AS BIGINT) << 16)
       | (CAST(floor(((c0 >> 8) & 255) + (((c1 >> 8) & 255) - ((c0 >> 8) & 255)) * f + 0.5e0) AS BIGINT) << 8)
       |  CAST(floor((c0 & 255) + ((c1 & 255) - (c0 & 255)) * f + 0.5e0) AS BIGINT) AS color
  FROM sampled3
), cmap AS (
  SELECT layer, ramp, breaks, list(color ORDER BY j) AS colors, st[len(st)] AS fallback
  FROM colored GROUP BY layer, ramp, breaks, st
)"""

BUILD_COLOR_MAPS = f"""WITH {COLOR_MAP_CTES}
SELECT layer, ramp, breaks, colors, fallback FROM cmap"""

COLORIZE = f"""WITH {COLOR_MAP_CTES}
SELECT c.layer, c.zoom, c.gx, c.gy, c.v,
       CASE WHEN len(list_filter(m.breaks, lambda b: b < c.v)) < len(m.breaks)
            THEN m.colors[len(list_filter(m.breaks, lambda b: b < c.v)) + 1] ELSE m.fallback END AS rgba
FROM cells c JOIN cmap m ON c.layer = m.layer"""
