"""Reference SQL of the terrain jobs, over ``catalog_tiles``."""

_CELLS = """cells AS (
  SELECT layer, tile_col * 256 + k % 256 AS gx, tile_row * 256 + k // 256 AS gy, v
  FROM (
    SELECT layer, tile_col, tile_row, unnest(range(65536)) AS k, unnest("values") AS v
    FROM (SELECT DISTINCT ON (layer, tile_col, tile_row) * FROM catalog_tiles WHERE zoom = 18)
  ) WHERE v IS NOT NULL AND NOT isnan(v)
)"""
_SIDE = "(2 * pi() * 6378137 / 67108864 / cosh((33554432 - gy - 0.5) * 2 * pi() / 67108864))"

ELEVATION_CHANGE = f"""WITH {_CELLS}, pairs AS (
  SELECT gx, gy, o.v AS old, n.v AS new, n.v - o.v AS d, {_SIDE} ** 2 AS a
  FROM (SELECT * FROM cells WHERE layer = 'coastal-dem-2029') o
  FULL JOIN (SELECT * FROM cells WHERE layer = 'coastal-dem') n USING (gx, gy)
)
SELECT gx // 256 AS tile_col, gy // 256 AS tile_row, count(d) AS compared,
       count(*) FILTER (WHERE new IS NULL) AS only_before, count(*) FILTER (WHERE old IS NULL) AS only_after,
       avg(d) AS mean_change, coalesce(sum(d * a) FILTER (WHERE d > 0), 0) AS raised_m3,
       coalesce(sum(-d * a) FILTER (WHERE d < 0), 0) AS lowered_m3
FROM pairs GROUP BY ALL"""
