"""Reference SQL (DuckDB dialect) for the request log jobs, used to test them."""

from __future__ import annotations

# The request log parsed into keys, with a reason for lines that are not valid tile requests.
PARSED_CTES = r"""
s AS (
  SELECT *, regexp_replace(regexp_replace(path, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '(?s)\?.*$', '') AS p
  FROM tile_requests
), sp AS (
  SELECT *, starts_with(p, '/tiles/') AS is_tile, string_split(substr(p, 8), '/') AS parts FROM s
), seg AS (
  SELECT *, parts[1] AS raw_layer, parts[2] AS sz, parts[3] AS sc,
         regexp_extract(coalesce(parts[4], ''), '^([0-9]+)', 1) AS sr
  FROM sp
), dec AS (
  SELECT *,
         CASE WHEN is_tile AND NOT regexp_matches(raw_layer, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)')
              THEN TRY(url_decode(raw_layer)) END AS lyr,
         CASE WHEN regexp_matches(sz, '^[0-9]+$') AND length(ltrim(sz, '0')) <= 10 THEN TRY_CAST(sz AS HUGEINT) END AS z,
         CASE WHEN regexp_matches(sc, '^[0-9]+$') AND length(ltrim(sc, '0')) <= 10 THEN TRY_CAST(sc AS HUGEINT) END AS cx,
         CASE WHEN length(sr) > 0 AND length(ltrim(sr, '0')) <= 10 THEN TRY_CAST(sr AS HUGEINT) END AS ry
  FROM seg
), parsed AS (
  SELECT request_id, session_id, requested_at, received_at,
         CASE WHEN NOT is_tile THEN 'not_tile'
              WHEN lyr IS NULL OR length(lyr) = 0 OR z IS NULL OR z > 2147483647 OR cx IS NULL OR cx > 2147483647
                   OR ry IS NULL OR ry > 2147483647 THEN 'malformed' END AS reason,
         lyr, z, cx, ry
  FROM dec
), req AS (
  SELECT request_id, session_id, requested_at, received_at, reason,
         CASE WHEN reason IS NULL THEN lyr END AS layer,
         CAST(CASE WHEN reason IS NULL THEN z END AS INTEGER) AS zoom,
         CAST(CASE WHEN reason IS NULL THEN cx END AS BIGINT) AS tile_col,
         CAST(CASE WHEN reason IS NULL THEN ry END AS BIGINT) AS tile_row
  FROM parsed
), valid AS (SELECT * FROM req WHERE reason IS NULL),
stored AS (SELECT DISTINCT ON (layer, zoom, tile_col, tile_row) * FROM dem_tiles)"""

PARSE_TILE_REQUESTS = f"""WITH {PARSED_CTES}
SELECT request_id, layer, zoom, tile_col, tile_row, requested_at, received_at, reason FROM req"""

LOOKUP_TILES = f"""WITH {PARSED_CTES}
SELECT v.request_id, v.layer, v.zoom, v.tile_col, v.tile_row, t."values"
FROM valid v LEFT JOIN stored t
  ON v.layer = t.layer AND v.zoom = t.zoom AND v.tile_col = t.tile_col AND v.tile_row = t.tile_row"""

MISSING_TILE_REQUESTS = f"""WITH {PARSED_CTES}
SELECT v.layer, v.zoom, v.tile_col, v.tile_row, count(*) AS n_requests, count(DISTINCT session_id) AS sessions,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM valid v ANTI JOIN stored t
  ON v.layer = t.layer AND v.zoom = t.zoom AND v.tile_col = t.tile_col AND v.tile_row = t.tile_row
GROUP BY ALL"""

TOP_REQUESTED_TILES = f"""WITH {PARSED_CTES},
c AS (SELECT layer, zoom, tile_col, tile_row, count(*) AS n FROM valid GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY layer, zoom ORDER BY n DESC, tile_col, tile_row) AS rank FROM c)
SELECT layer, zoom, CAST(rank AS INTEGER) AS rank, tile_col, tile_row, n FROM r WHERE rank <= 10"""
