"""Web-map grid arithmetic as Spark column expressions.

The grid is the standard Web Mercator (EPSG:3857) one: 256-cell tiles,
``256 * 2**zoom`` cells per side, origin at the north-west corner, rows counted
southward. Everything here is a JVM-side expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator sphere radius (metres) and half the world's width.
EARTH_RADIUS = 6378137.0
HALF_WORLD = math.pi * EARTH_RADIUS
# Latitude limit of the square Web Mercator world, in degrees.
MAX_LATITUDE = 85.0511287798
TILE_SIZE = 256
BASE_ZOOM = 18


def cell_size(zoom: int) -> float:
    """Side of one cell at ``zoom``, in metres."""
    return 2.0 * HALF_WORLD / (TILE_SIZE * 2**zoom)


def tile_side(zoom: int) -> float:
    """Side of one tile at ``zoom``, in metres."""
    return 2.0 * HALF_WORLD / 2**zoom


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mercator_x(lon: Column | str) -> Column:
    """Longitude in degrees to Web Mercator x in metres."""
    return F.lit(EARTH_RADIUS) * F.radians(_col(lon))


def mercator_y(lat: Column | str) -> Column:
    """Latitude in degrees to Web Mercator y in metres, clamped to the square world."""
    clamped = F.least(F.greatest(_col(lat), F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE))
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(clamped) / 2))


def cell_x(x: Column | str, zoom: int) -> Column:
    """Global cell column of a Web Mercator x; the west edge is inclusive."""
    n = TILE_SIZE * 2**zoom
    g = F.floor((_col(x) + F.lit(HALF_WORLD)) / F.lit(cell_size(zoom)))
    return F.least(F.greatest(g, F.lit(0)), F.lit(n - 1)).cast("long")


def cell_y(y: Column | str, zoom: int) -> Column:
    """Global cell row of a Web Mercator y, counted from the north; the north edge is inclusive."""
    n = TILE_SIZE * 2**zoom
    g = F.floor((F.lit(HALF_WORLD) - _col(y)) / F.lit(cell_size(zoom)))
    return F.least(F.greatest(g, F.lit(0)), F.lit(n - 1)).cast("long")


def tile_of(cell: Column | str) -> Column:
    """Tile index of a global cell index."""
    return F.floor(_col(cell) / F.lit(TILE_SIZE)).cast("long")


def cell_center_x(gx: Column | str, zoom: int) -> Column:
    return F.lit(-HALF_WORLD) + (_col(gx) + F.lit(0.5)) * F.lit(cell_size(zoom))


def cell_center_y(gy: Column | str, zoom: int) -> Column:
    return F.lit(HALF_WORLD) - (_col(gy) + F.lit(0.5)) * F.lit(cell_size(zoom))


def _spread_bits(v: Column) -> Column:
    """Move bit i of a non-negative 32-bit value to bit 2i."""
    v = v.cast("long")
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def zorder_key(col: Column | str, row: Column | str) -> Column:
    """Morton index: bit i of the column goes to bit 2i, bit i of the row to bit 2i + 1."""
    return _spread_bits(_col(col)).bitwiseOR(F.shiftleft(_spread_bits(_col(row)), 1))


def tile_extent_columns(tile_col: Column | str, tile_row: Column | str, zoom: Column | str | int) -> dict[str, Column]:
    """Map rectangle of a tile key, in metres; ``zoom`` may be a column."""
    z = F.lit(zoom) if isinstance(zoom, int) else _col(zoom)
    side = F.lit(2.0 * HALF_WORLD) / F.pow(F.lit(2.0), z)
    xmin = F.lit(-HALF_WORLD) + _col(tile_col) * side
    ymax = F.lit(HALF_WORLD) - _col(tile_row) * side
    return {"xmin": xmin, "ymin": ymax - side, "xmax": xmin + side, "ymax": ymax}
