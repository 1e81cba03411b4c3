"""Connected holes in a raster layer, across tile borders.

Each tile's gap cells are joined to regions inside its array. Only what stands on the
tile's border leaves it: neighbouring border cells link the regions of two tiles, and
the connected components of these links are the holes of the whole layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.functions.grid import TILE_SIZE
from lidarmap.operators.components import connected_components
from lidarmap.operators.raster import CELLS_PER_TILE
from lidarmap.session import materialize

_ROW = TILE_SIZE + 1
#: Steps to the neighbour at each side of a tile: north, west, south, east.
_SIDES = ((0, -1), (-1, 0), (0, 1), (1, 0))
_SCHEMA = (
    "region long, tile_col long, tile_row long, first_cell int, cells long, enclosed boolean, "
    "edge_col long, edge_row long, upright boolean, place int"
)


def label_gaps(gap: np.ndarray) -> np.ndarray:
    """For every gap cell the first cell (row by row) of its region in a square array; -1 elsewhere.

    Cells are taken in runs along their row; runs that overlap those of the row above belong together.
    """
    edges = np.diff(np.pad(gap.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    # The runs of the next row that overlap run i are those from low[i] up to high[i].
    low = np.searchsorted(row * _ROW + end, (row + 1) * _ROW + start, side="right")
    high = np.searchsorted(row * _ROW + start, (row + 1) * _ROW + end, side="left")
    first = list(range(len(row)))

    def find(run: int) -> int:
        while first[run] != run:
            first[run] = first[first[run]]
            run = first[run]
        return run

    for run, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
        for below in range(a, b):
            one, other = find(run), find(below)
            first[max(one, other)] = min(one, other)
    root = np.array([find(run) for run in range(len(row))], np.int64)
    labels = np.full(gap.size, -1)
    labels[gap.ravel()] = np.repeat((row * gap.shape[1] + start)[root], end - start) if len(root) else []
    return labels.reshape(gap.shape)


def _tile_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for the regions of each tile (with ``cells``) and for their cells on its border (with ``place``)."""
    for batch in batches:
        for row in range(batch.num_rows):
            col, line, open_sides = (batch.column(n)[row].as_py() for n in ("tile_col", "tile_row", "open_sides"))
            values = batch.column("values")[row].values.to_numpy(zero_copy_only=False)
            labels = label_gaps(np.isnan(values).reshape(TILE_SIZE, TILE_SIZE))
            names, cells = np.unique(labels[labels >= 0], return_counts=True)
            if not len(names):
                continue
            border = (labels[0], labels[:, 0], labels[-1], labels[:, -1])
            leaks = np.unique(np.concatenate([[-1], *(side for side, is_open in zip(border, open_sides, strict=True) if is_open)]))
            tile = (line * 2**18 + col) * CELLS_PER_TILE
            regions = {
                "region": tile + names, "tile_col": np.full(len(names), col), "tile_row": np.full(len(names), line),
                "first_cell": names.astype(np.int32), "cells": cells, "enclosed": ~np.isin(names, leaks),
            }
            yield _batch(regions)
            for side, (right, down) in zip(border, _SIDES, strict=True):
                place = np.flatnonzero(side >= 0)
                # An edge between two tiles is named by the one to its west or north.
                yield _batch({
                    "region": tile + side[place], "edge_col": np.full(len(place), col + min(right, 0)),
                    "edge_row": np.full(len(place), line + min(down, 0)), "upright": np.full(len(place), right != 0),
                    "place": place.astype(np.int32),
                })


_TYPES = {"first_cell": pa.int32(), "place": pa.int32(), "enclosed": pa.bool_(), "upright": pa.bool_()}


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    rows = len(columns["region"])
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    arrays = [pa.array(columns[n], _TYPES.get(n, pa.int64())) if n in columns else pa.nulls(rows, _TYPES.get(n, pa.int64())) for n in names]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def gap_regions(tiles: DataFrame) -> DataFrame:
    """One row for each connected hole in the ``tiles`` (distinct, of one layer and zoom, null for NoData).

    ``gx`` and ``gy`` are its northernmost cell, the westernmost of these; ``cells`` and
    ``tiles`` how many it covers; ``enclosed`` is false if it reaches ground without a
    stored tile. Cells join over edges, not over corners.
    """
    keys = materialize(tiles.select("tile_col", "tile_row"))
    around = keys.select("tile_col", "tile_row", F.posexplode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in _SIDES])).alias("side", "step"))
    asked = around.select("tile_col", "tile_row", "side", (F.col("tile_col") + F.col("step.x")).alias("c"), (F.col("tile_row") + F.col("step.y")).alias("r"))
    found = asked.join(keys.toDF("c", "r").withColumn("held", F.lit(True)), ["c", "r"], "left")
    sides = found.groupBy("tile_col", "tile_row").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("side", F.col("held").isNull().alias("open")))), lambda s: s["open"]).alias("open_sides")
    )
    labelled = materialize(
        tiles.select("tile_col", "tile_row", "values").join(sides, ["tile_col", "tile_row"]).mapInArrow(_tile_regions, _SCHEMA)
    )
    meetings = labelled.where("place IS NOT NULL").groupBy("edge_col", "edge_row", "upright", "place").agg(
        F.min("region").alias("a"), F.max("region").alias("b")
    )
    holes = connected_components(meetings.where("a != b").select("a", "b").distinct())
    regions = labelled.where("cells IS NOT NULL").join(holes.withColumnRenamed("node", "region"), "region", "left")
    gy = F.col("tile_row") * TILE_SIZE + F.floor(F.col("first_cell") / TILE_SIZE)
    gx = F.col("tile_col") * TILE_SIZE + F.col("first_cell") % TILE_SIZE
    # A hole can have several regions in one tile, so tiles are first counted once each.
    by_tile = regions.groupBy(F.coalesce("component", "region").alias("hole"), "tile_col", "tile_row").agg(
        F.min(F.struct(gy.alias("gy"), gx.alias("gx"))).alias("first"), F.sum("cells").alias("cells"), F.bool_and("enclosed").alias("enclosed")
    )
    return by_tile.groupBy("hole").agg(
        F.min("first").alias("first"), F.sum("cells").alias("cells"), F.count("*").alias("tiles"), F.bool_and("enclosed").alias("enclosed")
    ).select(F.col("first.gx").alias("gx"), F.col("first.gy").alias("gy"), "cells", "tiles", "enclosed")


_SHORE_SCHEMA = "region long, v double, edge_col long, edge_row long, upright boolean, place int"


def _tile_grid(batch: pa.RecordBatch, row: int) -> np.ndarray:
    return batch.column("values")[row].values.to_numpy(zero_copy_only=False).reshape(TILE_SIZE, TILE_SIZE)


def _tile_shores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest height beside each region of a tile, and (with ``place``) region or height of every border cell."""
    names = [field.split()[0] for field in _SHORE_SCHEMA.split(", ")]
    for batch in batches:
        for row in range(batch.num_rows):
            col, line = (batch.column(n)[row].as_py() for n in ("tile_col", "tile_row"))
            grid = _tile_grid(batch, row)
            labels = label_gaps(np.isnan(grid))
            walled = np.pad(np.where(np.isnan(grid), np.inf, grid), 1, constant_values=np.inf)
            beside = np.minimum.reduce([walled[:-2, 1:-1], walled[2:, 1:-1], walled[1:-1, :-2], walled[1:-1, 2:]])
            lowest = np.full(CELLS_PER_TILE, np.inf)
            np.minimum.at(lowest, labels[labels >= 0], beside[labels >= 0])
            first = np.unique(labels[labels >= 0])
            tile = (line * 2**18 + col) * CELLS_PER_TILE
            nothing = pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(tile + first, pa.int64()), pa.array(lowest[first], mask=np.isinf(lowest[first])),
                nothing, nothing, nothing.cast(pa.bool_()), nothing.cast(pa.int32()),
            ], names)
            for side, (right, down) in zip((np.s_[0], np.s_[:, 0], np.s_[-1], np.s_[:, -1]), _SIDES, strict=True):
                label, height = labels[side], grid[side]
                yield pa.RecordBatch.from_arrays([
                    pa.array(tile + label, pa.int64(), mask=label < 0), pa.array(height, mask=label >= 0),
                    pa.array(np.full(TILE_SIZE, col + min(right, 0))), pa.array(np.full(TILE_SIZE, line + min(down, 0))),
                    pa.array(np.full(TILE_SIZE, right != 0)), pa.array(np.arange(TILE_SIZE, dtype=np.int32)),
                ], names)


def _fill_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            levels = batch.column("levels")[row].as_py()
            tile = batch.slice(row, 1)
            if levels:
                grid = _tile_grid(batch, row)
                labels = label_gaps(np.isnan(grid))
                level = np.full(CELLS_PER_TILE, np.nan)
                level[[found["first_cell"] for found in levels]] = [found["level"] for found in levels]
                flat = np.where(labels >= 0, level[labels], grid).ravel()
                values = pa.ListArray.from_arrays(pa.array([0, CELLS_PER_TILE], pa.int32()), pa.array(flat, mask=np.isnan(flat)))
                tile = tile.set_column(tile.schema.get_field_index("values"), "values", values)
            yield tile.select(["tile_col", "tile_row", "values"])


def fill_gaps(tiles: DataFrame) -> DataFrame:
    """The ``tiles`` (as for ``gap_regions``) with every hole filled at the least height beside it.

    A hole has one height throughout, however many tiles it covers; one without any
    height beside it stays. Returns ``tile_col``, ``tile_row`` and ``values``.
    """
    tiles = tiles.select("tile_col", "tile_row", "values")
    shores = materialize(tiles.mapInArrow(_tile_shores, _SHORE_SCHEMA))
    # Two tiles meet at each place: gap at gap joins their regions, gap at data adds a height to the gap.
    meetings = materialize(
        shores.where("place IS NOT NULL").groupBy("edge_col", "edge_row", "upright", "place")
        .agg(F.min("region").alias("a"), F.max("region").alias("b"), F.min("v").alias("v")).where("a IS NOT NULL").select("a", "b", "v")
    )
    holes = connected_components(meetings.where("a != b").select("a", "b").distinct()).withColumnRenamed("node", "region")
    beside = shores.where("place IS NULL").select("region", "v").union(meetings.where("v IS NOT NULL").select("a", "v"))
    regions = materialize(
        beside.groupBy("region").agg(F.min("v").alias("v")).join(holes, "region", "left")
        .select("region", F.coalesce("component", "region").alias("hole"), "v")
    )
    levels = regions.groupBy("hole").agg(F.min("v").alias("level")).where("level IS NOT NULL")
    tile = F.floor(F.col("region") / CELLS_PER_TILE)
    by_tile = regions.join(levels, "hole").groupBy((tile % 2**18).alias("tile_col"), F.floor(tile / 2**18).alias("tile_row")).agg(
        F.collect_list(F.struct((F.col("region") % CELLS_PER_TILE).cast("int").alias("first_cell"), "level")).alias("levels")
    )
    return tiles.join(by_tile, ["tile_col", "tile_row"], "left").mapInArrow(
        _fill_regions, "tile_col long, tile_row long, values array<double>"
    )
