"""Survey points spread over zoom levels, so that a viewer loads few points from afar.

From zoom 0 on, every cell that holds points not yet taken takes one of them; the base
zoom takes the rest. A cell and all finer cells in it do not depend on others, so the zooms
are filled in two steps, each grouped by the cells of its coarsest zoom. In a cell of the
step's finest zoom at most one point for each zoom can be taken, so only that many go on
to the group, however many points the cell holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lidarmap.functions.grid import BASE_ZOOM, TILE_SIZE
from lidarmap.operators.points import assign_tiles
from lidarmap.session import materialize

#: Coarsest and finest zoom of each step; a group has at most 256 x 256 cells of the finest zoom.
STEPS = ((0, 8), (9, BASE_ZOOM - 1))


def _take(coarsest: int, finest: int) -> Callable[[pa.Table], pa.Table]:
    def kernel(points: pa.Table) -> pa.Table:
        points = points.sort_by([("turn", "ascending"), ("point_id", "ascending")])
        gx, gy = points["gx"].to_numpy(), points["gy"].to_numpy()
        zoom = np.full(len(gx), BASE_ZOOM, np.int32)
        for level in range(coarsest, finest + 1):
            left = np.flatnonzero(zoom == BASE_ZOOM)
            shift = BASE_ZOOM - level
            _, first = np.unique((gx[left] >> shift << 32) + (gy[left] >> shift), return_index=True)
            zoom[left[first]] = level
        taken = pa.table({"point_id": points["point_id"], "taken_at": zoom})
        return taken.filter(pa.array(zoom < BASE_ZOOM))

    return kernel


def _cell_at(zoom: int) -> list[Column]:
    return [F.shiftright(axis, BASE_ZOOM - zoom) for axis in ("gx", "gy")]


def point_pyramid(points: DataFrame) -> DataFrame:
    """``points`` (``point_id``, which is unique, and ``x``, ``y``, ``z``) with the ``zoom`` that takes each and its tile there."""
    # The order in which points are taken is random, but the same in every run.
    cells = materialize(assign_tiles(points).select("point_id", "x", "y", "z", "gx", "gy", F.xxhash64("point_id").alias("turn")))
    taken = None
    for coarsest, finest in STEPS:
        left = cells if taken is None else cells.join(taken, "point_id", "left_anti")
        place = F.row_number().over(Window.partitionBy(*_cell_at(finest)).orderBy("turn", "point_id"))
        first = left.select("point_id", "turn", "gx", "gy", place.alias("place")).where(F.col("place") <= finest - coarsest + 1)
        found = materialize(first.groupBy(*_cell_at(coarsest)).applyInArrow(_take(coarsest, finest), "point_id long, taken_at int"))
        taken = found if taken is None else taken.union(found)
    spread = cells.join(taken, "point_id", "left").withColumn("zoom", F.coalesce("taken_at", F.lit(BASE_ZOOM)))

    def tile(axis: str) -> Column:
        return F.floor(F.expr(f"shiftright({axis}, {BASE_ZOOM} - zoom)") / TILE_SIZE).alias(f"tile_{'col' if axis == 'gx' else 'row'}")

    return spread.select("zoom", tile("gx"), tile("gy"), "point_id", "x", "y", "z")
