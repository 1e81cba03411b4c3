"""Order within groups of any size, without sending a group through one task.

Rows are cut into ranges of the order, and a group that is larger than a range lies in
several. Each of these parts is numbered or added up on its own; then what stands in the
group's earlier parts is added. Only one row a part is needed for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lidarmap.llm.common import stored


def in_ranges(rows: DataFrame, *order: str | Column) -> DataFrame:
    """The rows with ``part``, the number of the range of ``order`` that holds them."""
    return stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")


def numbered(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Add ``place``, a row's place in its group from 0 along ``order``, and the ``part`` it lies in.

    Rows equal in ``order`` take any order among themselves.
    """
    ranged = in_ranges(rows, group, *order)
    within = Window.partitionBy(group, "part").orderBy(*order)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy(group, "part").count()
        .select(group, "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    inside = ranged.withColumn("place", F.row_number().over(within) - 1)
    return inside.join(before, [group, "part"]).withColumn("place", F.col("place") + F.col("before")).drop("before")


def running_xor(rows: DataFrame, group: str, order: str, names: list[str]) -> DataFrame:
    """Replace the columns ``names`` by their exclusive or over the group's rows up to each one.

    ``rows`` need ``part`` numbers that rise along ``order``, as ``numbered`` gives them.
    """
    within = Window.partitionBy(group, "part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(*[F.bit_xor(n).alias(n) for n in names])
    before = parts.select(group, "part", *[F.coalesce(F.bit_xor(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names])
    inside = rows.withColumns({n: F.bit_xor(n).over(within) for n in names}).join(before, [group, "part"])
    return inside.withColumns({n: F.col(n).bitwiseXOR(F.col(f"_{n}")) for n in names}).drop(*[f"_{n}" for n in names])
