"""Running totals over long groups of ordered rows, spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_blocks(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` sorted by ``order``, stored under ``path`` and read back with
    the columns ``block`` and ``row`` that :func:`running_totals` needs. Stored,
    since a second evaluation might cut the blocks elsewhere."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    placed.write.parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path).withColumn("block", F.shiftright("row", 33))


def running_totals(rows: DataFrame, key: str, totals: dict[str, tuple[Column, Callable, Callable]]) -> DataFrame:
    """``rows`` with running totals over each group of equal ``key``.

    The rows of a group lie in one or more blocks, told by the column
    ``block``, and ``row`` orders them within a block. ``totals`` gives for each
    new column what is totalled, the aggregate and how two totals are put
    together. Totals run within the blocks. What is carried over has one row for
    each block that goes on with a group, so it is never more than the blocks.
    """
    group = [key, "block"]
    blocks = rows.groupBy(*group).agg(*[total(value).alias(name) for name, (value, total, _) in totals.items()])
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        *group, F.count("*").over(earlier).alias("_blocks"), *[total(name).over(earlier).alias(f"_{name}") for name, (_, total, _) in totals.items()]
    )
    so_far = Window.partitionBy(*group).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(F.broadcast(carried.where("_blocks > 0").drop("_blocks")), group, "left")
    return found.select(
        *[c for c in rows.columns if c not in totals],
        *[both(total(value).over(so_far), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name, (value, total, both) in totals.items()],
    )
