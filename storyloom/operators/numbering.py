"""Numbering all rows of a large table in one order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyloom.session import materialize

# monotonically_increasing_id counts a partition's rows in its low bits.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Add the column ``name``: ``start``, ``start + 1``, .. in the given order, without gaps.

    Rows are dealt out by ranges of the order, so that each partition is a stretch of it, sorted
    and written once. The partitions' sizes are then counted and summed up, which gives each its
    first number. Ties are numbered in any order, so callers end ``order`` with a key.
    """
    sorted_, _ = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", _ROW_BITS)
    sizes = sorted_.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = F.broadcast(sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_first")))
    place = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        sorted_.withColumn("_part", part)
        .join(firsts, "_part")
        .withColumn(name, F.col("_first") + place + F.lit(start))
        .drop("_part", "_first", "_at")
    )
