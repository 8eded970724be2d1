"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyloom.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``: long) reaches, as (``node``, ``root``).

    Every round hangs a node's larger neighbours, then its smaller ones, under the smallest node
    seen from it, until only stars are left. A round's links are written to the checkpoint
    folder. Nodes that are their own root are left out; no round gathers a node's links.
    """
    links, n = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while n:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("root"))
        down = up.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x")).select("x.*")
        links, n = materialize(down.where("a != b").distinct())
        now = n, links.agg(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[0]
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
