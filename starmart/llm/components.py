"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import Scratch


def components(links: DataFrame, work: Scratch, name: str) -> DataFrame:
    """``_id`` and the smallest id it can reach, ``root``, for every node that is not its own root.

    ``links`` has columns ``a`` and ``b``. Each round ties a node's larger
    neighbours, then its smaller ones, to the smallest node it knows, until
    every component is a star. Rounds are written, so none rests on the last
    one's lineage. Grouped minima and joins keep a node with many links from
    meeting in one task.
    """

    def stars(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        return small.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    step = 0
    edges = work.write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), f"{name}-0")
    before, now = None, state(edges)
    while now != before:
        step += 1
        edges = work.write(stars(edges), f"{name}-{step}")
        before, now = now, state(edges)
        work.drop(f"{name}-{step - 1}")
    return edges.select(F.col("a").alias("_id"), F.col("b").alias("root"))
