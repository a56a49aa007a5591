"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from diamondlake.llm.frames import cut


def components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``), each linked node with the smallest node of its component (``node``, ``component``).

    Each round hangs the larger neighbours of a node on its smallest one, then
    the smaller ones too, until every component is a star. The rounds grow with
    the logarithm of the longest path, and no step holds a component in one place.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        hung = (both.join(lowest, F.col("a") == F.col("n")).where("b > a")
                .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        lowest = hung.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        edges = cut(hung.join(lowest, F.col("a") == F.col("n"))
                    .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
