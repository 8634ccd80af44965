"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import write_stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with: (node, component).

    Each turn links every node's neighbours to the smallest node among them, once
    for the larger and once for the smaller neighbours, until every node points
    straight at the smallest of its component. The number of turns grows with the
    logarithm of the graph's size. Nodes without an edge are not in the result.
    """
    stars = write_stage(edges.where("a <> b").distinct(), "edges")
    before = None
    while True:
        # Larger neighbours of each node go to the smallest node around it.
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # The node itself and its smaller neighbours go to the smallest of these.
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = write_stage(small.union(least).distinct(), "edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
