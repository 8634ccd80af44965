"""Sums over all subtrees of a large forest, by centroid decomposition."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import write_stage


def _tops(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(node, top) for all ``nodes``: their highest ancestor that is not in ``above``.

    Every turn doubles how far a node's pointer reaches. Roots and children of
    ``above`` point to themselves, so no pointer leads to a node with very many rows.
    """
    stops = above.select(F.col("node").alias("parent"), F.lit(True).alias("stop"))
    up = F.when(F.col("parent").isNull() | F.col("stop"), F.col("node")).otherwise(F.col("parent"))
    found = write_stage(nodes.join(stops, "parent", "left").select("node", up.alias("top"), F.lit(True).alias("moved")), "forest-tops")
    while not found.where("moved").isEmpty():
        ahead = found.select(F.col("node").alias("top"), F.col("top").alias("next"))
        found = write_stage(found.join(ahead, "top").select("node", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")), "forest-tops")
    return found.select("node", "top")


def _decomposed(group: pa.Table, values: list[str]) -> pa.Table:
    """Subtree sums of some whole components, each split at its centroids.

    The centroid is the lowest node with more than half of a component's mass. What
    it has below it in its component is added to every node from there to the top;
    then it is taken out, and no remaining part has more than half of the mass.
    """
    place = {node: i for i, node in enumerate(group.column("node").to_pylist())}
    up = [place.get(parent, -1) for parent in group.column("parent").to_pylist()]
    mass = group.column("mass").to_pylist()
    own = list(zip(*(group.column(v).to_pylist() for v in values), strict=True))
    sums = [[0] * len(values) for _ in own]
    below: list[set[int]] = [set() for _ in own]
    for i, parent in enumerate(up):
        if parent >= 0:
            below[parent].add(i)

    parts = [i for i, parent in enumerate(up) if parent < 0]
    while parts:
        top = centroid = parts.pop()
        while (heavy := next((c for c in below[centroid] if 2 * mass[c] > mass[top]), None)) is not None:
            centroid = heavy
        held = [centroid]
        for node in held:  # grows while it is read
            held.extend(below[node])
        total = [sum(column) for column in zip(*(own[node] for node in held), strict=True)]
        node = centroid
        while node >= 0:
            sums[node] = [a + b for a, b in zip(sums[node], total, strict=True)]
            if node != centroid:
                mass[node] -= mass[centroid]
            node = up[node]
        for child in below[centroid]:
            up[child] = -1
        parts.extend(below[centroid])
        if centroid != top:
            below[up[centroid]].remove(centroid)
            parts.append(top)
    found = {v: pa.array(column, pa.int64()) for v, column in zip(values, zip(*sums, strict=True), strict=True)}
    return pa.table({"node": group.column("node"), "parent": group.column("parent"), "top": group.column("top")} | found)


def subtree_sums(forest: DataFrame, values: list[str], height: int, limit: int = 50_000) -> DataFrame:
    """Sum each of ``values`` over every node's subtree, the node itself included.

    ``forest`` has node and parent (binary; null for a root), mass, and whole-number
    ``values``. The mass is the sum of some positive whole weights over the subtree;
    it tells where components are to be split. ``height`` is the number of nodes on
    the longest path. Returns node and ``values``; an empty forest gives no rows.

    Subtrees of up to ``limit`` mass are summed first, each within one task. Their
    totals go to their parents, and what is left is a far smaller forest of the same
    kind. No task holds a component of more than ``limit`` or twice ``height`` nodes.
    """
    done, least = [], limit
    columns = "node binary, parent binary, top binary, " + ", ".join(f"{v} long" for v in values)
    while True:
        small, large = forest.where(F.col("mass") <= least), forest.where(F.col("mass") > least)
        tasks = 1 + 4 * small.count() // limit
        dealt = small.join(_tops(small, large), "node").withColumn("task", F.pmod(F.xxhash64("top"), F.lit(tasks)))
        found = write_stage(dealt.groupBy("task").applyInArrow(lambda group: _decomposed(group, values), columns), "forest-sums")
        done.append(found.select("node", *values))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done)
        totals = found.where("node = top").groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"_{v}") for v in values])

        def with_total(v: str) -> Column:
            return (F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v)

        forest = write_stage(large.join(totals, "node", "left").select("node", "parent", "mass", *map(with_total, values)), "forest")
        least *= max(2, limit // height)
