"""Which openings conversations share, and what sharing them would save.

Conversations that begin with the same turns share a path of a prefix tree. Each node
stands for one sequence of turns; its subtree holds all conversations that go on from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import words, write_stage
from parcelscope.llm.forest import subtree_sums

ROOT = bytes(16)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each turn's node after all turns up to it. Turns come in order, conversation by conversation."""
    conversation, node = None, ROOT
    for batch in batches:
        nodes, parents = [], []
        for conv_id, turn in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist(), strict=True):
            parent = node if conv_id == conversation else ROOT
            node, conversation = hashlib.blake2b(parent + turn, digest_size=16).digest(), conv_id
            nodes.append(node)
            parents.append(parent)
        kept = batch.select(["conv_id", "depth", "n_turns", "n_words"])
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), *kept.columns], names=["node", "parent", *kept.schema.names])


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted conv_ids of each node, joined by commas: (node, ends_sha256).

    The ids are first joined in ranges of 4,096, so that the one task that has to read
    a node's list from first to last gets few rows and holds one of them at a time.
    """
    span = F.floor(F.col("conv_id") / 4096).alias("span")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    lists = ends.groupBy("node", span).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(node: bytes, digest: str) -> pa.RecordBatch:
            return pa.record_batch([pa.array([node], pa.binary()), pa.array([digest])], names=["node", "ends_sha256"])

        last, state = None, None
        for batch in batches:
            for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if node == last:
                    state.update(b"," + text.encode())
                else:
                    if state:
                        yield out(last, state.hexdigest())
                    last, state = node, hashlib.sha256(text.encode())
        if state:
            yield out(last, state.hexdigest())

    sizes = lists.groupBy("node").agg(F.count("*").alias("n_lists"), F.first("ids").alias("ids"))
    short = sizes.where("n_lists = 1").select("node", F.sha2("ids", 256).alias("ends_sha256"))
    long = lists.join(sizes.where("n_lists > 1").select("node"), "node", "left_semi")
    return short.unionByName(long.repartition("node").sortWithinPartitions("node", "span").mapInArrow(digests, "node binary, ends_sha256 string"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, limit: int = 50_000) -> DataFrame:
    """The prefix tree of conversations, with totals over every subtree.

    ``turns`` has conv_id (a whole number), turn, role and text. Turns are taken in the
    order of ``turn``, null first; equal turns in an order that depends on what they say
    alone. A null role or text equals an empty one. Rows without a conv_id are left out.
    ``conversations`` (conv_id) may name conversations that have no turn. Repeated rows
    are turns of their own.

    Returns one row per distinct sequence of first turns, among them the empty one, which
    all conversations share: conv_id (the smallest that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (words not stored again if each shared turn
    of the subtree is kept once) and ends_sha256 (of the conv_ids that end here). Without
    conversations there are no rows. The turns of one conversation pass through one task,
    one at a time and without their texts; ``limit`` is that of ``subtree_sums``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)).alias("digest")
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", digest, F.size(words(text)).cast("long").alias("n_words"))
    conversation = Window.partitionBy("conv_id")
    numbered = said.select(
        "conv_id",
        "digest",
        "n_words",
        F.row_number().over(conversation.orderBy(F.asc_nulls_first("turn"), "digest")).cast("long").alias("depth"),
        F.count("*").over(conversation).alias("n_turns"),
    )
    columns = "node binary, parent binary, conv_id long, depth long, n_turns long, n_words long"
    rows = write_stage(numbered.sortWithinPartitions("conv_id", "depth").mapInArrow(_paths, columns), "conversation-paths")

    ids = rows.groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("n_turns"))
        ids = ids.unionByName(named).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    start = ids.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_turns", F.lit(0).cast("long").alias("n_words"))
    rows = rows.unionByName(start)

    per_node = rows.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "n_words")],
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("mass"),
        F.max("n_turns").alias("deepest"),
    )
    nodes = write_stage(
        per_node.withColumns({"n_leaves": (F.col("deepest") == F.col("depth")).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words")}),
        "conversation-nodes",
    )
    height = (nodes.agg(F.max("depth")).first()[0] or 0) + 1
    sums = subtree_sums(nodes.select("node", "parent", "mass", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"], height, limit)

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    found = nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(children, "node", "left")
    found = found.join(_list_digests(rows.where("depth = n_turns").select("node", "conv_id")), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
