"""Near-duplicate documents by the Jaccard similarity of their word runs, exactly.

A document can only be similar to another if most of its runs occur elsewhere,
which rules most documents out early. The rest meet in blocks by their rarest
runs. In a block, the sets lie in a prefix tree, and each set walks the tree once:
documents that start alike are compared together, and a branch is left as soon as
the lengths that remain cannot reach the wanted similarity.

Only groups are wanted, not pairs. A block too large for one task is therefore first
linked in random parts, which joins large groups of near copies at the cost of
sending each set once. Runs whose documents are all in one group by then are settled,
and only documents with other runs go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import gram_hashes, word_hashes, write_stage
from parcelscope.llm.components import components
from parcelscope.llm.shared_grams import (
    distinct_grams,
    exact_copies,
    in_chunks,
    originals,
    spread_in_chunk,
    spread_of_grams,
)

_A_TO_Z = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def shingles(text: str, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words, letters A to Z in lower case; a shorter text is one run."""
    hashes = word_hashes(text.translate(_A_TO_Z))
    return np.unique(gram_hashes(hashes, min(size, max(1, len(hashes)))))


class Node:
    """A branch of the tree: the tokens on it, the sets that end at it, and what holds for all below."""

    __slots__ = ("tokens", "children", "ends", "longest", "shortest", "group")

    def __init__(self, tokens: np.ndarray, size: int, group: int):
        self.tokens, self.children, self.ends = tokens, {}, []
        self.longest = self.shortest = size
        self.group = group  # a member of the one group that all sets below belong to, or -1


class PrefixTree:
    """Sets of ordered tokens that are linked to groups of similar sets as they are added."""

    def __init__(self, n_tokens: int, percent: int):
        self.root = Node(np.empty(0, np.int64), 0, -1)
        self.root.shortest = 1 << 60
        self.percent, self.sizes, self.parent = percent, [], []
        self.mine = np.zeros(n_tokens + 1, bool)

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def add(self, tokens: np.ndarray, known: int | None = None) -> None:
        """Link a set (ascending tokens) with all similar ones in the tree, then put it there.

        ``known`` is an earlier set that this one is known to be connected with.
        """
        x = len(self.parent)
        self.parent.append(x if known is None else known)
        self.sizes.append(len(tokens))
        self._link(x, tokens)
        self._insert(x, tokens)

    def _link(self, x: int, tokens: np.ndarray) -> None:
        p, n = self.percent, len(tokens)
        self.mine[tokens] = True
        todo = [(child, 0, 0) for child in self.root.children.values()]
        while todo:
            node, seen, common = todo.pop()
            # Sets already known to be connected with this one need no comparison.
            if node.group >= 0 and self.find(node.group) == self.find(x):
                continue
            if 100 * n < p * node.shortest or 100 * node.longest < p * n:
                continue
            seen += len(node.tokens)
            common += int(np.count_nonzero(self.mine[node.tokens]))
            # Similar sets of n and m tokens share at least p (n + m) / (100 + p). Tokens
            # that only one side has, up to the end of this branch, count against it.
            passed = int(np.searchsorted(tokens, node.tokens[-1], side="right"))
            m = node.longest
            if (100 + p) * (common + min(n - passed, m - seen)) < p * (n + node.shortest):
                continue
            if (100 + p) * (seen - common) > 100 * m - p * n or (100 + p) * (passed - common) > 100 * n - p * node.shortest:
                continue
            for y in node.ends:
                if 100 * common >= p * (n + self.sizes[y] - common):
                    self.parent[self.find(y)] = self.find(x)
            todo += [(child, seen, common) for child in node.children.values()]
        self.mine[tokens] = False

    def _insert(self, x: int, tokens: np.ndarray) -> None:
        node, at, n = self.root, 0, len(tokens)
        while True:
            node.longest, node.shortest = max(node.longest, n), min(node.shortest, n)
            if node.group >= 0 and self.find(node.group) != self.find(x):
                node.group = -1
            if at == n:
                node.ends.append(x)
                return
            child = node.children.get(int(tokens[at]))
            if child is None:
                child = node.children[int(tokens[at])] = Node(tokens[at:], n, x)
                child.ends.append(x)
                return
            rest = tokens[at : at + len(child.tokens)]
            differ = np.flatnonzero(child.tokens[: len(rest)] != rest)
            k = int(differ[0]) if len(differ) else len(rest)
            if k < len(child.tokens):
                # The set leaves this branch half-way: cut it there.
                upper = Node(child.tokens[:k], child.longest, child.group)
                upper.shortest = child.shortest
                child.tokens = child.tokens[k:]
                upper.children[int(child.tokens[0])] = child
                node.children[int(upper.tokens[0])] = child = upper
            node, at = child, at + k


def link_sets(ids: list, sets: list[np.ndarray], percent: int, known: list | None = None) -> Iterator[tuple]:
    """Connect the sets whose Jaccard similarity is at least ``percent``: pairs (id, id), one less than sets in a group.

    Sets with the same value in ``known`` are connected from the start.
    """
    _, tokens, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common tokens first, so that similar sets start alike and share branches.
    order = np.empty(len(count), np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(count))
    ordered = [np.sort(x) for x in np.split(order[tokens], np.cumsum([len(s) for s in sets])[:-1])]
    tree, first = PrefixTree(len(count), percent), {}
    for i, (tokens, group) in enumerate(zip(ordered, known or ids, strict=True)):
        tree.add(tokens, first.get(group))
        first.setdefault(group, i)
    for i, x in enumerate(ids):
        if (root := tree.find(i)) != i:
            yield x, ids[root]


def _candidates(docs: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """Every document's number of runs; for those that may be similar to another, the runs and the rarest of them."""
    chunks = in_chunks(docs, copies)

    def select(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = originals(table, told)
        sets = [shingles(text) for _, text in texts]
        grams, held = distinct_grams(sets)
        spread = spread_in_chunk(told).astype(np.int64)
        spread[(spread == 1) & (held == 1)] = 0  # nowhere else
        keys, runs = [], []
        for s in sets:
            common = spread[np.searchsorted(grams, s)]
            needed = -(-percent * len(s) // 100)
            if not len(s) or np.count_nonzero(common) < needed:
                keys.append(None)
                runs.append(None)
                continue
            # Similar documents share one of the rarest n - needed + 1 runs of each.
            rare = np.lexsort((s, common))[: len(s) - needed + 1]
            keys.append(s[rare[common[rare] > 0]].view(np.int64))
            runs.append(s.tobytes())
        return pa.table(
            {
                "doc_id": pa.array([i for i, _ in texts], table.schema.field("doc_id").type),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "keys": pa.array(keys, pa.list_(pa.int64())),
                "runs": pa.array(runs, pa.binary()),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    told = spread_of_grams(chunks, shingles)
    found = chunks.docs.groupBy("chunk").cogroup(told.groupBy("chunk"))
    return write_stage(
        found.applyInArrow(select, f"doc_id {kind}, n_shingles long, keys array<bigint>, runs binary"), "similar-candidates"
    )


def _blocks(held: DataFrame) -> DataFrame:
    """Documents that may have to be compared, by block: (doc_id, known, block, size).

    ``held`` has doc_id, key and known, the document's group so far. A run joins its
    documents to one block unless all of them are in one group already.
    """
    keys = held.groupBy("key").agg(F.min("doc_id").alias("first"), F.min("known").alias("low"), F.max("known").alias("high"))
    joined = held.join(keys.where("low < high").select("key", "first"), "key")
    found = components(joined.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    found = write_stage(found.select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "similar-blocks")
    sizes = found.groupBy("block").agg(F.count("*").alias("size"))
    return found.join(sizes, "block").join(held.select("doc_id", "known").distinct(), "doc_id")


def _in_random_parts(blocks: DataFrame, block_docs: int, turn: int) -> DataFrame:
    """Deal each block to parts of about ``block_docs`` documents, each document to one of them."""
    part = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.ceil(F.col("size") / block_docs))
    return blocks.select("doc_id", "known", F.struct("block", part.alias("low"), part.alias("high")).alias("place"))


def _part_by_part(blocks: DataFrame, block_docs: int) -> DataFrame:
    """Deal each block to pairs of parts, so that any two documents of different groups meet.

    The largest group of a block has parts of its own, which do not meet each other. So
    its documents are sent as often as the others fill a part, which is once as a rule.
    """
    groups = blocks.groupBy("block", "known").agg(F.count("*").alias("n"))
    most = groups.groupBy("block").agg(F.max(F.struct("n", "known")).alias("most"))
    split = F.col("size") > block_docs
    own = F.when(split, F.ceil(F.col("most.n") / block_docs)).otherwise(0).cast("long")
    rest = F.when(split, F.ceil((F.col("size") - F.col("most.n")) / block_docs)).otherwise(1).cast("long")
    dealt = blocks.join(most, "block").select("doc_id", "block", "known", "most", own.alias("own"), rest.alias("rest"))
    in_own = (F.col("own") > 0) & (F.col("known") == F.col("most.known"))
    turn = F.xxhash64("doc_id")
    part = F.when(in_own, F.pmod(turn, F.col("own"))).otherwise(F.col("own") + F.pmod(turn, F.col("rest")))
    others = F.sequence(F.when(in_own, F.col("own")).otherwise(F.lit(0).cast("long")), F.col("own") + F.col("rest") - 1)
    dealt = dealt.select("doc_id", "known", "block", part.alias("part"), F.explode(others).alias("other"))
    place = F.struct("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return dealt.select("doc_id", "known", place.alias("place"))


def _links(found: DataFrame, placed: DataFrame, percent: int, block_docs: int) -> DataFrame:
    """Compare the documents of each place: pairs (a, b) that connect similar ones."""

    def link(table: pa.Table) -> pa.Table:
        at_place: dict[tuple, list[int]] = {}
        for row, place in enumerate(table.column("place").to_pylist()):
            at_place.setdefault(tuple(place.values()), []).append(row)
        pairs = []
        for rows in at_place.values():
            part = table.take(pa.array(rows))
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column("runs")]
            pairs += link_sets(part.column("doc_id").to_pylist(), sets, percent, part.column("known").to_pylist())
        kind = table.schema.field("doc_id").type
        return pa.table({c: pa.array([p[k] for p in pairs], kind) for k, c in enumerate("ab")})

    kind = found.schema["doc_id"].dataType.simpleString()
    n_groups = max(1, -(-placed.count() // block_docs))
    group = F.pmod(F.xxhash64("place"), F.lit(8 * n_groups)).alias("group")
    sets = found.select("doc_id", "runs").join(placed, "doc_id").select("doc_id", "runs", "known", "place", group)
    return write_stage(sets.groupBy("group").applyInArrow(link, f"a {kind}, b {kind}"), "similar-links")


def _groups(found: DataFrame, percent: int, block_docs: int) -> DataFrame:
    """The group of each document that is similar to another: (node, component)."""
    held = found.select("doc_id", F.explode("keys").alias("key"), F.col("doc_id").alias("known"))
    links: list[DataFrame] = []
    for turn in range(3):
        blocks = _blocks(held)
        placed = _in_random_parts(blocks, block_docs, turn) if turn < 2 else _part_by_part(blocks, block_docs)
        links.append(_links(found, placed, percent, block_docs))
        groups = components(reduce(DataFrame.unionByName, links))
        large = blocks.where(F.col("size") > block_docs).select("doc_id")
        if turn == 2 or large.isEmpty():
            break
        # Smaller blocks are done: all their documents have met.
        now = large.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        now = now.select("doc_id", F.coalesce("component", "doc_id").alias("known"))
        held = write_stage(held.select("doc_id", "key").join(now, "doc_id"), "similar-open")
    return groups


def similar_documents(docs: DataFrame, percent: int = 75, block_docs: int = 4000) -> DataFrame:
    """Group documents linked by a similarity of at least ``percent`` of their five-word runs.

    ``docs`` has doc_id and text. Returns one row per doc_id: n_shingles and
    component_id, the smallest doc_id that links lead to. Texts without words, and
    null texts, have no runs and stay alone. Repeated rows of a doc_id count once;
    rows without a doc_id are left out. An empty table gives no rows.
    At most about twice ``block_docs`` documents are compared at a time.
    """
    copies = exact_copies(docs)
    found = _candidates(docs, copies, percent)
    groups = _groups(found, percent, block_docs).select(F.col("node").alias("original"), "component")

    shown = found.select("doc_id", "n_shingles", F.col("doc_id").alias("original")).unionByName(
        copies.join(found.select(F.col("doc_id").alias("original"), "n_shingles"), "original").select(
            "doc_id", "n_shingles", "original"
        )
    )
    member = shown.join(groups, "original", "left")
    return member.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "original")).alias("component_id")
    )
