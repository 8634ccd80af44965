"""Shared conversation openings against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from parcelscope.llm.conversation_trie import shared_openings
from parcelscope.llm.forest import subtree_sums

TURNS = "conv_id long, turn int, role string, text string"


def plainly(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(path))
        parent = nodes[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((members[0], len(path), parent, len(members), len(children), len(leaves), saved, digest))
    return sorted(out, key=repr)


def some_conversations() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(3)
    said = [(role, text) for role in ("user", "", "assistant") for text in ("", "hello there", "ça va  bien", "x")]
    found = {i * 3000: [draw.choice(said) for _ in range(draw.randrange(6))] for i in range(60)}
    found |= {i: [("user", "the same")] * 2 for i in range(1, 40)}
    found[7] = [("user", "the same")] * 12
    return found


@pytest.mark.parametrize("limit", [40, 50_000])
def test_prefix_tree(spark, limit):
    """Also with components so small that the tree is split many times."""
    given = some_conversations()
    rows = [(c, n or None, role or None, text or None) for c, turns in given.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    got = shared_openings(spark.createDataFrame(rows, TURNS).repartition(4), ids, limit)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plainly(given)


def test_no_conversations_and_rows_without_an_id(spark):
    assert shared_openings(spark.createDataFrame([], TURNS)).collect() == []
    assert shared_openings(spark.createDataFrame([(None, 1, "user", "x")], TURNS)).collect() == []


def test_sums_of_a_long_chain_and_a_wide_star(spark):
    name = lambda i: i.to_bytes(16)
    chain = [(name(i), name(i - 1) if i else None, 300 - i, 1) for i in range(300)]
    star = [(name(1000), None, 501, 1)] + [(name(1001 + i), name(1000), 1, 1) for i in range(500)]
    forest = spark.createDataFrame(chain + star, "node binary, parent binary, mass long, n long")
    got = {int.from_bytes(r.node): r.n for r in subtree_sums(forest, ["n"], height=300, limit=150).collect()}
    assert got == {int.from_bytes(node): mass for node, _, mass, _ in chain + star}
