"""Removing passages that repeat across documents, found with suffix trees.

All suffixes that start alike belong to one group, and each group's suffix tree
fits in memory. The common prefix of a group is as long as needed to reach the
rarest-looking run of words near its start: any two equal passages contain the
same such run at the same place, so they meet in one group, and suffixes whose run
occurs nowhere else are never sent. Where that run is very common, the prefix is the
whole window, so its suffixes are spread over all groups. In a group, sorted suffixes and the lengths of
their common prefixes are the tree; nodes at least ``window`` words deep are the
repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import gram_hashes, word_hashes
from parcelscope.llm.shared_grams import (
    distinct_grams,
    exact_copies,
    in_chunks,
    originals,
    spread_in_chunk,
    spread_of_grams,
)

SEED = 5  # words in the run by which suffixes are grouped


def seeds_of_windows(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words, the start and the fingerprint of its lowest run of ``SEED`` words, the first if tied."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = gram_hashes(hashes, SEED)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window - SEED + 1).argmin(axis=1)
    at = np.arange(len(lowest)) + lowest
    return at, grams[at]


def repeated_starts(words: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes begin with ``window`` words that a suffix of a smaller owner begins with too.

    ``words`` has a row per suffix. Sorting the rows puts the leaves of the suffix
    tree in order; neighbours with a common prefix of ``window`` words lie under one
    node of that depth.
    """
    order = np.lexsort((owner, *(words[:, c] for c in range(window - 1, -1, -1))))
    rows = words[order]
    depth = np.zeros(len(rows), np.int64)
    depth[1:] = np.where((same := rows[1:] == rows[:-1]).all(axis=1), window, same.argmin(axis=1))
    node = np.cumsum(depth < window) - 1
    first = owner[order][np.flatnonzero(depth < window)]
    out = np.empty(len(rows), bool)
    out[order] = first[node] < owner[order]
    return out


def _suffixes_of(chunk: pa.Table, told: pa.Table, window: int, n_groups: int, common_from: int) -> pa.Table:
    """Stretches of a chunk's documents whose windows may be repeated, dealt to groups by their seed.

    Windows whose seed is in ``common_from`` chunks or more are sent one by one and dealt
    by all their words. Every chunk is told the same number, so equal windows still meet.

    Of equal stretches in a chunk only that of the smallest doc_id is sent with its
    words; the others are known to repeat it and carry no words.
    """
    texts = sorted((i, text) for i, text in originals(chunk, told))
    hashes = [word_hashes(text) for _, text in texts]
    seeds = [seeds_of_windows(h, window) for h in hashes]
    grams, held = distinct_grams(np.unique(s) for _, s in seeds)
    spread = spread_in_chunk(told)
    repeated = (spread > 1) | (held > 1)
    turn = chunk.column("chunk")[0].as_py() if len(chunk) else 0
    rows: dict[str, list] = {c: [] for c in ("group", "chunk", "doc_id", "start", "n", "words")}
    owner: dict[bytes, object] = {}
    for (doc, _), words, (at, seed) in zip(texts, hashes, seeds, strict=True):
        place = np.searchsorted(grams, seed)
        shared = np.flatnonzero(repeated[place])
        common = spread[place] >= common_from
        prefix = np.where(common, gram_hashes(words, window), seed) if common.any() else seed
        # Neighbouring windows with one seed travel together, as one stretch of words.
        cut = np.flatnonzero((np.diff(shared) != 1) | (np.diff(at[shared]) != 0) | common[shared[1:]]) + 1
        for part in np.split(shared, cut) if len(shared) else ():
            a, n = int(part[0]), len(part)
            stretch = words[a : a + n + window - 1].astype("<u4").tobytes()
            repeats = owner.setdefault(stretch, doc) != doc
            # Rows without words need no comparison and are dealt in turn.
            rows["group"].append((turn + len(rows["n"]) if repeats else int(prefix[a])) % n_groups)
            rows["chunk"].append(turn)
            rows["doc_id"].append(doc)
            rows["start"].append(a)
            rows["n"].append(n)
            rows["words"].append(None if repeats else stretch)
    types = {"group": pa.int64(), "chunk": pa.int64(), "doc_id": chunk.schema.field("doc_id").type, "start": pa.int64(), "n": pa.int64(), "words": pa.binary()}
    return pa.table({c: pa.array(v, types[c]) for c, v in rows.items()})


def _repeats_of(group: pa.Table, window: int) -> pa.Table:
    """The starts of the repeated windows of one group's suffix tree, a row per chunk of documents."""
    names, owner = np.unique(group.column("doc_id").to_numpy(), return_inverse=True)
    start, n = (group.column(c).to_numpy() for c in ("start", "n"))
    row = np.repeat(np.arange(len(n)), n)
    at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    repeated = group.column("words").is_null().to_numpy()[row]
    sent = np.flatnonzero(~repeated)
    if len(sent):
        stretches = [np.frombuffer(x.as_buffer(), "<u4") for x in group.column("words") if x.is_valid]
        words = np.concatenate([np.lib.stride_tricks.sliding_window_view(s, window) for s in stretches])
        repeated[sent] = repeated_starts(words, owner[row[sent]], window)
    found = np.flatnonzero(repeated)
    chunk = group.column("chunk").to_numpy()[row[found]]
    order = np.lexsort((owner[row[found]], chunk))
    found, chunk = found[order], chunk[order]
    chunks, cut = np.unique(chunk, return_index=True)
    docs = [names[owner[row[part]]] for part in np.split(found, cut[1:])] if len(chunks) else []
    starts = [at[part].astype("<u4").tobytes() for part in np.split(found, cut[1:])] if len(chunks) else []
    kind = pa.list_(group.schema.field("doc_id").type)
    return pa.table({"chunk": chunks, "docs": pa.array(docs, kind), "starts": pa.array(starts, pa.binary())})


def remove_repeated_passages(docs: DataFrame, window: int = 13, common_from: int = 16) -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller doc_id has too.

    ``docs`` has doc_id and text. Returns one row per input row: doc_id, n_words,
    n_removed and text, the words left, joined by single spaces. All runs are
    judged on the input texts. Null and empty texts have no words. Rows that
    repeat a doc_id do not count against each other; rows without a doc_id are
    left out, as they have no place in the order. Runs in ``common_from`` chunks of
    documents or more (at most 255) are spread over all groups. An empty table gives
    no rows.
    """
    copies = exact_copies(docs)
    chunks = in_chunks(docs, copies)
    kind = docs.schema["doc_id"].dataType.simpleString()
    n_groups = max(1, chunks.n_chunks // 4)

    told = spread_of_grams(chunks, lambda text: np.unique(seeds_of_windows(word_hashes(text), window)[1]))
    sent = (
        chunks.docs.groupBy("chunk")
        .cogroup(told.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, told: _suffixes_of(chunk, told, window, n_groups, common_from),
            f"group long, chunk long, doc_id {kind}, start long, n long, words binary",
        )
    )
    repeats = sent.groupBy("group").applyInArrow(lambda group: _repeats_of(group, window), f"chunk long, docs array<{kind}>, starts binary")

    def keep(chunk: pa.Table, marks: pa.Table) -> pa.Table:
        starts: dict = {}
        copies: set = set()
        for ids, found in zip(marks.column("docs"), marks.column("starts").to_pylist(), strict=True):
            if found is None:
                copies.update(ids.as_py())
                continue
            ids, at = ids.values.to_numpy(), np.frombuffer(found, "<u4").astype(np.int64)
            cut = np.flatnonzero(ids[1:] != ids[:-1]) + 1
            for doc, part in zip(ids[[0, *cut]].tolist(), np.split(at, cut), strict=True):
                starts.setdefault(doc, []).append(part)
        n_words, n_removed, texts = [], [], []
        for doc, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text"), strict=True):
            words = (text.as_py() or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            if doc in copies:  # every window is repeated
                edges[0] = len(words) >= window
            elif doc in starts:
                at = np.concatenate(starts[doc])
                at = at[at + window <= len(words)]
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
            left = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            texts.append(b" ".join([words[i] for i in left]).decode())
        counts = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table({"doc_id": chunk.column("doc_id")} | counts | {"text": pa.array(texts, pa.string())})

    marks = repeats.unionByName(chunks.copies.select("chunk", F.col("copies").alias("docs"), F.lit(None).cast("binary").alias("starts")))
    found = chunks.docs.groupBy("chunk").cogroup(marks.groupBy("chunk"))
    return found.applyInArrow(keep, f"doc_id {kind}, n_words long, n_removed long, text string")
