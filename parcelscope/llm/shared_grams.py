"""Which word runs of a document also occur in other documents.

Most runs of words are unique, and a few are in a large part of all documents.
Documents are therefore handled in chunks: each chunk sends a run once, however
many of its documents hold it, and learns in how many chunks it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import WORD_GAP, write_stage

# What is taken from each text: a sorted array of distinct 64-bit fingerprints.
Grams = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class Chunks:
    """Documents dealt to chunks, and what to tell each chunk about its documents."""

    docs: DataFrame
    copies: DataFrame
    n_chunks: int


def exact_copies(docs: DataFrame) -> DataFrame:
    """Documents whose text equals that of a smaller doc_id: (doc_id, original).

    Texts without words, and documents without a doc_id, are nobody's copy.
    """
    has_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    keys = docs.where(has_word & F.col("doc_id").isNotNull()).select("doc_id", F.sha2("text", 256).alias("digest"))
    # Summed before the shuffle, so a text that many rows share costs one row a task.
    first = keys.groupBy("digest").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
    first = first.where(F.col("last") > F.col("original"))
    found = keys.join(first, "digest").where(F.col("doc_id") > F.col("original"))
    return write_stage(found.select("doc_id", "original").distinct(), "exact-copies")


def in_chunks(docs: DataFrame, copies: DataFrame, docs_per_chunk: int = 512) -> Chunks:
    """Deal ``docs`` (doc_id, text) with a doc_id to chunks of about ``docs_per_chunk``."""
    n = max(1, -(-docs.count() // docs_per_chunk))
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("chunk")
    told = copies.select(chunk, "doc_id").groupBy("chunk").agg(F.collect_list("doc_id").alias("copies"))
    dealt = docs.where(F.col("doc_id").isNotNull()).select(chunk, "doc_id", "text")
    return Chunks(dealt, told.select("chunk", F.lit(-1).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("spread"), "copies"), n)


def _bits(n_chunks: int) -> int:
    """Runs are spread over two to this power groups, a group for every eight chunks."""
    return max(0, (n_chunks // 8).bit_length())


def originals(docs: pa.Table, told: pa.Table) -> list[tuple[int, str]]:
    """The documents of a chunk that are no exact copies, as (doc_id, text)."""
    copies = {i for ids in told.column("copies").to_pylist() for i in ids or ()}
    pairs = zip(docs.column("doc_id").to_pylist(), docs.column("text"), strict=True)
    return [(i, text.as_py() or "") for i, text in pairs if i not in copies]


def distinct_grams(sets: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of a chunk in order, and how many of its documents hold each."""
    sets = list(sets)
    if not sets:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(np.concatenate(sets), return_counts=True)


def spread_of_grams(chunks: Chunks, grams: Grams) -> DataFrame:
    """Tell each chunk in how many chunks each of its runs occurs.

    Returns rows (chunk, bucket, spread, copies). The ``spread`` bytes of a chunk,
    joined in the order of ``bucket``, belong to the fingerprints of
    ``distinct_grams`` one by one and stop counting at 255. Fingerprints travel as
    32 bits beside their bucket; two runs that share them only look more common.
    """
    bits = _bits(chunks.n_chunks)

    def ask(docs: pa.Table, told: pa.Table) -> pa.Table:
        found, _ = distinct_grams(grams(text) for _, text in originals(docs, told))
        bucket = (found >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(found), np.int64)
        short = (found >> np.uint64(32 - bits)).astype("<u4")
        names, starts = np.unique(bucket, return_index=True)
        chunk = docs.column("chunk")[0].as_py() if len(docs) else 0
        parts = [x.tobytes() for x in np.split(short, starts[1:])] if len(names) else []
        return pa.table({"chunk": pa.array([chunk] * len(names), pa.int64()), "bucket": names, "grams": pa.array(parts, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), "<u4") for x in table.column("grams")]
        _, place, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        spread = np.minimum(count, 255).astype(np.uint8)[place]
        ends = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "bucket": table.column("bucket"),
                "spread": pa.array([x.tobytes() for x in np.split(spread, ends)], pa.binary()),
                "copies": pa.nulls(len(table), pa.list_(pa.int64())),
            }
        )

    asked = chunks.docs.groupBy("chunk").cogroup(chunks.copies.groupBy("chunk"))
    asked = asked.applyInArrow(ask, "chunk long, bucket long, grams binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "chunk long, bucket long, spread binary, copies array<bigint>")
    return answers.unionByName(chunks.copies)


def spread_in_chunk(told: pa.Table) -> np.ndarray:
    """The spread of a chunk's fingerprints, in the order of ``distinct_grams``."""
    rows = sorted((b, s) for b, s in zip(told.column("bucket").to_pylist(), told.column("spread").to_pylist(), strict=True) if b >= 0)
    return np.frombuffer(b"".join(s for _, s in rows), np.uint8)
