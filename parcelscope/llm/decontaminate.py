"""Finding benchmark passages in training text, also where some words were changed.

Spaced seeds are runs of words of which some places are ignored. A few different
masks are hashed at every place of both sides; a passage with changed words still
agrees with the benchmark under at least one mask somewhere. Each hit is then
checked by comparing the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import word_hashes, write_stage

# 1: the word counts, 0: it may differ. Any two changed words in fifteen leave a hit.
MASKS = ("111111", "11100010011", "1011100000011", "1000000111011")
# The filter of benchmark seeds takes 2 MB, and for large benchmarks 128 bits a seed up to
# 128 MB. A fuller filter lets more seeds through to the exact join, but loses none.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 24, 30

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TYPOGRAPHIC = dict.fromkeys("“”„«»", '"') | dict.fromkeys("‘’‚", "'") | dict.fromkeys("–—", "-") | dict.fromkeys("…¿¡", ".")


def plain_hashes(text: str) -> np.ndarray:
    """One fingerprint for each word of ``text``, whatever its letter case and the punctuation around it.

    A word of nothing but punctuation stays as it is, so words keep their places.
    """
    text = text.casefold()
    if not text.isascii():
        for mark, plain in _TYPOGRAPHIC.items():
            text = text.replace(mark, plain)
    return word_hashes(b" ".join([w.strip(_MARKS) or w for w in text.encode().split()]).decode())


def spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The fingerprint of the counting words of ``mask`` at each place where it fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    for j, counts in enumerate(mask):
        if counts == "1" and n:
            out = (out ^ hashes[j : j + n]) * _MIX
            out ^= out >> np.uint64(29)
    return out


def filter_bits(n_seeds: int) -> int:
    """The filter for ``n_seeds`` has two to this power bits."""
    return min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, (128 * n_seeds - 1).bit_length()))


def _filter_places(seeds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple((seeds >> np.uint64(s)).astype(np.int64) & (1 << bits) - 1 for s in (0, 32))


def overlap(text: np.ndarray, at: int, item: np.ndarray, start: int, length: int, penalty: int = 4) -> tuple[int, int, int]:
    """Extend a hit of ``length`` words both ways: (words before it, words after it, equal words in all).

    Equal words count one, a changed word counts ``penalty`` against, and each side
    ends where its sum is highest; so at most one word in five differs.
    """
    middle = int(np.count_nonzero(text[at : at + length] == item[start : start + length]))
    found = []
    for a, b in ((text[:at][::-1], item[:start][::-1]), (text[at + length :], item[start + length :])):
        n = min(len(a), len(b))
        same = a[:n] == b[:n]
        score = np.concatenate([[0], np.cumsum(np.where(same, 1, -penalty))])
        best = int(score.argmax())
        found.append((best, int(np.count_nonzero(same[:best]))))
    return found[0][0], found[1][0], middle + found[0][1] + found[1][1]


def find_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, reach: int = 64) -> DataFrame:
    """Find passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    A passage is an overlap with at least ``least_words`` equal words, of which one
    in five may be changed, or a whole item if that is shorter. Letter case and
    punctuation around words do not count. Returns
    one row per document and item: doc_id, item_id, start (the first word in the
    document), n_words and n_equal of the longest overlap. Up to ``reach`` words on
    each side of a hit are compared; overlaps that touch are one, so a passage may
    be of any length. Null and empty texts match nothing, nor do
    items of fewer words than the shortest mask. Repeated rows are reported once; if
    either table is empty, there are no rows.
    """

    def seed_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {c: [] for c in ("row", "seed", "before", "mask", "at", "words")}
            for row, text in enumerate(batch.column("text").to_pylist()):
                hashes = plain_hashes(text or "")
                for m, mask in enumerate(MASKS):
                    seeds = spaced_seeds(hashes, mask).view(np.int64).tolist()
                    for at, (before, seed) in enumerate(zip([None, *seeds], seeds, strict=False)):
                        part = hashes[max(0, at - reach) : at + len(mask) + reach]
                        for c, v in zip(rows, (row, seed, before, m, at, part.astype("<u4").tobytes()), strict=True):
                            rows[c].append(v)
            item = batch.column("item_id").take(pa.array(rows.pop("row"), pa.int64()))
            types = {"seed": pa.int64(), "before": pa.int64(), "mask": pa.int32(), "at": pa.int64(), "words": pa.binary()}
            yield pa.RecordBatch.from_pydict({"item_id": item} | {c: pa.array(v, types[c]) for c, v in rows.items()})

    item_kind, doc_kind = (df.schema[c].dataType.simpleString() for df, c in ((benchmark, "item_id"), (docs, "doc_id")))
    items = write_stage(
        benchmark.select("item_id", "text").mapInArrow(
            seed_items, f"item_id {item_kind}, seed long, before long, mask int, at long, words binary"
        ),
        "benchmark-seeds",
    )

    n_bits = filter_bits(items.count())
    # Two bits per benchmark seed; 4 KB pieces of the filter are put together by Spark.
    place = F.explode(
        F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND(F.lit((1 << n_bits) - 1)) for s in (0, 32)])
    )
    pieces = (
        items.select(place.alias("place"))
        .groupBy(F.expr("place div 32768").alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    )
    bits = np.zeros((1 << n_bits) // 8, np.uint8)
    for piece, part in pieces.collect():  # at most 32,768 rows
        bits[piece * 4096 : (piece + 1) * 4096] = np.frombuffer(part, np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        for batch in batches:
            rows: dict[str, list] = {c: [] for c in ("row", "seed", "before", "mask", "at", "words")}
            for row, text in enumerate(batch.column("text")):
                hashes = plain_hashes(text.as_py() or "")
                for m, mask in enumerate(MASKS):
                    seeds = spaced_seeds(hashes, mask)
                    a, b = _filter_places(seeds, n_bits)
                    likely = np.flatnonzero(known[a >> 3] >> (a & 7).astype(np.uint8) & 1)
                    b = b[likely]
                    found = likely[(known[b >> 3] >> (b & 7).astype(np.uint8) & 1).astype(bool)]
                    signed = seeds.view(np.int64)
                    for at in found.tolist():
                        part = hashes[max(0, at - reach) : at + len(mask) + reach]
                        before = int(signed[at - 1]) if at else None
                        for c, v in zip(rows, (row, int(signed[at]), before, m, at, part.astype("<u4").tobytes()), strict=True):
                            rows[c].append(v)
            doc = batch.column("doc_id").take(pa.array(rows.pop("row"), pa.int64()))
            types = {"seed": pa.int64(), "before": pa.int64(), "mask": pa.int32(), "at": pa.int64(), "words": pa.binary()}
            yield pa.RecordBatch.from_pydict({"doc_id": doc} | {c: pa.array(v, types[c]) for c, v in rows.items()})

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, start, stop, changed = [], [], [], []
            columns = [batch.column(c).to_pylist() for c in ("mask", "at", "words", "item_at", "item_words")]
            for row, (m, at, words, item_at, item_words) in enumerate(zip(*columns, strict=True)):
                text, item, length = np.frombuffer(words, "<u4"), np.frombuffer(item_words, "<u4"), len(MASKS[m])
                before, after, equal = overlap(text, min(at, reach), item, min(item_at, reach), length)
                if equal >= min(least_words, len(item)):
                    keep.append(row)
                    start.append(at - before)
                    stop.append(at + length + after)
                    a, b = min(at, reach) - before, min(item_at, reach) - before
                    n = before + length + after
                    changed.append(at - before + np.flatnonzero(text[a : a + n] != item[b : b + n]))
            where = pa.array(keep, pa.int64())
            places = {c: pa.array(v, pa.int64()) for c, v in (("start", start), ("stop", stop))}
            kept = {c: batch.column(c).take(where) for c in ("doc_id", "item_id", "shift")}
            yield pa.RecordBatch.from_pydict(kept | places | {"changed": pa.array(changed, pa.list_(pa.int64()))})

    found = docs.select("doc_id", "text").mapInArrow(hits, f"doc_id {doc_kind}, seed long, before long, mask int, at long, words binary")
    # A document can hold two parts of an item, one of them too short to count, so every
    # hit is checked but those right behind another: from there, the same overlap is found.
    # In a long overlap, one hit in ``reach`` words is checked too, as each sees only that far.
    item_side = items.withColumnsRenamed({"before": "item_before", "at": "item_at", "words": "item_words"})
    first = F.coalesce(F.col("before") != F.col("item_before"), F.lit(True)) | (F.col("at") % reach == 0)
    pairs = found.join(item_side, ["seed", "mask"]).where(first)
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    checked = pairs.select("doc_id", "item_id", shift, "mask", "at", "words", "item_at", "item_words").mapInArrow(
        check, f"doc_id {doc_kind}, item_id {item_kind}, shift long, start long, stop long, changed array<long>"
    )
    alignment = Window.partitionBy("doc_id", "item_id", "shift").orderBy("start", "stop")
    apart = F.col("start") > F.max("stop").over(alignment.rowsBetween(Window.unboundedPreceding, -1))
    parts = checked.distinct().withColumn("apart", apart).withColumn("part", F.count_if("apart").over(alignment.rowsBetween(Window.unboundedPreceding, 0)))
    n_words = F.max("stop") - F.min("start")
    n_changed = F.size(F.array_distinct(F.flatten(F.collect_list("changed"))))
    whole = parts.groupBy("doc_id", "item_id", "shift", "part").agg(
        (n_words - n_changed).alias("n_equal"), n_words.alias("n_words"), F.min("start").alias("start")
    )
    best = F.max(F.struct("n_equal", "n_words", "start")).alias("best")
    return whole.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.start", "best.n_words", "best.n_equal")
