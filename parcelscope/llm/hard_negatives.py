"""Hard negatives for contrastive training: near vectors of another label.

Vectors are dealt evenly to parts, and the anchors visit every part. Within a part,
buckets of similar length hold each coordinate as a sorted list. An anchor's largest
coordinates have a range outside which no vector can reach the score it looks for; only
vectors inside all of these ranges are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import write_stage

FOCUS = 3  # coordinates of an anchor that are looked up in the sorted lists


@dataclass(frozen=True)
class Bucket:
    """Vectors of similar length, with every coordinate of their directions in order."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    order: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> Bucket:
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        order = np.argsort(directions, axis=0)
        lists = np.take_along_axis(directions, order, axis=0)
        return cls(ids, labels, vectors, lengths.max(), order.astype(np.int32), lists.astype(np.float32))

    def reaching(self, anchor: np.ndarray, score: float) -> np.ndarray | slice | None:
        """Places of all vectors that may score ``score`` or more with ``anchor``; None if there are none.

        Two directions whose cosine is t or more lie within an angle of arccos t, which
        bounds how far any single coordinate of one can be from that of the other.
        """
        length = np.sqrt(anchor @ anchor)
        if score <= 0 or not length * self.longest:
            return None if score > 0 else slice(None)
        cosine = score / (length * self.longest)
        if cosine > 1 + 1e-9:
            return None
        angle, direction = np.arccos(min(cosine, 1)), anchor / length
        ranges = []
        for f in np.argsort(-np.abs(direction))[:FOCUS]:
            at = np.arccos(np.clip(direction[f], -1, 1))
            low, high = np.cos(min(np.pi, at + angle)) - 1e-6, np.cos(max(0, at - angle)) + 1e-6
            ranges.append((*np.searchsorted(self.lists[:, f], (low, high)), f))
        narrow = [r for r in ranges if r[1] - r[0] < len(self.ids) // 2]
        if not narrow:  # scoring the whole bucket at once costs less than intersecting long lists
            return slice(None)
        inside = np.zeros(len(self.ids), np.int8)
        for low, high, f in narrow:
            inside[self.order[low:high, f]] += 1
        return np.flatnonzero(inside == len(narrow))


def _best(found: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` of scores and ids, higher scores first, then smaller ids."""
    scores, ids = (np.concatenate(x) for x in zip(*found, strict=True))
    if len(scores) > 4 * k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[near], ids[near]
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


def _search(buckets: list[Bucket], anchor: np.ndarray, fits, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the first ``k`` vectors whose score lies in it."""
    found = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]
    for bucket in buckets:
        # Once a window has k vectors, only a score as high as the last of them matters.
        least = min(max(low, scores[-1]) if len(scores) == k else low for (low, _), (scores, _) in zip(windows, found, strict=True))
        places = bucket.reaching(anchor, least)
        if places is None:
            continue
        scores, ids = bucket.vectors[places] @ anchor, bucket.ids[places]
        use = fits(bucket.labels[places], ids) & (scores >= least)
        scores, ids = scores[use], ids[use]
        for i, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                found[i] = _best([found[i], (scores[inside], ids[inside])], k)
    return found


def _visit_parts(rows: DataFrame, anchors: DataFrame, n_parts: int, k: int, *, same_label: bool) -> DataFrame:
    """Let all ``anchors`` search all ``rows``: (anchor_id, positive_id, positive_score, found_id, score).

    ``anchors`` has vec_id, label, vector and ``windows``: (id, score, low, high). Each
    part first reads its own rows into memory; the anchors then pass by in batches.
    """
    columns = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    names = [c.split()[0] for c in columns.split(", ")]
    visits = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int").alias("part")
    none = F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows")
    both = rows.select("vec_id", "label", "vector", none, part).unionByName(visits)

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, buckets = None, [], None
        for whole in batches:
            keys = np.stack([whole.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "size", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(whole)]
            for begin, end in zip(cuts, cuts[1:]):
                batch = whole.slice(begin, end - begin)
                if (now := tuple(keys[:2, begin])) != part:
                    part, held, buckets = now, [], None
                if not keys[2, begin]:
                    held.append((batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(batch)))
                    continue
                if buckets is None:
                    buckets, held = _buckets(held), []
                out: list[tuple] = []
                for anchor_id, label, windows, anchor in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "windows")), matrix(batch), strict=True):
                    if same_label:
                        fits = lambda labels, ids: (labels == label) & (ids != anchor_id)
                    else:
                        fits = lambda labels, ids: labels != label
                    for w, (scores, ids) in zip(windows, _search(buckets, anchor, fits, [(w["low"], w["high"]) for w in windows], k), strict=True):
                        out += [(anchor_id, w["id"], w["score"], i, int(s)) for s, i in zip(scores, ids.tolist(), strict=True)]
                if out:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=names)

    both = both.withColumns({"size": F.size("vector"), "asks": F.col("windows").isNotNull()})
    dealt = both.repartition(n_parts, "part").sortWithinPartitions("part", "size", "asks")
    return dealt.mapInArrow(search, columns)


def _buckets(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int = 2048) -> list[Bucket]:
    if not held:
        return []
    ids, labels, vectors = (np.concatenate(x) for x in zip(*held, strict=True))
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket.of(ids[i], labels[i], vectors[i], lengths[i]) for i in (order[at : at + size] for at in range(0, len(order), size))]


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, part_rows: int = 100_000
) -> DataFrame:
    """Mine the nearest vectors of another label that score clearly below a true match.

    ``vectors`` has vec_id, embedding and label. Each component is multiplied by
    ``scale`` and rounded down, so scores are whole numbers and ties are real; higher
    scores come first, then smaller vec_ids. An anchor's positives are the first
    ``n_positives`` other vectors of its label. For each positive, the first
    ``n_negatives`` vectors of another label are returned whose score is ``low`` to
    ``high`` percent of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. A positive with a score below zero has none.

    Rows without a vec_id, label or vector, and vectors with a null or non-finite
    component, take no part. Vectors of different size are never compared. Rows that
    repeat a vec_id count as vectors of their own, but an anchor searches once. An empty
    table gives no rows. Every anchor meets every vector, in parts of up to ``part_rows``
    vectors, whatever their labels.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("double"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite & (F.size("embedding") > 0))

    stored = write_stage(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), is_anchor.alias("is_anchor")), "vectors")
    rows = stored.select("vec_id", "label", "vector")
    anchors = stored.where("is_anchor").select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
    n_parts = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // part_rows))

    def window(positive: Column, score: Column, least: Column, most: Column) -> Column:
        return F.struct(positive.cast("long").alias("id"), score.cast("long").alias("score"), least.cast("double").alias("low"), most.cast("double").alias("high"))

    anything = F.array(window(F.lit(None), F.lit(None), F.lit("-Infinity"), F.lit("Infinity")))
    positives = _first(_visit_parts(rows, anchors.withColumn("windows", anything), n_parts, n_positives, same_label=True), ["anchor_id"], n_positives)
    score = F.col("score")
    sought = window(F.col("found_id"), score, F.ceil(score * low / 100), F.floor(score * high / 100))
    windows = write_stage(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(sought).alias("windows")), "score-windows")

    found = _visit_parts(rows, anchors.join(windows, "vec_id"), n_parts, n_negatives, same_label=False)
    return _first(found, ["anchor_id", "positive_id", "positive_score"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
