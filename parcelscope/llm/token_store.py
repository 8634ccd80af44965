"""Raw token ids in shards, with constant-time access by document key.

A store has three kinds of files: shards of raw ids in key order, for each shard
the offset of every document in it, and index files. An index file is a minimal
perfect hash over its keys: bit arrays that give each key a slot of its own, and
for each slot a fingerprint of the key, its shard and its row there. A key that
was never stored fails the fingerprint.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelscope.llm.common import new_folder, write_stage
from parcelscope.llm.encoding import encoder

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _spread(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place in [0, size) for each key, another one at each level."""
    x = (first ^ (second * np.uint64(2 * level + 1))) * _MIX
    return ((x ^ (x >> np.uint64(31))) * _MIX >> np.uint64(11)) % np.uint64(size)


def build_slots(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over keys with two fingerprints each.

    At each level, keys alone at their place own that bit; the others go on to the
    next level. A key's slot is the number of set bits before its own.
    """
    levels: list[np.ndarray] = []
    left = np.arange(len(first))
    while len(left):
        if len(levels) > 100:
            raise ValueError("two keys have the same fingerprints")
        size = 2 * len(left) + 64
        place = _spread(first[left], second[left], len(levels), size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        left = left[~alone[place]]
    return levels


def find_slots(levels: Sequence[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for keys that no level holds. Unknown keys may get a slot."""
    slots = np.full(len(first), -1)
    base = 0
    for level, bits in enumerate(levels):
        before = np.cumsum(bits) - 1 + base
        place = _spread(first, second, level, len(bits))
        hit = (slots < 0) & bits[place]
        slots[hit] = before[place[hit]]
        base += int(bits.sum())
    return slots


@dataclass(frozen=True)
class TokenStore:
    """Where a store's files are: ``shards`` (shard, path, first_id) and ``indexes`` (part, path).

    ``id_type`` is how shards hold ids: two bytes each if the vocabulary allows it.
    """

    shards: DataFrame
    indexes: DataFrame
    n_parts: int
    id_type: str


def _key_hashes(n_parts: int) -> list:
    first = F.xxhash64(F.lit(1), "key")
    return [first.alias("first"), F.xxhash64(F.lit(2), "key").alias("second"), F.pmod(first, F.lit(n_parts)).alias("part")]


def write_store(docs: DataFrame, tokenizer: str, end_id: int, keys_per_index: int = 250_000) -> TokenStore:
    """Encode ``docs`` (key, text), end each with ``end_id``, and write the store in key order.

    Null texts are empty; a null key sorts first and can be looked up like any
    other. Documents with the same key lie next to each other and are found
    together. Files carry names of their own, so a task that runs twice leaves a
    file that nothing refers to, never a mixed one.
    """
    folder = new_folder(docs.sparkSession, "token-store")
    n_ids = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    id_type = "<u2" if n_ids <= 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        name, shard = uuid.uuid4().hex, TaskContext.get().partitionId()
        last, offsets = np.array([end_id], "<u4").tobytes(), [0]
        with fs.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                at = len(offsets) - 1
                for ids in encode(batch.column("text")):
                    ids += last
                    out.write(np.frombuffer(ids, "<u4").astype(id_type).tobytes())
                    offsets.append(offsets[-1] + len(ids) // 4)
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key"),
                        pa.array([shard] * n, pa.int32()),
                        pa.array([f"{folder}/{name}"] * n, pa.string()),
                        pa.array(range(at, at + n), pa.int64()),
                        pa.array(np.diff(offsets[at:]), pa.int64()),
                    ],
                    ["key", "shard", "path", "row", "n_ids"],
                )
        with fs.open_output_stream(f"{root}/{name}.rows") as out:
            out.write(np.array(offsets, "<i8").tobytes())

    kind = docs.schema["key"].dataType.simpleString()
    in_order = docs.select("key", "text").repartitionByRange("key").sortWithinPartitions("key")
    rows = write_stage(
        in_order.mapInArrow(write_shard, f"key {kind}, shard int, path string, row long, n_ids long"), "token-rows"
    )
    # One row per shard, so the running total fits one task at any size.
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = (
        rows.groupBy("shard", "path").agg(F.sum("n_ids").alias("n_ids"))
        .select("shard", "path", F.coalesce(before, F.lit(0)).cast("long").alias("first_id"))
    )

    def write_index(table: pa.Table) -> pa.Table:
        fs, root = FileSystem.from_uri(folder)
        first, second = (table.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
        levels = build_slots(first, second)
        order = np.argsort(find_slots(levels, first, second))
        values = {c: table.column(c).to_numpy()[order] for c in ("shard", "row", "n_rows")}
        bits = {f"level{i}": np.packbits(x) for i, x in enumerate(levels)}
        held = io.BytesIO()
        np.savez(held, **bits, sizes=np.array([len(x) for x in levels]), fingerprint=second[order], **values)
        path = f"{uuid.uuid4().hex}.index"
        with fs.open_output_stream(f"{root}/{path}") as out:
            out.write(held.getbuffer())
        return pa.table({"part": table.column("part")[:1], "path": pa.array([f"{folder}/{path}"])})

    n_parts = max(1, -(-rows.count() // keys_per_index))
    keys = rows.groupBy("key").agg(F.min("shard").alias("shard"), F.min("row").alias("row"), F.count("*").alias("n_rows"))
    indexes = keys.select("*", *_key_hashes(n_parts)).groupBy("part").applyInArrow(write_index, "part long, path string")
    return TokenStore(shards, write_stage(indexes, "token-indexes"), n_parts, id_type)


def _load_index(path: str) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
    fs, name = FileSystem.from_uri(path)
    with fs.open_input_file(name) as f:
        held = np.load(io.BytesIO(f.read()))
    levels = [np.unpackbits(held[f"level{i}"], count=n).astype(bool) for i, n in enumerate(held["sizes"])]
    return levels, {c: held[c] for c in ("fingerprint", "shard", "row", "n_rows")}


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up each row of ``keys`` (key) in the indexes: key, shard, row and n_rows.

    Keys that the store does not hold give no row.
    """

    def look_up(table: pa.Table) -> pa.Table:
        levels, held = _load_index(table.column("path")[0].as_py())
        first, second = (table.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
        slots = find_slots(levels, first, second)
        known = np.flatnonzero((slots >= 0) & (held["fingerprint"][slots] == second))
        found = {"key": table.column("key").take(pa.array(known))}
        return pa.table(found | {c: pa.array(held[c][slots[known]]) for c in ("shard", "row", "n_rows")})

    kind = keys.schema["key"].dataType.simpleString()
    asked = keys.select("key", *_key_hashes(store.n_parts)).join(store.indexes, "part")
    return asked.groupBy("part").applyInArrow(look_up, f"key {kind}, shard int, row long, n_rows long")


def read_ids(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The stored documents of each key: key, start (ids of all documents before it) and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the ranges of the
    wanted documents are read from the shards.
    """

    id_type, width = store.id_type, np.dtype(store.id_type).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, start, ids = [], [], []
            where = [batch.column(c).to_pylist() for c in ("path", "first_id", "row", "n_rows")]
            opened = None
            for i, (path, first_id, row, n_rows) in enumerate(zip(*where, strict=True)):
                if path != opened:
                    fs, name = FileSystem.from_uri(path)
                    with fs.open_input_file(f"{name}.rows") as f:
                        offsets = np.frombuffer(f.read(), "<i8")
                    shard, opened = fs.open_input_file(f"{name}.ids"), path
                for a, b in zip(offsets[row : row + n_rows], offsets[row + 1 : row + n_rows + 1], strict=True):
                    keep.append(i)
                    start.append(first_id + int(a))
                    held = shard.read_at(width * int(b - a), width * int(a))
                    ids.append(np.frombuffer(held, id_type).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(keep, pa.int64())), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                ["key", "start", "ids"],
            )

    kind = keys.schema["key"].dataType.simpleString()
    found = locate(store, keys).join(store.shards, "shard").repartition("shard").sortWithinPartitions("shard", "row")
    return found.select("key", "path", "first_id", "row", "n_rows").mapInArrow(read, f"key {kind}, start long, ids binary")
