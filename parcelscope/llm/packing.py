"""Packing token sequences into as few fixed-length training sequences as possible.

Documents are dealt to groups that fit in memory. Each group is packed by
best-fit decreasing and compared with a lower bound on its number of sequences,
from dual feasible functions. A group that meets the bound is proved optimal. A
group with a gap gives up its loosest sequences; these meet those of other groups
and are packed again, which is kept only if it saves sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import write_stage
from parcelscope.llm.encoding import encoder

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each document and end it with ``end_id``; cut only those longer than ``capacity``.

    ``docs`` has doc_id and text; a null text is an empty one. A long document's
    first piece takes the remainder, so that all others are full. One row per
    piece: doc_id, piece, start (ids before it), length, ids_crc32. Repeated rows are
    encoded each; an empty table gives no pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(encode(batch.column("text"))):
                ids += last
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32())]
                + [pa.array(x, pa.int64()) for x in (start, length, crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(id=kind))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins, the best over two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(object)
    size = np.arange(capacity + 1).astype(object)
    number, total = np.cumsum(count), np.cumsum(count * size)
    best = -(-total[-1] // capacity)
    for small in range(1, capacity // 2 + 1):
        # Lengths under ``small`` count nothing; those that leave less than ``small`` free fill a bin.
        filled = (number[-1] - number[capacity - small]) * capacity + total[capacity - small] - total[small - 1]
        best = max(best, -(-filled // capacity))
    for k in range(1, 12):
        # Lengths are rounded down to k-ths of a bin, multiples of 1/(k + 1) stay as they are.
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-(count * worth).sum() // (k * capacity)))
    return int(best)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each length: longest first, each where it leaves least room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r ids of room
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n << n
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, used = capacity, used, used + 1
        bins[i], offsets[i] = b, capacity - room
        with_room[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins, offsets


def _placing(columns: list[str], capacity: int, turn: int, reopened: int) -> Callable[[pa.Table], pa.Table]:
    """What packs one group in the given turn; from the second turn on, pieces come with their old places."""

    def place(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        n_bins = int(bins.max()) + 1
        ids = (turn << 56) + (group << 28) + bins
        if turn:
            before = table.column("sequence_id").to_numpy()
            old, old_bins = np.unique(before, return_inverse=True)
            if len(old) <= n_bins:
                ids, bins, offsets, n_bins = before, old_bins, table.column("offset").to_numpy(), len(old)
        gap = n_bins - fewest_bins(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=n_bins)
        loosest = np.zeros(n_bins, bool)
        loosest[np.argsort(filled, kind="stable")[: gap * reopened]] = gap > 0
        out = table.select(columns)
        for name, values in (("sequence_id", ids), ("offset", offsets), ("open", loosest[bins])):
            out = out.append_column(name, pa.array(values))
        return out

    return place


# Input columns that bear the names of working columns, and what they are called meanwhile.
OWN_NAMES = {"open": "_input_open", "_group": "_input_group"}


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 100_000, reopened: int = 64) -> DataFrame:
    """Place each piece (column ``length``, at most ``capacity``) in a sequence.

    Returns the input columns with sequence_id and offset. Offsets within a
    sequence run from 0 without gaps. ``group_rows`` bounds what one task packs at
    a time; ``reopened`` is how many sequences a group gives up for each one it has
    above its bound. No pieces give no sequences. Columns named sequence_id or
    offset are replaced; all others stay as they are.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumnsRenamed(OWN_NAMES)
    columns = pieces.columns
    schema = pieces.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "open": F.lit(False)}
    ).schema
    waiting = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    n_waiting, done, turn = waiting.count(), [], 0
    while True:
        groups = max(1, -(-n_waiting // group_rows))
        key = F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(groups)).alias("_group")
        place = _placing(columns, capacity, turn, reopened)
        placed = write_stage(waiting.select("*", key).groupBy("_group").applyInArrow(place, schema), "packed")
        n_open = placed.where("open").count()
        if groups == 1 or not n_open < n_waiting:
            done.append(placed)
            break
        done.append(placed.where(~F.col("open")))
        waiting, n_waiting, turn = placed.where("open").drop("open"), n_open, turn + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("open").withColumnsRenamed({v: k for k, v in OWN_NAMES.items()})
