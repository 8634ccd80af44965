"""Exact duplicates by Grace hashing: whole texts are compared in tables that fit memory.

Texts are dealt to buckets by a hash, and each bucket fills one table. Texts that no
longer fit the table are spilled, and what was spilled is dealt anew by another hash
until nothing is left. A ``dict`` serves as the open-addressing table: it compares the
complete text, so texts that only share a hash stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from parcelscope.llm.common import write_stage


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``rows``, which end with a text or None, as record batches of bounded size."""

    def batch() -> pa.RecordBatch:
        columns = zip(zip(*held, strict=True), schema, strict=True)
        return pa.record_batch([pa.array(values, field.type) for values, field in columns], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if len(held) == 10_000 or size > most_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _collapsed(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[tuple]:
    """A row for every document, and one with its text for each distinct text of a full table.

    Copies in one task thus travel as one text, however many there are.
    """
    number = count(TaskContext.get().partitionId() << 33)
    table: dict[bytes, list] = {}  # text: its first row, its rows, the largest doc_id and that row
    held = 0

    def heads() -> Iterator[tuple]:
        for text, (head, n, last_id, last_row) in table.items():
            yield last_row, last_id, head, n, len(text), hashlib.sha256(text).digest(), text

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            row, text = next(number), text.as_py().lower()  # of bytes, this changes A to Z only
            if text not in table:
                if held + len(text) > table_bytes:
                    yield from heads()
                    table, held = {}, 0
                held += len(text)
                table[text] = [row, 0, doc_id, row]
            entry = table[text]
            entry[1] += 1
            if doc_id > entry[2]:
                entry[2:] = doc_id, row
            yield row, doc_id, entry[0], None, None, None, None
    yield from heads()


def _matched(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[tuple]:
    """For every head, the row that stays and the size of its group; a spilled head keeps its text.

    Rows come bucket by bucket, so one table is held at a time. Once a table is full,
    every copy of a text that it lacks is spilled, so no group is torn apart.
    """
    table: dict[bytes, list] = {}  # text: its rows, the largest doc_id and that row, digest, heads
    bucket, held = None, 0

    def groups() -> Iterator[tuple]:
        for text, (n, last_id, last_row, digest, heads) in table.items():
            for head in heads:
                yield last_row, last_id, head, n, len(text), digest, None

    for batch in batches:
        numbers = zip(*(c.to_pylist() for c in batch.columns[:-1]), strict=True)
        for (new, row, doc_id, head, n, size, digest), text in zip(numbers, batch.column("text"), strict=True):
            if new != bucket:
                yield from groups()
                table, bucket, held = {}, new, 0
            text = text.as_py()
            if text not in table:
                if table and held + size > table_bytes:
                    yield row, doc_id, head, n, size, digest, text
                    continue
                held += size
                table[text] = [0, doc_id, row, digest, []]
            entry = table[text]
            entry[0] += n
            entry[1], entry[2] = max((entry[1], entry[2]), (doc_id, row))
            entry[4].append(head)
    yield from groups()


def exact_duplicates(docs: DataFrame, table_bytes: int = 32 << 20) -> DataFrame:
    """Say of every document which of its exact copies stays.

    ``docs`` has doc_id and text; other columns are not read. Texts are equal when
    they are identical after lower-casing A to Z; a null text equals an empty one.
    Returns one row per input row: doc_id, keep_id (the largest doc_id with that
    text), group_size, kept, and digest, the SHA-256 of the lower-cased text. Where
    rows repeat the largest doc_id with the same text, one of them is kept. Rows
    without a doc_id are nobody's copy: each is kept, with a null keep_id. An empty
    table gives an empty result. A table in memory holds ``table_bytes`` of text, or
    one text if that is longer.
    """
    kind = docs.schema["doc_id"].dataType
    columns = f"row long, doc_id {kind.simpleString()}, head long, n long, size long, digest binary, text binary"
    types = [pa.int64(), to_arrow_type(kind), *[pa.int64()] * 3, pa.binary(), pa.binary()]
    schema = pa.schema(list(zip(["row", "doc_id", "head", "n", "size", "digest", "text"], types, strict=True)))

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    given = docs.where("doc_id is not null").select("doc_id", text)
    records = write_stage(given.mapInArrow(lambda x: _in_batches(_collapsed(x, table_bytes), schema, table_bytes), columns), "text-heads")

    groups, left, turn = [], records.where("size is not null"), 0
    while (total := left.agg(F.sum("size")).first()[0]) is not None:
        # Buckets are far smaller than a table, so only very long texts are ever spilled.
        bucket = F.pmod(F.xxhash64("digest", F.lit(turn)), F.lit(1 + 64 * total // table_bytes))
        dealt = left.select(bucket.alias("bucket"), *left.columns).repartition("bucket").sortWithinPartitions("bucket")
        found = write_stage(dealt.mapInArrow(lambda x: _in_batches(_matched(x, table_bytes), schema, table_bytes), columns), "text-groups")
        groups.append(found.where("text is null"))
        left, turn = found.where("text is not null"), turn + 1

    kept = (F.col("row") == F.col("keep_row")).alias("kept")
    alone = docs.where("doc_id is null").select(
        "doc_id",
        F.lit(None).cast(kind).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.unhex(F.sha2(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), 256)).alias("digest"),
    )
    if not groups:
        return alone
    stays = reduce(DataFrame.unionByName, groups).select("head", F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"), "digest")
    members = records.where("size is null").select("row", "doc_id", "head")
    return members.join(stays, "head").select("doc_id", "keep_id", "group_size", kept, "digest").unionByName(alone)
