"""Web archives: WARC records in ZIP packages, written and read where they lie.

A package is an ordinary ZIP file with two stored (not compressed) members: the
records, each compressed on its own, and an index of their places. A reader
parses the ZIP directory, also in its 64-bit form, finds both members and reads
single records by byte range; nothing is ever extracted.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import new_folder, write_stage

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)


def record_id(page_id: int | None) -> str:
    """A record's identifier; a page number can be read back from it, a missing one gives a random id."""
    made = uuid.uuid4() if page_id is None else uuid.UUID(int=page_id & (1 << 64) - 1)
    return f"<urn:uuid:{made}>"


def page_of(identifier: str | None) -> int | None:
    """The page number in a record's identifier, if it holds one."""
    if identifier is None:
        return None
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    if number >> 64:
        return None
    return number - (1 << 64) if number >> 63 else number


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP headers and the digest, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date}
    if url is not None:
        # Control characters and spaces would end the header line.
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    if refers_to is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Refers-To": record_id(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        payload = b""
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one record as it was written."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": size,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": None if revisit else payload,
    }


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in a ZIP file: name to (offset, length)."""
    size = file.size()
    tail_at = max(0, size - 22 - 65535)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rindex(b"PK\x05\x06")
    count, length, offset = struct.unpack_from("<10xHII", tail, end)
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset) or tail[max(0, end - 20) : end].startswith(b"PK\x06\x07"):
        # The 64-bit directory end is named by a locator just before the ordinary one.
        (at,) = struct.unpack_from("<8xQ", tail, end - 20)
        count, length, offset = struct.unpack("<32xQQQ", file.read_at(56, at))
    directory, members, p = file.read_at(length, offset), {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, p)
        name = directory[p + 46 : p + 46 + n_name].decode()
        extra = directory[p + 46 + n_name : p + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Holds, in this order, only those values that did not fit their 32 bits.
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, local))
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            n_name_here, n_extra_here = struct.unpack("<26xHH", file.read_at(30, local))
            members[name] = (local + 30 + n_name_here + n_extra_here, packed)
        p += 46 + n_name + n_extra + n_comment
    return members


def write_archives(pages: DataFrame, smallest_revisit: int = 1000) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the packages (path, n_records).

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest page_id is stored and the others refer to it. A null html is
    an empty payload, a null url is left out, and a row without a page_id can
    refer to a page but not be referred to. No rows give no packages.
    """
    folder = new_folder(pages.sparkSession, "web-archive")
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Digests are joined first, so that only the small rows of a payload that many
    # pages share meet, and each html is shuffled once.
    keys = pages.where(F.length(payload) >= smallest_revisit).select("page_id", F.sha2(payload, 256).alias("digest"))
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        keys.join(stored, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull())
        .select(F.col("page_id").alias("r_page_id"), F.col("digest").alias("r_digest"), "refers_to")
        .distinct()
    )
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = rows.join(
        revisits, F.col("page_id").eqNullSafe(F.col("r_page_id")) & (F.col("digest") == F.col("r_digest")), "left"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
        with fs.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in chain([first], batches):
                    for row in batch.to_pylist():
                        pack = zlib.compressobj(wbits=31)
                        record = warc_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                        data = pack.compress(record) + pack.flush()
                        records.write(data)
                        index.append({"offset": at, "length": len(data)})
                        at += len(data)
            package.writestr(INDEX, "".join(json.dumps(x) + "\n" for x in index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    rows = rows.select("page_id", "url", "payload", "refers_to")
    return write_stage(rows.mapInArrow(write, "path string, n_records long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True, slice_records: int = 2000) -> DataFrame:
    """Read every record of the packages (column ``path``); the columns are those of ``RECORD_SCHEMA``.

    A revisit has the size and digest of the payload that it refers to, and a null
    payload. ``payloads=False`` leaves all payloads null. Large packages are read
    by several tasks, ``slice_records`` records at a time.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, name = FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    members = zip_members(file)
                    base, (at, size) = members[RECORDS][0], members[INDEX]
                    index = [json.loads(line) for line in file.read_at(size, at).splitlines()]
                for i in range(0, len(index), slice_records):
                    part = index[i : i + slice_records]
                    yield pa.RecordBatch.from_pydict(
                        {"path": [path], "offsets": [[base + x["offset"] for x in part]], "lengths": [[x["length"] for x in part]]}
                    )

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64())]
        + [("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, name = FileSystem.from_uri(row["path"])
                with fs.open_input_file(name) as file:
                    found = []
                    for offset, length in zip(row["offsets"], row["lengths"], strict=True):
                        record = parse_record(zlib.decompress(file.read_at(length, offset), wbits=31))
                        found.append(record if payloads else record | {"payload": None})
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    slices = archives.select("path").mapInArrow(places, "path string, offsets array<long>, lengths array<long>")
    return slices.repartition(F.xxhash64("path", "offsets")).mapInArrow(read, RECORD_SCHEMA)
