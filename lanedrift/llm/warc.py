"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

The writer makes one gzip member per record, so that archives can be read from any
record on. Of the records with equal payloads of some size, one is a response and the
others are revisits that refer to it and carry no payload of their own. Spark's own
text writer puts the files down, so they appear only once their task has succeeded, on
any file system. It ends every row with a zero byte; so does every gzip member below
16 MiB of content, whose last byte it supplies. Larger ones get an empty member behind them.

The reader cuts files into byte ranges, one task each. A task looks for the three magic
bytes that start a gzip member, takes a candidate only if it decodes to a record header,
and from there reads record after record. It owns the records that start in its range
and reads past its end to finish the last one. Memory holds one record and one chunk.

Defined cases: a null payload is an empty one; a null id or address is left out of the
record; equal rows are written each, as one response and revisits of it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.llm.shared import written

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 17
BATCH_BYTES = 4 << 20
RANGE_BYTES = 16 << 20
LEAST_SHARED_BYTES = 1000
HEADER_BYTES = 64  # decoded before a candidate counts as a record
_MEMBER_ENDS_IN_ZERO = 1 << 24
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_COLUMNS = (
    "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes bigint, refers_to string, payload binary"
)


def _record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    content = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(content) + packer.flush()
    if len(content) % (1 << 32) >= _MEMBER_ENDS_IN_ZERO:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += packer.compress(b"") + packer.flush()
    return member[:-1]


def _members(date: str):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = []
            for record, url, payload, digest, origin in zip(*(batch[c] for c in ("record", "url", "payload", "digest", "origin"))):
                payload = (payload or "").encode("utf-8", "replace")
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                is_revisit = origin is not None and origin != record
                fields = [
                    ("WARC-Type", "revisit" if is_revisit else "response"),
                    ("WARC-Record-ID", f"<{record}>"),
                    ("WARC-Date", date),
                    ("WARC-Target-URI", None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")),
                    ("WARC-Payload-Digest", f"sha1:{digest}"),
                    ("WARC-Profile", IDENTICAL if is_revisit else None),
                    ("WARC-Refers-To", f"<{origin}>" if is_revisit else None),
                    ("Content-Type", "application/http; msgtype=response"),
                ]
                members.append(_record(fields, http + (b"" if is_revisit else payload)))
            yield pd.DataFrame({"member": members})

    return pack


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages(page_id, url, html)`` to a new folder of archives.

    Record ids are ``urn:page:<page_id>:<row>``. Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes, the one with the largest ``page_id`` is the response.
    """
    payload = F.coalesce("html", F.lit(""))
    # Written once, as rows are read twice below and must keep their numbers; these only tell rows apart that agree in all else.
    rows = written(
        pages.select(
            F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
            F.sha1(payload.cast("binary")).alias("digest"), F.monotonically_increasing_id().alias("row"),
        ),
        "numbered-pages", "zstd",
    )
    place = F.struct("page_id", "url", "row")
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("shared")).agg(
        F.max(place).alias("last"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    name = lambda id_, row: F.concat(F.lit("urn:page:"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(":"), row.cast("string"))
    placed = rows.join(shared, F.col("digest") == F.col("shared"), "left").select(
        name(F.col("page_id"), F.col("row")).alias("record"), "url", "payload", "digest",
        F.when(F.col("shared").isNotNull(), name(F.col("last.page_id"), F.col("last.row"))).alias("origin"),
    )
    members = placed.mapInPandas(_members(date), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, HEADER_BYTES).startswith(b"WARC/")
    except zlib.error:
        return False


def records_in_range(source, start: int, end: int, size: int) -> Iterator[bytes]:
    """Decoded content of every gzip member that starts in ``[start, end)`` of an open file."""
    at, found = start, False
    data, base = b"", start  # data holds the bytes from base on

    def at_least(position: int, count: int) -> bytes:
        """The held bytes from a position on, with so many of them at least if the file has them."""
        nonlocal data, base
        while base + len(data) < min(position + count, size):
            source.seek(base + len(data))
            data = data[max(0, position - base) :] + source.read(CHUNK)
            base = max(base, position)
        return data[position - base :]

    while at < min(end, size):
        ahead = at_least(at, CHUNK // 4)
        if not found:
            step = ahead.find(MAGIC)
            if step < 0:
                at += max(1, len(ahead) - len(MAGIC) + 1)
                continue
            at += step
            if at >= end:
                return
            ahead = at_least(at, CHUNK // 4)
        if not ahead.startswith(MAGIC) or not (found or _is_record(ahead)):
            at, found = at + 1, False
            continue
        unpacker, parts, after = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof:
                piece = at_least(after, 1)
                if not piece:
                    raise zlib.error("the file ends inside a record")
                parts.append(unpacker.decompress(piece))
                after += len(piece) - len(unpacker.unused_data)
        except zlib.error:
            if found:
                raise
            at += 1
            continue
        # What follows a true member is another one or the end of the file.
        if not found and at_least(after, 3)[:3] not in (MAGIC, b""):
            at += 1
            continue
        at, found = after, True
        content = b"".join(parts)
        if content:
            yield content


def parse_record(content: bytes) -> tuple:
    """Fields of one record, in the order of the columns that ``read_warc`` returns."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length", len(block)))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        length = int(stated[1]) if stated else len(payload)
    plain = lambda name: fields[name].strip("<>") if name in fields else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2].lower() or None
    kind = fields.get("warc-type")
    return plain("warc-record-id"), kind, plain("warc-target-uri"), digest, length, plain("warc-refers-to"), None if kind == "revisit" else payload


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _READ_COLUMNS.split(", ")]
    for batch in batches:
        for path, length, start, end in zip(*(batch[c] for c in ("path", "length", "start", "end"))):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as source:
                rows, held = [], 0
                for content in records_in_range(source, int(start), int(end), int(length)):
                    rows.append(parse_record(content))
                    held += len(content)
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of a folder of gzip archives; a revisit has no ``payload``, but the size and digest of the full one."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = files.select("path", "length", F.explode(F.expr(f"sequence(0, length - 1, {range_bytes})")).alias("start"))
    ranges = starts.withColumn("end", F.least(F.col("start") + range_bytes, F.col("length")))
    return ranges.repartition("path", "start").mapInPandas(_read, _READ_COLUMNS)
