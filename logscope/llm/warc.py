"""Web archives in the WARC 1.1 format: one gzip member per record.

Pages with the same payload are stored once; later ones become revisit records
that refer to the first. Reading is sequential and holds one record at a time:
members are decompressed piece by piece, records are framed by their
Content-Length, and every digest is verified.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.storage import partitions, stored
from logscope.llm.words import chunks
from logscope.session import fresh_folder

#: Bytes after which a task goes on in a new archive.
ARCHIVE_BYTES = 1_000_000_000
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def digest(data: bytes) -> str:
    """SHA-1 of ``data`` in base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archives(pages: DataFrame, key: str, url: str, body: str) -> DataFrame:
    """Write a record per row of ``pages``; returns ``archive`` (path) and ``records``.

    Null bodies are empty, null addresses are left out. Of rows with equal
    bodies, the one with the smallest key is the response. Archives lie in the
    shared folder; files of tasks that were lost are not listed.
    """
    payload = F.coalesce(F.col(body).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("body"))
    first = rows.groupBy(F.sha1("body").alias("sha1")).agg(F.min("key").alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    packed = rows.withColumn("sha1", F.sha1("body")).mapInArrow(
        _packer(date), f"key {dict(rows.dtypes)['key']}, url string, sha1 string, bytes long, member binary"
    )
    folder = fresh_folder(pages.sparkSession, "warc")
    return stored(packed.join(first, "sha1").mapInArrow(_writer(folder, date), "archive string, records long"))


def read_archives(archives: DataFrame, payload: bool = False) -> DataFrame:
    """All records of the archives at the paths in column ``archive``.

    Columns as in ``RECORD``, and with ``payload`` the stored payload too (null
    for revisits). Sizes and digests are those of the full payload. A record
    whose length or digest is wrong stops the job with an error naming it.
    """
    schema = RECORD + (", payload binary" if payload else "")
    spread = archives.select("archive").repartition(partitions(archives))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                with _files(path)[0].open_input_stream(_files(path)[1], compression=None) as stream:
                    yield from _batches(records(stream), payload)

    return spread.mapInArrow(run, schema)


def member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers), f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + pack.flush()


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    left = b""
    while True:
        left = left or stream.read(READ_BYTES)
        if not left:
            return
        unpack, data = zlib.decompressobj(31), bytearray()
        headers, begin, end = None, 0, None
        while not unpack.eof:
            data += unpack.decompress(left)
            left = unpack.unused_data if unpack.eof else stream.read(READ_BYTES)
            if not left and not unpack.eof:
                raise ValueError("archive ends inside a record")
            if headers is None and (begin := data.find(b"\r\n\r\n") + 4) > 3:
                lines = data[:begin].decode().split("\r\n")[1:-2]
                headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
                end = begin + int(headers["content-length"])
        if headers is None or data[end:] != b"\r\n\r\n":
            raise ValueError(f"record {headers and headers.get('warc-record-id')} is not as long as it says")
        yield headers, bytes(data[begin:end])


def _http(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def _headers(key: object, kind: str, date: str, url: str | None, payload_digest: str, block: bytes) -> list:
    named = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if key is None else key}>"), ("WARC-Date", date)]
    if url is not None:
        named.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    return [
        *named,
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{payload_digest}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
    ]


def _packer(date: str):
    """Every page as a finished response record, so that only compressed pages are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "body"):
                sizes, members = [], []
                for key, url, body, sha1 in zip(*(part.column(c).to_pylist() for c in ("key", "url", "body", "sha1"))):
                    data = body.encode()
                    block = _http(len(data)) + data
                    name = base64.b32encode(bytes.fromhex(sha1)).decode()
                    sizes.append(len(data))
                    members.append(member(_headers(key, "response", date, url, name, block), block))
                columns = [part.column("key"), part.column("url"), part.column("sha1"), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(members, pa.binary())], ["key", "url", "sha1", "bytes", "member"]
                )

    return run


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, out, count = [], None, 0
        for batch in batches:
            for r in batch.to_pylist():
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        written.append((path, count))
                    path, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    files, at = _files(path)
                    files.create_dir(at.rpartition("/")[0])
                    out = files.open_output_stream(at, compression=None)
                out.write(r["member"] if r["key"] == r["first"] else _revisit(r, date))
                count += 1
        if out is not None:
            out.close()
            written.append((path, count))
        paths, counts = zip(*written) if written else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["archive", "records"])

    return run


def _revisit(r: dict, date: str) -> bytes:
    """The headers that came with the payload, which is stored under ``first``."""
    block = _http(r["bytes"])
    headers = _headers(r["key"], "revisit", date, r["url"], base64.b32encode(bytes.fromhex(r["sha1"])).decode(), block)
    return member([*headers, ("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{r['first']}>")], block)


def _files(path: str):
    """The file system that holds ``path`` and the path within it. Hadoop's names of S3 folders are understood."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def _batches(found: Iterator[tuple[dict[str, str], bytes]], payload: bool) -> Iterator[pa.RecordBatch]:
    names = ["id", "record_type", "refers_to", "payload_bytes", "payload_digest", *["payload"] * payload]
    types = [pa.string()] * 3 + [pa.int64(), pa.string()] + [pa.binary()] * payload
    rows, held = [], 0
    for headers, block in found:
        row = _verified(headers, block)
        rows.append(row if payload else row[:-1])
        held += len(block) if payload else 0
        if len(rows) >= 10_000 or held > READ_BYTES << 8:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _verified(headers: dict[str, str], block: bytes) -> tuple:
    name = headers["warc-record-id"]
    http, _, body = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    expected = headers["warc-payload-digest"].removeprefix("sha1:")
    stored_here = headers["warc-type"] == "response"
    if headers["warc-block-digest"] != f"sha1:{digest(block)}" or stored_here and (digest(body), len(body)) != (expected, size):
        raise ValueError(f"record {name} does not match its digest")
    refers = headers.get("warc-refers-to")
    identity = lambda uri: uri.removeprefix("<urn:page:").removesuffix(">")
    return identity(name), headers["warc-type"], refers and identity(refers), size, expected, body if stored_here else None
