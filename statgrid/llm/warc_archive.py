"""Web pages as WARC records inside ZIP packages, read in place.

A package holds an archive of records, each compressed alone, and an index of
their places.  Both are stored in the ZIP file as they are, so a reader that
knows where the archive begins reads any record by its byte range: nothing is
extracted.  The places come from the ZIP directory, in its 64-bit form too.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statgrid.llm import files
from statgrid.llm.tasks import saved, slices
from statgrid.session import fresh_subdir
from statgrid.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: A package is closed when it holds so many bytes; a reader takes ranges of up to so many.
PACKAGE_BYTES, RANGE_BYTES = 64 << 20, 8 << 20
#: Payloads of at least so many bytes are stored once.
LEAST_REVISIT = 1000


class Member(NamedTuple):
    """A member's name, compression method (0: stored), size, and where its local header begins."""

    name: str
    method: int
    size: int
    header: int


def read_directory(source: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP file from its central directory, which may use 64-bit fields."""
    length = source.size()
    tail_at = max(0, length - 65_557)  # the end record and the longest comment
    tail = source.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, size, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        entries, size, at = struct.unpack("<QQQ", source.read_at(24, end64 + 32))
    directory, members, place = source.read_at(size, at), [], 0
    for _ in range(entries):
        if directory[place : place + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, whole, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, place + 20)
        (header,) = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46 : place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        members.append(Member(name, method, packed, header))
        place += 46 + name_size + extra_size + comment_size
    return members


def data_start(source: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin in the ZIP file."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed and can't be read in place")
    name_size, extra_size = struct.unpack("<HH", source.read_at(4, member.header + 26))
    return member.header + 30 + name_size + extra_size


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One WARC record, compressed; a revisit has the response's HTTP header without its body."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest: sha1:" + base64.b32encode(digest).decode(),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    press = zlib.compressobj(3, wbits=31)
    return press.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + press.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields, those of its HTTP header included under ``http-`` names, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields |= {f"http-{k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
    return fields, payload


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) as packages; returns their paths, written too."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None

        def close() -> pa.RecordBatch:
            archive.close()
            package.writestr(INDEX, index.getvalue())
            package.close()
            out.close()
            return pa.record_batch([pa.array([path])], ["package"])

        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                if package is None:
                    path, out = files.create(folder, ".zip")
                    package, index, written = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED), io.StringIO(), 0
                    archive = package.open(ARCHIVE, "w", force_zip64=True)
                payload = (row["html"] or "").encode()
                data = record(row["page_id"], row["url"], payload, hashlib.sha1(payload).digest(), row["refers_to"])
                archive.write(data)
                index.write(f"{written} {len(data)}\n")
                written += len(data)
                if written >= PACKAGE_BYTES:
                    yield close()
                    package = None
        if package is not None:
            yield close()

    return saved(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "package string"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """Read the records of all packages: one row each with its id, full payload size, digest and kind.

    The directory and index of each package give ranges of whole records, which
    are then read by any task.  A response's payload is held against its digest.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("package").to_pylist():
                with files.open_for_ranges(path) as source:
                    members = {m.name: m for m in read_directory(source)}
                    begin = data_start(source, members[ARCHIVE])
                    index = source.read_at(members[INDEX].size, data_start(source, members[INDEX])).decode()
                ranges: list[dict] = []
                for at, size in (map(int, line.split()) for line in index.splitlines()):
                    if not ranges or begin + at + size - ranges[-1]["start"] > RANGE_BYTES:
                        ranges.append({"package": path, "start": begin + at, "sizes": []})
                    ranges[-1]["sizes"].append(size)
                yield pa.RecordBatch.from_pylist(ranges, schema=pa.schema([("package", pa.string()), ("start", pa.int64()), ("sizes", pa.list_(pa.int64()))]))

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(digits) if (digits := urn[len("<urn:page:") : -1]) else None
        for batch in batches:
            for place in batch.to_pylist():
                with files.open_for_ranges(place["package"]) as source:
                    data = source.read_at(sum(place["sizes"]), place["start"])
                rows, at = [], 0
                for size in place["sizes"]:
                    fields, payload = parse_record(zlib.decompress(data[at : at + size], wbits=31))
                    at += size
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {place['package']}")
                    refers = fields.get("WARC-Refers-To")
                    rows.append((number(fields["WARC-Record-ID"]), int(fields["http-Content-Length"]), digest.hex(), fields["WARC-Type"], number(refers) if refers else None))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    ranges = packages.mapInArrow(find, "package string, start long, sizes array<long>")
    return ranges.repartition(F.col("package"), F.col("start")).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def with_revisits(pages: DataFrame) -> DataFrame:
    """Name for each page the one with the same payload that is stored: the largest id, or null for the page itself.

    Small payloads are always stored.  Null html is an empty payload.  Repeated
    rows of the stored page are all stored, and pages without an id too.
    """
    long = pages.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", F.sha1("html").alias("digest"))
    stored = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first != refers_to")
    again = long.join(stored.drop("first"), "digest").where("page_id != refers_to").select("page_id", "refers_to", "digest").distinct()
    rows = pages.select("page_id", "url", "html", F.when(F.octet_length("html") >= LEAST_REVISIT, F.sha1("html")).alias("digest"))
    return rows.join(again, ["page_id", "digest"], "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to packages in the shared folder and return what they hold."""
    pages = with_revisits(read_table(spark, data_dir, "pages"))
    return read_packages(write_packages(pages, fresh_subdir(spark, "pages")))
