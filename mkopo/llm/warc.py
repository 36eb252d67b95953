"""Web archives: WARC files packaged in ZIP, written and read on Spark.

An archive is a ZIP file with stored (uncompressed) members: ``archive/data.warc.gz``,
in which each record is a gzip stream of its own, and ``indexes/index.cdxj``,
one JSON line per record with its place in the WARC file.  Repeated payloads
are written once; later records revisit the first.

The reader parses the ZIP's end record, its ZIP64 forms and the central
directory, finds where members start, and reads single records by byte range,
so nothing is ever unpacked as a whole.

Archives go to any folder that all executors share, by its URI or path.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.session import materialize

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: neighbouring records read together
RECORDS_AT_ONCE = 200
#: records that one task reads, unless that would take more than MOST_TASKS
RECORDS_PER_TASK, MOST_TASKS = 10_000, 20_000


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI such as ``s3://`` or ``file:/``, or a local path."""
    if re.match(r"file:/(?!/)", uri):
        uri = uri.replace("file:/", "file:///", 1)
    return fs.FileSystem.from_uri(uri)


def plan_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """Decide which pages are stored in full and which revisit an equal one.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Of equal payloads of at least ``least`` bytes, the page with the smallest
    page_id is the ``response``.  A null page is an empty payload.  Rows that
    repeat the first page's id are responses as well.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    first = digests.filter(F.col("bytes") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = digests.join(first.select("digest", "first"), "digest").filter("page_id != first").select("page_id", "first").distinct()
    return pages.select("page_id", "url", payload.alias("html")).join(later, "page_id", "left").select("page_id", "url", "html", F.col("first").alias("refers_to"))


def record(page_id: int, url: str | None, page: str, refers_to: int | None) -> tuple[bytes, dict]:
    """One WARC record and what the index says of it."""
    payload = page.encode("utf-8", "surrogatepass")
    digest = f"sha256:{sha256(payload).hexdigest()}"
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    # a URL may hold anything; line ends would break the header
    uri = re.sub(r"[\r\n]+", " ", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if pd.isna(page_id) else int(page_id)}>",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", {"url": uri, "digest": digest, "type": kind}


def gzip_stream(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition of planned pages; returns ``path`` and ``records`` of each.

    Only archives in the returned table count: a task that is run again writes a
    new file, and what a lost one left behind is not listed.  Empty partitions
    write nothing.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target = index = None
        for batch in batches:
            for page_id, url, page, refers_to in batch.itertuples(index=False):
                if target is None:
                    system, base = open_folder(folder)
                    system.create_dir(base, recursive=True)
                    path = f"{base}/{uuid.uuid4().hex}.wacz"
                    target = zipfile.ZipFile(system.open_output_stream(path), "w", zipfile.ZIP_STORED)
                    data = target.open(DATA, "w", force_zip64=True)
                    index, offset = [], 0
                packed_record, entry = record(page_id, url, page, None if pd.isna(refers_to) else int(refers_to))
                packed = gzip_stream(packed_record)
                data.write(packed)
                index.append(json.dumps(entry | {"offset": offset, "length": len(packed)}))
                offset += len(packed)
        if target is not None:
            data.close()
            target.writestr(INDEX, "\n".join(index).encode("utf-8", "surrogatepass"))
            stream = target.fp
            target.close()
            stream.close()
            yield pd.DataFrame({"path": [path], "records": [len(index)]})

    # written once, so that no later step writes the archives again
    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "path string, records long"), "archives")


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file start and how long they are."""
    tail_size = min(size, 65_557)
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if entries == 0xFFFF or 0xFFFFFFFF in (length, start):
        file.seek(size - tail_size + at - 20)
        mark, _, end64, _ = struct.unpack("<4sIQI", file.read(20))
        if mark != b"PK\6\7":
            raise ValueError("a ZIP64 file without a locator")
        file.seek(end64 + 32)
        entries, length, start = struct.unpack("<QQQ", file.read(24))
    file.seek(start)
    directory, members, at = file.read(length), {}, 0
    for _ in range(entries):
        mark, method, packed, whole, name_size, extra_size, comment_size, place = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, at)
        if mark != b"PK\1\2":
            raise ValueError("a damaged ZIP directory")
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, only those of the numbers that do not fit above
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole, packed, place = (next(wide) if x == 0xFFFFFFFF else x for x in (whole, packed, place))
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed, so its parts cannot be read by range")
        file.seek(place + 26)
        members[name] = (place + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def parse_record(data: bytes) -> dict:
    """Headers and payload of one WARC record of a response or revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+): ?(.*?)\r?$", head.decode("utf-8", "surrogatepass"), re.MULTILINE))
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?mi)^Content-Length: (\d+)", http)[1])

    def page(name: str) -> int | None:
        found = re.search(r"-?\d+", fields.get(name, ""))
        return int(found[0]) if found else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": length,
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of the archives listed by ``path`` and number of ``records``, with its payload.

    A revisit has a null ``payload``; its digest and length are those of the
    page that it refers to.  A stored payload that does not match its digest
    fails the job.
    """

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch["path"]:
                with system.open_input_file(path) as file:
                    members = zip_members(file, file.size())
                    start, length = members[INDEX]
                    file.seek(start)
                    entries = [json.loads(line) for line in file.read(length).splitlines()]
                begin = members[DATA][0]
                for i in range(0, len(entries), RECORDS_AT_ONCE):
                    part = entries[i : i + RECORDS_AT_ONCE]
                    yield pd.DataFrame({"path": [path], "start": [begin + part[0]["offset"]], "sizes": [[e["length"] for e in part]]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start, sizes in batch.itertuples(index=False):
                rows = []
                with system.open_input_file(path) as file:
                    file.seek(start)
                    for size in sizes:
                        row = parse_record(zlib.decompress(file.read(int(size)), 31))
                        if row["payload"] is not None and sha256(row["payload"]).hexdigest() != row["payload_digest"]:
                            raise ValueError(f"page {row['page_id']} in {path} does not match its digest")
                        rows.append(row)
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    # byte ranges are tiny rows, which Spark would otherwise put into one task
    records = archives.agg(F.sum("records")).first()[0] or 0
    tasks = min(MOST_TASKS, 1 + records // RECORDS_PER_TASK)
    found = archives.select("path").repartition("path").mapInPandas(spans, "path string, start long, sizes array<long>")
    return found.repartition(tasks, "path", "start").mapInPandas(read, schema)
