"""Write web pages as WARC records in ZIP packages, and read records back from such packages by range.

A package holds its records, each compressed by itself, in one stored member and an index in
another. The reader parses the package's central directory, in its ZIP64 form
where there is one, finds the two members, and reads ranges of records at the
places that the index names. Nothing is extracted, and large packages are read by many tasks.
"""

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixlens.llm.common import keep
from fixlens.session import work_path

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.cdx"

#: Bytes of records that one range read takes at least, unless the package ends before.
RANGE_BYTES = 8 << 20

_NO_ID = "-"


def record(page_id: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the record of page ``first``, which has the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
        payload = b""
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write (id, url, payload, first) rows, a package for each partition; return the paths.

    An attempt writes files of its own, and only those of finished tasks are returned, so a task can run again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, index, at = f"{uuid.uuid4().hex}.warc.zip", [], 0
        with store.open_output_stream(f"{root}/{path}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in chain([first], batches):
                    for row in zip(*batch.columns, strict=True):
                        data = gzip.compress(record(*(x.as_py() for x in row), date), 4, mtime=0)
                        member.write(data)
                        index.append(f"{at} {len(data)}\n")
                        at += len(data)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"]})

    return pages.mapInArrow(run, "path string")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Stored members of a ZIP package with where their data begin and how long they are."""
    size = file.size()
    tail = file.read_at(min(size, 65_557 + 20), max(0, size - 65_557 - 20))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":  # ZIP64 locator
        count, length, start = struct.unpack_from("<32xQQQ", file.read_at(56, struct.unpack_from("<8xQ", tail, end - 20)[0]))
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, stored, full, names, extras, comments, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + names].decode()
        extra, at = directory[at + 46 + names:at + 46 + names + extras], at + 46 + names + extras + comments
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # the ZIP64 values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + width:]
        if method == 0:
            names, extras = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = (local + 30 + names + extras, stored)
    return found


def record_ranges(paths: DataFrame) -> DataFrame:
    """(path, start, lengths): neighbouring records of the packages, in groups of ``RANGE_BYTES`` or little more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    found = members(file)
                    (base, _), (start, length) = found[RECORDS], found[INDEX]
                    lines = [tuple(map(int, x.split())) for x in file.read_at(length, start).decode().splitlines()]
                rows, begin, lengths = [], 0, []
                for at, size in lines:
                    begin = begin if lengths else at
                    lengths.append(size)
                    if at + size - begin >= RANGE_BYTES:
                        rows, lengths = [*rows, (path, base + begin, lengths)], []
                rows += [(path, base + begin, lengths)] * bool(lengths)
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.list_(pa.int64())))], ["path", "start", "lengths"]
                )

    return paths.mapInArrow(run, "path string, start long, lengths array<long>")


def parse(data: bytes) -> tuple[str, str | None, str | None, str, int, str, bytes | None]:
    """id, url, type, id it refers to, payload's bytes and digest, and the payload of a response."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't have its length or digest")
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), length, digest, payload if kind == "response" else None


def read_packages(paths: DataFrame) -> DataFrame:
    """All records of the packages named in the column ``path``; payloads are checked against their digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    data, at, rows = file.read_at(sum(lengths), start), 0, []
                for length in lengths:
                    rows.append(parse(gzip.decompress(data[at:at + length])))
                    at += length
                text, number = pa.string(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (text, text, text, text, number, text, pa.binary()))],
                    ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"],
                )

    spread = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return record_ranges(paths).repartition(spread).mapInArrow(run, schema)


def archive_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least: int = 0, date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write pages to new packages in the shared work folder and return their records as read back.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest id is a response, and the others are
    revisits that refer to it. Returns id, url, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1, base32) and ``payload`` (null for revisits).

    A null page has no bytes. Rows without an id are revisits of a page with an id, if one is equal, and responses otherwise. Rows
    that repeat an id with its payload have the same type. A null url is left out. Other columns are ignored.
    """
    id_type = pages.schema[id_col].dataType.simpleString()
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    equal = pages.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    again = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    joined = pages.join(equal.where("rows > 1").select("digest", "first"), "digest", "left")
    rows = joined.select(F.coalesce(F.col("id").cast("string"), F.lit(_NO_ID)), "url", "payload", again)
    folder = work_path(pages.sparkSession, "corpus", f"warc-{uuid.uuid4().hex}")
    records = read_packages(keep(write_packages(rows, folder, date), "warc-paths"))
    as_id = lambda name: F.when(F.col(name) != _NO_ID, F.col(name)).cast(id_type)
    return records.select(
        as_id("page").alias(id_col), F.col("url").alias(url_col), "record_type", as_id("refers_to").alias("refers_to"),
        "payload_bytes", "payload_digest", "payload",
    )
