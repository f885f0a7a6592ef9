"""WARC archives of web pages: a writer, and a reader that gets past damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.files import filesystem, new_file
from tenantlake.llm.storage import cores, written
from tenantlake.session import run_dir

VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"  # how a gzip member starts
CHUNK = 1 << 20
FILE_BYTES = 256 << 20  # an archive is closed once it is that large
FOUND = (
    "path string, offset long, length long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary"
)


# Writing


def with_revisits(pages: DataFrame, id: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: for a payload of at least ``least_bytes`` that
    a page with a larger id has as well, the largest such id; else null. Rows
    with a null id refer to nothing."""
    key = F.struct(F.col(id).alias("id"), F.sha1(payload).alias("digest"))
    narrow = pages.select(key.alias("key"), F.octet_length(payload).alias("n")).where(F.col("n") >= least_bytes)
    largest = narrow.groupBy("key.digest").agg(F.max("key.id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        narrow.withColumn("digest", F.col("key.digest")).join(largest.drop("n"), "digest")
        .where("key.id < refers_to").select("key", "refers_to").distinct()
    )
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), key.alias("key"))
    return rows.join(revisits, "key", "left").select("row.*", "refers_to")


def write_archives(pages: DataFrame, id: str, url: str, payload: str, refers_to: str, folder: str) -> DataFrame:
    """Writes one record for each row, each a gzip member of its own, and returns
    the archives' ``path`` and ``n_records``.

    A row with ``refers_to`` becomes a revisit without payload, any other a
    response. A null payload is written as an empty one. The returned table
    is already written, so each record is in exactly one listed archive.
    """
    rows = pages.select(F.col(id).cast("string").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
                        F.col(refers_to).cast("string").alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, n, size = None, None, 0, 0
        for batch in batches:
            for columns in zip(*[batch[c] for c in ("id", "url", "payload", "refers_to")], strict=True):
                if out is None:
                    uri, system, path = new_file(folder, ".warc.gz")
                    out, n, size = system.open_output_stream(path, compression=None), 0, 0
                data = _member(*[c.as_py() for c in columns], date)
                out.write(data)
                n, size = n + 1, size + len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [uri], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri], "n_records": [n]})

    return written(rows.mapInArrow(write, "path string, n_records long"), "warc-archives")


def _uri(id: str | None) -> str:
    return f"<urn:page:{id}>" if id is not None else "<urn:page>"


def record(id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _uri(id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
        "WARC-Refers-To": None if refers_to is None else _uri(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest}", "Payload-Length": str(len(payload)), "Content-Type": "text/html",
        "Content-Length": str(len(payload) if refers_to is None else 0),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()
    return VERSION + head + b"\r\n" + (payload if refers_to is None else b"") + b"\r\n\r\n"


def _member(id, url, payload, refers_to, date) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(record(id, url, payload, refers_to, date)) + pack.flush()


# Reading


def read_archives(archives: DataFrame, path: str = "path", payloads: bool = True) -> DataFrame:
    """Records of the archives whose ``path`` the table lists, and the gaps.

    Archives may be plain or consist of gzip members. A record counts when its
    version line, header, length, closing blank lines and payload digest are
    right. After anything else the reader looks for the next gzip member or
    version line at which a whole record starts, and goes on from there; the
    bytes passed over are a row with ``offset``, ``length`` and the
    ``problem``, and no record fields. ``record_id`` and ``refers_to`` are
    without the angle brackets, ``payload_digest`` is in hexadecimal. With
    ``payloads`` false, payloads are checked but not returned.
    """
    paths = archives.select(F.col(path).alias("path")).repartition(cores(archives.sparkSession) * 4)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (x.split() for x in FOUND.split(", "))
        ])
        for batch in batches:
            for uri in batch["path"].to_pylist():
                system, file = filesystem(uri)
                rows, size = [], 0
                with system.open_input_file(file) as source:
                    for row in salvage(lambda at, n, s=source: s.read_at(n, at), source.size()):
                        if not payloads:
                            row["payload"] = None
                        rows.append(row | {"path": uri})
                        size += len(row.get("payload") or b"") + 500
                        if size > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.mapInArrow(read, FOUND)


def salvage(read: Callable[[int, int], bytes], size: int) -> Iterator[dict]:
    """Records and gaps, in order, of an archive of ``size`` bytes; ``read`` takes
    an offset and a number of bytes. Holds one record at a time."""
    at, lost, problem = 0, None, None
    while at < size:
        try:
            row, end = _record_at(read, at, size)
        except (ValueError, zlib.error) as error:
            if lost is None:
                lost, problem = at, str(error)
            at = _next_start(read, at + 1, size)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "problem": problem}
            lost = None
        yield row | {"offset": at, "length": end - at}
        at = end
    if lost is not None:
        yield {"offset": lost, "length": size - lost, "problem": problem}


def _next_start(read: Callable[[int, int], bytes], at: int, size: int) -> int:
    """The next place from ``at`` on where a gzip member or a version line may start."""
    while at < size:
        data = read(at, CHUNK)
        if found := re.search(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n", data):
            return at + found.start()
        at += max(1, len(data) - 9) if at + len(data) < size else len(data)
    return size


def _record_at(read: Callable[[int, int], bytes], at: int, size: int) -> tuple[dict, int]:
    start = read(at, len(VERSION))
    if start.startswith(MEMBER):
        unpack, parts, end = zlib.decompressobj(31), [], at
        while not unpack.eof:
            data = read(end, CHUNK if parts else 1 << 14)
            if not data:
                raise ValueError("gzip member is cut off")
            parts.append(unpack.decompress(data))
            end += len(data) - len(unpack.unused_data)
        whole = b"".join(parts)
        row, length = _parsed(lambda a, n: whole[a : a + n], len(whole), len(whole))
        if length != len(whole):
            raise ValueError("more than a record in a gzip member")
        return row, end
    if not start.startswith(b"WARC/1."):
        raise ValueError("no gzip member or version line")
    row, length = _parsed(lambda a, n: read(at + a, n), size - at)
    return row, at + length


def _parsed(read: Callable[[int, int], bytes], size: int, longest: int = CHUNK) -> tuple[dict, int]:
    """The record at the start of ``size`` bytes and its length. A header of more
    than about ``longest`` bytes counts as damaged: without gzip members, nothing
    else ends the search for its end."""
    head = b""
    while b"\r\n\r\n" not in head:
        more = read(len(head), max(1 << 12, len(head)))
        if not more or len(head) > longest:
            raise ValueError("header does not end")
        head += more
    head = head[: head.index(b"\r\n\r\n")]
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start, n = len(head) + 4, int(fields["content-length"])
    if start + n + 4 > size:
        raise ValueError("record is cut off")
    payload = read(start, n)
    if read(start + n, 4) != b"\r\n\r\n":
        raise ValueError("content length is wrong")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if digest.startswith("sha1:"):
        digest = base64.b32decode(digest[5:]).hex()
        if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError("payload digest is wrong")
    length = fields.get("payload-length", "")
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(length) if length.isdecimal() else n, "payload_digest": digest or None,
        "payload": None if kind == "revisit" else payload,
    }, start + n + 4


def archive_pages(pages: DataFrame, id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes ``pages`` to new archives in the session's shared folder, repeated
    payloads as revisits; returns the archives, see ``write_archives``."""
    folder = run_dir(pages.sparkSession, "warc")
    return write_archives(with_revisits(pages, id, payload), id, url, payload, "refers_to", folder)
