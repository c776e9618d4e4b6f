"""Web pages as WARC records inside ZIP archives, read back by ranges.

An archive is a ZIP file whose members are stored as they are: ``archive/``
holds WARC files of one gzip member per record, ``indexes/`` a line per record
with its place. A reader therefore needs only the ZIP directory at the end of
the file, the index, and the bytes of the records it wants. Nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

RECORD = (
    "record_id string, record_type string, uri string, captured string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)
WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
CHUNK = 1 << 20


# Writing ------------------------------------------------------------------

def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the largest ``page_id`` among pages with the same payload, null on that page itself.

    Payloads under ``least_bytes`` refer to nothing, and neither do pages without an
    id. If the largest id occurs twice, both rows are pages of their own. Only ids and digests are
    compared; payloads stay where they are until the small list of revisits is joined to them.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")))
    keyed = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).select("page_id", digest.alias("digest"))
    last = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = keyed.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.drop("refers_to").withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").drop("digest")


def _uri(url: str) -> str:
    """A header has room for one line without spaces; other characters are percent-encoded."""
    return re.sub(r"[^\x21-\x7e]", lambda c: "".join(f"%{byte:02X}" for byte in c[0].encode()), url)


def _index_key(uri: str) -> str:
    """The host's names from last to first, then the path, so that pages of a site stand together."""
    site = re.match(r"\w+://([^/?#]*)(.*)", uri)
    return ",".join(reversed(site[1].lower().split("."))) + ")" + (site[2] or "/") if site else uri or "-"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, captured: str) -> tuple[bytes, dict]:
    payload = (html or "").encode()
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": captured,
        "WARC-Target-URI": _uri(url) if url else None,
        "WARC-Payload-Digest": "sha1:" + _digest(payload),
        "WARC-Refers-To": None if refers_to is None else f"<{record_id(refers_to)}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n", fields


def record_id(page_id: int | None) -> str:
    """A page without an id gets a record id of its own."""
    return f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:x-page:{page_id}"


class _Archive:
    """One ZIP archive being written from front to back, as stores without random writes need it."""

    def __init__(self, folder: str):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        self.path, self.index, self.size = f"{folder}/{name}", [], 0
        self.file = store.open_output_stream(f"{root}/{name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.warc = self.zip.open(zipfile.ZipInfo(WARC), "w", force_zip64=True)

    def add(self, record: bytes, fields: dict) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        place = {"url": fields["WARC-Target-URI"], "digest": fields["WARC-Payload-Digest"], "filename": WARC.split("/")[1], "offset": self.size, "length": len(packed)}
        stamp = re.sub(r"\D", "", fields["WARC-Date"])[:14]
        self.index.append(f"{_index_key(fields['WARC-Target-URI'] or '')} {stamp} {json.dumps(place)}\n")
        self.warc.write(packed)
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.warc.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def write_archives(pages: DataFrame, folder: str, captured: str, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url``, ``html`` and ``refers_to``; returns ``path`` and ``records`` of each archive.

    A row with ``refers_to`` becomes a revisit without the payload. A null url is left
    out, a null html counts as empty; other columns are ignored. ``captured`` is the
    time of the crawl, such as 2024-06-30T12:00:00Z. ``folder`` must be open to all
    executors through a path or URI that Arrow's file systems know. A task that is
    repeated writes new archives; the returned list names only those of tasks that
    finished, so read nothing else.
    """
    datetime.strptime(captured, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for row in zip(*[batch[name] for name in ("page_id", "url", "html", "refers_to")]):
                archive = archive or _Archive(folder)
                archive.add(*_record(*[value.as_py() for value in row], captured))
                if archive.size >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_arrays([pa.array([path for path, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html", "cast(refers_to as long) refers_to")
    return materialize(rows.mapInArrow(write, "path string, records long"))


# Reading ------------------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """Where a stored member's bytes lie in its archive."""

    name: str
    start: int
    length: int


def _at(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) < length:
        raise ValueError(f"the archive ends before byte {start + length}")
    return data


def _wide(extra: bytes, fields: list[int]) -> list[int]:
    """Sizes and offsets that did not fit their 32 bits stand in the ZIP64 extra field, in the same order."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(values) if field == 0xFFFFFFFF else field for field in fields]
        extra = extra[4 + size :]
    return fields


def members(file: pa.NativeFile) -> list[Member]:
    """The stored members that the ZIP directory lists. A compressed member can't be read by ranges and is left out."""
    size = file.size()
    tail_start = max(0, size - 22 - 0xFFFF)
    tail = _at(file, tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    # The signature may occur by chance in the comment behind the record; the right one's comment ends the file.
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_start + end - 20
    if locator >= 0 and (found := _at(file, locator, 20)).startswith(b"PK\x06\x07"):
        count, length, start = struct.unpack_from("<QQQ", _at(file, struct.unpack_from("<Q", found, 8)[0], 56), 32)
    directory, at, listed = _at(file, start, length), 0, []
    for _ in range(count):
        method, packed, unpacked, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (offset,) = struct.unpack_from("<I", directory, at + 42)
        names = at + 46
        fields = directory[names + name : names + name + extra]
        unpacked, packed, offset = _wide(fields, [unpacked, packed, offset])
        if method == 0:
            # The member's own header can have extra fields of another length than the directory's.
            own = struct.unpack("<HH", _at(file, offset + 26, 4))
            listed.append(Member(directory[names : names + name].decode("utf-8", "replace"), offset + 30 + sum(own), packed))
        at = names + name + extra + comment
    return listed


def _open(path: str) -> pa.NativeFile:
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def record_ranges(path: str, range_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of an archive that hold whole records, each of about ``range_bytes``, from its indexes.

    A WARC member that no index mentions is one range.
    """
    with _open(path) as file:
        listed = members(file)
        places: dict[str, list[tuple[int, int]]] = {m.name.rsplit("/", 1)[-1]: [] for m in listed if m.name.endswith(".warc.gz")}
        for index in (m for m in listed if m.name.endswith(".cdxj")):
            for line in _at(file, index.start, index.length).splitlines():
                if b"{" in line:
                    entry = json.loads(line[line.index(b"{") :])
                    if entry.get("filename") in places:
                        places[entry["filename"]].append((int(entry["offset"]), int(entry["length"])))
        for member in listed:
            if not member.name.endswith(".warc.gz"):
                continue
            start = end = None
            for offset, length in sorted(set(places[member.name.rsplit("/", 1)[-1]])) or [(0, member.length)]:
                if start is not None and (offset != end or end - start >= range_bytes):
                    yield path, member.start + start, end - start
                    start = None
                start, end = offset if start is None else start, offset + length
            yield path, member.start + start, end - start


def _unpacked(file: pa.NativeFile, start: int, length: int) -> Iterator[bytes]:
    """The gzip members in a range of bytes, one at a time."""
    file.seek(start)
    left, data, unpacker, parts = length, b"", zlib.decompressobj(31), []
    while left or data:
        if not data:
            data = file.read(min(CHUNK, left))
            if not data:
                raise ValueError("the archive ends inside a record")
            left -= len(data)
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(record: bytes) -> tuple | None:
    """One record's values in the order of ``RECORD``; None for records that aren't captures of a page.

    A response's digest and size are those of the payload as read. A revisit
    has no payload; its digest and size are what its headers say.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    if kind == "response":
        digest, size = _digest(payload), len(payload)
    else:
        length = _fields(http).get("content-length")
        digest, size, payload = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, length and int(length), None
    return bare("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"), digest, size, bare("warc-refers-to"), payload


def read_archives(archives: DataFrame, range_bytes: int = 1 << 23, task_bytes: int = 1 << 25) -> DataFrame:
    """Every captured page in the archives that column ``path`` names, one row per record (columns as in ``RECORD``).

    Ranges of records are dealt to tasks of about ``task_bytes`` each, so that one large
    archive is read by many tasks. A task holds one record at a time, beside the rows it passes on.
    """

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = list(record_ranges(path, range_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))], ["path", "start", "length"])

    kind = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(type_, pa.string())) for name, type_ in (field.split() for field in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*[batch[name].to_pylist() for name in ("path", "start", "length")]):
                with _open(path) as file:
                    rows, held = [], 0
                    for record in _unpacked(file, start, length):
                        if row := parse_record(record):
                            rows.append(row)
                            held += len(record)
                        if held >= range_bytes:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kind.types)], schema=kind)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kind.types)], schema=kind)

    ranges = materialize(archives.select("path").mapInArrow(list_ranges, "path string, start long, length long"))
    # The rows are tiny, so adaptive execution would put them all into a few tasks; a number of our own prevents that.
    tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // task_bytes
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD)
