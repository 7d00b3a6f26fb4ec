"""Web pages to WARC archives and back: Zstandard files of one frame for each record."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import saved, text_or_empty

# An archive ends after the record that takes it past so many bytes, before compression.
ARCHIVE_BYTES = 256 << 20
# An archive's dictionary is made of its first records, up to so many bytes.
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
# The skippable frame that holds the dictionary, and the start of a compressed frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI = "urn:page:"

RECORDS = (
    "archive string, frame long, record_type string, id string, refers_to string, url string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _uri(page_id: str | None) -> str:
    return f"<{_URI}{quote(page_id or '', safe='')}>"


def _page_id(uri: str | None) -> str | None:
    return unquote(uri.strip("<>").removeprefix(_URI)) or None if uri else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or, if ``refers_to`` is given, a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: {_uri(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        # Characters that would end the line or the address.
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Archive:
    """Writes one archive: its dictionary first, then a frame for each record."""

    def __init__(self, folder: str):
        store, root = _store(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.path = posixpath.join(folder, name)
        self.out = store.open_output_stream(posixpath.join(root, name), compression=None)
        self.compressor, self.waiting = None, []
        self.size = self.records = 0

    def add(self, data: bytes) -> None:
        self.size += len(data)
        self.records += 1
        if self.compressor:
            self.out.write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        if self.size >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        dictionary = None
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=200, d=8)
        except zstandard.ZstdError:
            # Too few or too equal records to learn from: the archive has no dictionary.
            pass
        if dictionary:
            content = dictionary.as_bytes()
            self.out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for data in self.waiting:
            self.out.write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> tuple[str, int]:
        if not self.compressor:
            self._start()
        self.out.close()
        return self.path, self.records


def revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """(id, digest, refers_to): the pages whose payload of ``least_bytes`` or more a page with a larger id has.

    Rows that repeat an identifier and a payload don't refer to each other.
    """
    html = text_or_empty(html_col)
    known = pages.where(F.octet_length(html) >= least_bytes).select(F.col(id_col).alias("id"), F.sha1(html).alias("digest"))
    # Written first, so that the join reads plain shuffles and payloads with very many copies are split.
    last = saved(
        known.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    return known.join(last, "digest").where("id is null or id < refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write every page as a record of an archive in ``folder``, which all executors share.

    Of pages with equal payloads the one with the largest identifier holds the payload as a
    response; the others are revisits that refer to it.  Payloads under ``least_bytes`` are
    always written.  Null payloads count as empty; repeated rows give repeated records.

    Returns one row (path, records) per archive.  Read those archives only: a task that was
    lost and run again leaves an archive behind that is not listed.
    """
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    same = revisits(pages, id_col, html_col, least_bytes).select(F.col("id").alias("same_id"), "digest", "refers_to")
    html = text_or_empty(html_col)
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("sha1")
    )
    # A hash join, so that the payloads aren't sorted.
    rows = rows.join(
        same.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("same_id")) & (F.col("sha1") == F.col("digest")), "left"
    ).select(F.col("id").cast("string"), "url", F.col("html").cast("binary"), F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, payload, refers_to = (value.as_py() for value in row)
                archive = archive or _Archive(folder)
                archive.add(record(page_id, url, payload, refers_to, date))
                if archive.size >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        paths, records = zip(*done, strict=True) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(records, pa.int64())], ["path", "records"])

    return saved(rows.mapInArrow(write, "path string, records long"))


def _exactly(source: BinaryIO, size: int) -> bytes:
    data = source.read(size)
    if len(data) < size:
        raise ValueError("the archive ends early")
    return data


def frames(source: BinaryIO) -> Iterator[bytes]:
    """What each frame of an archive holds, one after the other, in constant memory.

    The dictionary, plain or itself compressed, is read from a leading skippable frame.
    """
    dictionary, data = None, source.read(8)
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        content = _exactly(source, struct.unpack("<I", data[4:])[0])
        if content[:4] == struct.pack("<I", FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(READ_BYTES)
            if not data:
                raise ValueError("the archive ends within a frame")
        data = frame.unused_data
        yield b"".join(parts)


def _headers(text: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = text.decode("utf-8", "replace").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("a header line has no colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def _length(headers: dict[str, str], of: str) -> int:
    value = headers.get("content-length", "")
    if not value.isdecimal():
        raise ValueError(f"the {of} has no valid length")
    return int(value)


def parse_record(data: bytes) -> dict[str, object]:
    """The fields of one response or revisit record, after checking headers, lengths and digest."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    if not blank or not version.startswith("WARC/1."):
        raise ValueError("the frame holds no WARC record")
    missing = {"warc-type", "warc-record-id", "warc-date"} - headers.keys()
    if missing:
        raise ValueError(f"the record has no {min(missing)}")
    size = _length(headers, "record")
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("the record's length is wrong")
    kind, refers_to = headers["warc-type"], headers.get("warc-refers-to")
    if kind not in ("response", "revisit") or (kind == "revisit") != (refers_to is not None):
        raise ValueError("the record is no response and no revisit that refers to one")
    http, blank, payload = rest[:size].partition(b"\r\n\r\n")
    length = _length(_headers(http)[1], "payload")
    if not blank or len(payload) != (length if kind == "response" else 0):
        raise ValueError("the payload's length is wrong")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and digest != payload_digest(payload):
        raise ValueError("the payload's digest is wrong")
    return {
        "record_type": kind,
        "id": _page_id(headers["warc-record-id"]),
        "refers_to": _page_id(refers_to),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def read_archives(archives: DataFrame, path_col: str = "path", with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``archives`` lists, one task reading one archive at a time.

    Returns rows (archive, frame, record_type, id, refers_to, url, payload_bytes,
    payload_digest, payload, problem).  ``payload_bytes`` and ``payload_digest`` describe the
    full payload, which a revisit doesn't carry.  A record that is not valid has only
    archive, frame and ``problem``; where the compressed data are damaged, such a row ends the archive.
    """
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                        for f in RECORDS.split(", ")])

    def records(path: str) -> Iterator[dict[str, object]]:
        store, place = _store(path)
        number = 0
        with store.open_input_stream(place, compression=None) as source:
            found = frames(source)
            while True:
                row = {"archive": path, "frame": number}
                try:
                    data = next(found, None)
                except (ValueError, zstandard.ZstdError) as error:
                    yield row | {"problem": str(error)}
                    return
                if data is None:
                    return
                try:
                    row |= parse_record(data)
                except ValueError as error:
                    row["problem"] = str(error)
                if not with_payload:
                    row.pop("payload", None)
                yield row
                number += 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in records(path):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select(path_col).mapInArrow(read, RECORDS)
