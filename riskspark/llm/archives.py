"""Web pages in WARC archives, each record a gzip member of its own.

Of pages with the same content one is stored in full, as a response; the others are
revisit records that refer to it. Archives are read from front to back in small pieces:
a record's length frames it, and its digests are checked on the way. An archive counts
once the manifest lists it, so lost or repeated tasks leave unused files at most.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.tables import joined_facts, new_folder, partitions, read_table

ARCHIVE_BYTES = 1 << 30  # an archive that reaches it is closed, and the next one begun
PIECE_BYTES = 1 << 20
ROWS_BYTES = 16 << 20  # of payloads handed on at once
END = b"\r\n\r\n"
COPY_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(state: hashlib._Hash) -> str:
    return base64.b32encode(state.digest()).decode()


def _member(fields: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    head = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + END, compresslevel=6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None,
                date: str) -> bytes:
    """The record of a page: a response, or a revisit of ``response_id``'s. A revisit keeps
    the HTTP header, and with it the payload's length."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{_digest(hashlib.sha1(payload))}"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if response_id is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": COPY_PROFILE,
                   "WARC-Refers-To": f"<urn:page:{response_id}>"}
    return _member(fields | {"WARC-Block-Digest": f"sha1:{_digest(hashlib.sha1(block))}"}, block)


class PageRecord(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


class _Members:
    """The text of one gzip member after the other, decompressed piece by piece."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._packed = stream, b""

    def begin(self) -> bool:
        """Turn to the next member; False at the end of the file."""
        self._packed = self._packed or self._stream.read(PIECE_BYTES)
        self._inflate, self._text = zlib.decompressobj(31), b""
        return bool(self._packed)

    def _piece(self) -> bytes:
        while not self._inflate.eof:
            text = self._inflate.decompress(self._packed, PIECE_BYTES)
            self._packed = self._inflate.unconsumed_tail or self._inflate.unused_data
            if text:
                return text
            if not self._packed and not self._inflate.eof:
                self._packed = self._stream.read(PIECE_BYTES)
                if not self._packed:
                    break
        raise ValueError("a record is shorter than it says")

    def head(self) -> bytes:
        """What stands before the next empty line."""
        at, seen = -1, 0
        while (at := self._text.find(END, max(seen - 3, 0))) < 0:
            seen = len(self._text)
            self._text += self._piece()
        found, self._text = self._text[:at], self._text[at + len(END):]
        return found

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes."""
        while size:
            self._text = self._text or self._piece()
            piece, self._text = self._text[:size], self._text[size:]
            size -= len(piece)
            yield piece

    def end(self) -> None:
        """Check that the member ends here."""
        if b"".join(self.pieces(len(END))) != END or self._text:
            raise ValueError("a record is longer than it says")
        while not self._inflate.eof:  # its checksum may be still to come
            self._packed = self._packed or self._stream.read(PIECE_BYTES)
            if not self._packed or self._inflate.decompress(self._packed, 1):
                raise ValueError("a record doesn't end where it says")
            self._packed = self._inflate.unconsumed_tail or self._inflate.unused_data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream: BinaryIO, with_payload: bool = False) -> Iterator[PageRecord]:
    """The page records of an archive, in order; other records are passed over. Raises
    ``ValueError`` where a length or digest is wrong."""
    members = _Members(stream)
    while members.begin():
        head = members.head()
        if not head.startswith(b"WARC/"):
            raise ValueError("no WARC record")
        fields = _fields(head)
        left, kind = int(fields["content-length"]), fields["warc-type"]
        block, payload, parts, http = hashlib.sha1(), hashlib.sha1(), [], {}
        if kind in ("response", "revisit"):
            head = members.head() + END
            http = _fields(head)
            block.update(head)
            left -= len(head)
        size = left
        for piece in members.pieces(left):
            block.update(piece)
            payload.update(piece)
            if with_payload:
                parts.append(piece)
        members.end()
        if fields.get("warc-block-digest", f"sha1:{_digest(block)}") != f"sha1:{_digest(block)}":
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        if not http:
            continue
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and digest != _digest(payload):
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        yield PageRecord(
            _page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), kind,
            size if kind == "response" else int(http["content-length"]), digest,
            _page_id(fields.get("warc-refers-to")),
            b"".join(parts) if with_payload and kind == "response" else None)


class _Archive:
    """An archive in the making, under a name of its own."""

    def __init__(self, folder: str, date: str) -> None:
        self.path = f"{folder}/pages-{os.urandom(8).hex()}.warc.gz"
        files, path = pyarrow.fs.FileSystem.from_uri(self.path)
        self._out = files.open_output_stream(path, compression=None)
        self.bytes = self.records = 0
        self.add(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:archive:{os.path.basename(path)}>",
                          "WARC-Date": date, "Content-Type": "application/warc-fields"},
                         b"format: WARC File Format 1.1\r\n"))
        self.records = 0

    def add(self, member: bytes) -> None:
        self._out.write(member)
        self.bytes += len(member)
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self._out.close()
        return pa.record_batch([[self.path], [self.records], [self.bytes]], ["file", "records", "bytes"])


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write a record for every page to archives in a new shared folder, and return the
    manifest: each archive's file, page records and bytes.

    Needs page_id, url and html; a null html is an empty page, and white space in an address
    is escaped. Among pages of equal content the one with the largest page_id becomes the
    response; repeated rows of that page are responses too. A page without an id counts as
    the smallest. An empty table has no archives."""
    spark = pages.sparkSession
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    copied = (rows.groupBy("content").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = joined_facts(rows, copied, "content", "page_id").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for page_id, url, payload, response in zip(*batch.columns):
                archive = archive or _Archive(folder, written)
                archive.add(page_record(page_id.as_py(), url.as_py(), payload.as_py(), response.as_py(), written))
                if archive.bytes >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    manifest = rows.mapInArrow(write, "file string, records long, bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, with_html: bool = False) -> DataFrame:
    """Every page record of the archives: page_id, url, the length and SHA-1 digest of the
    whole payload, record_type and, for a revisit, the page_id of its response. ``with_html``
    adds the content of responses."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64()}
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
    if with_html:
        schema += ", html string"

    def batch_of(rows: list[PageRecord]) -> pa.RecordBatch:
        columns = {name: pa.array([getattr(r, name) for r in rows], kind) for name, kind in kinds.items()}
        if with_html:
            columns["html"] = pa.array([r.payload for r in rows], pa.binary()).cast(pa.string())
        return pa.record_batch(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            files, path = pyarrow.fs.FileSystem.from_uri(file)
            rows, size = [], 0
            with files.open_input_stream(path, compression=None) as stream:
                for row in read_records(stream, with_html):
                    rows.append(row)
                    size += 200 + len(row.payload or b"")
                    if size > ROWS_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)

    return (manifest.select("file").repartition(partitions(manifest.sparkSession), "file")
            .mapInArrow(read, schema))


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    manifest = write_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, "archives"))
    return read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
