"""Pages written to WARC archives and read back. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io

import pyarrow.fs
import pytest

from riskspark.llm import archives, tables

SCHEMA = "page_id long, url string, html string, note string"
PAGES = [(1, "http://a.example/ x\r\ny", "<p>one</p>", None), (2, None, "<p>one</p>", "n"), (9, "http://b.example", "<p>one</p>", None),
         (3, "u", None, None), (4, "u", "", None), (5, "u", "é中🙂\r\n\r\n" * 3, None), (6, "u", "long " * 500_000, None),
         (7, "u", "twice", None), (7, "u", "twice", None), (None, "u", "<p>one</p>", None), (None, "u", "alone", None)]


def expected(rows):
    last = {}
    for page_id, _, html, _ in rows:
        html = html or ""
        last[html] = max(last.get(html, -1), -1 if page_id is None else page_id)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        response = last[html or ""]
        copy = response != (-1 if page_id is None else page_id)
        yield (page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
               "revisit" if copy else "response", response if copy else None)


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_archives_give_back_every_page(spark, monkeypatch, broadcast):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast)
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    manifest = archives.write_archives(pages, tables.new_folder(spark, "test"))
    rows = archives.read_archives(manifest, with_html=True).collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(expected(PAGES), key=str)
    assert {r.page_id: r.html for r in rows if r.record_type == "response"}[6] == "long " * 500_000
    assert {r.url for r in rows if r.page_id == 1} == {"http://a.example/%20x%0D%0Ay"}
    for file in (r.file for r in manifest.collect()):  # any gzip reader takes them
        files, path = pyarrow.fs.FileSystem.from_uri(file)
        with files.open_input_stream(path, compression=None) as stream:
            assert gzip.decompress(stream.read()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_no_pages_make_no_archives(spark):
    manifest = archives.write_archives(spark.createDataFrame([], SCHEMA), tables.new_folder(spark, "test"))
    assert manifest.count() == 0 and archives.read_archives(manifest).count() == 0


def test_archives_are_closed_at_their_size(spark, monkeypatch):
    pages = spark.range(20).selectExpr("id AS page_id", "'u' AS url", "repeat(sha1(string(id)), 50) AS html").coalesce(1)
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 2000)
    batches = archives.write_archives(pages, tables.new_folder(spark, "test"))
    assert sum(r.records for r in batches.collect()) == 20 == archives.read_archives(batches).count()


def page(payload=b"<p>text</p>"):
    return archives.page_record(1, "u", payload, None, "2025-01-01T00:00:00Z")


@pytest.mark.parametrize("damaged", [
    page()[:-9], page()[:40], gzip.compress(gzip.decompress(page()).replace(b"text", b"tex7")),
    gzip.compress(gzip.decompress(page()) + b"more"), gzip.compress(gzip.decompress(page())[:-6]), gzip.compress(b"x\r\n\r\n")])
def test_damaged_records_are_errors(damaged):
    with pytest.raises(ValueError):
        list(archives.read_records(io.BytesIO(page() + damaged)))


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_pieces_of_any_size_give_the_same_records(monkeypatch, size):
    monkeypatch.setattr(archives, "PIECE_BYTES", size)
    payloads = [b"", b"a", b"\r\n\r\n" * 40, bytes(range(256)) * 9]
    rows = list(archives.read_records(io.BytesIO(b"".join(map(page, payloads))), with_payload=True))
    assert [r.payload for r in rows] == payloads
