"""Web archives: exact round trips, and the directory reader against Python's own ZIP writer."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zipfile

import pyarrow as pa
import pytest

from ledgerline.llm import queries, web_archive

# Made-up pages: copies, empty and null payloads, line ends inside payloads, odd addresses.
PAGES = [
    (1, "http://a.example/x", "<p>same</p>"),
    (2, "http://b.example/", "<p>same</p>"),
    (9, "https://c.example/?q=1#top", "<p>same</p>"),
    (4, None, None),
    (5, "http://a b.example/é\r\nX-Bad: 1", ""),
    (6, "no address", "\r\n\r\nWARC/1.1\r\n\r\n \U0001f600 \x00"),
    (7, "http://[odd", "x" * 300_000),
]


def _digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_as_written(spark, tmp_path):
    spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, refers_to string").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    found = {row.page_id: tuple(row)[1:] for row in queries.archived_pages(spark, str(tmp_path)).collect()}
    last = {html or "": max(i for i, _, other in PAGES if (other or "") == (html or "")) for _, _, html in PAGES}
    expected = {}
    for page_id, _, html in PAGES:
        copy = page_id != last[html or ""]
        expected[page_id] = (len((html or "").encode()), _digest(html), "revisit" if copy else "response", last[html or ""] if copy else None)
    assert found == expected


def test_small_archives_and_ranges_hold_every_payload(spark, tmp_path):
    rows = [(n, f"http://site.example/{n}", f"page {n} " * (n % 50), None) for n in range(400)] + [(None, None, "lost id", None), (3, None, "again", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to long")
    archives = web_archive.write_archives(pages, str(tmp_path / "out"), "2024-01-02T03:04:05Z", archive_bytes=3000)
    assert archives.count() > 10
    records = web_archive.read_archives(archives, range_bytes=500).collect()
    assert sorted(record.payload.decode() for record in records) == sorted(html for _, _, html, _ in rows)
    assert {record.captured for record in records} == {"2024-01-02T03:04:05Z"}


def test_only_payloads_of_some_size_are_revisited(spark):
    pages = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc"), (4, "abc"), (None, "abc")], "page_id long, html string")
    found = web_archive.find_revisits(pages, least_bytes=3).collect()
    assert sorted(((row.page_id or 0), row.refers_to) for row in found) == [(0, None), (1, None), (2, None), (3, 4), (4, None), (4, None)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_foreign_archives(tmp_path, monkeypatch, wide):
    if wide:  # Makes the writer use the 64-bit records that it otherwise keeps for archives over 4 GB.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    record = web_archive._record(8, "http://a.example/", "<p>text</p>", None, "2024-01-01T00:00:00Z")[0]
    stored = {"notes.txt": b"n" * 100, "archive/crawl.warc.gz": gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n") + gzip.compress(record)}
    path = tmp_path / "foreign.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for name, data in stored.items():
            archive.writestr(name, data)
        archive.writestr("packed.txt", "p" * 500, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment with PK\x05\x06 inside, long enough for a false directory"
    data = path.read_bytes()
    assert (b"PK\x06\x06" in data) == wide
    with pa.OSFile(str(path)) as file:
        assert {m.name: data[m.start : m.start + m.length] for m in web_archive.members(file)} == stored
    ranges = list(web_archive.record_ranges(str(path), 1 << 20))
    assert len(ranges) == 1
    with pa.OSFile(str(path)) as file:
        rows = [web_archive.parse_record(part) for part in web_archive._unpacked(file, *ranges[0][1:])]
    assert rows[0] is None and rows[1][0] == "urn:x-page:8" and rows[1][-1] == b"<p>text</p>"


def test_other_files_are_refused(tmp_path):
    path = tmp_path / "plain.txt"
    path.write_bytes(b"no archive")
    with pa.OSFile(str(path)) as file, pytest.raises(ValueError):
        web_archive.members(file)
