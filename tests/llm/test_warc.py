"""Web archives: round trips, and archives laid out as other crawlers do."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from barwatch.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, first int"


def read_back(spark, path, **options):
    return warc.assemble_captures(warc.read_records(spark, path, **options)).collect()


def test_pages_come_back_and_later_copies_revisit_the_first(spark, tmp_path):
    copy, other = "<p>é" + "x" * 120, "<p>" + "y" * 96
    nested = "<pre>\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n\r\n</pre>"
    pages = [(7, "http://a.example/7", copy), (3, None, copy), (9, "no address\r\nX: 1", copy), (4, "http://a.example/4", other), (5, "", other)]
    pages += [(1, "http://b.example", None), (2, "http://b.example", ""), (6, "http://c.example", nested), (8, "http://c.example", "z" * 3_000_000)]
    path = str(tmp_path / "archives")
    rows = spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA).repartition(3)
    warc.write_archives(rows, path, datetime(2026, 1, 2, tzinfo=timezone.utc))
    got = {int(r.metadata.fields["page-id"]): r for r in read_back(spark, path)}
    assert got.keys() == set(range(1, 10))
    for page_id, url, html in pages:
        row, payload = got[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest, row.intact) == (len(payload), hashlib.sha256(payload).hexdigest(), True)
        again = page_id in (7, 9)
        assert (row.type, row.payload) == (("revisit", None) if again else ("response", payload))
        assert row.refers_to == (got[3].record_id if again else None)
        assert row.date == row.request.date == "2026-01-02T00:00:00Z"
    assert got[9].target_uri == "no address%0D%0AX: 1" and got[7].metadata.fields["same-payload-as-page"] == "3"


def test_repeated_rows_and_no_rows(spark, tmp_path):
    page = (1, "http://a.example", "x" * 200, None, None)
    for name, rows in (("two", [page, page]), ("none", [])):
        warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / name))
        assert [r.type for r in read_back(spark, str(tmp_path / name), with_payload=False)] == ["response"] * len(rows)


def record(kind: str, name: str, block: bytes, *more: str, content: str = "application/http") -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", f"Content-Type: {content}", f"Content-Length: {len(block)}", *more]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


@pytest.mark.parametrize("split", [False, True])
def test_transactions_linked_in_any_direction_and_across_files(spark, tmp_path, split):
    body = b"\x00\xff\r\nbinary"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    records = [
        record("warcinfo", "info", b"software: made up", content="application/warc-fields"),
        record("request", "q", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        record("response", "r", b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + body, "WARC-Concurrent-To: <urn:q>", f"WARC-Payload-Digest: sha1:{sha1}"),
        record("metadata", "m", b"fetchTimeMs: 12\r\n", "WARC-Concurrent-To: <urn:r>", content="application/warc-fields"),
        record("response", "alone", b"HTTP/1.1 404 No\r\n\r\n", "WARC-Payload-Digest: sha1:OTHER"),
    ]
    for i, data in enumerate(records if split else [b"".join(records)]):
        (tmp_path / f"{i}.warc.gz").write_bytes(data)
    linked, alone = sorted(read_back(spark, str(tmp_path)), key=lambda r: r.record_id, reverse=True)
    assert (linked.payload, linked.intact, linked.http_headers) == (body, True, {"server": "s"})
    assert (linked.request.fields, linked.metadata.fields) == ({"host": "a"}, {"fetchtimems": "12"})
    assert (alone.request, alone.metadata, alone.intact) == (None, None, False)


def test_a_record_cut_off_by_the_end_of_its_file_is_marked(spark, tmp_path):
    whole = gzip.decompress(record("response", "r", b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 50))
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(whole[:-30]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(whole))
    assert sorted((r.intact, r.payload_bytes) for r in read_back(spark, str(tmp_path))) == [(False, 24), (True, 50)]
