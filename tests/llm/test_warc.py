"""Archives of web pages: every record comes back, and the files follow the WARC format."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest
from pyspark.errors import PySparkException

from riskframe.llm import warc

PAGES = "page_id long, url string, html string, head string, payload string"
ROWS = [
    (4, "http://a.example/x", "<p>same</p>", "h", "p"), (2, "http://b.example/\r\nForged: yes", "<p>same</p>", "h", "p"),
    (9, None, "<p>same</p>", None, None), (1, "http://c.example/", "WARC/1.1\r\n\r\nÄ", None, None), (5, "u", None, None, None),
    (6, "u", "", None, None), (7, "u", "x" * 2_000_000, None, None), (7, "u", "x" * 2_000_000, None, None), (None, "u", "<p>same</p>", None, None),
]


def expected(rows, least=0):
    found = []
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        first = min((j for j, _, h, *_ in rows if (h or "") == (html or "") and j is not None), default=None)
        revisit = i != first and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found.append((i, len(data), digest, "revisit" if revisit else "response", first if revisit else None))
    return sorted(found, key=str)


def test_records_come_back(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, PAGES)
    got = warc.page_records(pages, str(tmp_path / "archive"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(ROWS)
    stored = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    assert stored.count() == len({r[2] or "" for r in ROWS})


def test_short_payloads_are_all_responses(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(ROWS, PAGES), path, least_revisit=12)
    kinds = {(r.record_id, r.record_type) for r in warc.read_archive(spark, path).collect()}
    assert kinds == {(f"urn:x-page:{'' if i is None else i}", kind) for i, _, _, kind, _ in expected(ROWS, 12)}


def parsed(data: bytes):
    """The records of a WARC file, found by their lengths alone."""
    at = 0
    while at < len(data):
        head, _, _ = data[at:].partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        start = at + len(head) + 4
        end = start + int(fields[b"Content-Length"])
        assert data[at : at + 10] == b"WARC/1.1\r\n" and data[end : end + 4] == b"\r\n\r\n"
        yield fields, data[start:end].partition(b"\r\n\r\n")[2]
        at = end + 4


def test_warc_files(spark, tmp_path):
    rows = [r for r in ROWS if r[0] is not None]
    warc.write_archive(spark.createDataFrame(rows, PAGES), str(tmp_path / "archive"))
    records = warc.read_archive(spark, str(tmp_path / "archive"))
    warc.write_warc_files(records, str(tmp_path / "files"))
    found = [r for name in glob.glob(str(tmp_path / "files" / "part-*")) for r in parsed(open(name, "rb").read())]
    html = {i: (h or "").encode() for i, _, h, *_ in rows}
    assert len(found) == len(rows)
    for fields, payload in found:
        page = int(fields[b"WARC-Record-ID"][len("<urn:x-page:") : -1])
        assert b"Forged" not in fields
        assert payload == (b"" if fields[b"WARC-Type"] == b"revisit" else html[page])


def test_damaged_payload_stops_the_query(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(ROWS[:3], PAGES), path)
    bad = spark.read.parquet(f"{path}/payloads").selectExpr("payload_sha256", "cast('other' AS binary) AS payload").collect()
    spark.createDataFrame(bad, "payload_sha256 string, payload binary").write.mode("overwrite").parquet(f"{path}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        warc.read_archive(spark, path).collect()


def test_no_pages(spark, tmp_path):
    assert warc.page_records(spark.createDataFrame([], PAGES), str(tmp_path / "archive")).collect() == []
