"""WARC archives: every page comes back, copies as revisits, and payloads survive byte for byte."""

from __future__ import annotations

import hashlib
import io
import random

import pytest

from cinder.llm import warc_files as wf


def test_archives_hold_every_page(spark, tmp_path):
    rng = random.Random(4)
    long = ["".join(rng.choices("ab<p>é ", k=rng.randrange(100, 5000))) for _ in range(40)]
    pages = [None, "", "short", "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "é" * 50, "é" * 50, "z" * 300_000]
    pages += long + long[:15] * 3
    rows = [(3 * i, None if i % 7 == 0 else f"http://a.example/{i}\r\nX: 1", h, "x") for i, h in enumerate(pages)]
    schema = "page_id BIGINT, url STRING, html STRING, payload STRING"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in wf.page_archives(spark, str(tmp_path)).collect()}
    first, expected = {}, {}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        known = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        expected[page_id] = (len(payload), hashlib.sha256(payload).hexdigest(),
                             "response" if known == page_id else "revisit", None if known == page_id else known)
    assert got == expected
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert wf.page_archives(spark, f"{tmp_path}/none").count() == 0


def test_payloads_round_trip():
    rng = random.Random(1)
    for n in (1, 3, 900):
        pages = [{"page_id": i, "url": "u", "digest": "d", "refers_to": None, "payload_bytes": 0,
                  "payload": b"<html>\r\n\r\n" + rng.randbytes(rng.randrange(0, 30)) + b"shared words " * 9}
                 for i in range(n)]
        out = io.BytesIO()
        assert wf.write_archive(out, map(wf.record, pages)) == n
        out.seek(0)
        assert [wf.parse(r)[1] for r in wf.read_archive(out)] == [p["payload"] for p in pages]


def test_changed_payloads_are_found(spark, tmp_path):
    # The page and its damage are made up for the test.
    payload = b"<p>one page</p>"
    whole = wf.record({"page_id": 7, "url": "u", "digest": hashlib.sha256(payload).hexdigest(), "refers_to": None,
                       "payload_bytes": len(payload), "payload": payload})
    for name, data in (("whole", whole), ("changed", whole.replace(b"one page", b"two page"))):
        with open(tmp_path / name, "wb") as out:
            wf.write_archive(out, iter([data]))
    listed = lambda name: wf.read_archives(spark.createDataFrame([(f"{tmp_path}/{name}",)], "path STRING")).collect()
    assert [r.page_id for r in listed("whole")] == [7]
    with pytest.raises(Exception, match="page 7 differs from its header"):
        listed("changed")
