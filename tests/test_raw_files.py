"""Ingested raw files against a line-by-line parser in plain Python."""

from __future__ import annotations

import re

import pytest

from cinder.plans import loading
from cinder.sources import publish, raw_files

WHOLE, DECIMAL = r"[+-]?\d+", r"[+-]?(\d+\.?\d*|\.\d+)"
NEEDED = {"ratings": [WHOLE, WHOLE, DECIMAL, WHOLE], "people": [WHOLE, None, WHOLE, WHOLE],
          "purchases": [WHOLE, WHOLE, DECIMAL], "weather": [None, None, None, WHOLE]}


def _expected(file_id, layout, encoding, content):
    lines = content.split(b"\n")
    ended, rest = [x.removesuffix(b"\r") for x in lines[:-1]], lines[-1]
    for no, raw in enumerate(ended + [rest] * bool(rest), 1):
        try:
            text = raw.decode(encoding)
        except UnicodeDecodeError:
            yield file_id, no, layout, None
            continue
        fields = text.split() if layout == "ratings" else text.split(",") if layout in NEEDED else [text]
        needed = NEEDED.get(layout, [])
        good = len(fields) >= len(needed) and all(p is None or re.fullmatch(p, f.strip(), re.ASCII)
                                                  for p, f in zip(needed, fields))
        yield file_id, no, layout, fields if good else None


def _check(spark, tables, out):
    got = {(r.file_id, r.line_no): r for r in loading.ingest_raw_files(spark, tables, out).collect()}
    files = [tuple(r) for r in spark.read.parquet(f"{tables}/raw_files.parquet").select(
        "file_id", "layout", "encoding", "content").collect()]
    expected = [row for file in files for row in _expected(*file)]
    assert len(got) == len(expected)
    for file_id, no, layout, fields in expected:
        r = got[file_id, no]
        assert (r.layout, r.usable, r.fields) == (layout, fields is not None, fields), (file_id, no)
    return expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_line_comes_back_once(spark, request, which, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "RUN", 7)
    expected = _check(spark, request.getfixturevalue(which), f"{tmp_path}/out")
    for _ in range(2):
        # A second run replaces the tables; their rows and the quarantine's are all lines.
        path = publish.current_path(spark, f"{tmp_path}/out")
        stored = {t: spark.read.parquet(f"{path}/{t}").count() for t in [*raw_files.LAYOUTS, "quarantine"]}
        assert stored == {t: sum(f is not None and layout == t for _, _, layout, f in expected) for t in raw_files.LAYOUTS} | {
            "quarantine": sum(f is None for *_, f in expected)}
        loading.ingest_raw_files(spark, request.getfixturevalue(which), f"{tmp_path}/out")


# Made-up files: odd line ends, broken characters, numbers that are none, and an empty file.
FILES = [
    (1, "people", "UTF-8", b"1,\xc3\x84da,30,5\r\n2,B\xff,1,1\n\n3,,40,-2,more\n4,D,4.0,1\n5,E,99999999999,1\nx6,F,1,1\n7,G,1"),
    (2, "ratings", "UTF-8", b" 1\t2  3.5 9\n1 2 nan 9\n1 2 1e3 9\n1 2 4 9 x\r"),
    (3, "book", "ISO-8859-1", b"caf\xe9\r\r\n \r\n\r"), (4, "names", "UTF-8", b""), (5, "graph", "UTF-8", b"\n"),
    (6, "music", "UTF-8", b"la"), (7, "book", "UTF-7", b"la\nla")]


def test_typed_tables_and_reasons(spark, tmp_path):
    spark.createDataFrame(FILES, "file_id long, layout string, encoding string, content binary").write.parquet(
        f"{tmp_path}/raw_files.parquet")
    lines = {(r.file_id, r.line_no): r.fields for r in loading.ingest_raw_files(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert [lines[3, n] for n in (1, 2, 3)] == [["café\r"], [" "], ["\r"]] and lines[5, 1] == [""] and len(lines) == 19
    table = lambda name: sorted(tuple(r) for r in spark.read.parquet(
        f"{publish.current_path(spark, f'{tmp_path}/out')}/{name}").collect())
    assert table("people") == [(1, 1, 1, "Äda", 30, 5), (1, 4, 3, "", 40, -2)]
    assert table("ratings") == [(2, 1, 1, 2, 3.5, 9), (2, 4, 1, 2, 4.0, 9)]
    reasons = {(f, n): (reason, bytes(raw)) for f, n, _, reason, raw in table("quarantine")}
    assert reasons == {
        (1, 2): ("bad_encoding", b"2,B\xff,1,1"), (1, 3): ("missing_field", b""), (1, 5): ("bad_number", b"4,D,4.0,1"),
        (1, 6): ("bad_number", b"5,E,99999999999,1"), (1, 7): ("bad_number", b"x6,F,1,1"), (1, 8): ("missing_field", b"7,G,1"),
        (2, 2): ("bad_number", b"1 2 nan 9"), (2, 3): ("bad_number", b"1 2 1e3 9"), (6, 1): ("unknown_layout", b"la"),
        (7, 1): ("unknown_encoding", b"la"), (7, 2): ("unknown_encoding", b"la")}
