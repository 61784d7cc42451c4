"""Raw text layouts: write the tables as raw files, read them back and compare (an exact round trip)."""

from __future__ import annotations

import os

import duckdb

from cinder.sources import text_files
from cinder.sources.tables import read_table


def _fmt(v):
    return "" if v is None else str(v)


def test_ratings_round_trip(spark, sf001, tmp_path):
    rows = duckdb.sql(f"SELECT user_id, item_id, rating, ts FROM '{sf001}/ratings.parquet' "
                      f"WHERE rating IS NOT NULL ORDER BY seq").fetchall()
    seps = ["\t", "  ", " \t"]
    path = tmp_path / "u.data"
    with open(path, "w") as out:
        for n, (u, i, r, ts) in enumerate(rows):
            out.write(seps[n % 3].join([str(u), str(i), str(r), str(ts)]) + (" \n" if n % 5 == 0 else "\n"))
    got = text_files.read_ratings(spark, str(path)).orderBy("seq").collect()
    assert [(r.user_id, r.item_id, r.rating, r.ts) for r in got] == rows
    assert [r.seq for r in got] == list(range(1, len(rows) + 1))


def test_delimited_tables_round_trip(spark, sf001, tmp_path):
    for name, reader, crlf in [("people", text_files.read_people, True),
                               ("purchases", text_files.read_purchases, False),
                               ("weather", text_files.read_weather, False)]:
        df = read_table(spark, sf001, name)
        rows = [tuple(r) for r in df.collect()]
        path = tmp_path / f"{name}.csv"
        with open(path, "w", newline="") as out:
            for r in rows:
                out.write(",".join(_fmt(v) for v in r) + ("\r\n" if crlf else "\n"))
        got = [tuple(r) for r in reader(spark, str(path)).collect()]
        assert sorted(got, key=repr) == sorted(rows, key=repr), name


def test_line_tables_keep_order_and_blank_lines(spark, sf001, tmp_path):
    for name, col in [("graph_lines", "line"), ("name_lines", "line")]:
        rows = duckdb.sql(f"SELECT {col} FROM '{sf001}/{name}.parquet' ORDER BY line_no").fetchall()
        path = tmp_path / f"{name}.txt"
        with open(path, "w") as out:
            out.write("".join(r[0] + "\n" for r in rows))
        got = text_files.read_line_table(spark, str(path), col).orderBy("line_no").collect()
        assert [r[col] for r in got] == [r[0] for r in rows], name


def test_latin1_catalog(spark, tmp_path):
    # Made-up catalog lines in ISO-8859-1, including an accented title and a broken id.
    path = tmp_path / "u.item"
    path.write_bytes("10|Alpha|x\n20|Café|x\noops|Broken|x\n30|Alpha|x\n".encode("iso-8859-1"))
    got = text_files.read_line_table(spark, str(path), "line", "ISO-8859-1").orderBy("line_no").collect()
    assert [r.line for r in got] == ["10|Alpha|x", "20|Café|x", "oops|Broken|x", "30|Alpha|x"]
    assert [r.line_no for r in got] == [1, 2, 3, 4]


def test_ingest_writes_tables_once(spark, tmp_path):
    # Made-up people rows with CRLF line ends.
    raw = tmp_path / "friends.csv"
    raw.write_text("0,Ada,12,10\r\n1,Bo,13,1\r\n")
    tables = str(tmp_path / "tables")
    text_files.ingest(spark, {"people": str(raw)}, tables)
    text_files.ingest(spark, {"people": str(raw)}, tables)
    people = read_table(spark, tables, "people").orderBy("id").collect()
    assert [tuple(r) for r in people] == [(0, "Ada", 12, 10), (1, "Bo", 13, 1)]
    assert os.path.isdir(os.path.join(tables, "people.parquet"))


def test_catalog_names_and_adjacency_readers(spark, sf001, tmp_path):
    from cinder.sources import lines as parsers
    for name, reader, parse, enc in [
        ("title_lines", lambda p: text_files.read_item_names(spark, p, "UTF-8"), parsers.item_names, "utf-8"),
        ("name_lines", lambda p: text_files.read_node_names(spark, p), parsers.node_names, "utf-8"),
        ("graph_lines", lambda p: text_files.read_adjacency(spark, p).drop("line_no"),
         lambda df: parsers.adjacency(df).drop("line_no"), "utf-8"),
    ]:
        table = read_table(spark, sf001, name)
        rows = duckdb.sql(f"SELECT line FROM '{sf001}/{name}.parquet' ORDER BY line_no").fetchall()
        path = tmp_path / f"{name}.txt"
        path.write_bytes("".join(r[0] + "\n" for r in rows).encode(enc))
        expected = sorted((tuple(r) for r in parse(table).collect()), key=repr)
        got = sorted((tuple(r) for r in reader(str(path)).collect()), key=repr)
        assert got == expected, name


def test_jobs_run_on_ingested_raw_files(spark, sf001, tmp_path):
    from cinder.plans import ratings as rjobs
    from cinder.plans import tables as tjobs
    people = duckdb.sql(f"SELECT id, name, age, num_friends FROM '{sf001}/people.parquet'").fetchall()
    ratings = duckdb.sql(f"SELECT user_id, item_id, rating, ts FROM '{sf001}/ratings.parquet' "
                         f"WHERE rating IS NOT NULL ORDER BY seq").fetchall()
    (tmp_path / "people.csv").write_text("".join(",".join(_fmt(v) for v in r) + "\r\n" for r in people))
    (tmp_path / "u.data").write_text("".join("\t".join(str(v) for v in r) + "\n" for r in ratings))
    tables = str(tmp_path / "tables")
    text_files.ingest(spark, {"people": str(tmp_path / "people.csv"), "ratings": str(tmp_path / "u.data")}, tables)
    by_age = {r.age: r.n for r in tjobs.count_by_age(spark, tables).collect()}
    assert by_age == dict(duckdb.sql(f"SELECT age, count(*) FROM '{sf001}/people.parquet' GROUP BY age").fetchall())
    counts = {r.item_id: r.n for r in rjobs.item_counts(spark, tables).collect()}
    assert counts == dict(duckdb.sql(f"SELECT item_id, count(*) FROM '{sf001}/ratings.parquet' "
                                     f"WHERE rating IS NOT NULL GROUP BY item_id").fetchall())


def test_bad_encoding_and_empty_files(spark, tmp_path):
    # Made-up bytes: the middle line is not valid UTF-8.
    path = tmp_path / "mixed.txt"
    path.write_bytes(b"1 2 3\n\xff\xfe 4\n5 6\n")
    got = text_files.read_lines(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in got] == [(1, "1 2 3"), (2, None), (3, "5 6")]
    assert [r.line for r in text_files.read_line_table(spark, str(path)).orderBy("line_no").collect()] == [
        "1 2 3", "5 6"]
    empty = tmp_path / "empty.data"
    empty.write_text("")
    assert text_files.read_ratings(spark, str(empty)).count() == 0


def test_other_encodings_keep_blank_lines(spark, tmp_path):
    from cinder.sources.text_files import read_lines

    (tmp_path / "latin.txt").write_bytes("caf\u00e9\n\n  \nna\u00efve\n".encode("latin-1"))
    rows = read_lines(spark, str(tmp_path / "latin.txt"), "ISO-8859-1").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [(1, "caf\u00e9"), (2, ""), (3, "  "), (4, "na\u00efve")]
