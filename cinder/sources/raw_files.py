"""Ingest of a landing zone of raw text files: every line goes to the typed table of its file's layout, or is set aside.

A file is one row: its id, layout, encoding and bytes. Lines are cut at the bytes, before decoding, so one unreadable
character costs its own line only. Large files are dealt out in runs of lines, so that parsing spreads over many tasks.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.functions import parse_integer, parse_number
from cinder.sources import publish

#: Lines of one file that are parsed together.
RUN = 10_000

#: By layout, the table's columns after (file_id, line_no). All but those marked with * must be there and readable.
LAYOUTS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT",
    "people": "id BIGINT, name STRING, age INT, num_friends BIGINT",
    "purchases": "customer_id BIGINT, product_id BIGINT, amount DOUBLE",
    "weather": "station_id STRING, obs_date STRING, obs_type STRING, value INT, *m_flag STRING, *q_flag STRING, "
               "*s_flag STRING, *obs_time STRING",
    "titles": "line STRING", "names": "line STRING", "graph": "line STRING", "book": "line STRING",
}


def columns(layout: str) -> list[tuple[str, str, bool]]:
    """(name, type, needed) of the layout's columns, in the order of its fields."""
    named = [c.split() for c in LAYOUTS[layout].split(", ")]
    return [(name.lstrip("*"), kind, not name.startswith("*")) for name, kind in named]


def _typed(field: Column, kind: str) -> Column:
    if kind == "STRING":
        return field
    return parse_number(field) if kind == "DOUBLE" else parse_integer(field).try_cast(kind)


def _runs(raw_files: DataFrame) -> DataFrame:
    """(file_id, layout, encoding, before, run): runs of lines, each line with one character per byte."""
    # Latin 1 turns every byte into the character of the same number, and back.
    text = F.replace(F.decode("content", "ISO-8859-1"), F.lit("\r\n"), F.lit("\n"))
    cut = raw_files.select("file_id", "layout", "encoding", F.split(text, "\n", -1).alias("cut"))
    n = F.size("cut") - F.when(F.element_at("cut", -1) == "", 1).otherwise(0)
    starts = F.filter(F.sequence(F.lit(0), n, F.lit(RUN)), lambda i: i < n)
    run = F.slice("cut", F.col("before") + 1, F.least(F.lit(RUN), F.col("n") - F.col("before")))
    dealt = cut.withColumn("n", n).withColumn("before", F.explode(starts))
    return dealt.select("file_id", "layout", "encoding", "before", run.alias("run")).repartition("file_id", "before")


def parse(raw_files: DataFrame) -> DataFrame:
    """(file_id, line_no, layout, usable, fields, reason, bytes): one row per line of (file_id, layout, encoding, content).

    Lines end in LF or CR LF and count from 1 in their file, blank ones too. ``fields`` are the runs between white space
    (ratings), the parts between commas (people, purchases, weather) or the whole line. A line that isn't usable has no
    fields but its ``bytes`` and a ``reason``: unknown_layout, unknown_encoding, bad_encoding, missing_field, bad_number.
    """
    lines = _runs(raw_files).select("file_id", "layout", "encoding", "before", F.posexplode("run").alias("i", "line"))
    raw = F.encode("line", "ISO-8859-1")
    value = F.when(F.col("encoding") == "UTF-8", F.try_validate_utf8(raw.cast("string"))).when(
        F.col("encoding") == "ISO-8859-1", F.col("line"))
    read = lines.select("file_id", (F.col("before") + F.col("i") + 1).cast("bigint").alias("line_no"), "layout",
                        "encoding", raw.alias("bytes"), value.alias("value"))
    layout = F.col("layout")
    found = F.when(layout == "ratings", F.regexp_extract_all("value", F.lit(r"\S+"), 0)).when(
        layout.isin("people", "purchases", "weather"), F.split("value", ",", -1)).when(
        F.col("value").isNotNull(), F.array("value"))
    split = read.withColumn("found", found)
    needed, readable = F.lit(0), F.lit(True)
    for name in LAYOUTS:
        must = [(i, kind) for i, (_, kind, need) in enumerate(columns(name)) if need]
        needed = F.when(layout == name, len(must)).otherwise(needed)
        numbers = [_typed(F.get("found", F.lit(i)), kind).isNotNull() for i, kind in must if kind != "STRING"]
        if numbers:
            readable = F.when(layout == name, functools.reduce(operator.and_, numbers)).otherwise(readable)
    reason = (F.when(layout.isNull() | ~layout.isin(*LAYOUTS), "unknown_layout")
              .when(F.col("encoding").isNull() | ~F.col("encoding").isin("UTF-8", "ISO-8859-1"), "unknown_encoding")
              .when(F.col("value").isNull(), "bad_encoding")
              .when(F.size("found") < needed, "missing_field").when(~readable, "bad_number"))
    judged = split.withColumn("reason", reason)
    usable = F.col("reason").isNull()
    return judged.select("file_id", "line_no", "layout", usable.alias("usable"), F.when(usable, F.col("found")).alias("fields"),
                         "reason", F.when(~usable, F.col("bytes")).alias("bytes"))


def ingest(raw_files: DataFrame, out_dir: str) -> str:
    """Write all lines as the next snapshot under ``out_dir`` and return its path.

    It holds ``lines`` (what :func:`parse` gives, by layout and usability), one typed table per layout, and the
    ``quarantine``. Files are parsed once; the tables are cut from the stored lines, each reading only its own.
    """
    spark = raw_files.sparkSession

    def write(staging: str) -> None:
        parsed = parse(raw_files)
        parsed.write.partitionBy("layout", "usable").parquet(f"{staging}/lines")
        lines = spark.read.schema(parsed.schema).parquet(f"{staging}/lines")
        for name in LAYOUTS:
            typed = [_typed(F.get("fields", F.lit(i)), kind).alias(column) for i, (column, kind, _) in enumerate(columns(name))]
            lines.where((F.col("layout") == name) & F.col("usable")).select("file_id", "line_no", *typed).write.parquet(
                f"{staging}/{name}")
        lines.where(~F.col("usable")).select("file_id", "line_no", "layout", "reason", "bytes").write.parquet(
            f"{staging}/quarantine")

    return publish.write_staged(spark, out_dir, write)
