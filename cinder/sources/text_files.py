"""Readers for the raw text layouts the tables come from, and an ingest job that writes the table folder.

The raw inputs are delimited text files without headers:

* ratings: ``user item rating unix_seconds``, separated by any run of blanks or tabs;
* people: ``id,name,age,friends``;
* purchases: ``customer,product,amount``;
* weather: ``station,yyyymmdd,element,value,m_flag,q_flag,s_flag,obs_time``;
* the item catalog: pipe-separated lines, often in ISO-8859-1;
* node names (``id "NAME"``), adjacency lines (``id n1 n2 ...``) and free text, kept as lines.

Line numbers follow file order (file path, then position in the file). They come from the same distributed ordinal as
the log splits, so no single task ever numbers all lines. Fields are cast with ``try_cast``, so a malformed field
becomes NULL instead of stopping the job; the table loaders then quarantine such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions import parse_integer
from cinder.operators.splits import global_ordinal


def _is_utf8(encoding: str) -> bool:
    return encoding.upper().replace("-", "").replace("_", "") == "UTF8"


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """(line_no, value): one row per line of the text files at ``path``, numbered from 1 in file order.

    UTF-8 files go through the text source; a line that is not valid UTF-8 becomes NULL instead of failing the read.
    ``encoding`` may be any charset that keeps ASCII line ends, for example ISO-8859-1: the text source cuts the bytes
    into lines, and these are decoded. Files stay splittable, so a large file is read by many tasks.
    """
    raw = spark.read.format("text").load(path)
    if _is_utf8(encoding):
        value = F.try_validate_utf8(F.col("value"))
    else:
        value = F.decode(F.col("value").cast("binary"), encoding)
    positioned = raw.select(value.alias("value"), F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.file_block_start").alias("_block"),
                            F.monotonically_increasing_id().alias("_pos"))
    numbered = global_ordinal(positioned, ["_file", "_block", "_pos"], out="line_no")
    return numbered.select(F.col("line_no").cast("bigint").alias("line_no"), "value")


def _field(fields: Column, i: int) -> Column:
    return F.trim(F.get(fields, i))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, item_id, rating, ts, seq) from blank-separated rating lines; ``seq`` is the line number."""
    lines = read_lines(spark, path).where(F.trim(F.col("value")) != "")
    f = F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0)
    return lines.select(
        parse_integer(F.get(f, 0)).alias("user_id"), parse_integer(F.get(f, 1)).alias("item_id"),
        F.get(f, 2).try_cast("double").alias("rating"), parse_integer(F.get(f, 3)).alias("ts"),
        F.col("line_no").alias("seq"))


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """(id, name, age, num_friends) from comma-separated lines; fields beyond the fourth are ignored."""
    lines = read_lines(spark, path).where(F.trim(F.col("value")) != "")
    f = F.split(F.regexp_replace(F.col("value"), r"\r$", ""), ",", -1)
    return lines.select(parse_integer(F.get(f, 0)).alias("id"), F.nullif(F.get(f, 1), F.lit("")).alias("name"),
                        parse_integer(F.get(f, 2)).cast("int").alias("age"),
                        parse_integer(F.get(f, 3)).alias("num_friends"))


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """(customer_id, product_id, amount) from comma-separated order lines."""
    lines = read_lines(spark, path).where(F.trim(F.col("value")) != "")
    f = F.split(F.col("value"), ",", -1)
    return lines.select(parse_integer(F.get(f, 0)).alias("customer_id"),
                        parse_integer(F.get(f, 1)).alias("product_id"),
                        _field(f, 2).try_cast("double").alias("amount"))


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """(station_id, obs_date, obs_type, value, m_flag, q_flag, s_flag, obs_time) from comma-separated lines.

    Empty flag and time fields become NULL.
    """
    lines = read_lines(spark, path).where(F.trim(F.col("value")) != "")
    f = F.split(F.col("value"), ",", -1)
    text = [F.nullif(F.get(f, i), F.lit("")) for i in range(8)]
    return lines.select(text[0].alias("station_id"), text[1].alias("obs_date"), text[2].alias("obs_type"),
                        parse_integer(text[3]).cast("int").alias("value"), text[4].alias("m_flag"),
                        text[5].alias("q_flag"), text[6].alias("s_flag"), text[7].alias("obs_time"))


def read_line_table(spark: SparkSession, path: str, column: str = "line", encoding: str = "UTF-8") -> DataFrame:
    """(line_no, <column>) for line-oriented inputs: catalog, names, adjacency or book text."""
    lines = read_lines(spark, path, encoding)
    return lines.select("line_no", F.col("value").alias(column)).where(F.col(column).isNotNull())


READERS = {
    "ratings": lambda spark, path, enc: read_ratings(spark, path),
    "people": lambda spark, path, enc: read_people(spark, path),
    "purchases": lambda spark, path, enc: read_purchases(spark, path),
    "weather": lambda spark, path, enc: read_weather(spark, path),
    "title_lines": lambda spark, path, enc: read_line_table(spark, path, "line", enc),
    "graph_lines": lambda spark, path, enc: read_line_table(spark, path, "line", enc),
    "name_lines": lambda spark, path, enc: read_line_table(spark, path, "line", enc),
    "book_lines": lambda spark, path, enc: read_line_table(spark, path, "value", enc),
}


def ingest(spark: SparkSession, raw_files: dict[str, str], tables_dir: str,
           encodings: dict[str, str] | None = None) -> dict[str, str]:
    """Convert raw text inputs into the Parquet table folder the jobs read; returns the written table paths.

    ``raw_files`` maps a table name (``ratings``, ``people``, ``title_lines``, ...) to its raw file or folder and
    ``encodings`` optionally names a line table's charset (the item catalog often comes in ISO-8859-1). A table
    that already exists is left alone, so a rerun after a stop writes only what is missing.
    """
    encodings = encodings or {}
    from cinder.sources import publish
    from cinder.sources.tables import table_path

    written = {}
    for name, path in raw_files.items():
        target = table_path(tables_dir, name)
        publish.write_atomic(spark, target, lambda staging, name=name, path=path:
                             READERS[name](spark, path, encodings.get(name, "UTF-8")).write.parquet(staging))
        written[name] = target
    return written


def read_item_names(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """(item_id, name) from a pipe-separated catalog file; bad lines are skipped and a later line of an id wins."""
    from cinder.sources.lines import item_names
    return item_names(read_line_table(spark, path, "line", encoding))


def read_node_names(spark: SparkSession, path: str) -> DataFrame:
    """(node_id, name) from ``id "NAME"`` lines; unusable lines are skipped and the first line of an id wins."""
    from cinder.sources.lines import node_names
    return node_names(read_line_table(spark, path, "line"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, node_id, neighbors) from blank-separated adjacency lines, one row per usable line."""
    from cinder.sources.lines import adjacency
    return adjacency(read_line_table(spark, path, "line"))
