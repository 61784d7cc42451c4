"""Parsers for the line-oriented inputs: the item catalog, node names, the adjacency lines and the book.

Each parser keeps the source ``line_no`` so that "last line wins" and "first line wins" rules are decided by an
aggregate (``max_by`` / ``min_by``) with map-side partial aggregation, never by the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions import parse_integer, tokens


def parse_title_lines(title_lines: DataFrame) -> DataFrame:
    """(line_no, line) -> (line_no, item_id, name, reason).

    Fields are split at every '|'. The id is the first field read as an integer, the name the second field unchanged.
    ``reason`` is NULL for a usable line, else 'no_pipe' or 'bad_id'.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    has_pipe = F.instr(F.col("line"), "|") > 0
    item_id = parse_integer(F.get(fields, 0))
    return title_lines.select(
        "line_no",
        F.when(has_pipe, item_id).alias("item_id"),
        F.when(has_pipe, F.get(fields, 1)).alias("name"),
        F.when(~has_pipe, F.lit("no_pipe")).when(item_id.isNull(), F.lit("bad_id")).alias("reason"),
        "line",
    )


def item_names(title_lines: DataFrame) -> DataFrame:
    """(item_id, name) from the catalog lines; for an id on several lines the largest line_no wins."""
    parsed = parse_title_lines(title_lines).where(F.col("reason").isNull())
    return parsed.groupBy("item_id").agg(F.max_by("name", "line_no").alias("name"))


#: The genres that the catalog's flags stand for, in the order of its fields from the sixth on.
GENRES = ["unknown", "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama",
          "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western"]


def item_genres(title_lines: DataFrame) -> DataFrame:
    """(item_id, genre) per genre of each item; of an id's lines that hold all flags the largest line_no wins."""
    fields = F.split(F.col("line"), r"\|", -1)
    flagged = title_lines.where(F.size(fields) >= 5 + len(GENRES)).select(
        "line_no", parse_integer(F.get(fields, 0)).alias("item_id"), F.slice(fields, 6, len(GENRES)).alias("flags"))
    latest = flagged.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.max_by("flags", "line_no").alias("flags"))
    pairs = F.arrays_zip(F.col("flags").alias("flag"), F.array(*map(F.lit, GENRES)).alias("genre"))
    return latest.select("item_id", F.explode(pairs).alias("g")).where("g.flag = '1'").select("item_id", "g.genre")


def parse_name_lines(name_lines: DataFrame) -> DataFrame:
    """(line_no, line) -> (line_no, node_id, name, reason) for lines of the form ``id "NAME"``.

    The id is the text before the first double quote; the name runs from after it to the next double quote or the
    end of the line. ``reason`` is 'no_quote' or 'bad_id' for an unusable line.
    """
    quote = F.instr(F.col("line"), '"')
    head = F.substring(F.col("line"), F.lit(1), quote - 1)
    rest = F.substring(F.col("line"), quote + 1, F.length(F.col("line")))
    node_id = F.when(quote > 0, parse_integer(head))
    return name_lines.select(
        "line_no",
        node_id.alias("node_id"),
        F.when(quote > 0, F.substring_index(rest, '"', 1)).alias("name"),
        F.when(quote == 0, F.lit("no_quote")).when(node_id.isNull(), F.lit("bad_id")).alias("reason"),
        "line",
    )


def node_names(name_lines: DataFrame) -> DataFrame:
    """(node_id, name); for an id with several usable lines the smallest line_no wins."""
    parsed = parse_name_lines(name_lines).where(F.col("reason").isNull())
    return parsed.groupBy("node_id").agg(F.min_by("name", "line_no").alias("name"))


def parse_graph_lines(graph_lines: DataFrame) -> DataFrame:
    """(line_no, line) -> (line_no, node_id, neighbors, n_neighbors, ok) for every line with at least one token.

    ``neighbors`` holds the tokens after the first as BIGINT in line order; ``ok`` is false when some token is not a
    base-10 integer. ``n_neighbors`` counts neighbour tokens whether or not they parse.
    """
    toks = tokens(F.col("line"))
    with_tokens = graph_lines.select("line_no", toks.alias("toks")).where(F.size("toks") > 0)
    parsed = with_tokens.select(
        "line_no",
        parse_integer(F.get(F.col("toks"), 0)).alias("node_id"),
        F.transform(F.slice(F.col("toks"), 2, F.size("toks")), lambda t: parse_integer(t)).alias("neighbors"),
        (F.size("toks") - 1).cast("bigint").alias("n_neighbors"),
    )
    ok = F.col("node_id").isNotNull() & F.forall(F.col("neighbors"), lambda n: n.isNotNull())
    return parsed.withColumn("ok", ok)


def heading_lines(graph_lines: DataFrame) -> DataFrame:
    """(line_no, node_id, neighbors, n_neighbors) for every line whose first token is an integer.

    Degrees and merged lists count neighbour tokens as listed, so a line keeps them all even if some are unreadable;
    those are NULL in ``neighbors``.
    """
    return parse_graph_lines(graph_lines).where(F.col("node_id").isNotNull()).drop("ok")


def adjacency(graph_lines: DataFrame) -> DataFrame:
    """(line_no, node_id, neighbors ARRAY<BIGINT>): one row per usable line, lines of a node not merged."""
    return parse_graph_lines(graph_lines).where("ok").select("line_no", "node_id", "neighbors")


def edges(graph_lines: DataFrame) -> DataFrame:
    """(src, dst): one row per neighbour token of a usable line, repeats and self-loops kept."""
    return adjacency(graph_lines).select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
