"""Word tokenisation and counting over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions import ascii_label, words
from cinder.operators.ratings import ranked


def tokenize(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per word occurrence: lower-cased maximal runs of Unicode letters, numbers and '_'."""
    return lines.select(*keep, F.explode(words(text_col)).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, n): occurrences per word, rarest first, then by word."""
    counted = tokenize(lines, text_col, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.orderBy("n", "word")


def ascii_word_report(counts: DataFrame) -> DataFrame:
    """(word, label, n): each counted word with non-ASCII characters stripped; empty labels dropped, none merged."""
    labelled = counts.select("word", ascii_label("word").alias("label"), "n")
    return labelled.where(F.col("label") != "")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """(rank_no, word, n): the k most frequent words; equal counts rank the smaller code point sequence first."""
    # Spark compares strings by UTF-8 bytes, which orders them by code point.
    return ranked(counts, [F.desc("n"), F.asc("word")], k).select("rank_no", "word", "n")
