"""Jobs over the book: tokens, word frequencies and the printable report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.operators import text as ops
from cinder.sources.tables import read_table, spread

_WORDS = r"regexp_extract_all(lower(value), '[\p{L}\p{N}_]+')"

TOKENIZE_SQL = f"SELECT line_no, unnest({_WORDS}) AS word FROM book_lines"

LOAD_BOOK_LINES_SQL = "SELECT line_no, value FROM book_lines"

WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM book_lines)
    GROUP BY word ORDER BY n, word
"""

ASCII_WORD_REPORT_SQL = f"""
    SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS label, n
    FROM ({WORD_COUNTS_SQL}) WHERE regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') <> ''
"""

TOP_WORDS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank_no, word, n
    FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 20
"""


def book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def load_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book as (line_no, value), every line exactly as stored."""
    return book_lines(spark, tables_dir)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, word) per word occurrence."""
    return ops.tokenize(spread(book_lines(spark, tables_dir)))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word, rarest first."""
    return ops.word_counts(spread(book_lines(spark, tables_dir)))


def ascii_word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with printable ASCII labels; words that strip to nothing are dropped."""
    return ops.ascii_word_report(ops.word_counts(spread(book_lines(spark, tables_dir))))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words."""
    return ops.top_words(ops.word_counts(spread(book_lines(spark, tables_dir))), k)
