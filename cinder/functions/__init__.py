"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, Unicode numbers or '_'; apostrophes, hyphens, blanks and combining
# marks separate words.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Blank-separated tokens: maximal runs of characters other than space and tab.
TOKEN_PATTERN = r"[^ \t]+"

# A base-10 integer with an optional sign and outer white space.
INTEGER_TEXT = r"^[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*$"


def words(text: Column | str) -> Column:
    """Array of the words of ``text``, lower-cased character by character; never holds an empty word."""
    # lower() alone would turn a capital sigma at the end of a word into another letter than elsewhere.
    return F.regexp_extract_all(F.lower(F.translate(_col(text), "\u03a3", "\u03c3")), F.lit(WORD_PATTERN), 0)


def ascii_label(word: Column | str) -> Column:
    """``word`` with every character above U+007F removed."""
    return F.regexp_replace(_col(word), r"[^\x00-\x7F]", "")


def tokens(line: Column | str) -> Column:
    """Array of the blank-separated tokens of ``line``; repeated, leading and trailing separators add none."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def parse_integer(text: Column | str) -> Column:
    """``text`` read as a base-10 BIGINT after trimming outer white space; NULL if it is not one (or overflows)."""
    digits = F.regexp_extract(_col(text), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_number(text: Column | str) -> Column:
    """``text`` read as a DOUBLE if it is a decimal number such as -3, 4.5 or .25, outer white space aside; else NULL."""
    digits = F.regexp_extract(_col(text), r"^[ \t\n\r\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t\n\r\f]*$", 1)
    return F.when(digits != "", digits.try_cast("double"))


def tenths_c_to_f(tenths: Column | str) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, as ``v * 0.1 * 1.8 + 32.0`` in double precision."""
    return _col(tenths).cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def to_cents(amount: Column | str) -> Column:
    """A money amount stored as a double, as exact DECIMAL(18,2).

    Spark converts a double to a decimal through its shortest decimal text and rounds half away from zero, so
    12.345 becomes 12.35 and -3.005 becomes -3.01.
    """
    return _col(amount).cast("decimal(18,2)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
