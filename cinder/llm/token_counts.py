"""Exact token counts of a corpus for every context limit, from one histogram of encoded lengths.

Tasks encode whole texts and send on only how many documents have each length. Suffix sums over the histogram then
answer totals, quantiles and the tokens left after truncation at any limit, without touching the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.common import materialise, read
from cinder.llm.encoding import by_size, byte_level_encoder, read_text, tokenizer_path

#: Lengths that one bucket of the two-level suffix sums covers.
BUCKET = 1024


def length_histogram(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many documents have each encoded length; NULL and empty texts have length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json)
        for batch in by_size(batches, 0):
            lengths, n = np.unique([len(ids) // 4 for ids in encoder.encode(batch.column(0).to_pylist())],
                                   return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths.astype(np.int64)), pa.array(n.astype(np.int64))],
                                             ["n_tokens", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "n_tokens BIGINT, n BIGINT")
    return counted.groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, taken as a context limit, with suffix sums.

    ``docs_reaching`` and ``tokens_reaching`` count documents of at least that length and their tokens; ``share_below``
    is the share of documents that are shorter; ``tokens_kept`` is the corpus after cutting every document at the
    limit, and ``tokens_cut`` what that loses. Sums run inside buckets of lengths, and over one row per bucket.
    """
    h = materialise(histogram.withColumn("bucket", F.floor(F.col("n_tokens") / BUCKET)))
    tokens = F.col("n_tokens") * F.col("n_docs")
    up = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = h.groupBy("bucket").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t")).select(
        "bucket", F.coalesce(F.sum("d").over(up), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(up), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(Window.partitionBy()).alias("all_docs"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    inside = Window.partitionBy("bucket").orderBy(F.desc("n_tokens"))
    summed = h.join(later, "bucket").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.sum("n_docs").over(inside) + F.col("later_docs")).alias("docs_reaching"),
        (F.sum(tokens).over(inside) + F.col("later_tokens")).alias("tokens_reaching"))
    cut = F.col("tokens_reaching") - F.col("n_tokens") * F.col("docs_reaching")
    return summed.select("n_tokens", "n_docs", "docs_reaching", "tokens_reaching",
                         (1 - F.col("docs_reaching") / F.col("all_docs")).alias("share_below"),
                         (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"))


def tokens_at_limit(limits: DataFrame, limit: int) -> DataFrame:
    """(tokens_kept, tokens_cut) for any context limit, from the suffix sums of the first length that reaches it."""
    over = limits.where(F.col("n_tokens") >= limit).agg(F.min_by(
        F.struct("docs_reaching", "tokens_reaching"), "n_tokens").alias("s"))
    total = limits.agg((F.max("tokens_kept")).alias("total"))
    cut = F.coalesce(F.col("s.tokens_reaching") - limit * F.col("s.docs_reaching"), F.lit(0))
    return total.join(over, F.lit(True)).select((F.col("total") - cut).alias("tokens_kept"), cut.alias("tokens_cut"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """(n_tokens): the least length that at least this share of documents does not exceed."""
    upto = F.col("docs_reaching") - F.col("n_docs")
    whole = limits.agg(F.max("docs_reaching")).first()[0] or 0
    return limits.where(upto <= (1 - share) * whole + 1e-9).agg(F.min("n_tokens").alias("n_tokens"))


def document_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of all documents at every context limit at which they change."""
    tokenizer = read_text(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return context_limits(length_histogram(read(spark, tables_dir, "documents"), tokenizer))
