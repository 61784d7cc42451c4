"""A training corpus from raw documents: judged, filtered, deduplicated, mixed and encoded.

Each stage takes all documents that the one before it kept, and reads any other table it needs from the table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import mixing, piece_tokenizer, quality_rules, shared_files, shingle_join, toxicity
from cinder.llm.common import read


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is chosen."""
    return docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic; it learns from labelled documents of the whole table."""
    labelled = toxicity.labelled_kinds(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return _keep(docs, toxicity.judge(docs, labelled).where(~F.col("is_toxic")))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id."""
    classes = shingle_join.near_duplicate_classes(docs, words=5, percent=80)
    return _keep(docs, classes.where(F.col("component_id") == F.col("doc_id")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return piece_tokenizer.encode_documents(docs, piece_tokenizer.read_model())


STAGES = [("quality rules", sound), ("toxicity", clean), ("near duplicates", distinct), ("mixing", mixed),
          ("encoding", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; what each returns is written and read again."""
    docs, folder = read(spark, sf_dir, "documents"), shared_files.new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
