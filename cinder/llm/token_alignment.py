"""Alignment of two tokenizers: which tokens of one end where tokens of the other end.

Texts are encoded by a byte-level BPE (A) and by a SentencePiece model (B). A batch of documents is handled as flat Arrow
columns: the tokens of all documents with their document's number, the bytes they stand for, running sums of the byte
lengths, and a hash join on (document, end) that finds all pairs of tokens ending together. Partial counts of id pairs
are added up by Spark, which sends each batch only the totals of the pairs that it holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinder.llm import shared_files
from cinder.llm.common import read
from cinder.llm.encoding import by_size, byte_level_tokens, plain_encoding, read_text, tokenizer_path
from cinder.llm.piece_tokenizer import BYTE, MARKER, parse, read_model

#: Bytes of text that are aligned together.
BATCH_BYTES = 1 << 20


def piece_tokens(model: bytes) -> pa.Array:
    """By id, the bytes of a SentencePiece model's pieces, with a space for the word marker."""
    return pa.array([bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(MARKER, " ").encode()
                     for p in parse(model).pieces], pa.binary())


@dataclass
class Side:
    """All tokens of a batch under one tokenizer, document after document."""
    ids: np.ndarray
    sizes: np.ndarray      # tokens per document
    doc: pa.Array          # each token's document
    end: pa.Array          # where it ends in its document, in bytes
    at: np.ndarray         # where it ends in the batch

    @classmethod
    def of(cls, encoded: list[np.ndarray], tokens: pa.Array) -> tuple["Side", list[bytes]]:
        """The side, and the bytes that the tokens of each document stand for together."""
        bounds = np.cumsum([0] + [len(ids) for ids in encoded])
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(encoded)))
        ids, doc = lists.flatten(), pc.list_parent_indices(lists)
        parts = tokens.take(ids)
        at = pc.cumulative_sum(pc.binary_length(parts).cast(pa.int64()))
        starts = np.append(0, at.to_numpy())[bounds]
        end = pc.subtract(at, pa.array(starts).take(doc))
        joined = bytes(parts.buffers()[2] or b"") if len(parts) else b""
        return (cls(ids.to_numpy(), np.diff(bounds), doc, end, at.to_numpy()),
                [joined[a:b] for a, b in zip(starts.tolist(), starts[1:].tolist())])


def links(a: Side, b: Side) -> pa.Table:
    """(doc, end, a, b) for every pair of an A and a B token of one document that end together; ``a``, ``b`` are places."""
    table = lambda side, name: pa.table({"doc": side.doc, "end": side.end, name: pa.array(np.arange(len(side.ids)))})
    return table(a, "a").join(table(b, "b"), keys=["doc", "end"], join_type="inner").sort_by([("a", "ascending"), ("b", "ascending")])


def group_texts(a: Side, b: Side, cuts: np.ndarray, labels: pa.Array, first_b: int) -> list[str]:
    """Per document, its groups as `a1,a2|b1;a3|b2,b3`; ``cuts`` are the places in the batch where both sides end.

    ``labels`` holds each id as text, followed by a comma and by what ends its side of a group: | for A, ; for B.
    """
    group_a, group_b = np.searchsorted(cuts, a.at), np.searchsorted(cuts, b.at)
    last = lambda group: np.append(group[1:] != group[:-1], True)[:len(group)]
    below_a, below_b = np.searchsorted(group_a, np.arange(len(cuts) + 1)), np.searchsorted(group_b, np.arange(len(cuts) + 1))
    order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
    order[np.arange(len(a.ids)) + below_b[group_a]] = 2 * a.ids.astype(np.int64) + last(group_a)
    order[np.arange(len(b.ids)) + below_a[group_b + 1]] = 2 * (b.ids.astype(np.int64) + first_b) + last(group_b)
    parts = labels.take(pa.array(order))
    ends = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy()))[np.append(0, np.cumsum(a.sizes + b.sizes))].tolist()
    joined = bytes(parts.buffers()[2] or b"") if len(parts) else b""
    return [joined[x:max(x, y - 1)].decode() for x, y in zip(ends, ends[1:])]


class Aligner:
    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = plain_encoding(tokenizer_json), SentencePieceProcessor(model_proto=model)
        self.a_tokens, self.b_tokens = pa.array(byte_level_tokens(tokenizer_json), pa.binary()), piece_tokens(model)
        label = lambda n, end: [f"{i}{c}" for i in range(n) for c in ("," , end)]
        self.labels = pa.array(label(len(self.a_tokens), "|") + label(len(self.b_tokens), ";"), pa.large_string())

    def align(self, texts: list[str | None]) -> dict:
        """Columns with one entry per text, and the batch's distinct id ``pairs`` (a, b, n) that ``codes`` refer to."""
        texts = [t or "" for t in texts]
        spaced = [" " + t if t else "" for t in texts]
        encoded = ([self.a(t) for t in spaced], [np.array(self.b.encode(t), dtype=np.uint32) for t in texts])
        sides = [Side.of(ids, tokens) for ids, tokens in zip(encoded, (self.a_tokens, self.b_tokens))]
        exact = [x == y == t.encode("utf-8") for x, y, t in zip(sides[0][1], sides[1][1], spaced)]
        if not all(exact):
            sides = [Side.of([ids if ok else ids[:0] for ids, ok in zip(e, exact)], tokens)
                     for e, tokens in zip(encoded, (self.a_tokens, self.b_tokens))]
        (a, _), (b, _) = sides
        found = links(a, b)
        place_a, place_b = found["a"].to_numpy(), found["b"].to_numpy()
        pair = pa.array(a.ids[place_a].astype(np.int64) << 32 | b.ids[place_b]).dictionary_encode()
        counted = pa.table({"code": pair.indices}).group_by("code").aggregate([("code", "count")]).sort_by("code")
        pairs = pair.dictionary.to_numpy()
        doc = found["doc"].to_numpy()
        ends = a.at[place_a]
        new = np.append(True, ends[1:] != ends[:-1])[:len(ends)]
        per_doc = lambda docs: np.bincount(docs, minlength=len(texts)).astype(np.int64)
        n_links = per_doc(doc)
        return {"n_a": a.sizes, "n_b": b.sizes, "n_groups": per_doc(doc[new]), "n_links": n_links,
                "groups": group_texts(a, b, ends[new], self.labels, len(self.a_tokens)),
                "codes": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)), pa.int32()), pair.indices.cast(pa.int32())),
                "pairs": (pairs >> 32, pairs & 0xFFFFFFFF, counted["code_count"].to_numpy())}


@functools.lru_cache(maxsize=1)
def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers; a Python worker keeps it for its later tasks."""
    return Aligner(tokenizer_json, model)


def align(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, n_a, n_b, n_groups, n_links, groups, batch, codes, pairs).

    A reads the text after a space, since B adds one. ``groups`` cuts the tokens wherever both sides end, as
    `a1,a2|b1;a3|b2,b3`. A document's links are ``codes``: places in the ``pairs`` (a, b, n) of its ``batch``, which stand
    on the batch's first row; n is how often the batch links them. Texts that are NULL or empty, or whose tokens of
    either side don't give the text back, have no tokens. Repeated rows are aligned each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, no = aligner(tokenizer_json, model), TaskContext.get().partitionId() << 32
        for batch in by_size(batches, 1, BATCH_BYTES):
            if not batch.num_rows:
                continue
            found = own.align(batch.column(1).to_pylist())
            pairs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found.pop("pairs")], ["a", "b", "n"])
            ends = np.full(batch.num_rows + 1, len(pairs), dtype=np.int32)
            ends[0] = 0
            columns = {"id": batch.column(0), **found, "batch": pa.array(np.full(batch.num_rows, no)),
                       "pairs": pa.ListArray.from_arrays(pa.array(ends), pairs)}
            yield pa.RecordBatch.from_pydict(columns)
            no += 1

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, "
                                  "codes ARRAY<INT>, batch BIGINT, pairs ARRAY<STRUCT<a: BIGINT, b: BIGINT, n: BIGINT>>"
                             ).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how many links of the corpus hold two ids, and whether no other A id is linked to b more often."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The columns of a stored ``aligned`` table but the links, plus n_best and count_sum.

    ``n_best`` counts a document's links whose pair is the best one for its B id; ``count_sum`` adds up all its links' pair
    counts. Every batch asks for the totals of its own distinct pairs and meets them again in one task.
    """
    counts = pair_counts(aligned)
    asked = aligned.select(F.col("batch").alias("by"), F.posexplode("pairs").alias("code", "p")).select("by", "code", "p.a", "p.b")
    totals = asked.join(counts, ["a", "b"]).select("by", "code", "count", "best")
    docs = aligned.drop("pairs", "groups")

    def weigh(docs: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("code")
        codes = docs["codes"].combine_chunks()
        flat = codes.flatten().to_numpy()
        ends = np.append(0, np.cumsum(pc.list_value_length(codes).to_numpy()))
        def added(column: str) -> pa.Array:
            values = totals[column].cast(pa.int64()).to_numpy()
            return pa.array(np.diff(np.append(0, np.cumsum(values[flat]))[ends]).astype(np.int64))
        return docs.drop_columns(["batch", "codes"]).append_column("n_best", added("best")).append_column("count_sum", added("count"))

    kept = [f for f in docs.schema.fields if f.name not in ("batch", "codes")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_best BIGINT", "count_sum BIGINT"])
    return docs.groupBy("batch").cogroup(totals.groupBy("by")).applyInArrow(weigh, schema)


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how usual its links are in the whole corpus."""
    tokenizer = read_text(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    aligned = align(read(spark, tables_dir, "documents"), tokenizer, read_model(tokenizer_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = shared_files.new_folder(spark, "alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(f"{folder}/links")
    return weigh_links(spark.read.parquet(f"{folder}/links"))
