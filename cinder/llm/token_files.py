"""Binary token files: documents as runs of token ids, Simple-8b coded, in ascending id order.

A file holds, after its mark, the packed words, then the offset of each block's first word, the document ids and
their numbers of tokens, and a tail with the four counts. Readers fetch the tail first and then decode any run of
blocks alone. Files hold consecutive ranges of document ids; one manifest row per file tells their order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm import shared_files, simple8b
from cinder.llm.common import materialise, read
from cinder.llm.encoding import BulkEncoder, by_size, byte_level_encoder, read_text, tokenizer_path

MARK = b"S8BTOK1\n"
#: Ids packed or unpacked at a time; a multiple of the block size.
CHUNK = 1024 * simple8b.BLOCK
#: Bytes of text that a task encodes at a time; the more, the fewer words are encoded again.
BATCH_BYTES = 16 << 20


class Writer:
    def __init__(self, stream):
        self.stream, self.waiting, self.n_waiting = stream, [], 0
        self.doc_ids, self.lengths, self.offsets, self.n_words = [], [], [], 0
        stream.write(MARK)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= CHUNK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // CHUNK * CHUNK
            for i in range(0, whole, CHUNK):
                self._pack(ids[i:i + CHUNK])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _pack(self, ids: np.ndarray) -> None:
        words, offsets = simple8b.pack(ids)
        self.offsets.append(offsets + self.n_words)
        self.n_words += len(words)
        self.stream.write(words.astype("<u8").tobytes())

    def close(self) -> int:
        """Write the rest; returns the number of ids."""
        if self.n_waiting:
            self._pack(np.concatenate(self.waiting))
        offsets = np.concatenate([*self.offsets, np.empty(0, dtype=np.int64)])
        n_ids = sum(self.lengths)
        for part in (offsets, self.doc_ids, self.lengths, [self.n_words, len(offsets), len(self.doc_ids), n_ids]):
            self.stream.write(np.asarray(part, dtype="<i8").tobytes())
        self.stream.close()
        return n_ids


def read_documents(stream) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of each document of a token file, holding one run of blocks and one document at a time."""
    array = lambda at, n: np.frombuffer(stream.read_at(8 * n, at), dtype="<i8")
    size = stream.size()
    n_words, n_blocks, n_docs, n_ids = array(size - 32, 4).tolist()
    if stream.read_at(len(MARK), 0) != MARK:
        raise ValueError("not a token file")
    index = len(MARK) + 8 * n_words
    offsets = np.append(array(index, n_blocks), n_words)
    doc_ids, lengths = array(index + 8 * n_blocks, n_docs), array(index + 8 * (n_blocks + n_docs), n_docs)
    step, block, rest = CHUNK // simple8b.BLOCK, 0, np.empty(0, dtype=np.uint64)
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist()):
        parts, have = [rest], len(rest)
        while have < length:
            stop = min(block + step, n_blocks)
            words = array(len(MARK) + 8 * int(offsets[block]), int(offsets[stop] - offsets[block])).view("<u8")
            n = min(stop * simple8b.BLOCK, n_ids) - block * simple8b.BLOCK
            parts.append(simple8b.unpack(words, offsets[block:stop] - offsets[block], n))
            have += n
            block = stop
        joined = np.concatenate(parts) if len(parts) > 1 else rest
        yield doc_id, joined[:length]
        rest = joined[length:]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write all documents in ascending id order; returns the manifest (file_no, path, n_docs, n_ids, first_start).

    ``end_id`` ends every document; NULL and empty texts hold nothing else. Documents with equal ids stand side by
    side, in the order of their texts. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = shared_files.new_folder(spark, "token-files")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], dtype="<u4").tobytes()
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = None
        encoder = byte_level_encoder(tokenizer_json, kind=BulkEncoder)
        for batch in by_size(batches, 1, BATCH_BYTES):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                if writer is None:
                    path, stream = shared_files.create(folder, ".tokens")
                    writer = Writer(stream)
                writer.add(doc_id, np.frombuffer(ids + end, dtype="<u4"))
        if writer:
            n_ids = writer.close()
            yield pa.RecordBatch.from_pylist([{"file_no": TaskContext.get().partitionId(), "path": path,
                                               "n_docs": len(writer.doc_ids), "n_ids": n_ids}])

    ordered = source.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    files = materialise(ordered.mapInArrow(write, "file_no BIGINT, path STRING, n_docs BIGINT, n_ids BIGINT"))
    # One row per file.
    before = F.sum("n_ids").over(Window.orderBy("file_no")) - F.col("n_ids")
    return files.withColumn("first_start", before)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from its file; one task per file."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, start = [], file["first_start"]
                with shared_files.open_file(file["path"]) as stream:
                    for doc_id, ids in read_documents(stream):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = materialise(manifest)
    last = files.agg(F.max("file_no")).first()[0]
    spread = files if last is None else files.repartitionById(last + 1, F.col("file_no").cast("int"))
    return spread.mapInArrow(decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and read them back, one row per document."""
    tokenizer = read_text(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(write_token_files(read(spark, tables_dir, "documents"), tokenizer))
