"""SentencePiece models on the tokenizers library: rebuild, encode, decode, and check that both agree.

A model file is a protobuf message. Its pieces, scores and settings become a tokenizer of the tokenizers library,
whose batches run in several threads: the normaliser with its character map, the word marker in place of spaces,
unigram scores or merges in score order, and single bytes for characters without a piece.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from cinder.llm.common import read
from cinder.llm.encoding import PieceEncoder, by_size, opening_tokens, threaded_batches, tokenizer_path

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Texts per task that are also encoded by SentencePiece itself.
CHECKED = 8
#: Bytes of text that a task encodes at a time.
BATCH_BYTES = 1 << 20


def parse(model: bytes):
    """The message in a SentencePiece model file."""
    message = sentencepiece_model_pb2.ModelProto()
    message.ParseFromString(model)
    return message


def _merges(pieces: dict[str, tuple[int, float]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best-scoring result first."""
    found = []
    for piece, (_, score) in pieces.items():
        found += [(-score, i, piece[:i], piece[i:]) for i in range(1, len(piece))
                  if piece[:i] in pieces and piece[i:] in pieces]
    return [(a, b) for *_, a, b in sorted(found)]


def build(model: bytes) -> Tokenizer:
    """The tokenizer that encodes like the SentencePiece model; unigram and BPE models are known."""
    message = parse(model)
    trainer, rules = message.trainer_spec, message.normalizer_spec
    unknown = next(i for i, p in enumerate(message.pieces) if p.type == UNKNOWN)
    if trainer.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in message.pieces], unknown, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        joined = {p.piece: (i, p.score) for i, p in enumerate(message.pieces) if p.type in (NORMAL, USER_DEFINED)}
        core = models.BPE({p.piece: i for i, p in enumerate(message.pieces)}, _merges(joined), fuse_unk=True,
                          unk_token=message.pieces[unknown].piece, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARKER)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    # Where no piece has a marker behind another character, words are encoded alone, which is much faster.
    if not any(MARKER in p.piece.lstrip(MARKER) for p in message.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])])
    return tokenizer


class Codec:
    """Encodes and decodes texts like a SentencePiece model."""

    def __init__(self, model: bytes):
        message, tokenizer = parse(model), build(model)
        self.reference = SentencePieceProcessor(model_proto=model)
        batches = threaded_batches(tokenizer)
        self.encoder = PieceEncoder(batches, opening_tokens(tokenizer, MARKER), joint="")
        plain = message.normalizer_spec.add_dummy_prefix and tokenizer.pre_tokenizer is not None
        self.encode = self.encoder.encode if plain else lambda texts: [
            np.array(ids, dtype="<u4").tobytes() for ids in batches([t or "" for t in texts])]
        self.prefix = bool(message.normalizer_spec.add_dummy_prefix)
        self.surface = [self._surface(p, message.trainer_spec.unk_surface) for p in message.pieces]

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type in (CONTROL, UNKNOWN):
            return unknown.encode() if piece.type == UNKNOWN else b""
        return piece.piece.replace(MARKER, " ").encode()

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return (text[1:] if self.prefix and text[:1] == b" " else text).decode("utf-8", "replace")

    def check(self, texts: list[str | None]) -> None:
        """Raise unless SentencePiece gives the same ids."""
        for text, ids in zip(texts, self.encode(texts)):
            if self.reference.encode(text or "") != np.frombuffer(ids, "<u4").tolist():
                raise ValueError(f"the rebuilt tokenizer differs from SentencePiece on {text[:80]!r}")


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    """The codec of a model; a Python worker keeps it for its later tasks, without the pieces that it remembered."""
    return Codec(model)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, exact): each text's token ids, and whether decoding them gives the text back.

    NULL and empty texts have no ids; ``exact`` is NULL for NULL. Each task also compares its first CHECKED texts with
    SentencePiece and fails on a difference. Repeated rows are encoded each; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, checked = codec(model), False
        for batch in by_size(batches, 1, BATCH_BYTES):
            texts = batch.column(1).to_pylist()
            if not checked:
                own.check(texts[:CHECKED])
                checked = True
            encoded = own.encode(texts)
            ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded]).astype(np.int32)
            values = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32)
            exact = [None if t is None else own.decode(ids) == t for t, ids in zip(texts, encoded)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(exact, pa.bool_())],
                ["id", "n_tokens", "ids", "exact"])
        own.encoder.forget()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, n_tokens BIGINT, ids ARRAY<INT>, exact BOOLEAN").withColumnRenamed(
        "id", id_col)


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """(id, text) from (id, ids); NULL ids give NULL."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            texts = [None if ids is None else own.decode(np.array(ids, dtype="<u4").tobytes())
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    source = encoded.select(F.col(id_col).alias("id"), "ids")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(decode, f"id {kind}, text STRING").withColumnRenamed("id", id_col)


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    with open(tokenizer_path(name, tokenizer_dir), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents under the SentencePiece model."""
    return encode_documents(read(spark, tables_dir, "documents"), read_model(tokenizer_dir))
