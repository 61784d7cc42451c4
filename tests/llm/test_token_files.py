"""Simple-8b round trips, and token files against the tokenizer applied to each text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinder.llm import simple8b, token_files
from cinder.llm.encoding import BulkEncoder, byte_level_encoder, read_text, tokenizer_path

ODD = [None, "", " ", "a", "a  b", "a   b ", "\n\n x", "x\n \nw", "don't stop", "<|endoftext|> 12 ä  b", "\U0001f600 é"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50256), st.integers(0, 2**64 - 1)), max_size=3000))
def test_simple8b_round_trip(ids):
    ids = np.array(ids * 2, dtype=np.uint64)
    words, offsets = simple8b.pack(ids)
    assert simple8b.unpack(words, offsets, len(ids)).tolist() == ids.tolist()


def test_simple8b_packs():
    assert len(simple8b.pack(np.ones(6000, dtype=np.uint64))[0]) <= 6 * 18
    words, _ = simple8b.pack(np.full(4096, 2**15 - 1, dtype=np.uint64))
    assert len(words) == 1024


@pytest.mark.parametrize("special_as_text", [False, True])
def test_pieces_encode_like_whole_texts(special_as_text):
    from tokenizers import Tokenizer

    source = read_text(tokenizer_path("byte_bpe_50k.json"))
    plain = Tokenizer.from_str(source)
    plain.encode_special_tokens = special_as_text
    for text, ids in zip(ODD, byte_level_encoder(source, special_as_text).encode(ODD)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_bulk_encoding_encodes_each_word_once(monkeypatch):
    from tokenizers import Tokenizer

    source = read_text(tokenizer_path("byte_bpe_50k.json"))
    encoder, plain = byte_level_encoder(source, kind=BulkEncoder), Tokenizer.from_str(source)
    texts = ODD + ["it's a. b, c\nd.\nE x_y Ünï. ß! 中文. 12. a's\n(b) d'll, \u00b2. \u0301. a\tb \x00 \u00a0x", "x y", "x. y.", "é"]
    texts += [" ".join(f"w{i % 97}.{i % 89}, Straße{"!.,;"[i % 4]}" for i in range(k, 2000)) for k in range(9)]
    given, batch = [], encoder.encode_batch
    monkeypatch.setattr(encoder, "encode_batch", lambda part: given.extend(part) or batch(part))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
    words = " ".join(given).split()
    assert words.count("Straße") == 1 and "Straße!" not in words


@pytest.mark.parametrize("chunk", [1, 1024])
def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch, chunk):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "CHUNK", chunk * simple8b.BLOCK)
    texts = {7 * i - 30: t for i, t in enumerate(ODD + ["long text " * 4000] + [f"text {i} more" for i in range(40)])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING").repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in token_files.document_token_files(spark, str(tmp_path)).collect()}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, {}
    for i in sorted(texts):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert got == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    tokenizer = read_text(tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(token_files.write_token_files(docs, tokenizer)).count() == 0
