"""Token alignment against a direct computation for each text."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from cinder.llm import token_alignment as ta

TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat on  the mat.\n\n", "naïve café 😀 ▁x", "<|endoftext|> <s> </s>",
         "unbelievable tokenization", "The cat sat.", "\x00\x01 tab\there", " lead", "日本語のテキスト", "é   x"]


def expected(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    byte = {**{chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    byte |= {chr(256 + k): i for k, i in enumerate(i for i in range(256) if chr(i) not in byte)}

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    found = []
    for doc_id, text in docs:
        xs = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ys = b.encode(text or "")
        sides = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in xs], [(i, piece(i)) for i in ys]]
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in sides):
            found.append((doc_id, [], [], [], ""))
            continue
        ends = [{}, {}]
        for side, out in zip(sides, ends):
            at = 0
            for i, t in side:
                at += len(t)
                out[at] = i
        common = sorted(ends[0].keys() & ends[1].keys())
        parts = [[[] for _ in common] for _ in ends]
        for out, part in zip(ends, parts):
            for end, i in out.items():
                part[bisect_left(common, end)].append(str(i))
        groups = ["|".join(map(",".join, both)) for both in zip(*parts)]
        found.append((doc_id, xs, ys, [(ends[0][k], ends[1][k]) for k in common], ";".join(groups)))
    counts = Counter(p for *_, links, _ in found for p in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return sorted((d, len(xs), len(ys), len(ls), len(ls), sha256(g.encode()).hexdigest() if g else "",
                   sum(counts[p] == best[p[1]] for p in ls), sum(counts[p] for p in ls)) for d, xs, ys, ls, g in found)


def _run(spark, path):
    return sorted(tuple(r) for r in ta.document_alignment(spark, path).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect())


def test_equals_direct_computation(spark, tmp_path):
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "a"), (90, "The long cat. " * 9000), (91, "x" * 30_000)]
    spark.createDataFrame([(*d, 0) for d in docs], "doc_id BIGINT, text STRING, batch INT").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    assert _run(spark, str(tmp_path)) == expected(docs)


def test_documents_of_the_corpus(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert _run(spark, sf001) == expected(docs)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id BIGINT, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    assert _run(spark, str(tmp_path)) == []
