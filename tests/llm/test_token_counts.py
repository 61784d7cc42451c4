"""Token counts per context limit against plain sums."""

from __future__ import annotations

import os

from cinder.llm import token_counts as tc


def test_suffix_sums(spark, monkeypatch):
    monkeypatch.setattr(tc, "BUCKET", 4)
    lengths = [0, 0, 1, 3, 3, 3, 7, 8, 20, 21, 21, 400]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens BIGINT, n_docs BIGINT")
    limits = tc.context_limits(histogram)
    rows = {r.n_tokens: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.docs_reaching == sum(n >= limit for n in lengths)
        assert r.tokens_reaching == sum(n for n in lengths if n >= limit)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.tokens_kept + r.tokens_cut == sum(lengths)
        assert abs(r.share_below - sum(n < limit for n in lengths) / len(lengths)) < 1e-12
    for limit in (0, 2, 10, 21, 399, 1000):
        assert tc.tokens_at_limit(limits, limit).first().tokens_kept == sum(min(n, limit) for n in lengths)
    for share in (0.0, 0.25, 0.5, 0.9, 1.0):
        expected = next(n for n in sorted(lengths) if sum(m <= n for m in lengths) >= share * len(lengths))
        assert tc.length_quantile(limits, share).first().n_tokens == expected


def test_lengths_of_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [None, "", "a b", "a b", "é" * 50, "word " * 9000]
    schema = "doc_id BIGINT, text STRING, n_tokens STRING"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = [len(plain.encode(t or "").ids) for t in texts]
    got = {r.n_tokens: r.n_docs for r in tc.document_lengths(spark, str(tmp_path)).collect()}
    assert got == {n: lengths.count(n) for n in lengths}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert tc.document_lengths(spark, f"{tmp_path}/none").count() == 0
