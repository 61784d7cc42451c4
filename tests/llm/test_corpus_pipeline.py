"""The pipeline's stages on documents made for the test: what goes, what stays, and that the mix is encoded."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n=120: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)) + "."
    texts = {i: prose() for i in range(120)}
    # Insults in every sixth text, and texts of symbols, are put there for the filters to find.
    toxic = {i for i in texts if i % 6 == 0}
    for i in toxic:
        texts[i] += " you idiot and moron, worthless scum"
    texts |= {1000 + i: prose().replace(" ", " %%% ") for i in range(10)} | {2000 + i: texts[2 * i + 1] for i in range(9)}
    texts |= {3000: None, 3001: "", 3002: "short"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet")
    expected = [set(texts) - set(range(1000, 1010)) - {3000, 3001, 3002}]
    expected += [expected[0] - toxic, expected[0] - toxic - set(range(2000, 2009))]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in schema.split(", ")], name
        assert sorted(r.doc_id for r in docs.collect()) == sorted(ids), name
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} <= expected[-1] and result.count() > 60
    assert result.where("NOT exact OR n_tokens = 0").count() == 0
