"""Toxicity by a classifier chain: one linear model per category, each of which sees what the earlier ones found.

Documents are sets of lower-cased words and word beginnings, since many languages inflect and compound. A category's
logistic regression reads those that go with the category in the labelled sample, and the probabilities of all earlier categories. In training these probabilities are out of
fold: a document's come from a model that has not seen it, as is the case for all other documents later.

Models are fitted on a sample of bounded size; every document is scored, in whole, by Spark tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.common import read

#: Training uses at most this many labelled documents, picked by a hash of their ids.
MAX_LABELLED = 5_000
FOLDS = 4
#: Words a model reads at most, and how far above chance (in standard deviations) they must go with the category.
MAX_WORDS, LEAST_LIFT = 60, 5.0
#: Bytes that a word and its inflections share at their beginning.
BEGINNING = 4
#: Words that tell kinds of toxicity apart where documents are only labelled toxic or not.
KINDS = {
    "name_calling": ["idiot", "moron", "clown", "loser", "scum"],
    "contempt": ["worthless", "pathetic", "disgusting", "stupid", "trash"],
}

# ASCII letters become lower case, other ASCII characters blanks; bytes of other letters stay.
_LETTERS = bytes(i if i >= 128 else ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256))


def word_set(text: str | None) -> set[bytes]:
    """The words of a text, and the first BEGINNING bytes of longer ones, marked with a star."""
    words = set((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    return words | {w[:BEGINNING] + b"*" for w in words if len(w) > BEGINNING}


class Sample:
    """The word sets of the labelled documents, as numbers."""

    def __init__(self, sets: list[set[bytes]]):
        number: dict[bytes, int] = {}
        self.sets = sets
        self.held = np.array([number.setdefault(w, len(number)) for s in sets for w in sorted(s)], dtype=np.int64)
        self.row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self.words = list(number)


class Linear:
    """A logistic regression over the presence of some words and over earlier probabilities."""

    def __init__(self, sample: Sample, rows: np.ndarray, earlier: np.ndarray, labels: np.ndarray):
        """Fit on the sample's ``rows`` by Newton steps with a small ridge penalty."""
        y, earlier = labels[rows], earlier[rows]
        rate = y.mean() if len(y) else 0.0
        spread = rate * (1 - rate)
        own = np.isin(sample.row, rows)
        n = np.bincount(sample.held[own], minlength=len(sample.words))
        with_y = np.bincount(sample.held[own], weights=labels[sample.row[own]], minlength=len(sample.words))
        lift = np.where(n > 2, with_y - rate * n, 0) / np.sqrt(np.maximum(n * spread, 1e-9))
        chosen = [i for i in np.argsort(-lift, kind="stable")[:MAX_WORDS] if lift[i] > LEAST_LIFT and spread]
        self.column = {sample.words[i]: k for k, i in enumerate(chosen)}
        self.weights = np.zeros(len(chosen) + earlier.shape[1] + 1)
        x = self.inputs([sample.sets[i] for i in rows], earlier)
        self.weights[-1] = math.log((rate + 1e-4) / (1 - rate + 1e-4))
        penalty = np.append(np.full(x.shape[1] - 1, 0.1), 1e-6)
        for _ in range(30 if spread else 0):
            p = self.probability(x)
            slope = x.T @ (p - y) + penalty * self.weights
            step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), slope)
            self.weights -= step
            if np.abs(step).max() < 1e-3:
                break

    def inputs(self, sets: list[set[bytes]], earlier: np.ndarray) -> np.ndarray:
        x = np.zeros((len(sets), len(self.weights)))
        for row, words in enumerate(sets):
            x[row, [self.column[w] for w in self.column.keys() & words]] = 1
        x[:, len(self.column):-1] = earlier
        x[:, -1] = 1
        return x

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))

    def predict(self, sets: list[set[bytes]], earlier: np.ndarray) -> np.ndarray:
        return self.probability(self.inputs(sets, earlier))


def fit_chain(texts: list[str | None], labels: np.ndarray, folds: int = FOLDS) -> list[Linear]:
    """One model per column of 0/1 ``labels``, in order."""
    sample = Sample([word_set(t) for t in texts])
    every = np.arange(len(texts))
    earlier, chain = np.zeros((len(texts), 0)), []
    for y in labels.T.astype(float):
        chain.append(Linear(sample, every, earlier, y))
        unseen = np.zeros(len(texts))
        for k in range(folds):
            own = every[every % folds == k]
            model = Linear(sample, every[every % folds != k], earlier, y)
            unseen[own] = model.predict([sample.sets[i] for i in own], earlier[own])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score(docs: DataFrame, chain: list[Linear], categories: list[str], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, p_<category>...) for every row of ``docs``; texts without words, NULL ones too, score 0."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [word_set(t) for t in batch.column(1).to_pylist()]
            found = np.zeros((len(sets), 0))
            for model in chain:
                found = np.column_stack([found, model.predict(sets, found)])
            found *= np.array([bool(s) for s in sets], dtype=float)[:, None]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T.copy())],
                                             ["id", *(f"p_{c}" for c in categories)])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = ", ".join(f"p_{c} DOUBLE" for c in categories)
    return source.mapInArrow(predict, f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def labelled_kinds(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """(text, name_calling, contempt, toxic) of at most ``most`` labelled documents, in a fixed order.

    A toxic document is of a kind when it holds one of the kind's words. Rows without a label are left out.
    """
    picked = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    kinds = [(F.col("toxic") * F.coalesce(F.lower("text").rlike(rf"\b({'|'.join(words)})\b"), F.lit(False)).cast("int"))
             .alias(kind) for kind, words in KINDS.items()]
    return rows.orderBy("doc_id", "text").limit(most).select("text", *kinds, "toxic")


def judge(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, p_name_calling, p_contempt, p_toxic, is_toxic) from a chain fitted on the bounded ``labelled`` rows.

    Without labelled rows every document counts as clean.
    """
    sample = labelled.toPandas()
    categories = [*KINDS, "toxic"]
    chain = fit_chain(sample["text"].tolist(), sample[categories].to_numpy(dtype=float))
    return score(docs, chain, categories).withColumn("is_toxic", F.col("p_toxic") >= threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities and the verdict for every document."""
    docs = read(spark, tables_dir, "documents")
    return judge(docs, labelled_kinds(docs, read(spark, tables_dir, "labels")))
