"""Toxicity of texts by a chain of linear classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.hashing import text_slices, word_hashes

KNOWN = 2000  # words and word beginnings that the models know
LEAST_SHARE = 0.001  # of the labelled texts that hold a known word
BEGINNINGS = (3, 5, 7)  # letters of word beginnings, for languages that inflect or compound
STEPS = 300  # of the gradient descent
_NO_WORD = re.compile(r"[\W_]+")


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words (runs of letters and digits, in lower case)
    and word beginnings of each whole text, and the places of their texts."""
    found = []
    for text in texts.fill_null("").to_pylist():
        words = set(_NO_WORD.sub(" ", text).lower().split())
        found.append(" ".join(words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS])))
    hashes, ends = word_hashes(pa.array(found, pa.large_string()))
    return hashes, np.repeat(np.arange(len(texts)), np.diff(ends))


@dataclass
class Chain:
    """Linear models of several categories, in order. Each weighs the known
    ``words`` (sorted hashes) and the probabilities that the models before it
    gave; the last weight is the constant."""

    words: np.ndarray
    models: list[np.ndarray]

    def inputs(self, hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
        """A row for each of ``n`` texts, a column for each known word: 1 if held."""
        rows = np.zeros((n, len(self.words)), np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            rows[doc[known], at[known]] = 1
        return rows

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """A column for each category."""
        found = np.empty((len(rows), 0), np.float32)
        for weights in self.models:
            found = np.c_[found, _probability(np.c_[rows, found], weights)]
        return found


def _probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -50, 50)))


def _fit(rows: np.ndarray, wanted: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic regression with an L1 penalty, by accelerated proximal steps."""
    inputs = np.c_[rows, np.ones(len(rows), np.float32)].astype(np.float32)
    weights = np.zeros(inputs.shape[1], np.float32)
    ahead, pace = weights, 1.0
    v = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):  # largest curvature, by power iteration
        v = inputs.T @ (inputs @ v)
        size = np.linalg.norm(v)
        v /= size
    step = 4 * len(inputs) / size / 1.05
    for _ in range(STEPS):
        slope = inputs.T @ (_probability(rows, ahead) - wanted) / len(inputs)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        pace, last = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        ahead, weights = new + np.float32((last - 1) / pace) * (new - weights), new
    return weights


def train_chain(texts: pa.Array, labels: np.ndarray, folds: int = 3, penalty: float = 3e-4) -> Chain:
    """A chain for ``labels``: a row for each text, a column of 0 and 1 for each
    category.

    What a later model learns to make of an earlier one's probabilities must
    hold for new texts. So it is trained on probabilities from models that
    didn't see the row: those of the other ``folds``. Only words that some
    category's texts hold more or less often than others are known, and the
    penalty keeps few of them, so that long texts don't add up noise.
    """
    hashes, doc = distinct_words(texts)
    words, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
    telling = np.zeros(len(words))
    for wanted in labels.T:
        share = wanted.mean()
        found = np.bincount(which, wanted[doc], len(words))
        telling = np.maximum(telling, np.abs(found - n * share) / np.sqrt(n * share * (1 - share) + 1))
    telling[n < max(3, LEAST_SHARE * len(texts))] = -1
    best = np.argsort(-telling, kind="stable")[:KNOWN]
    chain = Chain(np.sort(words[best[telling[best] >= 0]]), [])
    rows, fold = chain.inputs(hashes, doc, len(texts)), np.arange(len(texts)) % folds
    for i, wanted in enumerate(labels.T.astype(np.float32)):
        chain.models.append(_fit(rows, wanted, penalty))
        if i + 1 < labels.shape[1]:
            unseen = np.zeros(len(rows), np.float32)
            for k in range(folds):
                if (fold != k).any():
                    unseen[fold == k] = _probability(rows[fold == k], _fit(rows[fold != k], wanted[fold != k], penalty))
            rows = np.c_[rows, unseen]
    return chain


def toxic_documents(documents: DataFrame, labels: DataFrame, categories: list[str], id: str = "doc_id",
                    text: str = "text", threshold: float = 0.4, most: int = 6000) -> DataFrame:
    """``id``, the probability ``p_<category>`` of each of ``categories`` and
    ``toxic`` for each document: whether that of the last category reaches
    ``threshold``.

    ``labels`` says 0 or 1 by id; rows with a null are left out, and of several
    for one id the largest counts. About ``most`` labelled texts at most,
    chosen by a hash of the id, are fetched to train the chain; all documents
    are scored. Without labelled texts the probabilities are null and nothing
    is toxic. A null text is an empty one.
    """
    spark = documents.sparkSession
    known = labels.dropna(subset=[id, *categories]).groupBy(id).agg(*[F.max(c).alias(c) for c in categories])
    chosen = known.where(F.pmod(F.xxhash64(id), F.lit(max(1, known.count()))) < most)
    # About ``most`` short rows at most, so every task can hold them.
    sample = documents.select(id, text).join(F.broadcast(chosen), id).toArrow().sort_by(id)
    scored = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    names = [f"p_{c}" for c in categories]
    if not sample.num_rows:
        return scored.select(F.col("id").alias(id), *[F.lit(None).cast("double").alias(p) for p in names], F.lit(False).alias("toxic"))
    wanted = np.column_stack([sample[c].to_numpy() for c in categories])
    shared = spark.sparkContext.broadcast(train_chain(sample[text].combine_chunks(), wanted))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        for batch in batches:
            for i, texts in text_slices(batch["text"]):
                found = chain.probabilities(chain.inputs(*distinct_words(texts), len(texts))).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(i, len(texts)), *[pa.array(p) for p in found.T], pa.array(found[:, -1] >= threshold)],
                    ["id", *names, "toxic"])

    kind = scored.schema["id"].dataType.simpleString()
    fields = "".join(f"`{p}` double, " for p in names)
    return scored.mapInArrow(score, f"id {kind}, {fields}toxic boolean").withColumnRenamed("id", id)
