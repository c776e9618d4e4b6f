"""Document quality by supervised subword embeddings.

Words, word pairs and character n-grams are hashed into buckets, and each
bucket has a learned vector. A document is the mean of its vectors, from which
a softmax layer gives the probability that it is good. Both layers are trained
together by stochastic gradient descent. Scoring needs only what each bucket
adds to the difference of the two classes, one number, so it is a table lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 18
CHAR_GRAMS = (3, 4)
# A text is read in stretches of so many bytes, so that a very long one needs no more memory.
STRETCH = 1 << 20


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's words, word pairs and character n-grams, repeats included."""
    data = (text or "").encode("utf-8", "replace")
    mask = np.uint32(BUCKETS - 1)
    for start in range(0, len(data), STRETCH):
        part = data[start : start + STRETCH]
        tokens = part.split()
        words = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
        yield words & mask
        yield (words[:-1] * np.uint32(0x9E3779B1) + words[1:] >> np.uint32(7)) & mask
        chars = np.frombuffer(part, np.uint8).astype(np.uint32)
        for length in CHAR_GRAMS:
            gram = np.full(max(len(chars) - length + 1, 0), length, np.uint32)
            for place in range(length if len(gram) else 0):
                gram = gram * np.uint32(0x01000193) ^ chars[place : place + len(gram)]
            yield (gram * np.uint32(0x85EBCA6B) >> np.uint32(14)) & mask


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log odds of good quality, and the log odds of a text without words."""

    margins: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, number = 0.0, 0
        for found in buckets(text):
            total += float(self.margins[found].sum(dtype=np.float64))
            number += len(found)
        return 1.0 / (1.0 + float(np.exp(-np.clip(self.bias + total / max(number, 1), -500, 500))))


def train(texts: list[str], labels: list[int], size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit bucket vectors and the softmax layer. Without texts, every score is one half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    inputs = []
    for text in texts:
        found, times = np.unique(np.concatenate([*buckets(text), np.empty(0, np.uint32)]), return_counts=True)
        inputs.append((found.astype(np.int32), (times / max(times.sum(), 1)).astype(np.float32)))
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for row in random.permutation(len(texts)):
            found, share = inputs[row]
            mean = share @ vectors[found]
            odds = mean @ layer + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[row]] -= 1
            pace = np.float32(rate * (1 - step / steps))
            # A document's vectors move as one: the shares are scaled so that its mean moves by a full step.
            pull = share / max(float(share @ share), 1e-9)
            vectors[found] -= pace * np.outer(np.minimum(pull, 20), layer @ error)
            layer -= pace * np.outer(mean, error)
            bias -= pace * error * np.float32(0.1)
            step += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = 4000, longest: int = 50_000) -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: at most ``documents``, each of at most ``longest`` characters.

    The choice follows a hash of doc_id, so it is the same in every run. Longer
    documents are scored like any other but not learned from.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= longest)
    found = sorted(rows.select("doc_id", "text", "label").limit(documents).collect())
    return [row.text for row in found], [row.label for row in found]


def quality_of(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good.

    Every text is scored whole; a null text scores like an empty one.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([shared.value.score(text) for text in part], dtype="float64")

    return scored(text)
