"""Text quality from supervised subword embeddings.

A document is the average of learned vectors of its hashed words and
character n-grams, followed by a softmax layer, trained by stochastic
gradient descent. As the average and the layer are linear, scoring needs one
number per bucket: the vectors multiplied out with the layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from udara.llm.samples import Weights, label_counts, labelled, learn_from_all, passes
from udara.llm.textarrays import (
    SPACED_CASED,
    TextSlice,
    characters,
    gram_buckets,
    span_sums,
    text_slices,
    word_hashes,
)

BITS = 16
GRAMS = (2, 3, 4)


@dataclass(frozen=True)
class QualityModel:
    """Log-odds that each bucket adds, a row for each kind of feature, and those of a text without any."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Probability of label 1 for each text; an empty text gets that of the intercept."""
        found = []
        for part in text_slices(texts):
            total, count = np.zeros(len(part.starts) - 1), np.zeros(len(part.starts) - 1)
            for k, (buckets, starts, short) in enumerate(_features(part)):
                sums, counts = span_sums(self.weights[k][buckets], starts, short)
                total, count = total + sums, count + counts
            found.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.intercept))))
        return np.concatenate([np.zeros(0), *found])


def _features(part: TextSlice):
    """Buckets of a slice by kind: words, whether a word repeats the last one, then each n-gram size.

    Each kind is (buckets, first index of each text, last positions of a text to leave out).
    """
    hashes, bounds = word_hashes(part, SPACED_CASED)
    yield (hashes >> np.uint64(64 - BITS)).astype(np.uint32), bounds, 0
    yield (hashes[1:] == hashes[:-1]).astype(np.uint32), bounds, 1
    points, starts = characters(part)
    for size in GRAMS:
        yield gram_buckets(points, size, BITS), starts, size - 1


def _learn(weights: Weights, parts: Iterator[tuple[pa.Array, np.ndarray]], bias: np.ndarray, step: float) -> None:
    """Go once over texts and labels by stochastic gradient descent, which changes the weights in place."""
    vectors, layer = weights["vectors"], weights["layer"]
    for texts, labels in parts:
        for part in text_slices(texts):
            features = list(_features(part))
            for k in range(len(part.starts) - 1):
                ids = [f[s[k]:max(s[k], s[k + 1] - short)].astype(np.int32) + (n << BITS)
                       for n, (f, s, short) in enumerate(features)]
                ids, times = np.unique(np.concatenate(ids), return_counts=True)
                shares = (times / max(1, times.sum())).astype(np.float32)
                own = vectors[ids]
                mean = shares @ own
                logits = mean @ layer + bias
                chance = np.exp(logits - logits.max())
                chance /= chance.sum()
                chance[labels[part.row + k]] -= 1
                error = chance.astype(np.float32)
                own -= step * len(ids) ** 0.5 * np.outer(shares, layer @ error)
                vectors[ids] = own
                layer -= step * np.outer(mean, error)


def fit(documents: DataFrame, labels: DataFrame, learn: Column, width: int = 12, rate: float = 0.5, seed: int = 11) -> QualityModel:
    """Learn bucket vectors and the output layer from all label rows where ``learn`` holds.

    With a single label (or no rows) the model answers its share everywhere.
    That share is also the fixed intercept, so texts without features get it.
    """
    rows = labelled(documents, labels, "quality", learn)
    shares = label_counts(rows)
    count, kinds = sum(shares.values()), len(GRAMS) + 2
    share = (shares.get(1, 0) + 1) / (count + 2)
    bias = np.log([1 - share, share]).astype(np.float32)
    if len(shares) < 2:
        return QualityModel(np.zeros((kinds, 1 << BITS), np.float32), float(bias[1] - bias[0]))
    weights = {"vectors": np.random.default_rng(seed).normal(0, 0.1, (kinds << BITS, width)).astype(np.float32),
               "layer": np.zeros((width, 2), np.float32)}
    weights["layer"][0] = -1, 1
    epochs = passes(count)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        weights = learn_from_all(rows, count, weights, lambda w, parts, step=step: _learn(w, parts, bias, step))
    odds = weights["vectors"] @ (weights["layer"][:, 1] - weights["layer"][:, 0])
    return QualityModel(odds.reshape(kinds, -1), float(bias[1] - bias[0]))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Every document with ``quality_score`` (0 to 1, higher is better); its other columns stay.

    Null texts count as empty. A column already named ``quality_score`` is
    replaced.
    """
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return documents.withColumn("quality_score", F.arrow_udf(probability, "double")("text"))
