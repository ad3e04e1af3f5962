"""Toxic text from a convolutional classifier over hashed word embeddings.

Filters of several widths slide over the word vectors of a text, each keeps
its highest response, and a logistic layer weighs those. Thresholds by
language, calibrated on texts kept out of training, flag documents next to
the plain score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from udara.llm.samples import MOST_PASSES, Weights, label_counts, labelled, learn_from_all, passes
from udara.llm.textarrays import LETTERS, TextSlice, stem_hashes, text_slices, word_hashes

WIDTHS = (1, 2, 3)
FILTERS = 8
VECTOR = 12
SLOT_BITS = 18
STEM_BYTES = 4
#: Words in fewer training texts, or in a smaller share of them, go by their stem; rare stems share one vector.
LEAST_TEXTS = 3
LEAST_SHARE = 0.005
#: Rows of the embedding that stand for no word: past the end of a text, and a rare word.
END, RARE = 0, 1
#: Thresholds are multiples of one part in this many.
LEVELS = 1000


@dataclass(frozen=True)
class Vocabulary:
    """Hash slots of known words; a slot also holds the whole hash, so other words don't pass for its own."""

    hashes: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, known: np.ndarray, times: np.ndarray, texts: int) -> Vocabulary:
        """Words in enough of the texts to learn from; where two share a slot, the more frequent one has it."""
        order = np.lexsort([known, times])
        known = known[order][times[order] >= least_texts(texts)]
        hashes, rows = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, RARE, np.int32)
        slots = known >> np.uint64(64 - SLOT_BITS)
        hashes[slots] = known
        rows[slots] = np.arange(len(known)) + RARE + 1
        return cls(hashes, rows)

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """Rows of terms, each a word's hash and its stem's."""
        rows = RARE
        for hashes in (terms[:, 1], terms[:, 0]):
            slots = hashes >> np.uint64(64 - SLOT_BITS)
            rows = np.where(self.hashes[slots] == hashes, self.rows[slots], rows)
        return rows


def least_texts(texts: int) -> float:
    """In how many of a number of texts a word must be to have a vector of its own."""
    return max(LEAST_TEXTS, LEAST_SHARE * texts)


def _terms(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its stem, and the index of each text's first word (plus the total)."""
    words, bounds = word_hashes(part, LETTERS)
    return np.stack([words, stem_hashes(part, LETTERS, STEM_BYTES)], axis=1), bounds


def _padded(terms: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of a slice with room for the widest filter after each text, and where each text begins."""
    room = max(WIDTHS)
    counts = np.diff(bounds)
    starts = np.concatenate([[0], np.cumsum(counts + room)])
    rows = np.full(starts[-1], END, np.int32)
    rows[np.arange(len(terms)) + np.repeat(np.arange(len(counts)) * room, counts)] = vocabulary(terms)
    return rows, starts


@dataclass(frozen=True)
class ToxicityModel:
    """The trained network, and for each language the score from which a text is flagged."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    offsets: dict[int, np.ndarray]
    layer: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Probability of label 1 for each text, over all of its words."""
        # A filter's response is a sum of one term for each word under it: look the terms up instead of multiplying.
        terms = {w: [(self.vectors @ f[k * VECTOR:(k + 1) * VECTOR]).astype(np.float32) for k in range(w)]
                 for w, f in self.filters.items()}
        found = [np.zeros(0)]
        for part in text_slices(texts):
            rows, starts = _padded(*_terms(part), self.vocabulary)
            peaks = []
            for width, tables in terms.items():
                response = np.take(tables[0], rows, axis=0)
                for k in range(1, width):
                    response[:-k] += np.take(tables[k], rows[k:], axis=0)
                for k in range(1, width):  # a filter that begins there reaches into the next text
                    response[starts[1:] - k] = -np.inf
                peaks.append(np.maximum(np.maximum.reduceat(response, starts[:-1], axis=0) + self.offsets[width], 0))
            found.append(1 / (1 + np.exp(-(np.hstack(peaks) @ self.layer + self.intercept))))
        return np.concatenate(found)


def train(texts: list[str], labels: np.ndarray, shares: dict[int, int], epochs: int = MOST_PASSES) -> ToxicityModel:
    """Learn word vectors, filters and the logistic layer together from texts in memory.

    ``shares`` holds how many rows of each label there are. With a single
    label (or no rows) the model answers its share everywhere.
    """
    whole = pa.array(texts, pa.large_string())
    known, times = _word_counts(whole, labels)
    vocabulary = Vocabulary.build(known, times.sum(axis=0), len(texts))
    weights = _start(vocabulary, *_word_counts(whole, labels, vocabulary), shares)
    for epoch in range(epochs if len(shares) == 2 else 0):
        _learn(weights, iter([(whole, labels)]), vocabulary, epoch, epochs)
    return _model(vocabulary, weights, shares)


def _word_counts(texts: pa.Array, labels: np.ndarray, vocabulary: Vocabulary | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems, or their rows in a vocabulary, and in how many texts of label 0 and 1 each is."""
    found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_slices(texts):
        terms, bounds = _terms(part)
        ids = vocabulary(terms).astype(np.uint64) if vocabulary else terms
        for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = np.unique(ids[a:b])
            found[0].append(own)
            found[1].append(np.full(len(own), labels[part.row + n]))
    known, places = np.unique(np.concatenate(found[0]), return_inverse=True)
    owners = np.concatenate(found[1])
    return known, np.stack([np.bincount(places[owners == k], minlength=len(known)) for k in (0, 1)])


def _start(vocabulary: Vocabulary, known: np.ndarray, times: np.ndarray, shares: dict[int, int], seed: int = 5) -> Weights:
    """Weights before training: random but for each word's leaning, how much likelier it is in texts of label 1.

    Leanings of rare words are drawn towards 0.
    """
    rng = np.random.default_rng(seed)
    size = int(vocabulary.rows.max()) + 1
    share = (shares.get(1, 0) + 1) / (sum(shares.values()) + 2)
    weights = {"vectors": rng.normal(0, 0.1, (size, VECTOR)), "layer": np.full(len(WIDTHS) * FILTERS, 0.3),
               "bias": np.array([np.log(share / (1 - share))])}
    for w in WIDTHS:
        weights[f"filter{w}"] = rng.normal(0, 0.5 / w ** 0.5, (w * VECTOR, FILTERS))
        weights[f"offset{w}"] = np.full(FILTERS, -0.5)
    seen = np.full((2, size), 2.0)
    seen[:, known.astype(np.int64)] += times
    weights["vectors"][:, 0] = np.log(seen[1] / (shares.get(1, 0) + 4)) - np.log(seen[0] / (shares.get(0, 0) + 4))
    weights["vectors"][:2] = 0
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _model(vocabulary: Vocabulary, weights: Weights, shares: dict[int, int]) -> ToxicityModel:
    layer = weights["layer"] if len(shares) == 2 else np.zeros_like(weights["layer"])
    return ToxicityModel(vocabulary, weights["vectors"], {w: weights[f"filter{w}"] for w in WIDTHS},
                         {w: weights[f"offset{w}"] for w in WIDTHS}, layer, float(weights["bias"][0]))


def _learn(weights: Weights, parts: Iterator[tuple[pa.Array, np.ndarray]], vocabulary: Vocabulary, epoch: int, epochs: int,
           batch: int = 32, rate: float = 0.01) -> None:
    """Go once over texts and labels by Adam on small batches, which changes the weights in place."""
    rng, step, tick = np.random.default_rng(epoch), rate * (1 - epoch / epochs), 0
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    for texts, labels in parts:
        words = [h[a:b] for part in text_slices(texts) for h, s in [_terms(part)] for a, b in zip(s[:-1], s[1:])]
        order = rng.permutation(len(words))
        for picked in (order[at:at + batch] for at in range(0, len(order), batch)):
            bounds = np.concatenate([[0], np.cumsum([len(words[n]) for n in picked])])
            rows, starts = _padded(np.concatenate([words[n] for n in picked]), bounds, vocabulary)
            tick += 1
            for k, slope in _slopes(weights, rows, starts, labels[picked]).items():
                first, second = moments[k]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                weights[k] -= step * first / (1 - 0.9 ** tick) / (np.sqrt(second / (1 - 0.999 ** tick)) + 1e-6)
            weights["vectors"][:2] = 0


def _slopes(weights: dict[str, np.ndarray], rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the log loss of one batch, passed back through the highest response of each filter."""
    begins, peaks, places = starts[:-1], [], []
    for w in WIDTHS:
        seen = np.hstack([weights["vectors"][rows[k:len(rows) - w + 1 + k]] for k in range(w)])
        response = seen @ weights[f"filter{w}"]
        best = np.stack([a + response[a:b - w + 1].argmax(0) for a, b in zip(begins, starts[1:])])
        places.append((best, seen))
        peaks.append(np.take_along_axis(response, best, 0) + weights[f"offset{w}"])
    peaks = np.hstack(peaks)
    kept = np.maximum(peaks, 0)
    chance = 1 / (1 + np.exp(-(kept @ weights["layer"] + weights["bias"][0])))
    error = ((chance - labels) / len(labels)).astype(np.float32)
    slopes = {"layer": kept.T @ error + 1e-4 * weights["layer"], "bias": error.sum(keepdims=True),
              "vectors": 1e-5 * weights["vectors"]}
    back = np.outer(error, weights["layer"]) * (peaks > 0)
    for n, w in enumerate(WIDTHS):
        best, seen = places[n]
        own = back[:, n * FILTERS:(n + 1) * FILTERS]
        slopes[f"offset{w}"] = own.sum(0)
        slopes[f"filter{w}"] = np.einsum("bf,bfv->vf", own, seen[best]) + 1e-5 * weights[f"filter{w}"]
        passed = own[:, :, None] * weights[f"filter{w}"].T
        for k in range(w):
            np.add.at(slopes["vectors"], rows[best + k], passed[:, :, k * VECTOR:(k + 1) * VECTOR])
    return slopes


def calibrate(levels: pd.DataFrame) -> dict[str, float]:
    """For each language, the threshold with the best F1 on texts kept out of training; 0.5 where a label is missing.

    ``levels`` counts them by ``lang``, ``level`` (the score in parts of
    ``LEVELS``, rounded down) and ``label``.
    """
    thresholds = {}
    for language, own in levels.groupby("lang"):
        counts = np.zeros((2, LEVELS + 1))
        np.add.at(counts, (own["label"].to_numpy(), own["level"].to_numpy()), own["count"].to_numpy())
        thresholds[language] = 0.5
        if counts.sum(axis=1).all():
            flagged = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
            f1 = 2 * flagged[1] / (flagged.sum(axis=0) + counts[1].sum())
            best = np.flatnonzero(f1 == f1.max())
            thresholds[language] = float(best[np.abs(best - LEVELS // 2).argmin()] / LEVELS)
    return thresholds


def _counted(rows: DataFrame, least: float = 0, vocabulary: Vocabulary | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``_word_counts`` of all rows, for those in at least as many texts as given."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, times = _word_counts(batch["text"], batch["label"].to_numpy(), vocabulary)
            yield pa.record_batch({"word": known.view(np.int64), "clean": times[0], "toxic": times[1]})

    found = (rows.select("text", "label").mapInArrow(count, "word bigint, clean bigint, toxic bigint")
             .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("clean") + F.col("toxic") >= least).toPandas())
    return found["word"].to_numpy(np.int64).view(np.uint64), found[["clean", "toxic"]].to_numpy(np.int64).T


def fit(documents: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Train on all label rows where ``learn`` holds, but for a sixth that calibrates the thresholds by language."""
    rows = labelled(documents, labels, "toxic", learn)
    kept = F.pmod(F.xxhash64("place"), F.lit(6)) == 5
    own, rest = rows.where(~kept), rows.where(kept)
    shares = label_counts(own)
    count = sum(shares.values())
    known, times = _counted(own, least_texts(count))
    vocabulary = Vocabulary.build(known, times.sum(axis=0), count)
    weights = _start(vocabulary, *_counted(own, vocabulary=vocabulary), shares)
    epochs = passes(count) if len(shares) == 2 else 0
    for epoch in range(epochs):
        weights = learn_from_all(own, count, weights, lambda w, parts, epoch=epoch: _learn(w, parts, vocabulary, epoch, epochs))
    model = _model(vocabulary, weights, shares)
    levels = (score(rest.where("lang IS NOT NULL"), model)
              .groupBy("lang", F.floor(F.col("toxicity") * LEVELS).cast("int").alias("level"), "label").count().toPandas())
    return replace(model, thresholds=calibrate(levels))


def score(documents: DataFrame, model: ToxicityModel, language: str = "lang") -> DataFrame:
    """Every document with ``toxicity`` (0 to 1) and ``flagged``; its other columns stay.

    ``flagged`` compares the score with the threshold of the document's
    language, 0.5 for a null or unknown one. Null texts count as empty.
    Columns already named ``toxicity`` or ``flagged`` are replaced.
    """
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    threshold = F.lit(0.5)
    for name, level in model.thresholds.items():
        threshold = F.when(F.col(language) == name, F.lit(level)).otherwise(threshold)
    return (documents.withColumn("toxicity", F.arrow_udf(probability, "double")("text"))
            .withColumn("flagged", F.col("toxicity") >= threshold))
