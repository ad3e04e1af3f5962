"""Benchmark passages inside documents, found by their rarest words.

Word weights (inverse document frequency) come from all documents. A match may
lack a fixed share of a passage's words, so of a few more of its rarest words
than that some must be there, close together. Wherever they are, the longest
common subsequence of words decides, and for a looser match (a paraphrase) the
answer must be there too. This misses no match, whatever the length of the
passage and the size of the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from udara.llm.textarrays import LETTERS, text_slices, word_hashes

BITS = 15
#: Shares of a passage's words found in order: for a match, and for a paraphrase that also holds the answer.
SAME, ALIKE, ANSWERED = 0.8, 0.65, 0.8
#: Passages without an answer of their own are asked for this many of their rarest words.
KEY_WORDS = 6
#: Benchmark passages searched for in one run over the documents; larger benchmarks take several runs.
PASSAGES_AT_ONCE = 20_000
#: A match lies within this many times the passage's length.
SPAN = 2
#: Rare words of passages in texts compared at once, which bounds memory.
HITS_AT_ONCE = 1 << 20


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BITS)).astype(np.int64)


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for part in text_slices(batch["text"]):
                words, bounds = word_hashes(part, LETTERS)
                keys = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) << BITS | _buckets(words)
                keys.sort()
                keys = keys[np.diff(keys, prepend=-1) > 0]
                total[:-1] += np.bincount(keys & (1 << BITS) - 1, minlength=1 << BITS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "times": pa.array(total[used])})

    counts = (documents.select("text").mapInArrow(run, "bucket bigint, times bigint")
              .groupBy("bucket").agg(F.sum("times").alias("times")).toPandas())
    table = np.zeros((1 << BITS) + 1)
    table[counts["bucket"]] = counts["times"]
    return np.log((table[-1] + 1) / (table[:-1] + 1)).astype(np.float32) + 0.01


def common_in_order(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, a bit of one number for each word of ``left``."""
    places: dict[int, int] = {}
    for n, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << n
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        hits = row & places.get(word, 0)
        if hits:
            row = (row + hits | row - hits) & full
    return len(left) - row.bit_count()


def least_words(length: int) -> int:
    """How many words of a passage any match holds."""
    return math.ceil(ALIKE * length - 1e-9)


@dataclass(frozen=True)
class Passage:
    """A benchmark passage as word hashes, with the words that answer it."""

    item_id: int
    words: list[int]
    answer: set[int]

    def overlap(self, words: np.ndarray) -> float:
        """Largest share of the passage found in order within ``SPAN`` times its length; 0 unless a match or answered paraphrase.

        The answer may lie before or after that stretch, as far away as passage and answer are long.
        """
        length, best = len(self.words), 0.0
        least, span, step = least_words(length), SPAN * length, max(1, length // 16)
        places = np.flatnonzero(np.isin(words, np.array(self.words, np.uint64)))
        firsts = places[:max(0, len(places) - least + 1)]
        firsts = firsts[places[least - 1:] - firsts < span]
        for start in np.unique(firsts // step * step).tolist():
            stop = start + span + step - 1
            inside = places[np.searchsorted(places, start):np.searchsorted(places, stop)]
            share = common_in_order(self.words, words[inside].tolist()) / length
            if share > best and (share >= SAME or share >= ALIKE and self._answered(words, start, stop)):
                best = share
                if best == 1:
                    break
        return best

    def _answered(self, words: np.ndarray, start: int, stop: int) -> bool:
        around = words[max(0, start - self.reach):stop + self.reach]
        return len(self.answer.intersection(around.tolist())) >= ANSWERED * len(self.answer)

    @property
    def reach(self) -> int:
        """How far from a match its answer may lie."""
        return len(self.words) + len(self.answer)


def _passages(rows: DataFrame, weights: np.ndarray) -> list[Passage]:
    """Distinct passages with words, from (``item_id``, ``text``, ``answer``)."""
    table, found = rows.toPandas(), []
    for item, text, answer in table.sort_values(["item_id", "text"]).itertuples(index=False):
        words, asked = (word_hashes(next(text_slices(pa.array([x or ""], pa.large_string()))), LETTERS)[0]
                        for x in (text, answer))
        if len(words):
            rarest = words[np.argsort(-weights[_buckets(words)], kind="stable")[:KEY_WORDS]]
            found.append(Passage(item, words.tolist(), set((asked if len(asked) else rarest).tolist())))
    return found


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``, ``overlap``): documents that hold a benchmark passage, whole or paraphrased.

    ``benchmark`` has ``item_id`` and ``text``, and may have ``answer``.
    ``overlap`` is the share of the passage's words found in order, within a
    stretch about ``SPAN`` times as long. Null and empty texts match nothing. Passages are compared without punctuation and
    the case of A-Z.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    benchmark = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    runs = -(-benchmark.count() // PASSAGES_AT_ONCE)
    schema = "doc_id bigint, item_id bigint, overlap double"
    if not runs:
        return documents.sparkSession.createDataFrame([], schema)
    weights, found = word_weights(documents), []
    for k in range(runs):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(runs)) == k)
        passages = _passages(own, weights)
        if passages:
            found.append(_search(documents, passages, weights, schema))
    result = documents.sparkSession.createDataFrame([], schema)
    for more in found:
        result = result.union(more)
    return result


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class RareWords:
    """The rarest words of each passage, of which any match holds at least ``needed`` within ``spans`` words."""

    def __init__(self, passages: list[Passage], weights: np.ndarray) -> None:
        lengths = np.array([len(p.words) for p in passages])
        least = np.array([least_words(n) for n in lengths.tolist()])
        self.needed, self.spans = np.minimum(least, 1 + lengths // 8), SPAN * lengths
        chosen = []
        for passage, count in zip(passages, lengths - least + self.needed):
            words, times = np.unique(np.array(passage.words, np.uint64), return_counts=True)
            order = np.argsort(-weights[_buckets(words)], kind="stable")
            chosen.append(words[order[:np.searchsorted(np.cumsum(times[order]), count) + 1]])
        self.limits = np.concatenate([[0], np.cumsum([len(c) for c in chosen])])
        self.words, self.entries = np.unique(np.concatenate(chosen), return_inverse=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.words >> np.uint64(44)] = True

    def near(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(passage, text, first and last word) of all places where enough rare words of a passage are close together."""
        at = np.flatnonzero(self.known[words >> np.uint64(44)])
        ids = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        same = self.words[ids] == words[at]
        at, ids = at[same], ids[same]
        at, times = at[np.argsort(ids, kind="stable")], np.bincount(ids, minlength=len(self.words))
        begins = np.cumsum(times) - times
        hits = np.add.reduceat(times[self.entries], self.limits[:-1])
        passages = np.flatnonzero(hits >= self.needed)
        texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        gap = int(self.spans.max())  # keeps texts and passages apart
        width = len(words) + (len(bounds) + 1) * gap
        for some in np.split(passages, np.flatnonzero(np.diff(np.cumsum(hits[passages]) // HITS_AT_ONCE)) + 1):
            counts = np.diff(self.limits)[some]
            own = self.entries[_ranges(self.limits[some], counts)]
            places = at[_ranges(begins[own], times[own])]
            owners = np.repeat(np.repeat(some, counts), times[own])
            keys = owners * width + texts[places] * gap + places
            order = np.argsort(keys)
            keys, owners, places = keys[order], owners[order], places[order]
            ends = np.arange(len(keys)) + self.needed[owners] - 1
            close = np.flatnonzero(ends < len(keys))
            close = close[keys[ends[close]] - keys[close] < self.spans[owners[close]]]
            owners, places = owners[close], places[close]
            new = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(texts[places], prepend=-1) != 0))
            last = np.append(new[1:], len(places))[:len(new)] - 1
            yield from zip(owners[new].tolist(), texts[places[new]].tolist(), places[new].tolist(), places[last].tolist())


def _search(documents: DataFrame, passages: list[Passage], weights: np.ndarray, schema: str) -> DataFrame:
    """Leaks of some passages, searched for in all documents."""
    rare = RareWords(passages, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, shares = [], [], []
            for part in text_slices(batch["text"]):
                words, bounds = word_hashes(part, LETTERS)
                for item, row, first, last in rare.near(words, bounds):
                    margin = SPAN * len(passages[item].words) + passages[item].reach
                    share = passages[item].overlap(words[max(bounds[row], first - margin):min(bounds[row + 1], last + margin)])
                    if share:
                        rows.append(part.row + row)
                        items.append(passages[item].item_id)
                        shares.append(share)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
                                   "item_id": pa.array(items, pa.int64()), "overlap": pa.array(shares, pa.float64())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
