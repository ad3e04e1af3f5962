"""Language identification by multinomial naive Bayes over hashed character n-grams.

Counts of n-grams by language come from all training documents. Spark adds
them up, and the log-probability matrix (a row for each bucket, a column for
each language) goes to the workers, which score texts in sparse batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from udara.llm.textarrays import TextSlice, characters, gram_buckets, text_slices

BITS = 14
SIZES = (1, 2, 3)
UNKNOWN = "und"


def _grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text of a slice: text, bucket (those of each size lie apart) and how often."""
    points, starts = characters(part)
    upper = (points - 65 < 26) | ((points - 0xC0 < 31) & (points != 0xD7))
    points = points + (upper * np.uint32(32)).astype(np.uint32)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keys = []
    for n, size in enumerate(SIZES):
        buckets = gram_buckets(points, size, BITS).astype(np.int64) + (n << BITS)
        whole = owner[:len(buckets)] == owner[size - 1:size - 1 + len(buckets)]
        keys.append((owner[:len(buckets)] * (len(SIZES) << BITS) + buckets)[whole])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    texts, buckets = np.divmod(keys[first], len(SIZES) << BITS)
    return texts, buckets, np.diff(first, append=len(keys))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log-probability of each bucket in each of them, and the log of their shares."""

    languages: list[str]
    log_chances: np.ndarray
    log_shares: np.ndarray

    def predict(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its posterior probability."""
        best, chance = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in text_slices(texts):
            totals = np.tile(self.log_shares, (len(part.starts) - 1, 1))
            owners, buckets, times = _grams(part)
            if len(owners):
                first = np.flatnonzero(np.diff(owners, prepend=-1))
                terms = np.take(self.log_chances, buckets, axis=0) * times[:, None]
                totals[owners[first]] += np.add.reduceat(terms, first, axis=0)
            totals -= totals.max(1, keepdims=True)
            best.append(totals.argmax(1))
            chance.append(1 / np.exp(totals).sum(1))
        return np.concatenate(best), np.concatenate(chance)


def fit(documents: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the text and ``lang`` of all given documents that have both.

    What reaches the driver is one count for each bucket and language. With
    no such documents the model knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), object)
            for part in text_slices(batch["text"]):
                own = names[part.row:part.row + len(part.starts) - 1]
                owners, buckets, times = _grams(part)
                for name in set(own):
                    total = totals.setdefault(name, np.zeros((len(SIZES) << BITS) + 1, np.int64))
                    chosen = (own == name)[owners] if len(owners) else np.zeros(0, bool)
                    total[:-1] += np.bincount(buckets[chosen], times[chosen], len(total) - 1).astype(np.int64)
                    total[-1] += (own == name).sum()
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used, pa.int64()),
                                   "times": pa.array(total[used], pa.int64())})

    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = (known.mapInArrow(count, "lang string, bucket bigint, times bigint")
              .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((len(SIZES) << BITS) + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["times"]
    blocks = table[:-1].reshape(len(SIZES), 1 << BITS, len(languages)) + smoothing
    chances = np.log(blocks / blocks.sum(1, keepdims=True)).reshape(len(SIZES) << BITS, len(languages))
    return LanguageModel(languages, chances.astype(np.float32), np.log(table[-1] / max(1, table[-1].sum())))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Every document with ``language`` and ``language_score`` (0 to 1); its other columns stay.

    ``language`` is ``und`` with score 0 for a null text or one without any
    letter, and for every text if the model knows no language. Columns that
    already have these names are replaced.
    """
    def answer(texts: pa.Array) -> pa.Array:
        best, chance = model.predict(texts)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(chance)], ["language", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    if not model.languages:
        found = F.lit(None).cast("struct<language:string,score:double>")
    else:
        found = F.arrow_udf(answer, "struct<language:string,score:double>")("text")
    answers = "_found"
    while answers in documents.columns:
        answers += "_"
    return (documents.withColumn(answers, found)
            .withColumn("language", F.when(readable, F.col(f"{answers}.language")).otherwise(UNKNOWN))
            .withColumn("language_score", F.when(readable, F.col(f"{answers}.score")).otherwise(0.0))
            .drop(answers))
