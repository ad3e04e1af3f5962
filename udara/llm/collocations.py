"""Phrases whose words occur together more often than apart, mined best first for each language.

Phrases grow from counted parts. How often a pair occurs, against its own
words, bounds the score of every longer phrase that begins or ends with it. So
only phrases are counted whose bound reaches a language's threshold, or that
decide whether a shorter phrase above it stays. The threshold falls until the
wanted number of phrases is settled: none that was left uncounted could come
before them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from udara.llm.textarrays import SPACED, TextSlice, mix, text_slices, word_hashes
from udara.session import materialize

#: Phrases that occur less often are no candidates.
LEAST_TIMES = 10
#: A phrase goes if a longer one around it occurs at least this often for a hundred times of its own.
SWALLOWED_PERCENT = 50
#: The first threshold is the score of the pair that stands this many times the wanted number down the list.
FIRST_REACH = 2
#: Size of the bitmaps that tell workers which phrases may grow, as a power of two. Full ones let more be counted, never less.
BITMAP_BITS = 25
#: Phrases gathered in a task before equal ones are added up.
GATHERED = 1 << 21
#: Kinds of bytes that part words: blanks (1) and ends of a piece of text, which no phrase spans (2).
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = 1
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
_CODES = np.where(_KINDS == 0, SPACED, np.uint64(0))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice of texts: 64-bit keys (by language and word), first byte, end, and whether the next one follows in its piece."""

    keys: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    joined: np.ndarray


def words(part: TextSlice, languages: np.ndarray) -> Words:
    """All words of a slice; ``languages`` holds a number for the language of each text."""
    kinds = _KINDS[part.data]
    solid = np.concatenate([[False], kinds == 0, [False]])
    cuts = np.zeros(len(kinds) + 1, bool)
    cuts[part.starts] = True
    begins = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cuts[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | cuts[1:])) + 1
    hashes, firsts = word_hashes(part, _CODES)
    texts = np.repeat(np.arange(len(languages)), np.diff(firsts))
    pieces = np.cumsum(kinds == 2)[begins]
    joined = np.zeros(len(begins), bool)
    joined[:-1] = (texts[1:] == texts[:-1]) & (pieces[1:] == pieces[:-1])
    return Words(mix(hashes ^ languages[texts]), begins, ends, joined)


def _language(name: str) -> int:
    return int.from_bytes(hashlib.sha1(name.encode()).digest()[:8], "little")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[TextSlice, list[str], Words]]:
    for batch in batches:
        names = batch["lang"].to_pylist()
        numbers = {name: _language(name) for name in set(names)}
        for part in text_slices(batch["text"]):
            own = names[part.row:part.row + len(part.starts) - 1]
            yield part, own, words(part, np.array([numbers[n] for n in own], np.uint64))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word of each language occurs (``lang``, ``key``, ``word``, ``times``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, found in _slices(batches):
            keys, first, times = np.unique(found.keys, return_index=True, return_counts=True)
            begins, sizes = found.begins[first], found.ends[first] - found.begins[first]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            letters = _LOWER[part.data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)]]
            owners = np.searchsorted(part.starts, begins, "right") - 1
            yield pa.record_batch({
                "lang": pa.array(names, pa.string()).take(pa.array(owners)), "key": pa.array(keys.view(np.int64)),
                "word": pa.StringArray.from_buffers(len(keys), pa.py_buffer(offsets), pa.py_buffer(letters)),
                "times": pa.array(times, pa.int64())})

    return (texts.mapInArrow(run, "lang string, key bigint, word string, times bigint")
            .groupBy("lang", "key", "word").agg(F.sum("times").alias("times")))


def phrase_counts(texts: DataFrame, size: int, chosen: Callable[[Words], np.ndarray]) -> DataFrame:
    """How often each phrase of ``size`` words occurs, of those that begin where ``chosen`` says (``w1``, ``w2``, ..., ``times``)."""
    names = [f"w{k + 1}" for k in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def summed() -> pa.RecordBatch:
            rows = np.concatenate(waiting, axis=1)
            whole = rows[0]
            for row in rows[1:]:
                whole = mix(whole * _STEP + row)
            _, first, times = np.unique(whole, return_index=True, return_counts=True)
            return pa.record_batch([*(pa.array(row[first].view(np.int64)) for row in rows), pa.array(times, pa.int64())],
                                   names=[*names, "times"])

        for _, _, found in _slices(batches):
            at = np.flatnonzero(chosen(found))
            waiting.append(np.stack([found.keys[at + k] for k in range(size)]))
            count += len(at)
            if count >= GATHERED:
                yield summed()
                waiting, count = [], 0
        if count:
            yield summed()

    schema = ", ".join(f"{c} bigint" for c in [*names, "times"])
    return texts.mapInArrow(run, schema).groupBy(*names).agg(F.sum("times").alias("times")).where(F.col("times") >= LEAST_TIMES)


def _slot(first: Column, last: Column | None = None) -> Column:
    """Place in a bitmap of a word or a pair, from 0; ``_marked`` reads the same place."""
    if last is not None:
        first = first.bitwiseXOR(F.shiftleft(last, 21).bitwiseOR(F.shiftrightunsigned(last, 43)))
    return F.shiftrightunsigned(first, 64 - BITMAP_BITS)


def _marked(bitmap: np.ndarray, first: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    if last is not None:
        first = first ^ (last << np.uint64(21) | last >> np.uint64(43))
    slots = first >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(rows: DataFrame, slot: Column) -> np.ndarray:
    """Bits of all rows' slots. What reaches the driver is the bitmap, of the same size for any table."""
    parts = (rows.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    found = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _score(times: str, left: str, right: str) -> Column:
    """Millionths of a phrase's count squared over the product of its parts', rounded down, by exact integers."""
    a, b, c = (f"CAST({x} AS decimal(19, 0))" for x in (times, left, right))
    return F.expr(f"(1000000 * {a} * {a}) DIV ({b} * {c})")


def _frontier(spark: SparkSession, pairs: DataFrame) -> Broadcast[dict[str, np.ndarray]]:
    """Which pairs occur often enough, may begin or end a phrase that reaches the threshold, or reach it themselves."""
    slot = _slot(F.col("w1"), F.col("w2"))
    reach = {"often": F.lit(True), "begin": F.col("times") * 1_000_000 >= F.col("threshold") * F.col("times1"),
             "end": F.col("times") * 1_000_000 >= F.col("threshold") * F.col("times2"), "self": F.col("score") >= F.col("threshold")}
    return spark.sparkContext.broadcast({name: _bitmap(pairs.where(rule), slot) for name, rule in reach.items()})


def _counted_pairs(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pairs of common words with the counts and texts of both words, and their score."""
    known = vocabulary.where(F.col("times") >= LEAST_TIMES)
    common = texts.sparkSession.sparkContext.broadcast(_bitmap(known, _slot(F.col("key"))))

    def chosen(found: Words) -> np.ndarray:
        frequent = _marked(common.value, found.keys)
        return found.joined & frequent & np.append(frequent[1:], False)

    first, second = (known.select(F.col("key").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("times").alias(f"times{k}"),
                                  *["lang"][:2 - k]) for k in (1, 2))
    return phrase_counts(texts, 2, chosen).join(first, "w1").join(second, "w2").withColumn("score", _score("times", "times1", "times2"))


def _grown(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """All candidates that reach their language's threshold and stay, of pairs that have a ``threshold``."""
    frontier = _frontier(texts.sparkSession, pairs)

    def chosen(found: Words) -> np.ndarray:
        following = np.append(found.keys[1:], np.uint64(0))
        often, begin, end, alone = (_marked(frontier.value[k], found.keys, following) & found.joined for k in ("often", "begin", "end", "self"))
        grows = begin[:-1] & end[1:] | (alone[:-1] | alone[1:]) & often[:-1] & often[1:]
        return np.append(grows, False)[:len(found.keys)]

    head = pairs.select("w1", "w2", "lang", "threshold", "word1", "word2", "times1", F.col("times").alias("times12"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("times2").alias("times3"),
                        F.col("times").alias("times23"))
    triples = phrase_counts(texts, 3, chosen).join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
    triples = materialize(triples.withColumns({"one": _score("times", "times1", "times23"), "two": _score("times", "times12", "times3")}))
    early = F.col("one") <= F.col("two")
    long = triples.select(
        "lang", "threshold", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("times").alias("a"),
        F.when(early, F.col("times1")).otherwise(F.col("times12")).alias("l"),
        F.when(early, F.col("times23")).otherwise(F.col("times3")).alias("r"), F.least("one", "two").alias("score"))
    around = (triples.select("w1", "w2", "times").union(triples.select("w2", "w3", "times"))
              .groupBy("w1", "w2").agg(F.max("times").alias("longer")))
    short = (pairs.where("score >= threshold").join(around, ["w1", "w2"], "left")
             .where(F.coalesce(100 * F.col("longer") < SWALLOWED_PERCENT * F.col("times"), F.lit(True)))
             .select("lang", "threshold", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("times").alias("a"),
                     F.col("times1").alias("l"), F.col("times2").alias("r"), "score"))
    return short.union(long.where("score >= threshold"))


def collocations(documents: DataFrame, wanted: int = 2000) -> DataFrame:
    """The first ``wanted`` phrases of two or three words of each language (``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``).

    Words are what blanks part, with A-Z lower-cased; phrases don't cross
    punctuation or line ends. ``a`` is the phrase's count, ``l`` and ``r``
    those of its two parts at the cut that scores lowest, ``n`` that of all
    words. Phrases stand by score, then count, then text. Those that a longer
    candidate mostly accounts for are left out. Counts cover all texts in
    full; repeated rows count as often as they occur. A null language is
    ``und``, a null text has no words, and other columns are ignored. A
    language without candidates gives no rows.

    Words are told apart by 64-bit hashes.
    """
    texts = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                             F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    vocabulary = materialize(word_counts(texts))
    pairs = materialize(_counted_pairs(texts, vocabulary))
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    settled, reach = [], FIRST_REACH * wanted
    while True:
        best = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= reach)
        thresholds = best.groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("threshold"))
        found = materialize(_grown(texts, pairs.join(thresholds, "lang")))
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        rest = materialize(thresholds.join(enough, "lang", "left").where(F.coalesce("found", F.lit(0)) < wanted).where("threshold > 0").select("lang"))
        settled.append(found.join(rest, "lang", "left_anti"))
        if rest.isEmpty():
            break
        texts, pairs, reach = texts.join(rest, "lang", "left_semi"), pairs.join(rest, "lang", "left_semi"), 4 * reach
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.union(more)
    totals = vocabulary.groupBy("lang").agg(F.sum("times").alias("n"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(ranked).cast("long")).where(F.col("rank") <= wanted).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
