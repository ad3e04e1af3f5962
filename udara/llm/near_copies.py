"""Groups of near copies among documents, found with SetSketch registers.

A document is the set of its distinct five-word shingles. Its sketch keeps,
for each of many registers, the smallest of the exponential values that the
shingles draw there, on a logarithmic scale: equal registers of two sketches
are as frequent as shared shingles. Documents that agree on all registers of
some band become candidates, the joint likelihood of both sketches drops the
hopeless ones, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from udara.llm.components import components
from udara.llm.textarrays import SPACED, TextSlice, mix, text_slices, word_hashes
from udara.session import materialize

SHINGLE = 5
REGISTERS = 256
#: A step of the registers' logarithmic scale.
BASE = 1.001
#: Registers of each band. At a similarity of 0.75 two sketches miss each other in all bands about 3 times in 10,000.
BANDS = np.sort(np.random.default_rng(3).permuted(np.tile(np.arange(REGISTERS), (96, 1)), axis=1)[:, :8], axis=1)
#: How much likelier than the asked similarity the best estimate must be to drop a pair unseen: four deviations.
HOPELESS = 8.0
#: Most ids that are sent to all executors to pick texts; with more, the texts are shuffled.
MOST_SENT = 200_000
#: Documents to a block where all of a group are compared; a task holds two blocks.
BLOCK = 500


def shingle_sets(part: TextSlice) -> list[np.ndarray]:
    """Sorted distinct shingles of each text as 64-bit hashes; a shorter text with words is a single shingle."""
    words, bounds = word_hashes(part, SPACED)
    count = max(0, len(words) - SHINGLE + 1)
    total = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    total = mix(total)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(total[a:b - SHINGLE + 1]))
        else:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = np.uint64((int(whole) * 0x9E3779B97F4A7C15 + int(word)) % (1 << 64))
            sets.append(mix(np.full(min(1, b - a), whole, np.uint64)))
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each set, a row of 16-bit numbers.

    The values that one shingle draws for all registers are visited from the
    smallest on, and only up to a limit that the minima of a set of this size
    stay below (but for a few in a million registers, which keep the limit).
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    limits = (np.log(REGISTERS) + 12) / np.maximum(sizes, 1)
    least = np.repeat(limits[:, None], REGISTERS, axis=1)
    flat = least.reshape(-1)
    seeds = np.concatenate([np.zeros(0, np.uint64), *sets])
    values, step = np.zeros(len(seeds)), 0
    while len(seeds):
        steps = np.arange(step, step + max(1, 8192 // len(seeds)), dtype=np.uint64)
        step += len(steps)
        drawn = mix(seeds[:, None] + steps * np.uint64(0x632BE59BD9B4E019))
        gaps = -np.log1p((drawn >> np.uint64(11)).astype(np.float64) * -2.0 ** -53) / REGISTERS
        reached = values[:, None] + (np.cumsum(gaps, axis=1) if len(steps) > 1 else gaps)
        inside = reached < limits[owner][:, None]
        places = (owner[:, None] * REGISTERS + (drawn & np.uint64(REGISTERS - 1)).astype(np.int64))[inside]
        np.minimum.at(flat, places, reached[inside])
        more = inside[:, -1]
        seeds, values, owner = seeds[more], reached[more, -1], owner[more]
    return np.clip(np.floor(20_000 - np.log(least) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def similarity_odds(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray,
                    asked: float) -> np.ndarray:
    """Log-likelihood of the best similarity minus that of the asked one, from both sketches and set sizes.

    Only counts of registers that are larger on the left, larger on the right
    and equal matter. 0 where the best estimate is at least the asked one.
    """
    above, below = (left > right).sum(1), (left < right).sum(1)
    u = left_size / (left_size + right_size)
    most = np.minimum(u / (1 - u), (1 - u) / u)
    levels = np.linspace(0, 1, 26)[None, :] * most[:, None]
    levels = np.hstack([levels, np.minimum(asked, most)[:, None]])

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    more, less = chance(u[:, None] - (1 - u[:, None]) * levels), chance(1 - u[:, None] - u[:, None] * levels)
    odds = (above[:, None] * np.log(more) + below[:, None] * np.log(less)
            + (left.shape[1] - above - below)[:, None] * np.log(np.maximum(1 - more - less, 1e-9)))
    best = odds[:, :-1].argmax(1)
    gap = odds[np.arange(len(odds)), best] - odds[:, -1]
    return np.where(levels[np.arange(len(levels)), best] >= asked, 0, gap)


def sketch(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``set_key``, ``registers``) of every document.

    ``set_key`` is the same for equal sets only. Both are null without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(part)
                keys = [b"".join((len(s).to_bytes(4, "little"), *(int(x).to_bytes(8, "little") for x in (
                    np.add.reduce(s), np.bitwise_xor.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D))))))) if len(s) else None
                    for s in sets]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(part.row, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "registers": pa.array([r.tobytes() if len(s) else None for r, s in zip(registers(sets), sets)], pa.binary())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key binary, registers binary")


def bands(sketches: DataFrame) -> DataFrame:
    """(``band``, ``doc_id``): a row for each band of each sketch; equal ``band`` means equal registers in that band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                total = np.tile(np.arange(1, len(BANDS) + 1, dtype=np.uint64), (len(own), 1))
                for k in range(BANDS.shape[1]):
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + own[:, BANDS[:, k]])
                yield pa.record_batch({"band": pa.array(total.reshape(-1).view(np.int64)),
                                       "doc_id": batch["doc_id"].take(pa.array(np.repeat(np.arange(len(own)), len(BANDS))))})

    return sketches.select("doc_id", "registers").mapInArrow(run, "band bigint, doc_id bigint")


def promising(pairs: DataFrame, sketches: DataFrame, asked: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose sketches don't rule out the asked similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                               for c in ("a_registers", "b_registers"))
                odds = similarity_odds(left, right, batch["a_size"].to_numpy(), batch["b_size"].to_numpy(), asked)
                yield batch.select(["a", "b"]).filter(pa.array(odds <= HOPELESS))

    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("registers").alias(f"{side}_registers"),
                                           F.col("n_shingles").cast("double").alias(f"{side}_size")), side)
    return pairs.mapInArrow(run, "a bigint, b bigint")


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose full shingle sets share at least ``percent`` per cent of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for part in text_slices(batch[c]) for s in shingle_sets(part)] for c in ("a_text", "b_text")]
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    texts = _texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
    return pairs.mapInArrow(run, "a bigint, b bigint").distinct()


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the wanted ids."""
    wanted = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id", "left_semi")


def links_between(placed: DataFrame, documents: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between documents of different components, from (``band``, ``doc_id``, ``component``).

    Documents that bands connect form a group, and all of a group are compared
    block by block within tasks. Only links leave a task, and of those only
    the ones that join something new there.
    """
    least = placed.groupBy("band").agg(F.min("doc_id").alias("b"))
    groups = components(placed.join(least, "band").select(F.col("doc_id").alias("a"), "b")).withColumnsRenamed(
        {"id": "doc_id", "component": "group"})
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = placed.select("doc_id", "component").distinct().join(groups, "doc_id").join(blocks, "group")
    members = (members.join(sketches, "doc_id").join(_texts(documents, groups.select("doc_id")).dropDuplicates(["doc_id"]), "doc_id")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        own = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(-1, REGISTERS)
        sets = [s for part in text_slices(pa.array(rows["text"], pa.large_string())) for s in shingle_sets(part)]
        sizes, parts = rows["n_shingles"].to_numpy(np.float64), rows["component"].to_numpy().copy()
        block, crossing, links = rows["block"].to_numpy(), rows["low"].iloc[0] != rows["high"].iloc[0], []
        for n in range(1, len(rows)):
            near = (own[:n] == own[n]).mean(1)
            others = np.flatnonzero((parts[:n] != parts[n]) & (near > percent / 100 - 0.25) & ((block[:n] != block[n]) | (not crossing)))
            if len(others):
                odds = similarity_odds(own[others], own[[n]], sizes[others], np.full(len(others), sizes[n]), percent / 100)
                others = others[odds <= HOPELESS]
            for m in others[np.argsort(-near[others], kind="stable")]:
                if parts[m] != parts[n]:
                    shared = len(np.intersect1d(sets[m], sets[n], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[m]) + len(sets[n]) - shared):
                        links.append((rows["doc_id"][n], rows["doc_id"][m]))
                        parts[parts == parts[m]] = parts[n]
        return pd.DataFrame(links, columns=["a", "b"])

    return (members.select("group", "low", "high", "block", "doc_id", "component", "n_shingles", "registers", "text")
            .groupBy("group", "low", "high").applyInPandas(run, "a bigint, b bigint"))


def near_copies(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) of every document.

    Documents are linked if their sets of shingles share at least ``percent``
    per cent of their union; ``component_id`` is the smallest id that links
    reach, and the document with that id is kept. A document without words
    (or with a null text) is linked with nothing. Repeated rows stay, each
    with the same answer.

    Documents with equal sets are one candidate. In each band, all are first
    compared with the smallest id there. What this leaves in separate
    components of one band is then compared in blocks, so neither a large
    group of copies nor a common passage makes a table of all its pairs.
    """
    sketches = materialize(sketch(documents))
    classes = (sketches.where(F.col("set_key").isNotNull()).groupBy("set_key")
               .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    repeated = classes.where("copies > 1").select("set_key", "first")
    members = (sketches.select("doc_id", "n_shingles", "set_key").join(repeated, "set_key", "left")
               .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    firsts = (sketches.where(F.col("set_key").isNotNull()).join(repeated, "set_key", "left")
              .where(F.coalesce("first", "doc_id") == F.col("doc_id")).select("doc_id", "n_shingles", "registers")
              .dropDuplicates(["doc_id"]))
    firsts = materialize(firsts)

    shared = (bands(firsts).groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .where("least != most").select("band", "least"))
    met = materialize(bands(firsts).join(shared, "band"))
    pairs = met.where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
    links = materialize(confirmed(materialize(promising(pairs, firsts, percent / 100)), documents, percent))

    groups = components(links)
    placed = met.join(groups, met["doc_id"] == groups["id"], "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = (placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least != most").select("band"))
    placed = materialize(placed.join(split, "band"))
    more = links_between(placed, documents, firsts, percent)

    groups = components(links.union(more))
    found = members.join(groups, members["first"] == groups["id"], "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
