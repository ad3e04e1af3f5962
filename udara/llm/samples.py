"""Labelled documents, and passes over all of them that train a classifier in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from udara.session import materialize

#: Rows that a task learns from at least, where there are as many; an average over tasks of a few rows learns little.
LEAST_ROWS = 8000
#: Training goes on for about this many rows: small tables are read up to ``MOST_PASSES`` times, large ones twice.
ROWS_TO_LEARN, MOST_PASSES = 36_000, 8
#: A pass over fewer rows than this repeats them, as a few steps change a model too little.
SHORTEST_PASS = 500
#: Numbers of a model that travel in one row.
BLOCK = 1 << 18

Weights = dict[str, np.ndarray]
#: Improves weights in place, given batches of texts and their labels.
Learner = Callable[[Weights, Iterator[tuple[pa.Array, np.ndarray]]], None]


def remainder(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def passes(rows: int) -> int:
    """How often to go over a number of labelled rows."""
    return int(np.clip(ROWS_TO_LEARN // max(rows, 1), 2, MOST_PASSES))


def labelled(documents: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """``text`` (null as empty), ``lang`` and ``label`` of every document with a label 0 or 1 where ``learn`` holds.

    The join deals texts by id, which mixes them over tasks, and rows are stored
    in an order by hash: each task meets a mix of labels, and the same one each
    time. Documents that can't have such a label are best left out before, as
    all given texts are shuffled.
    """
    rows = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    mixed = texts.join(rows.hint("merge"), "doc_id").withColumn("place", F.xxhash64("doc_id", "text"))
    return materialize(mixed.sortWithinPartitions("place", "label").select("place", "text", "lang", "label"),
                       {"compression": "zstd"})


def label_counts(rows: DataFrame) -> dict[int, int]:
    """Number of rows of each label."""
    return {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}


def learn_from_all(rows: DataFrame, count: int, weights: Weights, learner: Learner) -> Weights:
    """One pass over all ``count`` rows: each task improves the weights on its own rows, and the results are averaged.

    Tasks count by their number of rows. They send on only the weights that
    they changed, as a few thousand texts leave most of a large model alone.
    Averages are made block by block in tasks, so that one model reaches the
    driver, however many tasks there are. Copies of the model that the pass
    left on disks are removed at its end.
    """
    shared = rows.sparkSession.sparkContext.broadcast(weights)
    times = max(1, SHORTEST_PASS // max(1, count))

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = {name: values.copy() for name, values in shared.value.items()}, 0

        def parts() -> Iterator[tuple[pa.Array, np.ndarray]]:
            nonlocal seen
            for batch in batches:
                seen += len(batch)
                for _ in range(times):
                    yield batch["text"], batch["label"].to_numpy()

        learner(own, parts())
        for name, values in own.items() if seen else ():
            flat, before = values.ravel(), shared.value[name].ravel()
            for at in range(0, len(flat), BLOCK):
                block = flat[at:at + BLOCK]
                changed = block != before[at:at + BLOCK]
                if changed.any():
                    yield listed(name, at, seen, np.packbits(changed), block[changed])

    def listed(name: str, at: int, seen: int, changed: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"name": [name], "at": pa.array([at], pa.int64()), "rows": pa.array([seen], pa.int64()),
                                "changed": pa.array([changed.tobytes()], pa.binary()),
                                "block": pa.array([block.astype(np.float32).tobytes()], pa.binary())})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for name, at, seen, changed, block in zip(*(batch[c].to_pylist() for c in ("name", "at", "rows", "changed", "block"))):
                size = len(shared.value[name].ravel()[at:at + BLOCK])
                total, by = sums.setdefault((name, at), (np.zeros(size), np.zeros(size, np.int64)))
                places = np.unpackbits(np.frombuffer(changed, np.uint8), count=size).astype(bool)
                total[places] += seen * np.frombuffer(block, np.float32).astype(np.float64)
                by[places] += seen
        for (name, at), (total, by) in sums.items():
            mean = (total + (count - by) * shared.value[name].ravel()[at:at + BLOCK]) / count
            yield listed(name, at, count, np.packbits(by > 0), mean[by > 0])

    schema = "name string, at bigint, rows bigint, changed binary, block binary"
    found = (rows.select("text", "label").coalesce(max(1, count // LEAST_ROWS)).mapInArrow(improve, schema)
             .repartition("name", "at").mapInArrow(average, schema).collect())
    shared.destroy()
    better = {name: values.copy() for name, values in weights.items()}
    for row in found:
        block = better[row["name"]].reshape(-1)[row["at"]:row["at"] + BLOCK]
        block[np.unpackbits(np.frombuffer(row["changed"], np.uint8), count=len(block)).astype(bool)] = np.frombuffer(row["block"], np.float32)
    return better
