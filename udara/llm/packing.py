"""Packing tokenized documents into training sequences with little padding.

A document fills whole sequences first. What is left of it is packed by
minimum bin slack: a sequence starts with the longest piece that waits, and a
subset-sum over the lengths of the others finds those that fill the rest
closest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from udara.llm.tokens import token_ids

#: Documents that are packed together, in one task.
PACKED_TOGETHER = 10_000
#: A sequence that the best choice leaves this much emptier is filled with part of another piece.
MOST_SLACK = 4
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def closest_fill(waiting: np.ndarray, room: int) -> list[int]:
    """Lengths with the largest sum up to ``room``; ``waiting[n]`` pieces have length n.

    Bit s of ``reached`` tells that some choice of the lengths so far sums to
    s. Counts enter as 1, 2, 4, ... copies at once. Walking back through the
    earlier states tells which were taken.
    """
    reached, mask, steps = 1, (1 << room + 1) - 1, []
    for length in np.flatnonzero(waiting[:room + 1])[::-1].tolist():
        left, copies = int(waiting[length]), 1
        while left and copies * length <= room:
            taken = min(copies, left) * length
            steps.append((length, taken, reached))
            reached |= reached << taken & mask
            left, copies = left - min(copies, left), copies * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * (taken // length)
            total -= taken
    return chosen


def pack(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of up to ``capacity``: (piece, start in it, length, sequence, offset in that).

    Where no choice comes within ``MOST_SLACK`` of the capacity, the longest
    piece left is cut and its rest waits on.
    """
    stacks: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for piece in np.argsort(-lengths, kind="stable"):
        stacks[lengths[piece]].append((int(piece), 0))
    waiting = np.array([len(s) for s in stacks])
    waiting[0] = 0
    placed, sequence, longest = [], 0, capacity

    def place(length: int, part: int, offset: int) -> None:
        piece, start = stacks[length].pop()
        waiting[length] -= 1
        placed.append((piece, start, part, sequence, offset))
        if part < length:
            stacks[length - part].append((piece, start + part))
            waiting[length - part] += 1

    while True:
        while longest and not waiting[longest]:
            longest -= 1
        if not longest:
            return placed
        place(longest, longest, 0)
        offset = longest
        for length in closest_fill(waiting, capacity - offset):
            place(length, length, offset)
            offset += length
        left = np.flatnonzero(waiting)
        if capacity - offset > MOST_SLACK and len(left):
            place(int(left[-1]), capacity - offset, offset)
        sequence += 1


def tokenized(documents: DataFrame, tokenizer: Broadcast[Encoding], capacity: int) -> DataFrame:
    """A row for each document: ``doc_tokens`` with a closing 0, CRC-32 of each full sequence, and the other ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer.value
        small = np.dtype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4")
        for batch in batches:
            totals, sums, tails = [], [], []
            for text in batch["text"]:
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(0)).astype("<u4", copy=False)
                full = len(ids) // capacity * capacity
                totals.append(len(ids))
                sums.append([zlib.crc32(ids[k:k + capacity]) for k in range(0, full, capacity)])
                tails.append(ids[full:].astype(small).tobytes())
            yield pa.record_batch({"doc_id": batch["doc_id"], "doc_tokens": pa.array(totals, pa.int64()),
                                   "full": pa.array(sums, pa.list_(pa.int64())), "tail": pa.array(tails, pa.binary())})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, doc_tokens bigint, full array<bigint>, tail binary")


def packed(documents: DataFrame, tokenizer: Broadcast[Encoding], capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes: a row for each piece (see ``PIECES``).

    A document is its ids and a closing 0; a null or empty text is that 0
    alone. Each id lies in exactly one piece. ``start`` counts the ids before
    the piece, ``ids_crc32`` is that of its ids as little-endian 32-bit
    numbers. Sequences are numbered apart for each group of documents packed
    together; groups have about ``PACKED_TOGETHER`` documents at any size of
    the table, dealt by hash. Repeated rows are packed as often as they occur.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        small = np.dtype("<u2" if tokenizer.value.n_vocab <= 1 << 16 else "<u4")
        rows = rows.sort_values(["doc_id", "tail"], ignore_index=True)
        base = int(rows["packed_with"].iloc[0]) << 32
        pieces = [(n, k * capacity, capacity, crc, base + (1 << 31) + at, 0) for at, (n, k, crc) in enumerate(
            (n, k, crc) for n, full in enumerate(rows["full"]) for k, crc in enumerate(full))]
        tails = [np.frombuffer(tail, small).astype("<u4") for tail in rows["tail"]]
        fulls = [len(full) * capacity for full in rows["full"]]
        pieces += [(n, fulls[n] + start, length, zlib.crc32(tails[n][start:start + length]), base + sequence, offset)
                   for n, start, length, sequence, offset in pack(np.array([len(t) for t in tails]), capacity)]
        found = pd.DataFrame(pieces, columns=["row", "start", "length", "ids_crc32", "sequence_id", "offset"])
        for name in ("doc_id", "doc_tokens"):
            found[name] = rows[name].take(found["row"]).array
        return found[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    groups = -(-documents.count() // PACKED_TOGETHER)
    return (tokenized(documents, tokenizer, capacity)
            .withColumn("packed_with", F.pmod(F.xxhash64("doc_id", "tail"), F.lit(max(1, groups))))
            .groupBy("packed_with").applyInPandas(run, PIECES))
