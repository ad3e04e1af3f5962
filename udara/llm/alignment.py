"""How two tokenizers cut the same texts: token groups that end together, and how often two ids overlap."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from udara.llm.piececache import PieceCache
from udara.llm.textarrays import TextSlice, text_slices
from udara.llm.tokens import BYTE_BPE, byte_bpe
from udara.session import materialize

PIECE_BPE = "piece_bpe_32k"
#: Distinct pairs of documents after which a chunk of them ends.
CHUNK_PAIRS = 1 << 20
#: A row for each slice of texts. The first of a chunk lists its distinct pairs; ``pair`` numbers them by document.
CHUNKS = ("chunk string, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
          "n_links array<bigint>, groups_sha256 array<string>, distinct array<int>, pair binary, times binary, "
          "a array<int>, b array<int>, links array<bigint>")
#: Encoded bytes after which a written file begins a new group of rows, of which a reader holds one.
ROW_GROUP = 1 << 25
COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two tokenizations of the same bytes, by diagonal runs.

    Takes the offset at which each token ends; both lists end alike. Where
    tokens correspond one to one, the number of a pair and its token of b
    go up together, so their difference stays the same. Such a stretch (a
    diagonal) is found by that and skipped as a whole.

    Returns the indices of the tokens of each overlapping pair, in order, and
    the number of pairs up to the end of each group.
    """
    if not len(ends_a):
        return [], [], []
    last = np.searchsorted(ends_b, ends_a)
    common = np.asarray(ends_b)[last] == ends_a
    first = np.concatenate([[0], (last + common)[:-1]])
    partners = last - first + 1
    pairs = np.cumsum(partners)
    shift = first - pairs + partners
    runs = np.flatnonzero(np.concatenate([[True], shift[1:] != shift[:-1]]))
    begins = (pairs - partners)[runs]
    right = np.arange(pairs[-1]) + np.repeat(shift[runs], np.diff(begins, append=pairs[-1]))
    return np.repeat(np.arange(len(last)), partners), right, pairs[common]


def tokenizers(spark: SparkSession, folder: str | None = None, first: str = BYTE_BPE, second: str = PIECE_BPE) -> Broadcast[dict]:
    """The two tokenizers for every worker: byte-level ranks (a) and a sentence-piece model (b), by file name."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{second}.model")
    return spark.sparkContext.broadcast({"a": byte_bpe(spark, first, folder).value, "b": SentencePieceProcessor(model_file=path)})


def _prepared(shared: dict) -> dict:
    """What a worker keeps from task to task: the cache of pieces, lengths of tokens, and their ids as text."""
    if "cache" in shared:
        return shared
    a, b = shared["a"], shared["b"]
    bytes_a = {n: a.decode_single_token_bytes(n) for n in range(a.n_vocab) if n < a.max_token_value + 1}
    bytes_b = {n: bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("\u2581", " ").encode()
               for n in range(b.vocab_size())}

    def encode(pieces: list[str]) -> list[list[list[int]]]:
        texts = [f" {p}" for p in pieces]
        ids = [a.encode_ordinary(t) for t in texts], b.encode(pieces, num_threads=1)
        # Byte-level ids always give the text back; those of b may not.
        broken = [[] if b"".join([bytes_b[n] for n in own]) == t.encode() else [1] for t, own in zip(texts, ids[1])]
        return [*ids, broken]

    shared["cache"] = PieceCache(encode, 3)
    shared["sizes"] = [np.array([len(table[n]) for n in range(len(table))]) for table in (bytes_a, bytes_b)]
    # Each id followed by the sign that parts it from the next one of its side, and by the one that ends the side.
    shared["written"] = [f"{n}{end}".encode() for ends in (",|", ",;") for n in range(max(len(bytes_a), len(bytes_b))) for end in ends]
    return shared


def spaced_pieces(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin that both tokenizers encode alike within a text and after a space of their own, and those spaces.

    That is after a single space before a visible ASCII character, as neither
    vocabulary has tokens with a space behind another character.
    """
    data, starts = part.data, part.starts
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[2:-1] = (data[1:-1] == 32) & (data[2:] > 32) & (data[2:] < 127) & (data[:-2] != 32)
    for near in (0, 1):  # a space that begins or ends a text belongs to it
        cut[np.minimum(starts + near, len(data))] = False
    spaces = np.flatnonzero(cut) - 1
    cut[starts[:-1][np.diff(starts) > 0]] = True
    return np.flatnonzero(cut), spaces


def _aligned(shared: dict, part: TextSlice) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and group texts of a slice, and the distinct id pairs of each text with their links."""
    (a, from_a), (b, from_b), (_, broken) = shared["cache"](part, *spaced_pieces(part))
    whole = np.diff(broken) == 0
    for_a, for_b = np.repeat(whole, np.diff(from_a)), np.repeat(whole, np.diff(from_b))
    a, b = a[for_a].astype(np.int64), b[for_b].astype(np.int64)
    from_a, from_b = (np.concatenate([[0], np.cumsum(np.diff(x) * whole)]) for x in (from_a, from_b))
    left, right, ends = (np.array(x, np.int64) for x in align(*(np.cumsum(size[ids]) for size, ids in zip(shared["sizes"], (a, b)))))
    # Groups and links of each text: a text's last token ends its last group.
    last_a = left[ends - 1] + 1
    groups = np.searchsorted(last_a, from_a, "left")
    groups[from_a == 0] = 0
    groups[1:] = np.where(from_a[1:] > 0, groups[1:] + 1, 0)
    links = np.concatenate([[0], ends])[groups]
    # All ids in the order in which groups are written: those of a, then those of b.
    last_b = right[ends - 1] + 1
    before_a, before_b = np.concatenate([[0], last_a[:-1]]), np.concatenate([[0], last_b[:-1]])
    order = np.empty(len(a) + len(b), np.int64)
    top = len(shared["written"]) // 2
    closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    closes_a[last_a - 1] = 1
    closes_b[last_b - 1] = 1
    order[np.arange(len(a)) + np.repeat(before_b, last_a - before_a)] = 2 * a + closes_a
    order[np.arange(len(b)) + np.repeat(last_a, last_b - before_b)] = top + 2 * b + closes_b
    written, keys = shared["written"], order.tolist()
    sums = [hashlib.sha256(b"".join([written[k] for k in keys[x:y]])[:-1]).hexdigest() if y > x else ""
            for x, y in zip((from_a + from_b)[:-1].tolist(), (from_a + from_b)[1:].tolist())]
    owner = np.repeat(np.arange(len(whole)), np.diff(links))
    pairs, times = np.unique(owner << 40 | a[left] << 20 | b[right], return_counts=True)
    counts = [np.diff(from_a), np.diff(from_b), np.diff(groups), np.diff(links)]
    return counts, sums, pairs >> 40, pairs & (1 << 40) - 1, times


def aligned_chunks(documents: DataFrame, shared: Broadcast[dict]) -> DataFrame:
    """Chunks of documents (see ``CHUNKS``): the distinct id pairs of the chunk, and which of them each document has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, waiting, size = _prepared(shared.value), [], 0

        def chunk() -> pa.RecordBatch:
            ids, counts, sums, distinct, pairs, times = zip(*waiting)
            known, which = np.unique(np.concatenate(pairs), return_inverse=True)
            links = np.bincount(which, np.concatenate(times), len(known)).astype(np.int64)
            which = np.split(which.astype(np.int32), np.cumsum([len(own) for own in pairs])[:-1])
            texts = np.cumsum([0, *map(len, ids)]), [
                pa.concat_arrays(ids), *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*counts)),
                pa.array(chain.from_iterable(sums), pa.string()), pa.array(np.concatenate(distinct), pa.int32())]
            listed = np.array([0, *[len(known)] * len(ids)]), [
                pa.array(known >> 20, pa.int32()), pa.array(known & (1 << 20) - 1, pa.int32()), pa.array(links)]
            texts, listed = ([pa.ListArray.from_arrays(pa.array(starts, pa.int32()), c) for c in columns] for starts, columns in (texts, listed))
            numbers = [pa.array([own.astype(np.int32).tobytes() for own in column], pa.binary()) for column in (which, times)]
            return pa.record_batch([pa.array([uuid.uuid4().hex] * len(ids)), *texts, *numbers, *listed],
                                   names=[c.split()[0] for c in CHUNKS.split(", ")])

        for batch in batches:
            for part in text_slices(batch["text"]):
                counts, sums, owners, pairs, times = _aligned(state, part)
                waiting.append((batch["doc_id"].slice(part.row, len(sums)), counts, sums, np.bincount(owners, minlength=len(sums)),
                                pairs, times))
                size += len(pairs)
                if size >= CHUNK_PAIRS:
                    yield chunk()
                    waiting, size = [], 0
        if waiting:
            yield chunk()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, CHUNKS)


def aligned(documents: DataFrame, shared: Broadcast[dict]) -> DataFrame:
    """How the tokens of the two tokenizers correspond in every document (see ``COLUMNS``).

    A link is a pair of tokens, one of each side, whose bytes overlap, and its
    count is that of all links of the table with the same two ids. ``n_best``
    counts the links that no other pair with the same id of b surpasses. Null
    and empty texts, and those that a tokenizer doesn't give back byte for
    byte, have no tokens: zeros and an empty ``groups_sha256``. Repeated rows
    count as often as they occur, texts of any length are aligned whole, and
    other columns are ignored.

    Documents are aligned in chunks. A chunk sends each of its distinct pairs
    once to be counted and gets one number back for it, so a frequent pair has
    a row for each chunk, not for each link. Chunks meet their numbers one at a
    time, so a task's memory doesn't depend on how many it has.
    """
    chunks = materialize(aligned_chunks(documents, shared), {"parquet.block.size": ROW_GROUP})
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b", "links")).alias("at", "pair")).select("chunk", "at", "pair.*")
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("links").alias("count")))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    judged = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = pairs.join(judged, ["a", "b"]).select(F.col("chunk").alias("of"), "at", "count", F.col("best").cast("long").alias("best"))

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        values = np.zeros((2, len(known)), np.int64)
        for own, name in zip(values, ("best", "count")):
            own[known["at"].to_numpy()] = known[name].to_numpy()
        totals = [[], []]
        for distinct, *numbers in zip(texts["distinct"], texts["pair"], texts["times"]):
            which, times = (np.frombuffer(x.as_py(), np.int32) for x in numbers)
            ends = np.concatenate([[0], np.cumsum(distinct.values.to_numpy())])
            for found, own in zip(totals, values):
                found.append(np.diff(np.concatenate([[0], np.cumsum(own[which] * times)])[ends]))
        flat = {name: pc.list_flatten(texts[name]) for name in COLUMNS if name in texts.column_names}
        return pa.table({**flat, "n_best": np.concatenate(totals[0]), "count_sum": np.concatenate(totals[1])}).select(COLUMNS)

    columns = ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "distinct", "pair", "times"]
    return chunks.select(*columns).groupBy("chunk").cogroup(answers.groupBy("of")).applyInArrow(
        run, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'bigint'}" for c in COLUMNS))
