"""A tokenized corpus in compressed, searchable files, in the order of its documents."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from udara.llm import wavelet
from udara.llm.piececache import PieceCache
from udara.llm.textarrays import TextSlice, text_slices
from udara.session import materialize

WORD_BPE = "word_bpe_49k"
#: Tokens after which a file ends; a document lies in one file, however long it is.
FILE_TOKENS = 1 << 23
FILES = "file string, partition int, number int, tokens bigint"
#: Kinds of bytes: white space, letters, signs that never join letters, and all others.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[list(b" \t\n\r")] = 0
_KINDS[[b for b in range(128) if chr(b).isalpha()]] = 1
_KINDS[list(b".,;:!?()[]{}\"-/")] = 2


def word_bpe(spark: SparkSession, name: str = WORD_BPE, folder: str | None = None) -> Broadcast[dict]:
    """Word-level tokenizer from its file ``<name>.json``, for every worker; ``folder`` defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json")
    return spark.sparkContext.broadcast({"tokenizer": Tokenizer.from_file(path)})


def word_pieces(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin that a tokenizer which drops white space encodes on their own, and no bytes to skip.

    Pieces end at white space and between ASCII letters and plain signs.
    Anything that could join them (apostrophes, digits, other scripts, the
    brackets of special tokens) stays with its neighbours.
    """
    kinds = _KINDS[part.data]
    begins = kinds != 0
    begins[1:] &= (kinds[:-1] == 0) | (kinds[1:] + kinds[:-1] == 3) & (kinds[1:] != 3) & (kinds[:-1] != 3)
    begins[part.starts[:-1][part.starts[:-1] < len(kinds)]] = True
    return np.flatnonzero(begins), np.zeros(0, np.int64)


def _cache(shared: dict) -> PieceCache:
    """The tokenizer's cache, kept by a worker from task to task."""
    if "cache" not in shared:
        whole = shared["tokenizer"]
        # Plain words need none of the steps before the model but lower case, and those take most of the time.
        bare, folds = Tokenizer(whole.model), whole.normalizer is not None and whole.normalizer.normalize_str("Ab") == "ab"

        def encode(pieces: list[str]) -> list[list[list[int]]]:
            words = [p.strip(" \t\r\n") for p in pieces]
            plain = [folds and w.isascii() and w.isalpha() for w in words]
            fast = iter(bare.encode_batch_fast([w.lower() for w, p in zip(words, plain) if p], add_special_tokens=False))
            slow = iter(whole.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
            return [[next(fast if p else slow).ids for p in plain]]

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared["cache"] = PieceCache(encode)
    return shared["cache"]


def write(documents: DataFrame, tokenizer: Broadcast[dict], folder: str, end_id: int = 1) -> DataFrame:
    """Write the tokens of all documents below ``folder``, ``end_id`` after each; returns the files (see ``FILES``).

    Documents stand in ascending order of ``doc_id`` (null first) within each
    file and from file to file (by ``partition`` and ``number``). A null or
    empty text is its end id alone, repeated rows are written as often as they
    occur, and a text of any length is written whole. Other columns are
    ignored; a table without rows gives no file. Files of a task that ran
    twice stay unused: only what Spark commits is listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, partition = _cache(tokenizer.value), TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        waiting, listed, tokens, number = [], [], 0, 0

        def file() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            rows = pa.record_batch([pa.concat_arrays([x[k] for x in listed]) for k in (0, 1)], schema=wavelet.DOCUMENTS)
            with store.open_output_stream(f"{path}/{name}", compression=None) as stream:
                wavelet.write(stream, np.concatenate(waiting), rows)
            return pa.record_batch({"file": [name], "partition": pa.array([partition], pa.int32()),
                                    "number": pa.array([number], pa.int32()), "tokens": [tokens]})

        for batch in batches:
            for part in text_slices(batch["text"]):
                (ids, starts), = cache(part, *word_pieces(part))
                texts = len(starts) - 1
                ended = np.full(len(ids) + texts, end_id, np.uint32)
                ended[np.arange(len(ids)) + np.repeat(np.arange(texts), np.diff(starts))] = ids
                waiting.append(ended)
                listed.append((batch["doc_id"].slice(part.row, texts), pa.array(np.diff(starts) + 1, pa.int64())))
                tokens += len(ended)
                if tokens >= FILE_TOKENS:
                    yield file()
                    waiting, listed, tokens, number = [], [], 0, number + 1
        if listed:
            yield file()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FILES))


def read(files: DataFrame, folder: str) -> DataFrame:
    """Every document as its file has it: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    tokens = wavelet.TokenFile(source)
                    ids, counts = tokens.ids(), tokens.documents["n_tokens"].to_numpy()
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), counts.tolist())]
                yield pa.record_batch({"doc_id": tokens.documents["doc_id"], "start": pa.array(start + ends - counts),
                                       "n_tokens": tokens.documents["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())})

    # One row for each file, not for each document, is in this one window.
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
