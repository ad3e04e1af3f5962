"""Tokenizers for Spark workers."""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding

#: How texts are split before byte pairs merge: contractions, letters, digits, other signs and white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_BPE = "byte_bpe_50k"
#: Special tokens of that vocabulary.
BYTE_BPE_SPECIAL = {"<|endoftext|>": 50256}


def byte_bpe(spark: SparkSession, name: str = BYTE_BPE, folder: str | None = None,
             special: dict[str, int] | None = None) -> Broadcast[Encoding]:
    """Byte-level tokenizer from its file of ranks ``<name>.tiktoken``, for every worker.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR`` on the
    driver; executors need no file. The names of ``special`` tokens in a text
    become their ids; without them they are ordinary text.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return spark.sparkContext.broadcast(Encoding(name, pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=special or {}))


def token_ids(encoding: Encoding, text: str | None) -> np.ndarray:
    """Ids of a text as unsigned 32-bit numbers; none for null."""
    return encoding.encode_to_numpy(text or "", allowed_special="all")
