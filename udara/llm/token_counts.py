"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Inserted texts add to the totals, deleted ones subtract, and a revised text
is both. Each batch of changes is committed once under its name, so a batch
that runs again after a failure counts once.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "characters", "tokens")


class TokenTotals:
    """Totals under one shared folder: a folder for each committed batch, holding what it added to each total."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._files.listStatus(path)) if self._files.exists(path) else []

    def _committed(self, batch: str) -> str | None:
        """The complete attempt of a batch that counts: the first by name, should two have finished."""
        tries = (f"{self.root}/{batch}/{name}" for name in self._names(f"{self.root}/{batch}"))
        return next((t for t in tries if "_SUCCESS" in self._names(t)), None)

    def commit(self, batch: str, changes: DataFrame, tokenizer: Broadcast[Encoding]) -> None:
        """Add a batch of changes, unless one of that name is already there.

        ``changes`` has ``text``, ``source``, ``lang`` and ``sign``: 1 for an
        inserted text and -1 for a deleted one; a revised text is its old row
        with -1 and its new one with 1. A null text has no tokens, a null sign
        counts as 1. Null sources and languages have totals of their own.
        """
        if self._committed(batch):
            return

        def count(texts: pa.Array) -> pa.Array:
            return pa.array([len(tokenizer.value.encode_to_numpy(t.as_py() or "", disallowed_special=()))
                             for t in texts], pa.int64())

        sign = F.coalesce(F.col("sign").cast("long"), F.lit(1))
        counted = changes.select(
            "source", "lang", F.lit(tokenizer.value.name).alias("tokenizer"), sign.alias("documents"),
            (sign * F.coalesce(F.length("text"), F.lit(0))).alias("characters"),
            (sign * F.arrow_udf(count, "bigint")("text")).alias("tokens"))
        (counted.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
         .write.parquet(f"{self.root}/{batch}/try-{uuid.uuid4().hex}"))

    def totals(self) -> DataFrame:
        """Current totals by source, language and tokenizer; those with nothing left are gone."""
        parts = [p for p in map(self._committed, self._names(self.root)) if p]
        schema = "source string, lang string, tokenizer string, documents bigint, characters bigint, tokens bigint"
        rows = self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)
        return (rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
                .where("documents != 0 OR characters != 0 OR tokens != 0"))
