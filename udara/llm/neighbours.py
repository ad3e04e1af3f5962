"""Each document next to the one that follows it by id, with one shuffle of the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from udara.llm.fingerprints import fingerprint, likeness

#: Documents to a part of the order; there are at least as many parts as shuffle partitions.
PART = 100_000
EDITS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def in_parts(documents: DataFrame) -> tuple[DataFrame, int]:
    """Documents in descending order of ``doc_id``, cut into parts that each end with the first row of the next one.

    Returns (``part``, ``closing``, ``doc_id``, ``text``), each part in a
    partition of its own, sorted, and the number of parts. ``closing`` marks
    that borrowed row; the last part borrows from the first. The driver sees
    one id for each part.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-documents.count() // PART))
    tops = (rows.select("doc_id").repartitionByRange(parts, "doc_id").groupBy(F.spark_partition_id())
            .agg(F.max("doc_id").alias("top")).select("top").distinct().toPandas()["top"])
    tops = np.sort(tops.to_numpy(np.int64))
    count = len(tops)

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(count - 1 - np.searchsorted(tops, ids.to_numpy(zero_copy_only=False)), pa.int64())

    rows = rows.withColumn("part", F.arrow_udf(place, "bigint")("doc_id"))
    heads = (rows.join(F.broadcast(spark.createDataFrame([(int(t),) for t in tops], "doc_id bigint")), "doc_id", "left_semi")
             .groupBy("doc_id", "part").agg(F.min("text").alias("text"))
             .select("doc_id", "text", F.pmod(F.col("part") - 1, F.lit(max(1, count))).alias("part")))
    both = rows.withColumn("closing", F.lit(False)).unionByName(heads.withColumn("closing", F.lit(True)))
    return (both.select("part", "closing", "doc_id", "text").repartitionById(max(1, count), F.col("part").cast("int"))
            .sortWithinPartitions("closing", F.desc("doc_id"), "text")), count


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: a row for each document (see ``EDITS``).

    The edited text has its last third replaced by the beginning of the next
    document, in descending order of ``doc_id``, the first following the
    last. Null texts count as empty, null ids come last. Of repeated ids each
    row is followed by the next one, in the order of their texts.
    """
    def compare(doc_id: int, text: str, own: str, after: str, following: str) -> tuple:
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        changed = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
                likeness(own, changed), likeness(own, following))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                row = doc_id, text.as_py(), fingerprint(text.as_py())
                if last:
                    found.append(compare(*last, *row[1:]))
                last = row
            names = [field.split()[0] for field in EDITS.split(", ")]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=names)

    return in_parts(documents)[0].select("doc_id", "text").mapInArrow(run, EDITS)
