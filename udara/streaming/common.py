"""Shared pieces of the streaming jobs: keyed micro-batch landing and event-time casts.

Streaming aggregates run in update mode; each micro-batch's updated groups
are written to ``<out>/batches/batch=<id>`` with overwrite, so a batch
replayed after a restart rewrites the same files instead of adding
duplicates. The final state of a key is its row from the greatest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from udara.session import materialize
from udara.sources.store import Store


def event_time(c: Column) -> Column:
    """Stored naive-UTC times as session timestamps (the session zone is UTC), as watermarks need."""
    return c.cast("timestamp")


def land_batch(out_dir: str, deliver: Callable[[DataFrame, int], None] | None = None):
    """A foreachBatch function writing each micro-batch to its own idempotent folder.

    ``deliver`` then gets the landed rows and the batch's number, to pass
    results on to stored tables. A batch can come again after a stop, so it
    must be safe to repeat, as ``append_once`` is.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/batches/batch={batch_id:09d}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(path)
        if deliver:
            deliver(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)
    return write


def append_once(store: Store, name: str, rows: DataFrame, keys: list[str], time: str, id_col: str | None = None) -> None:
    """Add the rows whose keys a stored table doesn't hold yet; adding them again changes nothing.

    Only the stored rows between the earliest and latest ``time`` of the new
    ones are looked at. New rows get ids after the greatest stored one in
    ``id_col``, numbered in parallel.
    """
    rows = materialize(rows)
    low, high = rows.agg(F.min(time), F.max(time)).first()
    if low is None:
        return
    stored = store.read(name)
    new = rows.join(stored.where(F.col(time).between(low, high)).select(*keys), keys, "left_anti")
    if id_col:
        top = stored.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
        new = new.withColumn(id_col, F.monotonically_increasing_id() + top + 1)
    store.append(name, new.select(*stored.columns))


def landed(spark: SparkSession, out_dir: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Latest landed row per key across micro-batches."""
    reader = spark.read
    df = reader.parquet(f"{out_dir}/batches")
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k", "batch", "_batch")


def run_available(query) -> None:
    """Block until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
