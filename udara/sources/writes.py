"""Jobs that write their results into a table store, each safe to repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from udara.operators import history, index
from udara.session import materialize
from udara.sources import payloads as PL
from udara.sources import uploads as UP
from udara.sources.store import Store


def bulk_load(store: Store, uploads: DataFrame, loaded_at) -> dict:
    """Upsert accepted upload lines into readings; quarantine the rest and report unknown cities.

    ``uploads`` are stored lines, or exported files read by ``uploads.read_upload_csv``.
    Loading the same lines again rewrites the same readings.
    """
    regions = store.read("regions")
    accepted = UP.accepted_lines(uploads, regions)
    merged = UP.merge_readings(store.read("readings"), accepted, loaded_at)
    rejected = UP.quarantined_lines(uploads, regions)
    unknown = UP.city_report(uploads, regions).where(~F.col("known")).select("city", "lines")
    n_rejected = rejected.count()
    store.rewrite("upload_quarantine", rejected)
    store.rewrite("unknown_cities", unknown)
    store.rewrite("readings", merged)
    return {"rejected": n_rejected}


def quarantine_payloads(store: Store) -> int:
    """Rewrite the payload quarantine table from the stored payloads."""
    q = PL.quarantine(store.read("payloads"))
    n = q.count()
    store.rewrite("payload_quarantine", q)
    return n


def backfill_index(store: Store) -> int:
    """Append rolling scores for reading hours without a stored score; a repeat appends nothing."""
    hist = store.read("index_history")
    new = index.unscored_hours(index.rolling_index(store.read("readings")), hist)
    top = hist.select(F.coalesce(F.max("index_id"), F.lit(0))).first()[0]
    new = new.withColumn("index_id", F.monotonically_increasing_id() + top + 1).select(*hist.columns)
    spark = new.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from udara.session import scratch_dir
        spark.sparkContext.setCheckpointDir(scratch_dir(spark, "lineage"))
    new = new.checkpoint()
    n = new.count()
    store.append("index_history", new)
    return n


def rescore_history(store: Store, readings: DataFrame) -> DataFrame:
    """Replace stored scores that the readings contradict, and return what changed; a repeat changes nothing."""
    stored = store.read("index_history")
    corrections = materialize(history.outdated_scores(readings, stored))
    if not corrections.isEmpty():
        store.rewrite("index_history", history.corrected_history(stored, corrections))
    return corrections


def write_documents(nested: DataFrame, path: str) -> None:
    """One JSON document per row (for example per region timeline), replacing the folder's contents."""
    nested.write.mode("overwrite").json(path)
