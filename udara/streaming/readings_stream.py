"""Streaming ingest: one reading per region and cycle hour from arriving current payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.session import prepare, scratch_dir
from udara.sources import payloads as PL
from udara.sources.store import Store
from udara.sources.tables import schema_of, stream_source_path
from udara.streaming.common import append_once, event_time, land_batch, landed, run_available


def start(spark: SparkSession, source_path: str, out_dir: str, lateness_hours: int = 2,
          files_per_trigger: int | None = None, available_now: bool = True, store: Store | None = None):
    """Start the ingest stream and its quarantine stream; returns both queries.

    The reading of a (region, hour) is the payload fetched first; arrivals more
    than ``lateness_hours`` plus one hour after their cycle hour may be dropped.
    With a ``store``, readings are also appended to its ``readings`` table, once
    for each region and hour: what arrived first stays.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema_of("payloads"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source_path)
    p = PL.parsed(raw.where((F.col("endpoint") == "current") & (F.col("status_code") == 200)))
    p = p.where(F.col("_is_object") & PL.first_components().isNotNull())
    vals = PL.component_values(PL.first_components())
    rows = p.select("region_id", event_time(F.col("requested_for")).alias("ev"), "fetched_at", "payload_id",
                    *[vals[c].alias(c) for c in POLLUTANTS])
    agg = (rows.withWatermark("ev", f"{lateness_hours + 1} hours")
           .groupBy("region_id", "ev")
           .agg(F.min_by(F.struct(*POLLUTANTS), F.struct("fetched_at", "payload_id")).alias("_r"))
           .select("region_id", F.col("ev").cast("timestamp_ntz").alias("ts"),
                   *[F.col(f"_r.{c}").alias(c) for c in POLLUTANTS]))
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}

    def deliver(rows: DataFrame, batch_id: int) -> None:
        append_once(store, "readings", rows.withColumn("created_at", F.localtimestamp()), ["region_id", "ts"], "ts")

    q1 = (agg.writeStream.outputMode("update").foreachBatch(land_batch(out_dir, deliver if store else None))
          .option("checkpointLocation", f"{out_dir}/_checkpoint/readings").trigger(**trig).start())
    bad = PL.quarantine(raw)
    q2 = (bad.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/quarantine")
          .option("checkpointLocation", f"{out_dir}/_checkpoint/quarantine").trigger(**trig).start())
    return q1, q2


def final_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return landed(spark, out_dir, ["region_id", "ts"]).select("region_id", "ts", *POLLUTANTS)


def stream_readings(spark: SparkSession, tables_dir: str, lateness_hours: int = 2) -> DataFrame:
    """Replay the stored payloads as a stream and return the landed readings."""
    out = scratch_dir(spark, "stream-readings")
    store = Store(spark, f"{out}/store")
    store.seed_from(tables_dir, ["readings"])
    for q in start(spark, stream_source_path(tables_dir, "payloads"), out, lateness_hours, store=store):
        run_available(q)
    return final_readings(spark, out)
