"""Streaming audit: forecast errors logged as actual readings arrive.

Readings are reduced to the current row per (region, ts) in streaming state;
each updated reading is joined to the pending forecasts for that hour. The
result lands keyed by forecast, so a forecast is logged once however often
its reading is revised or a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators.evaluation import apply_status
from udara.session import prepare, scratch_dir
from udara.sources.store import Store
from udara.sources.tables import read_table, schema_of, stream_source_path
from udara.streaming.common import append_once, event_time, landed, run_available


def _null_nan(c):
    return F.nanvl(c, F.lit(None).cast("double"))


def start(spark: SparkSession, source_path: str, forecasts: DataFrame, validations: DataFrame, out_dir: str,
          lateness: str | None = None, available_now: bool = True, store: Store | None = None):
    """Start the audit stream against forecasts and logs as they stand now.

    ``lateness`` bounds the state kept per reading key; with None every key is
    kept and the result is exact. With a ``store``, each forecast's first log is
    appended to its ``validations``; ``mark_logged`` then brings statuses in line.
    """
    prepare(spark)
    raw = spark.readStream.schema(schema_of("readings")).parquet(source_path)
    r = raw.withColumn("ev", event_time(F.col("ts")))
    if lateness:
        r = r.withWatermark("ev", lateness)
    order = F.struct(F.col("created_at"), *[_null_nan(F.col(p)).alias(p) for p in POLLUTANTS])
    cur = (r.groupBy("region_id", "ev")
           .agg(F.max_by(F.struct(*POLLUTANTS), order).alias("_r"))
           .select("region_id", F.col("ev").cast("timestamp_ntz").alias("ts"),
                   *[F.col(f"_r.{p}").alias(f"_a_{p}") for p in POLLUTANTS]))
    pending = forecasts.join(validations.select("forecast_id"), "forecast_id", "left_anti") \
        .select("forecast_id", "region_id", "target_ts", *POLLUTANTS).cache()

    def audit(batch: DataFrame, batch_id: int) -> None:
        j = batch.join(pending, (batch.region_id == pending.region_id) & (batch.ts == pending.target_ts)) \
            .drop(pending.region_id)
        ok = None
        for p in POLLUTANTS:
            c = (F.col(p).isNotNull() & ~F.isnan(p) & F.col(f"_a_{p}").isNotNull() & ~F.isnan(f"_a_{p}"))
            ok = c if ok is None else ok & c
        out = j.select("forecast_id", "region_id", "ts", ok.alias("_valid"),
                       *[F.abs(F.col(p) - F.col(f"_a_{p}")).alias(f"err_{p}") for p in POLLUTANTS])
        path = f"{out_dir}/batches/batch={batch_id:09d}"
        out.write.mode("overwrite").parquet(path)
        if store:
            logs = batch.sparkSession.read.schema(out.schema).parquet(path).where("_valid").withColumn("validated_at", F.localtimestamp())
            append_once(store, "validations", logs, ["forecast_id"], "ts", "validation_id")

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (cur.writeStream.outputMode("update").foreachBatch(audit)
            .option("checkpointLocation", f"{out_dir}/_checkpoint/audit").trigger(**trig).start())


def mark_logged(store: Store) -> None:
    """Set the status of every forecast that has a log to VALIDATED; rewrites the table only if one changes."""
    forecasts, logs = store.read("forecasts"), store.read("validations").select("forecast_id")
    if not forecasts.where("status IS DISTINCT FROM 'VALIDATED'").join(logs, "forecast_id", "left_semi").isEmpty():
        store.rewrite("forecasts", apply_status(forecasts, logs))


def final_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """One log row per forecast: its latest audit, when all twelve values were usable."""
    latest = landed(spark, out_dir, ["forecast_id"])
    return latest.where(F.col("_valid")).select("forecast_id", "region_id", "ts", *[f"err_{p}" for p in POLLUTANTS])


def stream_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay stored readings as a stream against stored forecasts and return the audit log."""
    out = scratch_dir(spark, "stream-validation")
    store = Store(spark, f"{out}/store")
    store.seed_from(tables_dir, ["forecasts", "validations"])
    q = start(spark, stream_source_path(tables_dir, "readings"), read_table(spark, tables_dir, "forecasts"),
              read_table(spark, tables_dir, "validations"), out, store=store)
    run_available(q)
    mark_logged(store)
    return final_logs(spark, out)
