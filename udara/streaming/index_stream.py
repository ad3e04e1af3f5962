"""Streaming index: each region's clock-window index for every hour as readings arrive.

A reading at time t belongs to the windows of every hour H with
H-23h <= t <= H. A window of 23 hours plus one microsecond sliding by one
hour starts at H-23h and covers exactly that closed range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators.index import SUB_COLS, window_aggregates, with_score
from udara.session import prepare, scratch_dir
from udara.sources.store import Store
from udara.sources.tables import schema_of, stream_source_path
from udara.streaming.common import append_once, event_time, land_batch, landed, run_available

WINDOW = "23 hours 1 microsecond"


def start(spark: SparkSession, source_path: str, out_dir: str, lateness_hours: int = 2, available_now: bool = True,
          store: Store | None = None, files_per_trigger: int | None = None):
    """Start the windowed aggregation; each hour's sums and counts land per micro-batch.

    With a ``store``, hours are appended to its ``index_history`` when they
    close, once for each region and hour.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema_of("readings"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(source_path)
    r = raw.withColumn("ev", event_time(F.col("ts")))
    agg = (r.withWatermark("ev", f"{lateness_hours} hours")
           .groupBy("region_id", F.window("ev", WINDOW, "1 hour"))
           .agg(F.max("ts").alias("reading_ts"), *window_aggregates())
           .withColumn("ts", (F.col("window.start") + F.expr("INTERVAL 23 HOURS")).cast("timestamp_ntz"))
           .drop("window"))
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}

    def deliver(rows: DataFrame, batch_id: int) -> None:
        closed = closed_hours(rows.sparkSession, out_dir, batch_id, lateness_hours)
        append_once(store, "index_history", closed, ["region_id", "ts"], "ts", "index_id")

    return (agg.writeStream.outputMode("update").foreachBatch(land_batch(out_dir, deliver if store else None))
            .option("checkpointLocation", f"{out_dir}/_checkpoint/index").trigger(**trig).start())


def final_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored index per region and hour from the landed window aggregates."""
    agg = landed(spark, out_dir, ["region_id", "ts"])
    scored = with_score(agg)
    return scored.select("region_id", "ts", "reading_ts", F.col("score").cast("int").alias("score"),
                         "category", "dominant")


def closed_hours(spark: SparkSession, out_dir: str, batch_id: int, lateness_hours: int) -> DataFrame:
    """Scores of the hours that closed with a batch: readings have since gone on by more than the lateness."""
    seen = spark.read.parquet(f"{out_dir}/batches").where(F.col("batch") <= batch_id)
    latest, before = seen.agg(F.max("reading_ts"), F.max(F.when(F.col("batch") < batch_id, F.col("reading_ts")))).first()
    late = dt.timedelta(hours=lateness_hours)
    scores = final_index(spark, out_dir)
    closed = scores.where(F.col("ts") < F.lit(latest - late if latest else None).cast("timestamp_ntz"))
    return closed.where(F.col("ts") >= F.lit(before - late).cast("timestamp_ntz")) if before else closed


def stream_index(spark: SparkSession, tables_dir: str, lateness_hours: int = 2) -> DataFrame:
    """Replay stored readings as a stream and return every hour's index."""
    out = scratch_dir(spark, "stream-index")
    store = Store(spark, f"{out}/store")
    store.seed_from(tables_dir, ["index_history"])
    run_available(start(spark, stream_source_path(tables_dir, "readings"), out, lateness_hours, store=store))
    return final_index(spark, out)
