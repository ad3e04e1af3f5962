"""Streaming and service-loop jobs, replayed over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara.operators.forecasting import saved_forecaster
from udara.plans.models import train_models
from udara.session import prepare, scratch_dir
from udara.sources.store import Store
from udara.streaming.cycle import TABLES, backfill_late, run_cycle
from udara.streaming.index_stream import stream_index
from udara.streaming.readings_stream import stream_readings
from udara.streaming.validation_stream import stream_validation

__all__ = ["backfill_late", "hourly_cycle", "stream_index", "stream_readings", "stream_validation"]


def hourly_cycle(spark: SparkSession, tables_dir: str, hour=None, bundle_path: str | None = None) -> DataFrame:
    """Run the latest cycle hour twice on a fresh store seeded from the tables; the second run writes nothing new.

    Forecasts come from the models saved at ``bundle_path``, or from newly
    trained ones. Returns per step the rows written on the first and on the
    repeated run.
    """
    prepare(spark)
    store = Store(spark, scratch_dir(spark, "store"))
    store.seed_from(tables_dir, TABLES)
    if hour is None:
        hour = store.read("payloads").where(F.col("endpoint") == "current").agg(F.max("requested_for")).first()[0]
    forecaster = saved_forecaster(spark, bundle_path or train_models(spark, tables_dir)[2])
    first = run_cycle(spark, store, hour, forecaster).withColumnRenamed("rows", "first_run")
    again = run_cycle(spark, store, hour, forecaster).withColumnRenamed("rows", "repeat_run")
    sizes = [(n, store.read(n).count()) for n in ("readings", "forecasts", "validations", "index_history")]
    size_df = spark.createDataFrame(sizes, "step string, table_rows bigint")
    return first.join(again, "step").join(size_df, "step", "full")
