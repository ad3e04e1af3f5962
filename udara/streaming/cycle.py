"""The hourly service cycle and the late-data catch-up, over a table store.

Each step computes its rows from the tables as they stand and writes them
with a keyed anti-join or upsert, so running an hour again (after a stop
or a replay) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators import evaluation, index
from udara.operators.forecasting import stamp_active_model, upsert_forecasts
from udara.session import materialize, prepare, scratch_dir
from udara.sources import payloads as PL
from udara.sources.store import Store

TABLES = ("regions", "readings", "payloads", "models", "forecasts", "validations", "index_history")


def _with_ids(new: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """Assign ids after the greatest stored one, numbered in parallel and so with gaps."""
    top = stored.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return new.withColumn(id_col, F.monotonically_increasing_id() + top + 1)


def ingest_hour(store: Store, hour) -> DataFrame:
    readings = store.read("readings")
    cur = PL.current_candidates(store.read("payloads").where(F.col("requested_for") == hour), store.read("regions"))
    new = PL.not_stored(cur, readings).withColumn("created_at", hour)
    new = new.select(*readings.columns)
    n = new.count()
    store.append("readings", new)
    return n


def audit_hour(store: Store, hour) -> DataFrame:
    """Log errors of forecasts due by the cycle hour; later targets wait for their own cycle."""
    forecasts, validations = store.read("forecasts"), store.read("validations")
    due = forecasts.where(F.col("target_ts") <= hour)
    logs = evaluation.audit_forecasts(due, store.read("readings"), validations)
    logs = _with_ids(logs.withColumn("validated_at", hour), validations, "validation_id")
    logs = logs.select(*validations.columns)
    n = logs.count()
    store.append("validations", logs)
    store.rewrite("forecasts", evaluation.apply_status(forecasts, store.read("validations")))
    return n


def publish_hour(store: Store, hour, predictions: DataFrame) -> DataFrame:
    """Upsert 24 pending forecasts per region (``predictions`` has region_id, target_ts and six values)."""
    stamp = stamp_active_model(store.read("models"))
    if stamp.select("registered").first()[0]:
        models = store.read("models")
        add = stamp.select("model_id", "algorithm", "version", F.lit(None).cast("map<string,string>").alias("params"),
                           hour.alias("trained_at"), F.lit(True).alias("is_active"))
        store.append("models", add.select(*models.columns))
    rows = predictions.crossJoin(F.broadcast(stamp.select("model_id")))
    merged = upsert_forecasts(store.read("forecasts"), rows, hour)
    merged = _fill_ids(merged, "forecast_id")
    n = rows.count()
    store.rewrite("forecasts", merged)
    return n


def _fill_ids(df: DataFrame, id_col: str) -> DataFrame:
    known = df.where(F.col(id_col).isNotNull())
    new = _with_ids(df.where(F.col(id_col).isNull()).drop(id_col), known, id_col)
    return known.unionByName(new.select(*df.columns))


def score_hour(store: Store, hour) -> DataFrame:
    scores = index.index_at(store.read("readings"), hour)
    merged = _fill_ids(index.merge_index(store.read("index_history"), scores), "index_id")
    n = scores.count()
    store.rewrite("index_history", merged)
    return n


def persistence_predictions(readings: DataFrame, hour) -> DataFrame:
    """Each pollutant's last valid value of a region in the past four days, for 24 hours; 0 if there is none."""
    recent = readings.where((F.col("ts") <= hour) & (F.col("ts") >= hour - F.expr("INTERVAL 96 HOURS")))
    valid = {p: F.col(p).isNotNull() & ~F.isnan(p) & (F.col(p) >= 0) for p in POLLUTANTS}
    last = recent.groupBy("region_id").agg(*[F.max_by(F.col(p), F.when(valid[p], F.col("ts"))).alias(p) for p in POLLUTANTS])
    steps = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("h"))
    return steps.select("region_id", (hour + F.make_interval(hours=F.col("h"))).alias("target_ts"),
                        *[F.greatest(F.coalesce(F.col(p), F.lit(0.0)), F.lit(0.0)).alias(p) for p in POLLUTANTS])


def run_cycle(spark: SparkSession, store: Store, hour, forecaster=None) -> DataFrame:
    """Ingest, audit, forecast and score one cycle hour; returns rows written per step.

    ``forecaster(readings, hour)`` returns the 24-hour predictions, as
    ``forecasting.saved_forecaster`` does. A store that has no trained models
    yet publishes each region's last values.
    """
    prepare(spark)
    hour = F.lit(hour).cast("timestamp_ntz")
    ingested = ingest_hour(store, hour)
    logged = audit_hour(store, hour)
    preds = materialize((forecaster or persistence_predictions)(store.read("readings"), hour))
    published = publish_hour(store, hour, preds)
    scored = score_hour(store, hour)
    counts = [("ingest", ingested), ("audit", logged), ("forecast", published), ("score", scored)]
    return spark.createDataFrame(counts, "step string, rows bigint")


def backfill_late_rows(payloads: DataFrame, readings: DataFrame, index_history: DataFrame):
    """Late history readings to append, and rolling scores for hours not scored yet."""
    late = PL.not_stored(PL.history_candidates(payloads), readings)
    combined = readings.unionByName(late.withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
    return late, index.unscored_hours(index.rolling_index(combined), index_history)


def backfill_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for unscored hours after adding late history readings (stored scores untouched)."""
    from udara.sources.tables import Tables
    t = Tables(spark, tables_dir)
    return backfill_late_rows(t.payloads, t.readings, t.index_history)[1]


def _checkpointed_rows(df: DataFrame) -> DataFrame:
    """Materialise rows before the tables they were computed from change."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir(spark, "lineage"))
    return df.checkpoint()


def run_backfill(store: Store) -> tuple[int, int]:
    """Append late readings and new scores to the store; a repeat appends nothing."""
    late, scores = backfill_late_rows(store.read("payloads"), store.read("readings"), store.read("index_history"))
    late = late.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    n_late = late.count()
    scores = _checkpointed_rows(scores)
    n_scores = scores.count()
    store.append("readings", late.select(*store.read("readings").columns))
    hist = store.read("index_history")
    store.append("index_history", _with_ids(scores, hist, "index_id").select(*hist.columns))
    return n_late, n_scores
