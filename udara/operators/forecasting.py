"""24-hour forecasts: boosted trees for each pollutant, their saved form, and the rows they publish."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators import boosting
from udara.operators.features import HORIZON, NUMERIC_FEATURES, serving_matrix
from udara.operators.model_rows import Rows, binned, read_rows

#: Settings of the forecaster when none have been searched for.
DEFAULT_SETTINGS = {"trees": 200, "rate": 0.05, "depth": 6, "sample": 0.7}
SETTINGS = "pollutant int, fold int, trial int, trees int, rate double, depth int, sample double"
#: Indicators of the calendar, without the first level of each.
CALENDAR_FEATURES = [f"{name}_{level}" for name, levels in (("hour", range(1, 24)), ("weekday", range(1, 7)), ("month", range(2, 13)))
                     for level in levels]
#: Rows whose errors for all settings are worked out at once: few enough to stay in a core's cache.
ERROR_ROWS = 128
_SAVED = "pollutant string, kinds binary, levels binary, picks binary, cuts binary, leaf_values binary, settings map<string,string>"


def region_index(regions: DataFrame) -> DataFrame:
    """Region id to indicator index; the lowest id (the dropped first level) takes the last index."""
    ids = regions.select("region_id").distinct()
    n = ids.select(F.count(F.lit(1))).scalar()
    ranked = ids.select("region_id", (F.row_number().over(Window.orderBy("region_id")) - 1).alias("_r"))
    return ranked.select("region_id", F.when(F.col("_r") == 0, n - 1).otherwise(F.col("_r") - 1)
                         .cast("double").alias("region_idx"))


def indicator_indices(df: DataFrame, regions_idx: DataFrame) -> DataFrame:
    """Indices for one-hot encoding in which each variable's first level is the dropped last index."""
    d = df.withColumns({
        "hour_idx": ((F.col("hour") + 23) % 24).cast("double"),
        "weekday_idx": ((F.col("weekday") + 6) % 7).cast("double"),
        "month_idx": ((F.col("month") + 10) % 12).cast("double"),
    })
    unknown = regions_idx.select(F.max("region_idx")).scalar()
    return (d.join(regions_idx, "region_id", "left")
            .withColumn("region_idx", F.coalesce(F.col("region_idx"), unknown)))


class Forecaster(NamedTuple):
    """Trees and leaf values of all six pollutants."""

    trees: boosting.Trees
    values: np.ndarray

    def ahead(self, rows: Rows) -> np.ndarray:
        """Concentrations of the next 24 hours, by row, pollutant and hour; never below zero."""
        found = np.empty((len(rows.hours), len(POLLUTANTS), HORIZON))
        for p, leaves in enumerate(boosting.all_leaves(self.trees, rows)):
            found[:, p] = boosting.inside(leaves) @ self.values[p]
        return np.expm1(np.maximum(found + np.log1p(rows.now)[:, :, None], 0))


def drawn_settings(trials: int = 20, seed: int = 42) -> list[tuple]:
    """Settings to try for each pollutant: (pollutant, trial, trees, rate, depth, sample)."""
    found = []
    for p in range(len(POLLUTANTS)):
        rng = np.random.default_rng([seed, p])
        for trial in range(trials):
            found.append((p, trial, int(rng.integers(2, 7)) * 50, float(np.exp(rng.uniform(np.log(0.01), np.log(0.2)))),
                          int(rng.integers(3, 7)), int(rng.integers(5, 10)) / 10))
    return found


def train(stretches: DataFrame, settings: list[tuple] | None = None, seed: int = 42) -> tuple[Forecaster, dict[str, dict]]:
    """Fit the six models on all rows of the given stretches; also returns the settings of each.

    ``settings`` has a row like ``drawn_settings`` for each pollutant. Without
    rows, the models repeat the current value.
    """
    spark, usual = stretches.sparkSession, tuple(DEFAULT_SETTINGS.values())
    rows = [(p, 0, *own) for p, *own in settings or [(p, 0, *usual) for p in range(len(POLLUTANTS))]]
    trees = boosting.grow(stretches, seed)
    fits = boosting.fit(boosting.statistics(stretches, trees), spark.createDataFrame(rows, SETTINGS)).collect()
    values = np.zeros((len(POLLUTANTS), boosting.TREES * boosting.LEAVES, HORIZON), np.float32)
    for row in fits:
        values[row["pollutant"]] = np.frombuffer(row["values"], np.float32).reshape(values.shape[1:])
    return Forecaster(trees, values), {POLLUTANTS[p]: dict(zip(DEFAULT_SETTINGS, own[2:])) for p, *own in rows}


def errors(stretches: DataFrame, trees: boosting.Trees, fits: DataFrame) -> DataFrame:
    """Mean absolute error on the scale of log(1+x) of each fit, over the rows of the part that its fold is judged on.

    Fold f is judged on part f. The leaf values of all fits go to every task;
    their size depends on the number of fits alone.
    """
    stored: dict[tuple, list] = {}
    for row in fits.select("pollutant", "fold", "trial", "values").collect():
        stored.setdefault((row["pollutant"], row["fold"]), []).append((row["trial"], np.frombuffer(row["values"], np.float32).reshape(-1, HORIZON)))
    shared = stretches.sparkSession.sparkContext.broadcast(
        {key: ([t for t, _ in own], np.hstack([v for _, v in own])) for key, own in stored.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for part, _, rows in read_rows(batches):
            changes, least = rows.changes(), -np.log1p(rows.now).astype(np.float32)
            for p, leaves in enumerate(boosting.all_leaves(trees, rows)):
                if (p, part) in shared.value:
                    trials, values = shared.value[p, part]
                    missed = np.zeros(len(trials))
                    for own in (slice(k, k + ERROR_ROWS) for k in range(0, len(rows.hours), ERROR_ROWS)):
                        ahead = boosting.leaf_sums([x[own] for x in leaves], values).reshape(-1, len(trials), HORIZON)
                        np.maximum(ahead, least[own, p, None, None], out=ahead)
                        ahead -= changes[own, p, None]
                        missed += np.abs(ahead, out=ahead).sum(axis=0).sum(axis=1, dtype=float) / HORIZON
                    found += [(p, part, trial, float(m), len(rows.hours)) for trial, m in zip(trials, missed)]
        if found:
            kinds = [pa.int32()] * 3 + [pa.float64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["pollutant", "fold", "trial", "missed", "rows"])

    return (stretches.mapInArrow(run, "pollutant int, fold int, trial int, missed double, rows bigint")
            .groupBy("pollutant", "fold", "trial").agg((F.sum("missed") / F.sum("rows")).alias("mae"), F.sum("rows").alias("scored_rows")))


def predictions(stretches: DataFrame, forecaster: Forecaster) -> DataFrame:
    """What the forecaster says for every row, pollutant and hour ahead, beside the ``actual`` and the origin's own value."""
    shared = stretches.sparkSession.sparkContext.broadcast(tuple(forecaster))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, rows in read_rows(batches):
            ahead, count = Forecaster(*shared.value).ahead(rows), len(rows.hours)
            each = len(POLLUTANTS) * HORIZON
            yield pa.record_batch({
                "region_id": np.repeat(rows.regions, each), "origin_ts": np.repeat(rows.hours.astype("datetime64[h]").astype("datetime64[us]"), each),
                "pollutant": pa.array(np.tile(np.repeat(POLLUTANTS, HORIZON), count)),
                "horizon": np.tile(np.arange(1, HORIZON + 1, dtype=np.int32), count * len(POLLUTANTS)),
                "actual": np.ascontiguousarray(rows.leads).ravel(), "predicted": ahead.ravel(),
                "origin_value": np.repeat(rows.now.ravel(), HORIZON)})

    return stretches.mapInArrow(run, "region_id bigint, origin_ts timestamp_ntz, pollutant string, horizon int, actual double, "
                                     "predicted double, origin_value double")


def feature_names(stretches: DataFrame) -> DataFrame:
    """Ordered names of all features of models trained on these rows (``position``, ``name``), one for each region but the first."""
    fixed = [*NUMERIC_FEATURES, *CALENDAR_FEATURES]
    regions = stretches.select("region_id").distinct().withColumn("at", F.row_number().over(Window.orderBy("region_id")))
    return (stretches.sparkSession.createDataFrame(list(enumerate(fixed)), "position bigint, name string")
            .union(regions.where("at > 1").select(F.col("at") + len(fixed) - 2, F.concat(F.lit("region_id_"), "region_id"))))


def save(forecaster: Forecaster, settings: dict[str, dict], names: DataFrame, path: str) -> None:
    """Save the models, one row for each pollutant, after their ordered feature names; refuse an incomplete set."""
    missing = [p for p in POLLUTANTS if p not in settings]
    if missing or len(forecaster.values) != len(POLLUTANTS):
        raise ValueError(f"not saving: no model for {missing}")
    names.write.parquet(f"{path}/features")
    rows = [(p, *(bytearray(part[n].tobytes()) for part in (*forecaster.trees, forecaster.values)), {k: str(v) for k, v in settings[p].items()})
            for n, p in enumerate(POLLUTANTS)]
    names.sparkSession.createDataFrame(rows, _SAVED).coalesce(1).write.parquet(f"{path}/models")


def load(spark: SparkSession, path: str) -> tuple[Forecaster, DataFrame]:
    """A saved forecaster and its ordered feature names; fails unless all six models are there."""
    rows = {r["pollutant"]: r for r in spark.read.parquet(f"{path}/models").collect()}
    missing = [p for p in POLLUTANTS if p not in rows]
    if missing:
        raise ValueError(f"the saved forecaster has no model for {missing}")
    def stacked(field: str, kind: type, *shape: int) -> np.ndarray:
        return np.stack([np.frombuffer(rows[p][field], kind).reshape(shape) for p in POLLUTANTS])

    drawn, asked = (boosting.TREES, boosting.DRAWN), (boosting.TREES, boosting.LEAVES - 1)
    trees = boosting.Trees(stacked("kinds", np.int16, *drawn), stacked("levels", np.int64, *drawn),
                           stacked("picks", np.int8, *asked), stacked("cuts", np.uint8, *asked))
    return Forecaster(trees, stacked("leaf_values", np.float32, -1, HORIZON)), spark.read.parquet(f"{path}/features")


def align_features(serving: DataFrame, names: list[str]) -> DataFrame:
    """Serving rows with the numeric features in trained order; missing ones are 0, extra ones are dropped.

    ``missing_features`` and ``extra_features`` name them. Region, time and
    calendar columns stay as they are: indicators follow from them.
    """
    keys = [c for c in ("region_id", "feature_ts", "hour", "weekday", "month", "indicators") if c in serving.columns]
    missing = [n for n in names if n not in serving.columns]
    extra = [c for c in serving.columns if c not in names and c not in keys]
    values = [F.lit(0.0).alias(n) if n in missing else F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names]
    return serving.select(*keys, *[v.cast("float").alias(n) for v, n in zip(values, names)],
                          *(F.array(*map(F.lit, x)).cast("array<string>").alias(f"{k}_features") for k, x in (("missing", missing), ("extra", extra))))


def saved_forecaster(spark: SparkSession, path: str) -> Callable[[DataFrame, Column], DataFrame]:
    """A function of readings and an hour that forecasts the next day from the models saved at ``path``.

    It refuses to run where saved and serving features have other names or another order.
    """
    forecaster, saved = load(spark, path)
    names = [r["name"] for r in saved.where(~F.col("name").rlike("^(hour|weekday|month|region_id)_[0-9]+$")).orderBy("position").collect()]
    if names != list(NUMERIC_FEATURES):
        raise ValueError("the saved forecaster was trained on other features")

    def forecast(readings: DataFrame, hour: Column) -> DataFrame:
        serving = serving_matrix(readings, hour)
        missing = [n for n in names if n not in serving.columns]
        if missing:
            raise ValueError(f"serving features lack trained inputs: {missing[:5]}")
        return next_day(align_features(serving, names), forecaster, hour)

    return forecast


def next_day(aligned: DataFrame, forecaster: Forecaster, hour) -> DataFrame:
    """24 hourly rows after ``hour`` for each aligned serving row: ``region_id``, ``target_ts`` and six concentrations."""
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(forecaster))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            numeric = part[list(NUMERIC_FEATURES)].to_numpy(float)
            hours = part["feature_ts"].to_numpy().astype("datetime64[h]").astype(np.int64)
            rows = Rows(part["region_id"].to_numpy(), hours, numeric[:, :len(POLLUTANTS)], binned(numeric), np.empty(0))
            ahead = Forecaster(*shared.value).ahead(rows).transpose(0, 2, 1).reshape(-1, len(POLLUTANTS))
            found = pd.DataFrame(ahead, columns=list(POLLUTANTS))
            found.insert(0, "step", np.tile(np.arange(1, HORIZON + 1), len(part)))
            found.insert(0, "region_id", np.repeat(part["region_id"].to_numpy(), HORIZON))
            yield found

    columns = ", ".join(f"{p} double" for p in POLLUTANTS)
    return (aligned.select("region_id", "feature_ts", *NUMERIC_FEATURES).mapInPandas(run, f"region_id bigint, step int, {columns}")
            .select("region_id", (hour + F.make_interval(hours=F.col("step"))).alias("target_ts"), *POLLUTANTS))


def explode_horizons(forecasts_dedup: DataFrame, anchor) -> DataFrame:
    """Per-region prediction arrays as 24 hourly rows, last value repeated, missing 0, negatives 0."""
    win = forecasts_dedup.where((F.col("target_ts") > anchor) & (F.col("target_ts") <= anchor + F.expr("INTERVAL 24 HOURS")))
    arrays = win.groupBy("region_id").agg(*[
        F.transform(F.filter(F.sort_array(F.collect_list(F.struct("target_ts", F.col(p).alias("v")))),
                             lambda x: x["v"].isNotNull()), lambda x: x["v"]).alias(f"_a_{p}") for p in POLLUTANTS])
    steps = arrays.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"))
    vals = {}
    for p in POLLUTANTS:
        a = F.col(f"_a_{p}")
        v = F.coalesce(F.try_element_at(a, F.col("step")), F.try_element_at(a, F.lit(-1)), F.lit(0.0))
        vals[p] = F.greatest(v, F.lit(0.0))
    return steps.select("region_id", F.col("step").cast("int"),
                        (anchor + F.make_interval(hours=F.col("step"))).alias("target_ts"),
                        *[vals[p].alias(p) for p in POLLUTANTS])


DEFAULT_MODEL = ("GradientBoostedTrees-24h", "v1.0")


def stamp_active_model(models: DataFrame) -> DataFrame:
    """The lowest-id active model, or a new default entry one above the greatest id."""
    agg = models.agg(
        F.min_by(F.struct("model_id", "algorithm", "version"),
                 F.when(F.coalesce(F.col("is_active"), F.lit(False)), F.col("model_id"))).alias("_a"),
        F.max("model_id").alias("_mx"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("_n"))
    active = F.col("_n") > 0
    return agg.select(
        F.when(active, F.col("_a.model_id")).otherwise(F.coalesce(F.col("_mx"), F.lit(0)) + 1).cast("bigint").alias("model_id"),
        F.when(active, F.col("_a.algorithm")).otherwise(F.lit(DEFAULT_MODEL[0])).alias("algorithm"),
        F.when(active, F.col("_a.version")).otherwise(F.lit(DEFAULT_MODEL[1])).alias("version"),
        (~active).alias("registered"))


def upsert_forecasts(stored: DataFrame, new: DataFrame, issued_at) -> DataFrame:
    """Stored forecasts after replacing every row of each new (region_id, target_ts) by the new one.

    A replaced key keeps its lowest stored forecast_id, so audit logs stay
    linked and a repeated publish rewrites the same rows; new keys get a
    null id for the store to assign.
    """
    cols = ["forecast_id", "region_id", "model_id", "issued_at", "target_ts", *POLLUTANTS, "status"]
    keys = new.select("region_id", "target_ts")
    kept = stored.join(keys, ["region_id", "target_ts"], "left_anti").select(*cols)
    old_ids = (stored.join(keys, ["region_id", "target_ts"], "left_semi")
               .groupBy("region_id", "target_ts").agg(F.min("forecast_id").alias("forecast_id")))
    stamp = issued_at if hasattr(issued_at, "_jc") else F.lit(issued_at)
    add = (new.join(old_ids, ["region_id", "target_ts"], "left")
           .select("forecast_id", "region_id", F.col("model_id").cast("bigint"),
                   stamp.cast("timestamp_ntz").alias("issued_at"), "target_ts", *POLLUTANTS,
                   F.lit("PENDING").alias("status")))
    return kept.unionByName(add.select(*cols))
