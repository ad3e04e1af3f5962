"""Forecast audit and accuracy: live validation logs and held-out metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.functions import ispu
from udara.operators.clean import clean_readings, current_readings
from udara.operators.index import with_score
from udara.operators.moments import day_sums, last_known
from udara.operators.timeline import dedup_forecasts

ERRS = [f"err_{p}" for p in POLLUTANTS]


def readings_at(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Current reading rows for the given (region_id, ts) keys only.

    The semi join runs before de-duplication, so only matching rows are
    aggregated and the aggregate reuses the join's partitioning.
    """
    hit = readings.join(keys.select("region_id", "ts").distinct(), ["region_id", "ts"], "left_semi")
    return current_readings(hit)


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def audit_forecasts(forecasts: DataFrame, readings: DataFrame, validations: DataFrame) -> DataFrame:
    """Six absolute errors for every unlogged forecast whose target hour has a reading.

    A forecast with any null or NaN among its six values or the reading's
    gets no row and stays pending.
    """
    pending = forecasts.join(validations.select("forecast_id"), "forecast_id", "left_anti")
    keys = pending.select("region_id", F.col("target_ts").alias("ts"))
    cur = readings_at(readings, keys).select("region_id", "ts", *[F.col(p).alias(f"_r_{p}") for p in POLLUTANTS])
    j = pending.join(cur, (pending.region_id == cur.region_id) & (pending.target_ts == cur.ts)).drop(cur.region_id)
    ok = None
    for p in POLLUTANTS:
        c = _usable(F.col(p)) & _usable(F.col(f"_r_{p}"))
        ok = c if ok is None else ok & c
    return j.where(ok).select("forecast_id", "region_id", "ts",
                              *[F.abs(F.col(p) - F.col(f"_r_{p}")).alias(f"err_{p}") for p in POLLUTANTS])


def mark_validated(forecasts: DataFrame, validations: DataFrame) -> DataFrame:
    """Status VALIDATED for forecasts with a log row; otherwise the stored status."""
    logged = validations.select("forecast_id").distinct().withColumn("_v", F.lit(True))
    j = forecasts.join(logged, "forecast_id", "left")
    status = F.when(F.col("_v"), F.lit("VALIDATED")).otherwise(F.col("status"))
    return j.select("forecast_id", status.alias("status"), (~status.eqNullSafe(F.col("status"))).alias("changed"))


def apply_status(forecasts: DataFrame, validations: DataFrame) -> DataFrame:
    """The forecasts table with statuses brought in line with the audit log."""
    st = mark_validated(forecasts, validations).select("forecast_id", F.col("status").alias("_s"))
    return forecasts.join(st, "forecast_id").withColumn("status", F.col("_s")).drop("_s").select(*forecasts.columns)


MIN_LOGS = 10


def _row_mean(cols: list[Column]) -> Column:
    arr = F.filter(F.array(*cols), lambda x: x.isNotNull() & ~F.isnan(x))
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr))


def live_accuracy(validations: DataFrame, readings: DataFrame, as_of=None) -> DataFrame:
    """Last-24-hour audit errors, pooled error and the two display scores; needs 10 logs."""
    a = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else validations.select(F.max("validated_at")).scalar()
    logs = validations.where((F.col("validated_at") >= a - F.expr("INTERVAL 24 HOURS")) & (F.col("validated_at") <= a))
    cur = readings_at(readings, logs).select("region_id", "ts", *POLLUTANTS)
    j = logs.join(cur, ["region_id", "ts"])
    agg = j.agg(F.count(F.lit(1)).alias("n_logs"), *[F.avg(F.when(~F.isnan(e), F.col(e))).alias(f"mae_{p}") for p, e in zip(POLLUTANTS, ERRS)],
                F.avg(_row_mean([F.col(e) for e in ERRS])).alias("pooled_mae"),
                F.avg(_row_mean([F.col(p) for p in POLLUTANTS])).alias("pooled_actual"))
    enough = F.col("n_logs") >= MIN_LOGS
    ratio = F.when(F.col("pooled_actual") > 0, F.col("pooled_mae") / F.col("pooled_actual")).otherwise(F.lit(0.05))
    figures = [*[f"mae_{p}" for p in POLLUTANTS], "pooled_mae", "pooled_actual"]
    return agg.select("n_logs", *[F.when(enough, F.col(c)).alias(c) for c in figures],
                      F.when(enough, 100 * (1 - 0.6 * ratio)).alias("fit_score"),
                      F.when(enough, 1.25 * F.col("pooled_mae")).alias("index_mae_estimate"),
                      F.when(enough, F.lit("OK")).otherwise(F.lit("INSUFFICIENT_DATA")).alias("status"))


def scored_pairs(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Forecast and reading pairs in long form with lead hours 1 to 24.

    Each (region, target) keeps its latest forecast; horizon is the ceiling
    of the hours from issue to target.
    """
    f = dedup_forecasts(forecasts)
    secs = F.timestamp_diff("MICROSECOND", F.col("issued_at"), F.col("target_ts")) / F.lit(3.6e9)
    f = f.withColumn("horizon", F.ceil(secs).cast("int")).where((F.col("horizon") >= 1) & (F.col("horizon") <= 24))
    cur = readings_at(readings, f.select("region_id", F.col("target_ts").alias("ts")))
    cur = cur.select("region_id", F.col("ts").alias("target_ts"), *[F.col(p).alias(f"_a_{p}") for p in POLLUTANTS])
    j = f.join(cur, ["region_id", "target_ts"])
    items = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("predicted"), F.col(f"_a_{p}").alias("actual"))
                      for p in POLLUTANTS])
    long = j.select("region_id", "target_ts", "issued_at", "horizon", F.explode(items).alias("_x"))
    return (long.select("region_id", "target_ts", "issued_at", "horizon", "_x.*")
            .where(_usable(F.col("predicted")) & _usable(F.col("actual"))))


def _r2(sse: Column, sst: Column) -> Column:
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def metrics_by_horizon(pairs: DataFrame) -> DataFrame:
    """n, MAE and R-squared (1 - SSE/SST) per pollutant and lead hour."""
    err = F.col("predicted") - F.col("actual")
    return pairs.groupBy("pollutant", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
        _r2(F.sum(err * err), F.var_pop("actual") * F.count(F.lit(1))).alias("r2"))


def forecast_metrics(pairs: DataFrame) -> DataFrame:
    """Per pollutant: n, mean actual, MAE, RMSE, mean per-horizon R-squared, MAPE; plus an ALL row."""
    err = F.col("predicted") - F.col("actual")
    overall = pairs.groupBy("pollutant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean_actual"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
    per_h = metrics_by_horizon(pairs).groupBy("pollutant").agg(F.avg("r2").alias("r2"))
    m = overall.join(per_h, "pollutant", "left").withColumn(
        "mape", F.when(F.col("mean_actual") == 0, F.lit(0.0)).otherwise(100 * F.col("mae") / F.col("mean_actual")))
    m = m.select("pollutant", "n", "mean_actual", "mae", "rmse", "r2", "mape")
    total = m.agg(F.avg("mae").alias("mae")).select(
        F.lit("ALL").alias("pollutant"), F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("mean_actual"),
        "mae", F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("r2"),
        F.lit(None).cast("double").alias("mape"))
    return m.unionByName(total)


def metrics_by_region(pairs: DataFrame, regions: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """MAE of one pollutant per region over all horizons."""
    one = pairs.where(F.col("pollutant") == pollutant)
    m = one.groupBy("region_id").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"))
    return (m.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "n", "mae"))


def forecast_trace(pairs: DataFrame, seed: int = 42) -> DataFrame:
    """All pairs of one forecast origin drawn by a seeded hash of the origin keys."""
    p = pairs.withColumn("origin_ts", F.date_trunc("hour", F.col("issued_at")).cast("timestamp_ntz"))
    origins = p.select("region_id", "origin_ts").distinct()
    pick = origins.agg(F.min_by(F.struct("region_id", "origin_ts"),
                                F.struct(F.xxhash64("region_id", "origin_ts", F.lit(seed)), "region_id", "origin_ts"))
                       .alias("_o")).select("_o.region_id", "_o.origin_ts")
    return (p.join(F.broadcast(pick), ["region_id", "origin_ts"])
            .select("region_id", "origin_ts", "pollutant", "horizon", "target_ts", "actual", "predicted"))


# Good and warning upper bounds for MAE and RMSE per pollutant; R-squared percent and MAPE bounds.
ERROR_GRADES = {"pm25": (3, 6), "pm10": (5, 10), "o3": (5, 10), "co": (30, 80), "so2": (2, 5), "no2": (2, 5)}
R2_GRADES = (95, 85)
MAPE_GRADES = (10, 18)


def grade_metrics(metrics: DataFrame) -> DataFrame:
    """good / warning / bad per pollutant and metric with the dashboard's thresholds."""
    m = metrics.where(F.col("pollutant").isin(*POLLUTANTS))
    items = F.array(
        F.struct(F.lit("MAE").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit("RMSE").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("R2").alias("metric"), (100 * F.col("r2")).alias("value")),
        F.struct(F.lit("MAPE").alias("metric"), F.col("mape").alias("value")))
    long = m.select("pollutant", F.explode(items).alias("_x")).select("pollutant", "_x.*")
    v = F.col("value")
    g = F.lit(None).cast("string")
    for p, (good, warn) in ERROR_GRADES.items():
        is_err = (F.col("pollutant") == p) & F.col("metric").isin("MAE", "RMSE")
        g = F.when(is_err & (v < good), "good").when(is_err & (v < warn), "warning").when(is_err & v.isNotNull(), "bad") \
            .otherwise(g)
    r2 = F.col("metric") == "R2"
    mape = F.col("metric") == "MAPE"
    g = (F.when(v.isNull(), F.lit(None).cast("string"))
         .when(r2 & (v >= R2_GRADES[0]), "good").when(r2 & (v >= R2_GRADES[1]), "warning").when(r2, "bad")
         .when(mape & (v < MAPE_GRADES[0]), "good").when(mape & (v < MAPE_GRADES[1]), "warning").when(mape, "bad")
         .otherwise(g))
    return long.select("pollutant", "metric", "value", g.alias("grade"))


def model_scorecard(forecasts: DataFrame, readings: DataFrame, models: DataFrame) -> DataFrame:
    """Per model, pollutant and local month: error of stored forecasts, and that of repeating the last known value.

    ``skill`` is the share of the baseline's error that a model saves, null
    where the baseline has none. Every stored forecast counts, repeats too.
    """
    issued = forecasts.where("issued_at < target_ts")
    clean = clean_readings(readings).select("region_id", "ts", *POLLUTANTS)
    base = last_known(clean, issued.select("region_id", F.col("issued_at").alias("ts")))

    def named(df: DataFrame, ts: str, prefix: str) -> DataFrame:
        return df.select("region_id", F.col("ts").alias(ts), *[F.col(p).alias(f"{prefix}_{p}") for p in POLLUTANTS])

    pairs = (issued.join(named(clean, "target_ts", "_actual"), ["region_id", "target_ts"])
             .join(named(base, "issued_at", "_base"), ["region_id", "issued_at"]))
    each = F.explode(F.array(*[F.struct(
        F.lit(p).alias("pollutant"), F.abs(F.col(p) - F.col(f"_actual_{p}")).alias("missed"),
        F.abs(F.col(f"_base_{p}") - F.col(f"_actual_{p}")).alias("base_missed")) for p in POLLUTANTS]))
    month = F.trunc(F.to_date(F.col("target_ts") + F.expr("INTERVAL 7 HOURS")), "month")
    errors = pairs.select("model_id", month.alias("month"), each.alias("_x")).select("model_id", "month", "_x.*")
    cards = errors.where(_usable(F.col("missed")) & _usable(F.col("base_missed"))).groupBy(
        "model_id", "pollutant", "month").agg(F.count("*").alias("n"), F.avg("missed").alias("mae"),
                                              F.avg("base_missed").alias("baseline_mae"))
    return (cards.join(models.select("model_id", "algorithm", "version"), "model_id", "left")
            .select("model_id", "algorithm", "version", "pollutant", "month", "n", "mae", "baseline_mae",
                    (1 - F.try_divide("mae", "baseline_mae")).alias("skill")))


def _index_of_day(rows: DataFrame, hours: DataFrame, prefix: str) -> DataFrame:
    """Index at each hour over the 24 hours before it, and whether a mean lay between two bands."""
    scored = with_score(day_sums(rows, hours))
    gaps = [(F.col(f"n_{p}") >= ispu.MIN_VALID) & ispu.in_gap(p, F.try_divide(f"sum_{p}", f"n_{p}")) for p in POLLUTANTS]
    gap = F.exists(F.array(*gaps), lambda g: F.coalesce(g, F.lit(False)))
    return scored.select("region_id", "ts", F.col("score").alias(f"{prefix}_score"),
                         F.col("category").alias(f"{prefix}_category"), gap.alias(f"{prefix}_gap"))


def warning_skill(readings: DataFrame, forecasts: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: how often forecasts announced unhealthy air that came, missed it, or announced it in vain.

    Compares the index of forecasts with that of readings at every whole hour
    where both are valid. Where a mean lies between two bands of the index its
    score means nothing; such hours are only counted as ``gap_hours``.
    """
    ahead = dedup_forecasts(forecasts).select("region_id", F.col("target_ts").alias("ts"), *POLLUTANTS)
    next_hour = F.date_trunc("hour", F.col("ts") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND")).cast("timestamp_ntz")
    hours = ahead.select("region_id", next_hour.alias("ts")).distinct().select("region_id", F.explode(F.sequence(
        F.col("ts"), F.col("ts") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("ts")).distinct()
    both = _index_of_day(readings, hours, "actual").join(_index_of_day(ahead, hours, "forecast"), ["region_id", "ts"])
    valid, gap = (F.col("actual_score") > 0) & (F.col("forecast_score") > 0), F.col("actual_gap") | F.col("forecast_gap")
    came, warned, compared = F.col("actual_score") > 100, F.col("forecast_score") > 100, valid & ~gap
    counts = both.groupBy("region_id").agg(
        F.count_if(compared).alias("hours"), F.count_if(valid & gap).alias("gap_hours"),
        F.count_if(compared & came & warned).alias("hits"), F.count_if(compared & came & ~warned).alias("misses"),
        F.count_if(compared & ~came & warned).alias("false_alarms"),
        F.count_if(compared & (F.col("actual_category") == F.col("forecast_category"))).alias("same_category"),
    ).where("hours + gap_hours > 0")
    return (counts.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "hours", "gap_hours", "hits", "misses", "false_alarms", "same_category",
                    F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
                    F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio")))
