"""The dashboard timeline: past readings stitched to forecasts, scored per step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.functions import ispu
from udara.operators.clean import current_readings
from udara.operators.index import with_score

STEPS = 24


def dedup_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast per (region_id, target_ts): latest issued, then highest model and forecast id."""
    cols = ["forecast_id", "region_id", "model_id", "issued_at", "target_ts", *POLLUTANTS, "status"]
    others = [c for c in cols if c not in ("region_id", "target_ts")]
    order = F.struct("issued_at", "model_id", "forecast_id")
    return (forecasts.groupBy("region_id", "target_ts")
            .agg(F.max_by(F.struct(*others), order).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c in others else F.col(c) for c in cols]))


def forecast_timeline(readings: DataFrame, forecasts: DataFrame, anchor=None) -> DataFrame:
    """Per region, up to 24 hours of readings then 24 forecasts, each step scored over 24 entries.

    ``anchor`` is T, by default the greatest reading time. Readings come from
    [T-23h, T] (current row per key), forecasts from (T, T+24h] (one per
    target). A step's frame is the 24 entries ending at it; a short series is
    padded at the front with copies of its first entry.
    """
    t = F.lit(anchor).cast("timestamp_ntz") if anchor is not None else readings.select(F.max("ts")).scalar()
    recent = readings.where((F.col("ts") >= t - F.expr("INTERVAL 23 HOURS")) & (F.col("ts") <= t))
    fut = forecasts.where((F.col("target_ts") > t) & (F.col("target_ts") <= t + F.expr("INTERVAL 24 HOURS")))
    s = _scored_steps(recent, fut)
    return s.select("region_id", "step", "ts", "is_forecast", F.col("score").cast("int").alias("score"),
                    "category", "dominant", *POLLUTANTS)


def _scored_steps(recent: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Series of readings, then forecasts, with each step's sums, counts and score over the 24 entries ending at it."""
    cur = current_readings(recent)
    # Only the last 24 readings can fall in any frame; a top-k window keeps them map-side.
    last = (cur.withColumn("_k", F.row_number().over(Window.partitionBy("region_id").orderBy(F.col("ts").desc())))
            .where(F.col("_k") <= STEPS)
            .select("region_id", "ts", *POLLUTANTS, F.lit(False).alias("is_forecast")))
    nxt = (dedup_forecasts(upcoming).withColumn("_k", F.row_number().over(Window.partitionBy("region_id").orderBy("target_ts")))
           .where(F.col("_k") <= STEPS)
           .select("region_id", F.col("target_ts").alias("ts"), *POLLUTANTS, F.lit(True).alias("is_forecast")))
    series = last.unionByName(nxt)
    by_region = Window.partitionBy("region_id")
    ordered = by_region.orderBy("ts")
    frame = ordered.rowsBetween(-(STEPS - 1), 0)
    s = series.withColumns({
        "_e": F.row_number().over(ordered) - 1,
        "_r": F.sum(F.when(~F.col("is_forecast"), 1).otherwise(0)).over(by_region),
        "_m": F.count(F.lit(1)).over(frame),
    })
    cols = {}
    for p in POLLUTANTS:
        valid = F.when(ispu.is_valid(F.col(p)), F.col(p))
        first = F.first(F.col(p), ignorenulls=False).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        cols[f"_f_{p}"] = first
        cols[f"sum_{p}"] = F.sum(valid).over(frame)
        cols[f"n_{p}"] = F.count(valid).over(frame)
    s = s.withColumns(cols)
    pad = F.lit(STEPS) - F.col("_m")
    padded = {}
    for p in POLLUTANTS:
        f = F.col(f"_f_{p}")
        use = (pad > 0) & ispu.is_valid(f)
        padded[f"sum_{p}"] = F.when(use, F.coalesce(F.col(f"sum_{p}"), F.lit(0.0)) + pad * f).otherwise(F.col(f"sum_{p}"))
        padded[f"n_{p}"] = F.when(use, F.col(f"n_{p}") + pad).otherwise(F.col(f"n_{p}"))
    s = s.withColumns(padded).withColumn("step", (F.col("_e") - F.col("_r") + 1).cast("int"))
    s = s.where(F.col("step") >= 0)
    return with_score(s, order=ispu.TIMELINE_ORDER)


# What to tell people at each category.
ADVICE = {
    "Baik": "Excellent for outdoor activities & sports!",
    "Sedang": "Moderate air quality. Sensitive groups should reduce outdoor activity.",
    "Tidak Sehat": "Wear a medical mask if you must go outdoors.",
    "Sangat Tidak Sehat": "Avoid outdoor physical activities. Vulnerable groups should stay indoors.",
    "Berbahaya": "OUTDOOR ACTIVITIES PROHIBITED! Keep all windows closed.",
}


def early_warning(readings: DataFrame, forecasts: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's worst forecast hour in the 24 hours after its own latest reading, with health advice.

    ``in_gap`` marks a peak whose mean lies between two bands of the index,
    where the score of 500 says nothing about the air.
    """
    latest = readings.groupBy("region_id").agg(F.max("ts").alias("as_of"))
    recent = readings.join(latest, "region_id").where(F.col("ts") >= F.col("as_of") - F.expr("INTERVAL 23 HOURS"))
    upcoming = forecasts.join(latest, "region_id").where(
        (F.col("target_ts") > F.col("as_of")) & (F.col("target_ts") <= F.col("as_of") + F.expr("INTERVAL 24 HOURS")))
    steps = _scored_steps(recent, upcoming)
    gaps = [(F.col("dominant") == p.upper()) & ispu.in_gap(p, F.try_divide(f"sum_{p}", f"n_{p}")) for p in POLLUTANTS]
    steps = steps.withColumn("in_gap", F.coalesce(F.array_contains(F.array(*gaps), True), F.lit(False)))
    ahead, bad = F.col("is_forecast") & (F.col("score") > 0), F.col("is_forecast") & (F.col("score") > 100)
    peak = F.struct((-F.col("score")).alias("score"), "ts", "category", "dominant", "in_gap")
    worst = steps.groupBy("region_id").agg(
        F.min(F.when(ahead, peak)).alias("_w"),
        F.count_if(bad).alias("unhealthy_hours"), F.min(F.when(bad, F.col("ts"))).alias("unhealthy_from")).where("_w IS NOT NULL")
    advice = F.create_map(*[F.lit(x) for pair in ADVICE.items() for x in pair])
    return (worst.join(latest, "region_id").join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "as_of", F.col("_w.ts").alias("peak_ts"),
                    (-F.col("_w.score")).cast("int").alias("peak_score"), "_w.category", "_w.dominant", "_w.in_gap",
                    "unhealthy_hours", "unhealthy_from", advice[F.col("_w.category")].alias("advice")))


def leaderboard(timeline: DataFrame, regions: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` worst and cleanest regions per step among scores above 0."""
    scores = timeline.select("step", "region_id", "score")
    valid = F.col("score") > 0
    worst = Window.partitionBy("step").orderBy(F.col("score").desc(), F.col("region_id"))
    clean = Window.partitionBy("step").orderBy(valid.desc(), F.col("score"), F.col("region_id"))
    sides = []
    # Invalid scores rank last and go afterwards: a filter before the ranking would repeat the whole index formula.
    for side, w in (("worst", worst), ("clean", clean)):
        sides.append(scores.withColumn("rank", F.row_number().over(w)).where((F.col("rank") <= k) & valid)
                     .withColumn("side", F.lit(side)))
    out = sides[0].unionByName(sides[1])
    return (out.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select(F.col("step").cast("int"), "side", F.col("rank").cast("int"), "region_id", "region_name",
                    F.col("score").cast("int")))


def area_summary(timeline: DataFrame) -> DataFrame:
    """Per step over scores above 0: half-up mean, its category, worst and cleanest region."""
    valid = F.col("score") > 0
    row = F.struct("region_id", "score")
    agg = timeline.groupBy("step").agg(
        F.round(F.avg(F.when(valid, F.col("score"))), 0).cast("int").alias("mean_score"),
        F.max_by(row, F.when(valid, F.struct(F.col("score"), -F.col("region_id")))).alias("_w"),
        F.min_by(row, F.when(valid, F.struct(F.col("score"), F.col("region_id")))).alias("_c"),
        F.count_if(valid).alias("regions")).where("regions > 0")
    cat = F.when(F.col("mean_score") <= 50, "Baik").when(F.col("mean_score") <= 100, "Sedang") \
        .when(F.col("mean_score") <= 200, "Tidak Sehat").when(F.col("mean_score") <= 300, "Sangat Tidak Sehat") \
        .otherwise("Berbahaya")
    return agg.select(F.col("step").cast("int"), "mean_score", cat.alias("category"),
                      F.col("_w.region_id").alias("worst_region_id"), F.col("_w.score").cast("int").alias("worst_score"),
                      F.col("_c.region_id").alias("cleanest_region_id"),
                      F.col("_c.score").cast("int").alias("cleanest_score"), "regions")


def nest_timeline(timeline: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per region with its timeline as an array ordered by step."""
    entry = F.struct(F.col("step").cast("int").alias("step"), "ts", F.col("score").cast("int").alias("score"),
                     "category", "dominant")
    nested = timeline.groupBy("region_id").agg(F.sort_array(F.collect_list(entry)).alias("timeline"))
    return (nested.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "timeline"))
