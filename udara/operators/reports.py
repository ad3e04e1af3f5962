"""Dashboard reports over stored scores, readings and the region catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.functions import localtime
from udara.operators.index import as_hour, latest_per_key


def _null_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def latest_per_region(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's newest reading, chosen among rows at that time as the cleaner does."""
    order = F.struct(F.col("ts"), F.col("created_at"), *[_null_nan(F.col(p)).alias(p) for p in POLLUTANTS])
    latest = (readings.groupBy("region_id")
              .agg(F.max_by(F.struct("ts", *POLLUTANTS), order).alias("_r"))
              .select("region_id", "_r.ts", *[f"_r.{p}" for p in POLLUTANTS]))
    return (latest.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "ts", *POLLUTANTS))


def _stored_scores(index_history: DataFrame) -> DataFrame:
    """Stored scores with a region, one per (region_id, ts): the greatest index_id."""
    rows = index_history.where(F.col("region_id").isNotNull())
    return latest_per_key(rows.select("region_id", "ts", "index_id", "reading_ts", "score", "category", "dominant"),
                          ["region_id", "ts"], ["index_id"])


def latest_snapshot(index_history: DataFrame, regions: DataFrame) -> DataFrame:
    """Scores at the globally latest stored hour for regions in the catalogue."""
    t = index_history.select(F.max("ts")).scalar()
    at_t = index_history.where(F.col("ts") == t).where(F.col("region_id").isNotNull())
    one = latest_per_key(at_t.select("region_id", "index_id", "ts", "score", "category", "dominant"),
                         ["region_id"], ["index_id"])
    snap = one.join(regions.select("region_id", "region_name"), "region_id")
    count = snap.select(F.count(F.lit(1))).scalar()
    return snap.select("region_id", "region_name", "ts", localtime.to_local(F.col("ts")).alias("local_ts"),
                       "score", "category", "dominant", count.alias("region_count"))


def hourly_trend(index_history: DataFrame, as_of=None) -> DataFrame:
    """Stored scores in [as_of-24h, as_of] per region with local hour labels."""
    t = as_hour(as_of, index_history) if as_of is not None else index_history.select(F.max("ts")).scalar()
    rows = index_history.where((F.col("ts") >= t - F.expr("INTERVAL 24 HOURS")) & (F.col("ts") <= t))
    best = _stored_scores(rows)
    return best.select("region_id", "ts", localtime.hour_label(F.col("ts")).alias("label"), "score", "category")


def daily_trend(index_history: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Half-even mean stored score per region and local day over the last ``days`` days."""
    t = as_hour(as_of, index_history) if as_of is not None else index_history.select(F.max("ts")).scalar()
    rows = index_history.where((F.col("ts") >= t - F.make_interval(days=F.lit(int(days)))) & (F.col("ts") <= t))
    best = _stored_scores(rows).withColumn("local_date", localtime.local_date(F.col("ts")))
    return (best.groupBy("region_id", "local_date")
            .agg(F.bround(F.avg("score"), 0).cast("int").alias("avg_score"), F.count(F.lit(1)).alias("hours"))
            .select("region_id", "local_date", localtime.day_month_label(F.col("local_date")).alias("label"),
                    "avg_score", "hours"))


def find_region(regions: DataFrame, term: str = "raya") -> DataFrame:
    """Lowest-id region whose name contains ``term``, ignoring case; no row when none does."""
    hit = regions.where(F.contains(F.lower(F.col("region_name")), F.lower(F.lit(term))))
    best = hit.agg(F.min_by(F.struct("region_id", "region_name"), F.col("region_id")).alias("_r"))
    return best.where(F.col("_r").isNotNull()).select(F.lit(term).alias("term"), "_r.region_id", "_r.region_name")


def name_key(c: Column) -> Column:
    """Administrative prefixes removed and only the letters A-Z kept, upper-cased."""
    u = F.upper(c)
    for word in ("KABUPATEN", "KOTA", "KAB."):
        u = F.replace(u, F.lit(word), F.lit(""))
    return F.regexp_replace(u, "[^A-Z]", "")


def match_boundaries(areas: DataFrame, regions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Map features to regions by name key, preferring an exact name, then the lowest id."""
    a = areas.select("feature_id", "kabkot", name_key(F.col("kabkot")).alias("name_key"),
                     F.upper(F.trim(F.regexp_replace(F.col("kabkot"), " +", " "))).alias("_exact"))
    r = regions.select(F.col("region_id").alias("_rid"), name_key(F.col("region_name")).alias("_rk"),
                       F.upper(F.col("region_name")).alias("_rname")).where(F.col("_rk") != "")
    j = a.join(r, (a.name_key == r._rk) & a.kabkot.isNotNull(), "left")
    m = j.groupBy("feature_id", "kabkot", "name_key").agg(
        F.min(F.when(F.col("_rname") == F.col("_exact"), F.col("_rid"))).alias("_x"),
        F.min("_rid").alias("_low"), F.count("_rid").alias("_n"))
    m = m.select("feature_id", "kabkot", "name_key", F.coalesce("_x", "_low").alias("region_id"),
                 (F.col("_n") > 1).alias("ambiguous"))
    return (m.join(snapshot.select("region_id", "score"), "region_id", "left")
            .select("feature_id", "kabkot", "name_key", "region_id", "ambiguous", "score"))


def forecast_time_labels(forecasts: DataFrame, as_of=None) -> DataFrame:
    """Local hour and day labels of each forecast, and its hours ahead of the issuing cycle."""
    a = as_hour(as_of, forecasts, "issued_at")
    hour_ts = F.date_trunc("hour", F.col("target_ts")).cast("timestamp_ntz")
    return forecasts.select(
        "forecast_id", hour_ts.alias("hour_ts"), localtime.hour_label(hour_ts).alias("hour_label"),
        localtime.day_month_label(localtime.to_local(hour_ts)).alias("date_label"),
        F.timestamp_diff("HOUR", a, hour_ts).cast("bigint").alias("hours_ahead"),
        F.when(localtime.local_date(hour_ts) == localtime.local_date(a), "Hari Ini").otherwise("Besok")
        .alias("day_label"))


def missing_regions(regions: DataFrame, readings: DataFrame, hour=None) -> DataFrame:
    """Regions without a reading stamped exactly at ``hour``."""
    h = as_hour(hour, readings)
    present = readings.where(F.col("ts") == h).select("region_id")
    return regions.join(present, "region_id", "left_anti").select("region_id", "region_name", "latitude", "longitude")


def refetch_plan(regions: DataFrame, readings: DataFrame, start="2024-05-18 00:00:00", end=None) -> DataFrame:
    """Per region, each unbroken run of hours without a reading from ``start`` to ``end`` (default: the latest hour).

    Both hours count; only readings stamped exactly on the hour fill one.
    ``window_end`` is the first hour after the run.
    """
    first, last, hour = as_hour(start, readings), as_hour(end, readings), F.expr("INTERVAL 1 HOUR")
    on_hour = F.col("ts") == F.date_trunc("hour", "ts").cast("timestamp_ntz")
    held = readings.where(on_hour & (F.col("ts") >= first) & (F.col("ts") <= last)).select("region_id", "ts").distinct()
    fences = regions.where(first <= last).select("region_id", F.explode(F.array(first - hour, last + hour)).alias("ts"))
    following = F.lead("ts").over(Window.partitionBy("region_id").orderBy("ts"))
    gaps = (held.unionByName(fences).select("region_id", (F.col("ts") + hour).alias("window_start"),
                                            following.alias("window_end")).where("window_end > window_start"))
    return gaps.join(regions, "region_id").select(
        "region_id", "latitude", "longitude", "window_start", "window_end",
        F.timestamp_diff("HOUR", F.col("window_start"), F.col("window_end")).cast("bigint").alias("hours"))


def recent_readings(readings: DataFrame, as_of=None, lookback_hours: int = 96) -> DataFrame:
    """Readings stamped in [as_of - lookback, as_of], values as stored."""
    a = as_hour(as_of, readings)
    lo = a - F.make_interval(hours=F.lit(int(lookback_hours)))
    return readings.where((F.col("ts") >= lo) & (F.col("ts") <= a)).select("region_id", "ts", *POLLUTANTS)


def stitch_trend(trend: DataFrame, timeline: DataFrame) -> DataFrame:
    """Stored hourly scores, then the timeline's forecast steps, flagged."""
    past = trend.select("region_id", "ts", F.col("score").cast("int"), F.lit(False).alias("is_forecast"))
    ahead = timeline.where(F.col("step") > 0).select("region_id", "ts", F.col("score").cast("int"),
                                                      F.lit(True).alias("is_forecast"))
    return past.unionByName(ahead)


def region_history_report(regions: DataFrame, readings: DataFrame, index_history: DataFrame) -> DataFrame:
    """One document per region: its latest reading, last 24 hourly scores and 7-day trend."""
    latest = latest_per_region(readings, regions).select(
        "region_id", F.struct("ts", *POLLUTANTS).alias("latest_reading"))
    hourly = (hourly_trend(index_history).groupBy("region_id")
              .agg(F.sort_array(F.collect_list(F.struct("ts", "label", "score", "category"))).alias("hourly")))
    daily = (daily_trend(index_history).groupBy("region_id")
             .agg(F.sort_array(F.collect_list(F.struct("local_date", "label", "avg_score", "hours"))).alias("daily")))
    return (regions.select("region_id", "region_name")
            .join(latest, "region_id", "left").join(hourly, "region_id", "left").join(daily, "region_id", "left"))
