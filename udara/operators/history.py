"""Reports on the stored index history, and its correction after late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from udara.operators.index import with_score
from udara.operators.moments import day_sums
from udara.operators.ordered import DEFAULT_BLOCK_ROWS, blocked, running_sums, with_position

UNHEALTHY = 100

# Columns of the monthly report by the highest day score they count.
DAY_CLASSES = {"no_data": 0, "good": 50, "moderate": 100, "unhealthy": 200, "very_unhealthy": 300}


def stored_scores(index_history: DataFrame) -> DataFrame:
    """The score in force per region and time: the one stored last."""
    row = F.max_by(F.struct("index_id", "score", "category", "dominant"), "index_id")
    return (index_history.where("region_id IS NOT NULL").groupBy("region_id", "ts").agg(row.alias("_r"))
            .select("region_id", "ts", "_r.*"))


def air_quality_days(index_history: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and local month: days in each index category, and the worst day.

    A day's score is the mean of its stored scores, rounded half to even.
    """
    day = F.to_date(F.col("ts") + F.expr("INTERVAL 7 HOURS"))
    days = (stored_scores(index_history).groupBy("region_id", day.alias("day"))
            .agg(F.bround(F.avg("score"), 0).cast("int").alias("score")))
    named = F.lit("hazardous")
    for name, top in reversed(DAY_CLASSES.items()):
        named = F.when(F.col("score") <= top, name).otherwise(named)
    worst = F.min(F.struct((-F.col("score")).alias("score"), F.col("day")))
    months = (days.withColumn("_class", named).groupBy("region_id", F.trunc("day", "month").alias("month"))
              .agg(F.count("*").alias("days"), worst.alias("_worst"),
                   *[F.count_if(F.col("_class") == c).alias(c) for c in (*DAY_CLASSES, "hazardous")]))
    return (months.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "month", "days", "good", "moderate", "unhealthy", "very_unhealthy",
                    "hazardous", "no_data", F.col("_worst.day").alias("worst_date"),
                    (-F.col("_worst.score")).alias("worst_score")))


def unhealthy_episodes(index_history: DataFrame, regions: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every unbroken stretch of scores above 100 of a region, with its peak and whether it still goes on.

    Scores of 0 hold no data and are skipped. A stretch ends where the next
    score is 100 or less or comes 24 hours later, when it shares no reading.
    """
    scores = with_position(stored_scores(index_history).where("score > 0"), ["region_id"], ["ts"],
                           F.date_trunc("month", "ts"))
    order = Window.partitionBy("region_id", "_blk").orderBy("pos")
    bad = F.col("score") > UNHEALTHY
    joins = (F.lag("score").over(order) > UNHEALTHY) & (F.lag("ts").over(order) > F.col("ts") - F.expr("INTERVAL 24 HOURS"))
    rows = (blocked(scores, lookback=1, block_rows=block_rows)
            .withColumn("_first", (bad & ~F.coalesce(joins, F.lit(False))).cast("long"))
            .where(~F.col("_halo")).drop("_blk", "_halo"))
    rows = running_sums(rows, ["region_id"], {"_first": "episode"}, block_rows)
    peak = F.min(F.struct((-F.col("score")).alias("score"), "ts", "category", "dominant"))
    episodes = rows.where(bad).groupBy("region_id", "episode").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours"), peak.alias("_peak"))
    latest = rows.groupBy("region_id").agg(F.max("ts").alias("_latest"))
    return (episodes.join(latest, "region_id").join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "start_ts", "end_ts", "hours", F.col("_peak.ts").alias("peak_ts"),
                    (-F.col("_peak.score")).alias("peak_score"), "_peak.category", "_peak.dominant",
                    (F.col("end_ts") == F.col("_latest")).alias("ongoing")))


def outdated_scores(readings: DataFrame, index_history: DataFrame) -> DataFrame:
    """Stored scores that today's readings contradict, with the score they should have.

    Keeps the ``index_id`` of the stored score. One whose 24 hours no longer
    hold any reading can't be judged and isn't listed.
    """
    stored = stored_scores(index_history)
    scored = with_score(day_sums(readings, stored)).select(
        "region_id", "ts", "reading_ts", F.col("score").cast("int").alias("_score"),
        F.col("category").alias("_category"), F.col("dominant").alias("_dominant"))
    differs = [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("score", "category", "dominant")]
    return (stored.join(scored, ["region_id", "ts"]).where(differs[0] | differs[1] | differs[2])
            .select("index_id", "region_id", "ts", "reading_ts", F.col("score").alias("old_score"),
                    F.col("_score").alias("score"), F.col("_category").alias("category"),
                    F.col("_dominant").alias("dominant")))


def corrected_history(index_history: DataFrame, corrections: DataFrame) -> DataFrame:
    """The history with every row of a corrected region and time replaced by the one correction."""
    kept = index_history.join(corrections.select("region_id", "ts"), ["region_id", "ts"], "left_anti")
    return kept.select(index_history.columns).unionByName(corrections.select(index_history.columns))
