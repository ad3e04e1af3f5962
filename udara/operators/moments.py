"""What a series showed at given moments: the last known value, and the sums of the 24 hours before.

Both answer for many moments at once, in tasks that hold one hour or one day
of a region, never its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators.index import window_aggregates

SUMS = [f"{kind}_{p}" for p in POLLUTANTS for kind in ("sum", "n")]


def _hour_number(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / 3600)


def day_sums(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Sum and count of valid values from 23 hours before each moment up to it, both ends included.

    ``rows`` and ``moments`` have ``region_id`` and ``ts``; every row counts,
    repeats too. Returns ``region_id``, ``ts``, the latest row's time as
    ``reading_ts``, ``sum_*`` and ``n_*`` for each distinct moment that has rows.

    A window is 22 whole hours, the end of the hour in which it starts and the
    start of the hour in which it ends. Whole hours are summed once for all moments.
    """
    region_hour = ["region_id", "_hour"]
    moments = moments.select("region_id", "ts").distinct()
    stamps = rows.groupBy("region_id", "ts").agg(*window_aggregates())
    stamps = stamps.withColumns({"_at": F.col("ts"), "_hour": _hour_number(F.col("ts"))})
    ends = moments.select("region_id", F.col("ts").alias("_moment"), F.col("ts").alias("_at"), F.lit(True).alias("_end"))
    starts = ends.withColumns({"_at": F.col("_at") - F.expr("INTERVAL 23 HOURS"), "_end": F.lit(False)})
    edges = ends.unionByName(starts).withColumn("_hour", _hour_number(F.col("_at")))

    within = Window.partitionBy(*region_hour)
    until, since = within.orderBy("_at"), within.orderBy(F.col("_at").desc())
    add = {"reading_ts": (F.max, "ts")} | {c: (F.sum, c) for c in SUMS}
    parts = stamps.unionByName(edges, allowMissingColumns=True).select("*", *[
        F.when(F.col("_end"), f(c).over(until)).otherwise(f(c).over(since)).alias(f"_part_{name}")
        for name, (f, c) in add.items()]).where(F.col("_moment").isNotNull())
    parts = parts.groupBy("region_id", F.col("_moment").alias("ts")).agg(
        *[f(f"_part_{name}").alias(f"_part_{name}") for name, (f, _) in add.items()])

    hours = stamps.unionByName(ends.withColumn("_hour", _hour_number(F.col("_at"))), allowMissingColumns=True)
    hours = hours.groupBy(*region_hour).agg(*[f(c).alias(name) for name, (f, c) in add.items()],
                                            F.count("_moment").alias("_moments"))
    before = Window.partitionBy("region_id").orderBy("_hour").rangeBetween(-22, -1)
    whole = hours.select(*region_hour, "_moments", *[f(name).over(before).alias(name) for name, (f, _) in add.items()])
    joined = parts.withColumn("_hour", _hour_number(F.col("ts"))).join(whole.where("_moments > 0"), region_hour)
    return joined.select("region_id", "ts", F.greatest("_part_reading_ts", "reading_ts").alias("reading_ts"), *[
        (F.coalesce(f"_part_{c}", F.lit(0)) + F.coalesce(c, F.lit(0))).alias(c) for c in SUMS]).where("reading_ts IS NOT NULL")


def last_known(rows: DataFrame, moments: DataFrame, columns=POLLUTANTS) -> DataFrame:
    """Each column's latest non-null value at or before each distinct moment, however old; null if there is none.

    ``rows`` has one row per ``region_id`` and ``ts``. A moment looks through
    its own day; what earlier days leave behind is carried over day by day.
    """
    moments = moments.select("region_id", "ts").distinct().withColumn("_asked", F.lit(True))
    both = rows.select("region_id", "ts", *columns).unionByName(moments, allowMissingColumns=True)
    both = both.withColumn("_day", F.to_date("ts"))
    days = both.groupBy("region_id", "_day").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c) for c in columns])
    earlier = Window.partitionBy("region_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("region_id", "_day", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_before_{c}")
                                                 for c in columns])
    today = Window.partitionBy("region_id", "_day").orderBy("ts")
    seen = both.withColumns({c: F.last(c, ignorenulls=True).over(today) for c in columns}).where("_asked")
    return seen.join(carried, ["region_id", "_day"]).select(
        "region_id", "ts", *[F.coalesce(c, f"_before_{c}").alias(c) for c in columns])
