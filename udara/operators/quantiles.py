"""Exact and approximate quantiles that never hold a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. With one pollutant over all readings that is the whole
column in one task. ``exact_quantiles`` finds the order statistics instead
in two passes:

1. Values are counted per coarse, order-preserving bucket (log-spaced, about
   64 per doubling). Cumulative bucket counts locate the bucket holding each
   wanted rank.
2. Only values in those buckets are read again, counted per distinct value,
   and ranked inside their bucket.

Both passes are hash aggregates whose size is bounded by the number of
buckets or by the distinct values in one narrow bucket; a value repeated a
billion times is a single row after the first combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 64


def coarse_bucket(v: Column) -> Column:
    """A bucket id that never decreases as ``v`` grows."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(BUCKETS_PER_DOUBLING))
    return (F.signum(v) * mag).cast("long")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles at position q*(n-1) of each group's sorted values.

    Null and NaN values are ignored. Returns ``keys``, ``q``, ``n`` and
    ``value``; groups without values give no rows.
    """
    keys = list(keys)
    v = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
         .select(*keys, F.col(value).alias("_v"))
         .withColumn("_b", coarse_bucket(F.col("_v"))))
    buckets = v.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_key = Window.partitionBy(*keys)
    buckets = buckets.withColumns({
        "_lo": F.sum("_c").over(per_key.orderBy("_b")) - F.col("_c"),
        "_n": F.sum("_c").over(per_key),
    })
    qs = F.array(*[F.lit(float(q)) for q in probs])
    totals = buckets.select(*keys, "_n").distinct()
    targets = (totals.select(*keys, "_n", F.explode(qs).alias("q"))
               .withColumn("_pos", F.col("q") * (F.col("_n") - 1))
               .withColumn("_r0", F.floor("_pos").cast("long"))
               .withColumn("_r1", F.ceil("_pos").cast("long")))
    ranks = (targets.select(*keys, "q", "_n", "_pos", F.explode(F.array("_r0", "_r1")).alias("_rank"))
             .distinct())
    located = ranks.join(buckets.select(*keys, "_b", "_lo", "_c"), keys) \
        .where((F.col("_rank") >= F.col("_lo")) & (F.col("_rank") < F.col("_lo") + F.col("_c")))
    wanted = located.select(*keys, "_b").distinct()
    values = (v.join(wanted, [*keys, "_b"], "left_semi")
              .groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v")
    values = values.withColumn("_end", F.sum("_vc").over(in_bucket))
    hit = (located.join(values, [*keys, "_b"])
           .where((F.col("_rank") - F.col("_lo") < F.col("_end"))
                  & (F.col("_rank") - F.col("_lo") >= F.col("_end") - F.col("_vc")))
           .select(*keys, "q", "_n", "_pos", "_rank", "_v"))
    lo = hit.select(*keys, "q", "_rank", F.col("_v").alias("_x0"))
    hi = hit.select(*keys, "q", "_rank", F.col("_v").alias("_x1"))
    t = (targets.join(lo.withColumnRenamed("_rank", "_r0"), [*keys, "q", "_r0"])
         .join(hi.withColumnRenamed("_rank", "_r1"), [*keys, "q", "_r1"]))
    frac = F.col("_pos") - F.col("_r0")
    val = F.when(F.col("_r0") == F.col("_r1"), F.col("_x0")).otherwise(
        F.col("_x0") + (F.col("_x1") - F.col("_x0")) * frac)
    return t.select(*keys, "q", F.col("_n").alias("n"), val.alias("value"))


def pivot_quantiles(qdf: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    """One row per group with a column per probability."""
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(name) for q, name in names.items()]
    return qdf.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
