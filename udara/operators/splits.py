"""Unshuffled train/test splits, expanding folds and standardisation of hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS


def with_global_position(df: DataFrame) -> DataFrame:
    """Row number 0..n-1 in (region_id, ts) order and the total n, without a global sort.

    Region row counts (one small row per region) give each region's offset
    and the total; rows are then numbered inside their region.
    """
    counts = df.groupBy("region_id").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("region_id", (F.sum("_c").over(Window.orderBy("region_id")) - F.col("_c")).alias("_off"),
                            F.sum("_c").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("region_id").orderBy("ts")
    return (df.join(offsets, "region_id")
            .withColumn("position", (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_off"))


def _train_rows(total):
    """Number of train rows in position mode: all but the last ceil(0.2 n)."""
    return total - F.ceil(F.lit(0.2) * total)


def ordered_split(df: DataFrame, by: str = "position", test_fraction: float = 0.2, gap_hours: int = 24) -> DataFrame:
    """Label rows train/test (and gap in time mode) without shuffling.

    ``position``: rows in (region_id, ts) order, the last ceil(0.2 n) are test,
    which holds out whole late regions. ``time``: the last ceil(0.2 h) distinct
    hours are test and the ``gap_hours`` before them are gap, so no training
    target overlaps a test hour. Adds ``position``, ``split`` and ``n_train``
    (train rows in position order).
    """
    d = with_global_position(df)
    n = F.col("_total")
    cut = n - F.ceil(F.lit(test_fraction) * n)
    if by == "position":
        return d.withColumns({"split": F.when(F.col("position") >= cut, "test").otherwise("train"),
                              "n_train": cut.cast("bigint")}).drop("_total")
    if by != "time":
        raise ValueError(f"unknown split mode {by!r}")
    hours = d.select("ts").distinct()
    ranked = hours.select("ts", (F.row_number().over(Window.orderBy("ts")) - 1).alias("_hr"),
                          F.count(F.lit(1)).over(Window.partitionBy()).alias("_h"))
    first_test = (ranked.where(F.col("_hr") == F.col("_h") - F.ceil(F.lit(test_fraction) * F.col("_h")))
                  .select(F.col("ts").alias("_first_test")))
    d = d.crossJoin(F.broadcast(first_test))
    gap_start = F.col("_first_test") - F.make_interval(hours=F.lit(gap_hours))
    label = (F.when(F.col("ts") >= F.col("_first_test"), "test").when(F.col("ts") >= gap_start, "gap")
             .otherwise("train"))
    return d.withColumns({"split": label, "n_train": F.lit(None).cast("bigint")}).drop("_total", "_first_test")


def expanding_folds(split: DataFrame, folds: int = 3) -> DataFrame:
    """Expanding-window folds over the position-mode train rows.

    With n train rows and b = n // (folds+1), fold f validates the b rows from
    n - (folds+1-f)*b and trains on every train row before them.
    """
    train = split.where(F.col("split") == "train")
    n = F.col("n_train")
    b = F.floor(n / F.lit(folds + 1))
    items = []
    for f in range(1, folds + 1):
        start = n - F.lit(folds + 1 - f) * b
        role = F.when(F.col("position") < start, "train").when(F.col("position") < start + b, "validate")
        items.append(F.struct(F.lit(f).alias("fold"), role.alias("role")))
    return (train.select("region_id", "ts", F.explode(F.array(*items)).alias("_f"))
            .where(F.col("_f.role").isNotNull())
            .select(F.col("_f.fold").cast("int").alias("fold"), "region_id", "ts", F.col("_f.role").alias("role")))


def tail_sample(split: DataFrame, n: int = 20000) -> DataFrame:
    """The last ``n`` position-mode train rows."""
    train = split.where(F.col("split") == "train")
    return train.where(F.col("position") >= F.col("n_train") - F.lit(n)).select("region_id", "ts", "position")


def standardize(df: DataFrame, split: DataFrame, cols=POLLUTANTS) -> DataFrame:
    """(value - train mean) / train population deviation; a zero or null deviation scales by 1."""
    labelled = df.join(split.select("region_id", "ts", "split"), ["region_id", "ts"])
    stats = labelled.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = labelled.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        s = F.when((F.col(f"_s_{c}") > 0), F.col(f"_s_{c}")).otherwise(F.lit(1.0))
        out[c] = (F.col(c) - F.col(f"_m_{c}")) / s
    return j.withColumns(out).select("region_id", "ts", *cols, "split")
