"""Index scoring over readings: per row, per clock window and per row window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.functions import ispu
from udara.operators.clean import current_readings
from udara.operators.ordered import DEFAULT_BLOCK_ROWS, blocked, current_positions

SUB_COLS = [f"s_{p}" for p in POLLUTANTS]


def latest_hour(df: DataFrame, col: str = "ts") -> Column:
    """Greatest value of ``col`` truncated to the hour, as a scalar subquery."""
    return df.select(F.date_trunc("hour", F.max(col)).cast("timestamp_ntz")).scalar()


def as_hour(value, df: DataFrame, col: str = "ts") -> Column:
    """A literal hour when given, else the data's latest hour."""
    if value is None:
        return latest_hour(df, col)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp_ntz")
    return value


def sub_index_rows(readings: DataFrame, gap: str = "cap") -> DataFrame:
    """Six sub-indices of every stored reading, and whether a value sat in a band gap."""
    gaps = [ispu.in_gap(p, F.col(p)) for p in POLLUTANTS]
    any_gap = gaps[0]
    for g in gaps[1:]:
        any_gap = any_gap | g
    return readings.select(
        "region_id", "ts",
        *[ispu.sub_index(p, F.col(p), gap).alias(f"s_{p}") for p in POLLUTANTS],
        (any_gap if gap == "cap" else F.lit(False)).alias("in_gap"))


def with_score(df: DataFrame, order=ispu.STORED_ORDER, gap: str = "cap",
                sum_col="sum_{}", n_col="n_{}") -> DataFrame:
    """From per-pollutant sums and valid counts, add s_*, score, dominant and category.

    The window mean is its own column so each band test reads an attribute;
    this keeps the generated code and the optimizer's constraint sets small.
    """
    means = {f"_mean_{p}": F.when(F.col(n_col.format(p)) >= ispu.MIN_VALID,
                                  F.col(sum_col.format(p)) / F.col(n_col.format(p)))
             for p in POLLUTANTS}
    df = df.withColumns(means)
    df = df.withColumns({f"s_{p}": ispu.sub_index(p, F.col(f"_mean_{p}"), gap) for p in POLLUTANTS})
    score, dom = ispu.composite({p: F.col(f"s_{p}") for p in POLLUTANTS}, order)
    df = df.withColumns({"score": score, "dominant": dom})
    return df.withColumn("category", ispu.category(F.col("score"))).drop(*means)


def _valid(p: str) -> Column:
    return F.when(ispu.is_valid(F.col(p)), F.col(p))


def window_aggregates() -> list[Column]:
    """Sum and count of valid values of each pollutant, as aggregate columns."""
    aggs = []
    for p in POLLUTANTS:
        aggs += [F.sum(_valid(p)).alias(f"sum_{p}"), F.count(_valid(p)).alias(f"n_{p}")]
    return aggs


def index_at(readings: DataFrame, as_of=None, gap: str = "cap") -> DataFrame:
    """Each region's index at hour ``as_of`` over readings in [as_of-23h, as_of].

    Every stored row in the window counts, repeats included. A pollutant needs
    18 valid values; sub-indices of 0 are reported as null.
    """
    hour = as_hour(as_of, readings)
    win = readings.where((F.col("ts") >= hour - F.expr("INTERVAL 23 HOURS")) & (F.col("ts") <= hour))
    agg = win.groupBy("region_id").agg(F.max("ts").alias("reading_ts"), *window_aggregates())
    scored = with_score(agg, gap=gap)
    return scored.select(
        "region_id", hour.alias("ts"), "reading_ts", F.col("score").cast("int").alias("score"),
        "category", "dominant",
        *[F.nullif(F.col(c), F.lit(0)).cast("int").alias(c) for c in SUB_COLS])


def rolling_index(readings: DataFrame, gap: str = "cap", block_rows: int = DEFAULT_BLOCK_ROWS,
                  keep_invalid: bool = False) -> DataFrame:
    """Index at every reading over the region's last 24 readings, whatever the time gaps.

    Readings are first reduced to the current row per (region, ts). Frames are
    computed in position blocks so a dense region does not land in one task.
    Only scores above 0 are returned unless ``keep_invalid``.
    """
    pos = current_positions(readings, POLLUTANTS)
    lookback = ispu.WINDOW_ROWS - 1
    frames = blocked(pos, lookback=lookback, block_rows=block_rows)
    w = Window.partitionBy("region_id", "_blk").orderBy("pos").rowsBetween(-lookback, 0)
    cols = {}
    for p in POLLUTANTS:
        cols[f"sum_{p}"] = F.sum(_valid(p)).over(w)
        cols[f"n_{p}"] = F.count(_valid(p)).over(w)
    framed = frames.withColumns(cols).where(~F.col("_halo"))
    scored = with_score(framed, gap=gap)
    if not keep_invalid:
        scored = scored.where(F.col("score") > 0)
    return scored.select("region_id", "ts", F.col("score").cast("int").alias("score"), "category", "dominant")


def latest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """The row with the greatest ``order_cols`` per key, by a hash aggregate."""
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_cols])
    return (df.groupBy(*keys).agg(F.max_by(row, order).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def latest_region_index(readings: DataFrame, regions: DataFrame, gap: str = "cap",
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each region's latest valid rolling index with its name."""
    latest = latest_per_key(rolling_index(readings, gap, block_rows), ["region_id"], ["ts"])
    return (latest.join(regions.select("region_id", "region_name"), "region_id")
            .select("region_id", "region_name", "ts", "score", "category", "dominant"))


def merge_index(index_history: DataFrame, scores: DataFrame) -> DataFrame:
    """Upsert scores into the index history on (region_id, ts).

    Every stored row sharing a key with a new score is replaced by that one
    row; other stored rows stay exactly as stored. New rows carry a null
    index_id for the store to assign.
    """
    cols = ["index_id", "region_id", "ts", "reading_ts", "score", "category", "dominant"]
    kept = index_history.join(scores.select("region_id", "ts"), ["region_id", "ts"], "left_anti")
    new = scores.select(F.lit(None).cast("bigint").alias("index_id"), "region_id", "ts", "reading_ts",
                        F.col("score").cast("int"), "category", "dominant")
    return kept.select(*cols).unionByName(new.select(*cols))


def unscored_hours(scores: DataFrame, index_history: DataFrame) -> DataFrame:
    """Rolling scores whose (region_id, ts) has no stored score yet."""
    stored = index_history.where(F.col("region_id").isNotNull()).select("region_id", "ts")
    return (scores.join(stored, ["region_id", "ts"], "left_anti")
            .select("region_id", "ts", F.col("ts").alias("reading_ts"), "score", "category", "dominant"))
