"""Ordered per-series work that stays balanced when one series is huge.

A window partitioned by region sends a whole region to one task. One dense
sensor network can hold a large share of all readings, so row-count frames
over raw readings are computed in blocks instead:

1. ``with_position`` numbers the rows of each series 0..n-1 from per-hour
   counts (a small aggregate) plus a row number inside each hour.
2. ``blocked`` cuts each series into blocks of ``block_rows`` positions and
   copies the few rows a frame needs from the neighbouring block (a halo), so
   a window partitioned by (series, block) sees complete frames.
3. ``running_sums`` gives a prefix sum over a series from block totals.

Every step is a hash aggregate, an equi-join or a window over bounded
partitions; nothing holds a whole series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1_000_000


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | None = None,
                  pos: str = "pos") -> DataFrame:
    """Add the 0-based position of each row within its series.

    ``order`` must be a total order within a series and ``bucket`` a coarse
    value that never decreases along it (for example the hour of ``ts``);
    when None, ``df`` already has it as ``_bucket``. Rows partitioned by
    (keys, ``_bucket``) beforehand are numbered without another shuffle.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket) if bucket is not None else df
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, "_bucket",
                            (F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_n"))
                            .alias("_off"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (b.join(offsets.hint("shuffle_hash"), [*keys, "_bucket"])
            .withColumn(pos, F.col("_off") + F.row_number().over(within) - 1)
            .drop("_bucket", "_off"))


def current_positions(readings: DataFrame, cols) -> DataFrame:
    """Current reading per (region_id, ts) numbered along each region's time order.

    One shuffle by (region, hour) serves the de-duplication, the hourly
    counts and the numbering inside each hour.
    """
    from udara.operators.clean import current_readings
    hour = F.date_trunc("hour", F.col("ts"))
    b = readings.withColumn("_bucket", hour).repartition("region_id", "_bucket")
    cur = current_readings(b, carry=("_bucket",)).select("region_id", "_bucket", "ts", *cols)
    return with_position(cur, ["region_id"], ["ts"])


def blocked(df: DataFrame, lookback: int, lookahead: int = 0, block_rows: int = DEFAULT_BLOCK_ROWS,
            pos: str = "pos") -> DataFrame:
    """Assign blocks of positions and add halo copies for frames that cross blocks.

    Adds ``_blk`` and ``_halo``. Partition windows by (series keys, ``_blk``),
    order by ``pos``, and keep rows with ``_halo`` false.
    """
    if block_rows <= max(lookback, lookahead):
        raise ValueError("block_rows must exceed the frame reach")
    p = F.col(pos)
    blk = F.floor(p / F.lit(block_rows)).cast("long")
    off = p - blk * F.lit(block_rows)
    parts = [df.withColumns({"_blk": blk, "_halo": F.lit(False)})]
    if lookback:
        parts.append(df.where(off >= block_rows - lookback)
                     .withColumns({"_blk": blk + 1, "_halo": F.lit(True)}))
    if lookahead:
        parts.append(df.where((off < lookahead) & (blk > 0))
                     .withColumns({"_blk": blk - 1, "_halo": F.lit(True)}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def running_sums(df: DataFrame, keys: Sequence[str], values: dict[str, str],
                 block_rows: int = DEFAULT_BLOCK_ROWS, pos: str = "pos") -> DataFrame:
    """Inclusive prefix sums along ``pos`` within each series, for several columns at once.

    ``values`` maps each input column to its output column. Block totals are
    one small aggregate; their running offsets a window over blocks.
    """
    keys = list(keys)
    p = F.col(pos)
    d = df.withColumn("_blk", F.floor(p / F.lit(block_rows)).cast("long"))
    totals = d.groupBy(*keys, "_blk").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_blk", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_s_{v}")
                                            for v in values])
    inner = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    j = d.join(starts, [*keys, "_blk"])
    return (j.withColumns({out: F.col(f"_s_{v}") + F.sum(v).over(inner) for v, out in values.items()})
            .drop("_blk", *[f"_s_{v}" for v in values]))
