"""Hourly series per region: resampling, gap filling, capping and model features.

After ``resample_hourly`` a region has one row per hour of its span, so the
per-region windows below are bounded by time, not by how many raw readings
a dense sensor network produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators.quantiles import exact_quantiles



def _series():
    """Rows of one region in time order."""
    return Window.partitionBy("region_id").orderBy("ts")


def resample_hourly(readings: DataFrame, cols=POLLUTANTS) -> DataFrame:
    """Hourly mean per region on a dense grid from its first to its last hour.

    Means ignore null and NaN; hours without values are null. Every stored
    row counts, repeats and sentinels included.
    """
    hour = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    means = (readings.select("region_id", hour.alias("ts"), *cols)
             .groupBy("region_id", "ts")
             .agg(*[F.avg(F.when(~F.isnan(F.col(p)), F.col(p))).alias(p) for p in cols]))
    span = means.groupBy("region_id").agg(F.min("ts").alias("_a"), F.max("ts").alias("_b"))
    grid = span.select("region_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return grid.join(means, ["region_id", "ts"], "left").select("region_id", "ts", *cols)


def mask_nonpositive(df: DataFrame, cols=POLLUTANTS) -> DataFrame:
    """Values at or below zero, and NaN, become null (missing for features)."""
    return df.withColumns({p: F.when(~F.isnan(F.col(p)) & (F.col(p) > 0), F.col(p)) for p in cols})


def _neighbours(df: DataFrame, cols, order=None) -> DataFrame:
    """Previous and next non-null value of each column, and their row positions."""
    order = order if order is not None else _series()
    back = order.rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy("region_id").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("_pos", F.row_number().over(order))
    cols_out = {}
    for p in cols:
        cols_out[f"_pv_{p}"] = F.last(F.col(p), ignorenulls=True).over(back)
        cols_out[f"_pp_{p}"] = F.last(F.when(F.col(p).isNotNull(), F.col("_pos")), ignorenulls=True).over(back)
        cols_out[f"_nv_{p}"] = F.last(F.col(p), ignorenulls=True).over(desc)
        cols_out[f"_np_{p}"] = F.last(F.when(F.col(p).isNotNull(), F.col("_pos")), ignorenulls=True).over(desc)
    return d.withColumns(cols_out)


def _drop_helpers(df: DataFrame, cols) -> DataFrame:
    return df.drop("_pos", *[f"_{k}_{p}" for p in cols for k in ("pv", "pp", "nv", "np")])


def interpolate(df: DataFrame, direction: str = "forward", cols=POLLUTANTS) -> DataFrame:
    """Linear fill by row position within each region.

    Gaps between two values are interpolated; trailing nulls take the last
    value; leading nulls stay null (``forward``) or take the first value
    (``both``).
    """
    if direction not in ("forward", "both"):
        raise ValueError(f"unknown direction {direction!r}")
    d = _neighbours(df, cols)
    out = {}
    for p in cols:
        pv, pp, nv, np_ = (F.col(f"_{k}_{p}") for k in ("pv", "pp", "nv", "np"))
        lin = pv + (F.col("_pos") - pp) * (nv - pv) / (np_ - pp)
        e = F.when(F.col(p).isNotNull(), F.col(p)).when(pv.isNotNull() & nv.isNotNull(), lin).when(pv.isNotNull(), pv)
        if direction == "both":
            e = e.when(nv.isNotNull(), nv)
        out[p] = e
    return _drop_helpers(d.withColumns(out), cols)


def fill_edges(df: DataFrame, cols=POLLUTANTS) -> DataFrame:
    """Backward fill, then forward fill, of nulls within each region."""
    d = _neighbours(df, cols)
    return _drop_helpers(d.withColumns({p: F.coalesce(F.col(p), F.col(f"_nv_{p}"), F.col(f"_pv_{p}"))
                                        for p in cols}), cols)


def long_values(df: DataFrame, cols=POLLUTANTS, keys=("region_id", "ts")) -> DataFrame:
    """Pollutant columns as (keys..., pollutant, value) rows."""
    return df.unpivot(list(keys), list(cols), "pollutant", "value")


def quantile_caps(df: DataFrame, q: float = 0.999, cols=POLLUTANTS) -> DataFrame:
    """Per pollutant, the exact q-quantile of all non-null values."""
    return (exact_quantiles(long_values(df, cols), ["pollutant"], "value", [q])
            .select("pollutant", F.col("value").alias("cap")))


def apply_caps(df: DataFrame, caps: DataFrame, cols=POLLUTANTS) -> DataFrame:
    """Values above their pollutant's cap become the cap; others and nulls stay."""
    wide = caps.groupBy().pivot("pollutant", list(cols)).agg(F.first("cap"))
    wide = wide.select(*[F.col(p).alias(f"_cap_{p}") for p in cols])
    j = df.crossJoin(F.broadcast(wide))
    return j.withColumns({p: F.when(F.col(p) > F.col(f"_cap_{p}"), F.col(f"_cap_{p}")).otherwise(F.col(p))
                          for p in cols}).drop(*[f"_cap_{p}" for p in cols])


def winsorize(df: DataFrame, q: float = 0.999, caps: DataFrame | None = None, cols=POLLUTANTS) -> DataFrame:
    """Cap each pollutant at its q-quantile over all regions, upper tail only."""
    return apply_caps(df, caps if caps is not None else quantile_caps(df, q, cols), cols)


def calendar(ts: Column) -> dict[str, Column]:
    """Hour, weekday (Monday 0) and month of a UTC timestamp."""
    return {"hour": F.hour(ts).cast("int"), "weekday": F.weekday(ts).cast("int"), "month": F.month(ts).cast("int")}


def calendar_features(df: DataFrame) -> DataFrame:
    return df.select("region_id", "ts", *[c.alias(n) for n, c in calendar(F.col("ts")).items()])


ONE_HOT_VARIABLES = ("region_id", "hour", "weekday", "month")


def one_hot_long(cal: DataFrame, first_levels: Column | None = None) -> DataFrame:
    """Indicator rows (region_id, ts, feature, 1), dropping each variable's first level.

    ``first_levels`` is a struct of the dropped level per variable; by default
    the smallest level observed in ``cal``.
    """
    if first_levels is None:
        first_levels = cal.agg(F.struct(*[F.min(v).alias(v) for v in ONE_HOT_VARIABLES])).scalar()
    items = F.array(*[F.struct(F.concat(F.lit(f"{v}_"), F.col(v).cast("string")).alias("feature"),
                               (F.col(v) == first_levels.getField(v)).alias("dropped"))
                      for v in ONE_HOT_VARIABLES])
    return (cal.select("region_id", "ts", F.explode(items).alias("_x"))
            .where(~F.col("_x.dropped"))
            .select("region_id", "ts", F.col("_x.feature").alias("feature"), F.lit(1).alias("value")))


def lag_features(df: DataFrame, n: int = 24, cols=POLLUTANTS) -> DataFrame:
    """Lags 1..n of each pollutant by row within each region."""
    return df.withColumns({f"{p}_lag{k}": F.lag(p, k).over(_series()) for p in cols for k in range(1, n + 1)})


def lead_targets(df: DataFrame, horizon: int = 24, cols=POLLUTANTS) -> DataFrame:
    """Each pollutant 1..horizon rows ahead within each region."""
    return df.withColumns({f"{p}_lead{h}": F.lead(p, h).over(_series()) for p in cols for h in range(1, horizon + 1)})


def with_rolling(df: DataFrame, n: int = 72, cols=POLLUTANTS) -> DataFrame:
    """Add ``<p>_mean<n>`` and ``<p>_max<n>`` over the row and up to n-1 rows before it.

    Means are differences of running sums and counts (one pass per series
    instead of re-aggregating every frame); maxima use the sliding frame.
    A window without values gives null.
    """
    order = _series()
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    run = {}
    for p in cols:
        run[f"_rs_{p}"] = F.sum(F.col(p)).over(upto)
        run[f"_rc_{p}"] = F.count(F.col(p)).over(upto)
        run[f"{p}_max{n}"] = F.max(p).over(order.rowsBetween(-(n - 1), 0))
    d = df.withColumns(run)
    out = {}
    for p in cols:
        s_prev = F.coalesce(F.lag(f"_rs_{p}", n).over(order), F.lit(0.0))
        c_prev = F.coalesce(F.lag(f"_rc_{p}", n).over(order), F.lit(0))
        cnt = F.col(f"_rc_{p}") - c_prev
        out[f"{p}_mean{n}"] = F.when(cnt > 0, (F.coalesce(F.col(f"_rs_{p}"), F.lit(0.0)) - s_prev) / cnt)
    return d.withColumns(out).drop(*[f"_r{k}_{p}" for p in cols for k in ("s", "c")])


def rolling_features(df: DataFrame, n: int = 72, cols=POLLUTANTS) -> DataFrame:
    """Mean and maximum over the row and up to n-1 rows before it; one value suffices."""
    return with_rolling(df, n, cols)


def cleaned_hourly(readings: DataFrame) -> DataFrame:
    """Resampled, masked, interpolated and edge-filled series: the training base before capping.

    Forward interpolation leaves nulls only before a region's first value
    (or everywhere, when it has none); filling those backward then forward
    is exactly interpolation with ``both``, which needs one window pass
    instead of two.
    """
    return interpolate(mask_nonpositive(resample_hourly(readings)), "both")
