"""Data-quality and exploratory statistics over stored readings.

Column-wise statistics are computed as one wide aggregate (a single scan
with map-side partial aggregation) and then stacked into one row per
pollutant. Order statistics use ``exact_quantiles``; run detection over raw
readings uses the position blocks of ``udara.operators.ordered``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from udara import POLLUTANTS
from udara.functions import ispu
from udara.operators.clean import current_readings
from udara.operators.hourly import interpolate, long_values, resample_hourly
from udara.operators.ordered import DEFAULT_BLOCK_ROWS, blocked, current_positions
from udara.operators.quantiles import exact_quantiles, pivot_quantiles


def _num(p: str) -> Column:
    """The value when it is a number, else null."""
    return F.when(~F.isnan(F.col(p)), F.col(p))


def _stack(wide: DataFrame, fields: list[str], cols=POLLUTANTS) -> DataFrame:
    """Wide per-pollutant aggregates ``<field>_<p>`` into one row per pollutant."""
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("pollutant"), *[F.col(f"{f}_{p}").alias(f) for f in fields])
                               for p in cols]))
    return wide.select(rows.alias("_r")).select("_r.*")


def quality_audit(readings: DataFrame) -> DataFrame:
    """Null (or NaN), negative and zero counts per pollutant over every row."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for p in POLLUTANTS:
        c = F.col(p)
        aggs += [F.count_if(c.isNull() | F.isnan(c)).alias(f"nulls_{p}"),
                 F.count_if(c < 0).alias(f"negatives_{p}"),
                 F.count_if(c == 0).alias(f"zeros_{p}")]
    wide = readings.agg(*aggs)
    wide = wide.withColumns({f"rows_{p}": F.col("rows") for p in POLLUTANTS})
    return _stack(wide, ["rows", "nulls", "negatives", "zeros"])


def _values(readings: DataFrame) -> DataFrame:
    """Every non-null, non-NaN stored value in long form."""
    lv = long_values(readings.select("region_id", "ts", *POLLUTANTS))
    return lv.where(F.col("value").isNotNull() & ~F.isnan("value"))


def describe_pollutants(readings: DataFrame) -> DataFrame:
    """n, mean, median, 75th percentile and maximum per pollutant."""
    aggs = []
    for p in POLLUTANTS:
        aggs += [F.count(_num(p)).alias(f"n_{p}"), F.avg(_num(p)).alias(f"mean_{p}"), F.max(_num(p)).alias(f"max_{p}")]
    base = _stack(readings.agg(*aggs), ["n", "mean", "max"])
    q = pivot_quantiles(exact_quantiles(_values(readings), ["pollutant"], "value", [0.5, 0.75]),
                        ["pollutant"], {0.5: "median", 0.75: "p75"}).drop("n")
    return (base.join(F.broadcast(q), "pollutant", "left")
            .select("pollutant", "n", "mean", "median", "p75", "max"))


APPROX_PROBS = (0.25, 0.5, 0.75, 0.999)


def approx_quantiles(readings: DataFrame, probs=APPROX_PROBS, accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles per pollutant (rank error about n/accuracy) with exact n."""
    arr = F.array(*[F.lit(float(q)) for q in probs])
    aggs = []
    for p in POLLUTANTS:
        aggs += [F.count(_num(p)).alias(f"n_{p}"), F.percentile_approx(_num(p), arr, accuracy).alias(f"qs_{p}")]
    st = _stack(readings.agg(*aggs), ["n", "qs"])
    return (st.select("pollutant", "n", F.posexplode(arr).alias("_i", "q"), "qs")
            .select("pollutant", "q", "n", F.try_element_at("qs", F.col("_i") + 1).alias("value")))


def _bounds(readings: DataFrame) -> DataFrame:
    aggs = []
    for p in POLLUTANTS:
        aggs += [F.count(_num(p)).alias(f"n_{p}"), F.min(_num(p)).alias(f"lo_{p}"), F.max(_num(p)).alias(f"hi_{p}"),
                 F.stddev_samp(_num(p)).alias(f"sd_{p}")]
    return _stack(readings.agg(*aggs), ["n", "lo", "hi", "sd"]).where(F.col("n") > 0)


def histogram(readings: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins between each pollutant's minimum and maximum; empty bins count 0."""
    b = _bounds(readings).withColumn("_w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    one = F.col("hi") == F.col("lo")
    v = _values(readings).join(F.broadcast(b.select("pollutant", "lo", "_w", "hi")), "pollutant")
    idx = F.when(one, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("_w")), F.lit(bins - 1))).cast("int")
    counts = v.groupBy("pollutant", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = b.select("pollutant", "lo", "hi", "_w",
                    F.explode(F.when(one, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1))))
                    .alias("bin"))
    grid = grid.select("pollutant", "bin",
                       F.when(one, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("_w")).alias("lower"),
                       F.when(one, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"))
    return (grid.join(counts, ["pollutant", "bin"], "left")
            .select("pollutant", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


# A standard normal density below exp(-745) is 0.0 in double precision; beyond
# this many bandwidths a value's contribution to a grid point is exactly zero.
KERNEL_REACH = 39.0


def density(readings: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid per pollutant.

    Each distinct value only touches grid points within KERNEL_REACH
    bandwidths, where its kernel is representable; the sum is otherwise the
    exact definition.
    """
    b = (_bounds(readings)
         .withColumn("_h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
         .withColumn("_step", (F.col("hi") - F.col("lo")) / F.lit(points - 1)))
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    vals = (_values(readings).groupBy("pollutant", "value").agg(F.count(F.lit(1)).alias("_c"))
            .join(F.broadcast(b.where(ok).select("pollutant", "lo", "_h", "_step")), "pollutant"))
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("value") - F.lit(KERNEL_REACH) * F.col("_h") - F.col("lo")) / F.col("_step")))
    k_hi = F.least(F.lit(points - 1), F.floor((F.col("value") + F.lit(KERNEL_REACH) * F.col("_h") - F.col("lo")) / F.col("_step")))
    contrib = (vals.where(k_lo <= k_hi)
               .select("pollutant", "value", "_c", "lo", "_h", "_step",
                       F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("k")))
    x = F.col("lo") + F.col("k") * F.col("_step")
    z = (x - F.col("value")) / F.col("_h")
    sums = (contrib.groupBy("pollutant", "k")
            .agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_s")))
    grid = b.select("pollutant", "n", "lo", "_h", "_step", ok.alias("_ok"),
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    dens = F.when(F.col("_ok"), F.coalesce(F.col("_s"), F.lit(0.0)) * norm / (F.col("n") * F.col("_h")))
    return (grid.join(sums, ["pollutant", "k"], "left")
            .select("pollutant", F.col("k").cast("int"), (F.col("lo") + F.col("k") * F.col("_step")).alias("x"),
                    dens.alias("density")))


def box_stats(readings: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per pollutant."""
    vals = _values(readings)
    q = pivot_quantiles(exact_quantiles(vals, ["pollutant"], "value", [0.25, 0.5, 0.75]),
                        ["pollutant"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    q = q.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = vals.join(F.broadcast(q.select("pollutant", "_lf", "_uf")), "pollutant")
    w = v.groupBy("pollutant").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("_lf")) | (F.col("value") > F.col("_uf"))).alias("outliers"))
    return q.join(w, "pollutant").select("pollutant", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Pearson r for all 36 ordered pollutant pairs over pairwise-complete rows."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(POLLUTANTS) for b in POLLUTANTS[i:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & ~F.isnan(a) & F.col(b).isNotNull() & ~F.isnan(b)
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count(x).alias(f"n_{a}_{b}"), F.covar_pop(x, y).alias(f"c_{a}_{b}"),
                 F.stddev_pop(x).alias(f"sx_{a}_{b}"), F.stddev_pop(y).alias(f"sy_{a}_{b}")]
    wide = readings.agg(*aggs)
    items = []
    for a, b in pairs:
        n = F.col(f"n_{a}_{b}")
        denom = F.col(f"sx_{a}_{b}") * F.col(f"sy_{a}_{b}")
        r = F.when((n >= 2) & (denom > 0), F.lit(1.0) if a == b else F.try_divide(F.col(f"c_{a}_{b}"), denom))
        items.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("pairs"), r.alias("r")))
        if a != b:
            items.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), n.alias("pairs"), r.alias("r")))
    return wide.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def diurnal_profile(readings: DataFrame, zone_offset_hours: int = 0) -> DataFrame:
    """Mean of each pollutant by hour of day of ts plus an offset."""
    hour = F.hour(F.col("ts") + F.make_interval(hours=F.lit(int(zone_offset_hours)))).cast("int")
    return readings.groupBy(hour.alias("hour")).agg(*[F.avg(_num(p)).alias(p) for p in POLLUTANTS])


def top_regions(readings: DataFrame, regions: DataFrame, pollutant: str = "co", k: int = 10) -> DataFrame:
    """Regions with the highest mean of a pollutant, ties by region id."""
    means = (readings.groupBy("region_id").agg(F.avg(_num(pollutant)).alias("mean"))
             .where(F.col("mean").isNotNull())
             .join(regions.select("region_id", "region_name"), "region_id"))
    top = means.orderBy(F.col("mean").desc(), F.col("region_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("mean").desc(), F.col("region_id"))).cast("int")
                      .alias("rank"), "region_id", "region_name", "mean")


def _in_order(readings: DataFrame, reach: int, block_rows: int) -> DataFrame:
    """Current rows in blocks of each region's time order, with ``reach`` neighbours on both sides."""
    return blocked(current_positions(readings, POLLUTANTS), reach, reach, block_rows)


def _time_order() -> Window:
    return Window.partitionBy("region_id", "_blk").orderBy("pos")


def _with_frozen(rows: DataFrame, min_run: int) -> DataFrame:
    """Add ``_frozen_*``: 1 where a value belongs to a run of at least ``min_run`` equal ones.

    Such a run has ``min_run - 1`` repeats in a row that end at this row or at
    most ``min_run - 1`` rows later, so no run has to be followed to its end.
    """
    order = _time_order()
    repeats = {f"_same_{p}": F.coalesce(~F.isnan(p) & (F.col(p) == F.lag(p).over(order)), F.lit(False)).cast("int")
               for p in POLLUTANTS}
    ends = {f"_end_{p}": F.min(f"_same_{p}").over(order.rowsBetween(2 - min_run, 0)) for p in POLLUTANTS}
    frozen = {f"_frozen_{p}": F.max(f"_end_{p}").over(order.rowsBetween(0, min_run - 1)) for p in POLLUTANTS}
    return rows.withColumns(repeats).withColumns(ends).withColumns(frozen).drop(*repeats, *ends)


def _with_spikes(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_short_*`` and ``_long_*``: 1 on the first row of an episode of 1 or 2, or of more, outliers."""
    wide = (limits.groupBy("region_id").pivot("pollutant", list(POLLUTANTS)).agg(F.first("limit"))
            .select("region_id", *[F.col(p).alias(f"_limit_{p}") for p in POLLUTANTS]))
    out = {f"_out_{p}": F.coalesce(~F.isnan(p) & (F.col(p) > F.col(f"_limit_{p}")), F.lit(False)) for p in POLLUTANTS}
    order, episodes = _time_order(), {}
    for p in POLLUTANTS:
        o = f"_out_{p}"
        first = F.col(o) & ~F.lag(o, 1, False).over(order)
        third = F.lead(o, 1, False).over(order) & F.lead(o, 2, False).over(order)
        episodes |= {f"_short_{p}": (first & ~third).cast("int"), f"_long_{p}": (first & third).cast("int")}
    return (rows.join(wide, "region_id", "left").withColumns(out).withColumns(episodes)
            .drop(*out, *[f"_limit_{p}" for p in POLLUTANTS]))


def _by_pollutant(**columns: str) -> Column:
    """One struct per pollutant, from column name patterns such as ``short="_short_{}"``."""
    return F.explode(F.array(*[F.struct(F.lit(p).alias("pollutant"), *[F.col(c.format(p)).alias(name) for name, c in
                                                                       columns.items()]) for p in POLLUTANTS]))


def sensor_freeze(readings: DataFrame, regions: DataFrame, min_run: int = 4, k: int = 5,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows in runs of at least ``min_run`` (2 or more) equal consecutive values; top ``k`` regions per pollutant."""
    rows = _with_frozen(_in_order(readings, min_run - 1, block_rows), min_run).where(~F.col("_halo"))
    sums = rows.groupBy("region_id").agg(*[F.sum(f"_frozen_{p}").alias(p) for p in POLLUTANTS])
    frozen = sums.select("region_id", _by_pollutant(freeze_hours="{}").alias("_x")).select("region_id", "_x.*")
    w = Window.partitionBy("pollutant").orderBy(F.col("freeze_hours").desc(), F.col("region_id"))
    top = frozen.where("freeze_hours > 0").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("pollutant", F.col("rank").cast("int"), "region_id", "region_name",
                    F.col("freeze_hours").cast("bigint")))


def spike_limits(readings: DataFrame, iqr_factor: float = 3.0) -> DataFrame:
    """Per region and pollutant, the value above which a reading is an outlier."""
    cur = current_readings(readings).select("region_id", "ts", *POLLUTANTS)
    q = pivot_quantiles(exact_quantiles(long_values(cur), ["region_id", "pollutant"], "value", [0.25, 0.75]),
                        ["region_id", "pollutant"], {0.25: "q1", 0.75: "q3"})
    return q.select("region_id", "pollutant",
                    (F.col("q3") + F.lit(iqr_factor) * (F.col("q3") - F.col("q1"))).alias("limit"))


def spike_episodes(readings: DataFrame, iqr_factor: float = 3.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Short (1-2 rows) and long (3+) runs above q3 + 3*IQR per region and pollutant."""
    limits = spike_limits(readings, iqr_factor)
    rows = _with_spikes(_in_order(readings, 2, block_rows), limits).where(~F.col("_halo"))
    sums = rows.groupBy("region_id").agg(*[F.sum(f"_{kind}_{p}").alias(f"{kind}_{p}")
                                           for kind in ("short", "long") for p in POLLUTANTS])
    counts = (sums.select("region_id", _by_pollutant(short="short_{}", long="long_{}").alias("_x"))
              .select("region_id", "_x.*"))
    return (limits.join(counts, ["region_id", "pollutant"], "left")
            .select("region_id", "pollutant", "limit", F.coalesce("short", F.lit(0)).cast("bigint").alias("short"),
                    F.coalesce("long", F.lit(0)).cast("bigint").alias("long")))


def sensor_health(readings: DataFrame, min_run: int = 4, min_hours: int = 18,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per region, local day and pollutant: coverage, frozen rows and short spikes, and whether the sensor is suspect.

    Runs and episodes are followed across midnight; a short spike counts on the
    day of its first row. Every day from a region's first to its last has a row.
    """
    rows = _with_spikes(_in_order(readings, max(min_run - 1, 2), block_rows), spike_limits(readings))
    rows = _with_frozen(rows, min_run).where(~F.col("_halo"))
    local = F.col("ts") + F.expr("INTERVAL 7 HOURS")
    hours = rows.groupBy("region_id", F.to_date(local).alias("local_date"), F.hour(local).alias("_hour")).agg(
        F.count("*").alias("_rows"), *[F.max(ispu.is_valid(F.col(p)).cast("int")).alias(f"_valid_{p}") for p in POLLUTANTS],
        *[F.sum(f"_{kind}_{p}").alias(f"_{kind}_{p}") for kind in ("frozen", "short") for p in POLLUTANTS])
    days = hours.groupBy("region_id", "local_date").agg(
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_{kind}_{p}").alias(f"_{kind}_{p}") for kind in ("valid", "frozen", "short") for p in POLLUTANTS])
    calendar = days.groupBy("region_id").agg(F.min("local_date").alias("_from"), F.max("local_date").alias("_to"))
    calendar = calendar.select("region_id", F.explode(F.sequence("_from", "_to")).alias("local_date"))
    each = _by_pollutant(readings="_rows", valid_hours="_valid_{}", frozen_rows="_frozen_{}", short_spikes="_short_{}")
    counts = ["readings", "valid_hours", "frozen_rows", "short_spikes"]
    return (calendar.join(days, ["region_id", "local_date"], "left").select("region_id", "local_date", each.alias("_x"))
            .select("region_id", "local_date", "_x.pollutant",
                    *[F.coalesce(f"_x.{c}", F.lit(0)).cast("bigint").alias(c) for c in counts])
            .withColumn("suspect", (F.col("valid_hours") < min_hours) | (F.col("frozen_rows") > 0)
                        | (F.col("short_spikes") > 0)))


def spike_summary(episodes: DataFrame) -> DataFrame:
    """Short and long episode totals per pollutant and the short share in percent."""
    t = episodes.groupBy("pollutant").agg(F.sum("short").cast("bigint").alias("short"),
                                          F.sum("long").cast("bigint").alias("long"))
    share = F.bround(F.try_divide(100.0 * F.col("short"), (F.col("short") + F.col("long")).cast("double")), 1)
    return t.select("pollutant", "short", "long", share.alias("short_share"))


def autocorrelation_series(readings: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Per region: hourly means as stored, forward-interpolated, leading nulls dropped."""
    hourly = resample_hourly(readings.select("region_id", "ts", pollutant), cols=(pollutant,))
    filled = interpolate(hourly, "forward", cols=(pollutant,))
    return filled.where(F.col(pollutant).isNotNull()).select("region_id", "ts", F.col(pollutant).alias("x"))


def acf(readings: DataFrame, pollutant: str = "pm25", lags: int = 72) -> DataFrame:
    """Autocorrelation up to ``lags`` per region with 95% Bartlett bands."""
    s = autocorrelation_series(readings, pollutant)
    region = Window.partitionBy("region_id")
    order = region.orderBy("ts")
    d = s.withColumns({"_n": F.count(F.lit(1)).over(region), "_m": F.avg("x").over(region)})
    d = d.withColumn("_d", F.col("x") - F.col("_m"))
    d = d.withColumns({f"_l{k}": F.lag("_d", k).over(order) for k in range(1, lags + 1)})
    sums = d.groupBy("region_id").agg(
        F.first("_n").alias("n"), (F.min("x") < F.max("x")).alias("_varies"), F.sum(F.col("_d") * F.col("_d")).alias("_s0"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, lags + 1)])
    sums = sums.where((F.col("n") >= 2) & F.col("_varies") & (F.col("_s0") > 0))
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("_sk")) for k in range(lags + 1)]))
    long = sums.select("region_id", "n", "_s0", rows.alias("_x")).select("region_id", "n", "_s0", "_x.*")
    long = long.where(F.col("lag") < F.col("n")).withColumn("acf", F.col("_sk") / F.col("_s0"))
    prior = Window.partitionBy("region_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(prior), F.lit(0.0))
    # The sum of squares for lag k runs over 1 <= j < k; at lag k it holds lags 0..k-1, minus lag 0.
    band = F.when(F.col("lag") == 0, F.lit(None).cast("double")).otherwise(
        1.96 * F.sqrt((1 + 2 * sq) / F.col("n")))
    return long.select("region_id", F.col("lag").cast("int"), F.col("n").cast("bigint"), "acf", band.alias("band"))


PACF_SCHEMA = T.StructType([T.StructField("region_id", T.LongType()), T.StructField("lag", T.IntegerType()),
                            T.StructField("n", T.LongType()), T.StructField("pacf", T.DoubleType()),
                            T.StructField("band", T.DoubleType())])


def _durbin_levinson(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial autocorrelations of one region from its autocorrelations (Durbin-Levinson)."""
    pdf = pdf.sort_values("lag")
    n = int(pdf["n"].iloc[0])
    r = pdf["acf"].to_numpy()
    top = min(len(r) - 1, n // 2 - 1)
    out = [1.0]
    phi = []
    for k in range(1, top + 1):
        if k == 1:
            new = [r[1]]
        else:
            num = r[k] - sum(phi[j] * r[k - 1 - j] for j in range(k - 1))
            den = 1.0 - sum(phi[j] * r[j + 1] for j in range(k - 1))
            pkk = num / den if den != 0 else float("nan")
            new = [phi[j] - pkk * phi[k - 2 - j] for j in range(k - 1)] + [pkk]
        phi = new
        out.append(phi[-1])
    band = [None] + [1.96 / math.sqrt(n)] * (len(out) - 1)
    return pd.DataFrame({"region_id": int(pdf["region_id"].iloc[0]), "lag": range(len(out)), "n": n,
                         "pacf": out, "band": band})


def pacf(readings: DataFrame, pollutant: str = "pm25", lags: int = 72) -> DataFrame:
    """Partial autocorrelation by Yule-Walker (Durbin-Levinson on the acf), one small group per region."""
    a = acf(readings, pollutant, lags).select("region_id", "lag", "n", "acf")
    return a.groupBy("region_id").applyInPandas(_durbin_levinson, PACF_SCHEMA)


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Per region and UTC day: rows, hours with a reading, hours with a valid value per pollutant.

    ``index_ready`` is true when some pollutant has at least 18 valid hours,
    the least a day needs for a valid 24-hour index. Two aggregations (per
    hour, then per day), both combined map-side.
    """
    valid = {p: F.col(p).isNotNull() & ~F.isnan(p) & (F.col(p) >= 0) for p in POLLUTANTS}
    hours = (readings.select("region_id", F.to_date("ts").alias("day"), F.hour("ts").alias("_h"), *POLLUTANTS)
             .groupBy("region_id", "day", "_h")
             .agg(F.count(F.lit(1)).alias("_rows"), *[F.max(valid[p].cast("int")).alias(f"_v_{p}") for p in POLLUTANTS]))
    days = hours.groupBy("region_id", "day").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("hours"),
        *[F.sum(f"_v_{p}").alias(f"valid_hours_{p}") for p in POLLUTANTS])
    return days.select("region_id", "day", F.col("rows").cast("bigint"), F.col("hours").cast("bigint"),
                       *[F.col(f"valid_hours_{p}").cast("bigint") for p in POLLUTANTS],
                       (F.greatest(*[F.col(f"valid_hours_{p}") for p in POLLUTANTS]) >= 18).alias("index_ready"))
