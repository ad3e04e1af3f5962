"""Worked index cases: band edges and gaps, half-even rounding, tie orders and window rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from udara.functions import ispu
from udara.operators import index
from udara.operators.ordered import blocked, running_sums, with_position

CASES = [
    ("pm25", -1, 0, 0), ("pm25", 0.1, 0, 0), ("pm25", 15.5, 50, 50), ("pm25", 15.55, 500, 51),
    ("pm25", 15.6, 51, 51), ("pm25", 35, 75, 75), ("pm25", 100, 147, 147), ("pm25", 600, 500, 500),
    ("pm10", 2.5, 2, 2), ("pm10", 3.5, 4, 4), ("pm10", 150.5, 500, 101), ("so2", 26, 25, 25),
    ("co", 2000, 25, 25), ("co", 10000, 129, 129), ("no2", 40, 25, 25), ("no2", 2000, 277, 277),
    ("o3", 60, 25, 25), ("o3", 900, 400, 400),
]


@pytest.mark.parametrize("pollutant,conc,cap,next_band", CASES)
def test_sub_index(spark, pollutant, conc, cap, next_band):
    df = spark.createDataFrame([(float(conc),)], "c double")
    row = df.select(ispu.sub_index(pollutant, F.col("c"), "cap").alias("a"),
                    ispu.sub_index(pollutant, F.col("c"), "next_band").alias("b"),
                    ispu.in_gap(pollutant, F.col("c")).alias("g")).first()
    assert (row.a, row.b) == (cap, next_band)
    assert row.g == (cap == 500 and next_band != 500)


def _hours(spark, values, step_hours=1, col="pm10", region=1):
    start = dt.datetime(2024, 1, 1)
    rows = [(region, start + dt.timedelta(hours=i * step_hours), *[v if c == col else None
            for c in ("pm25", "pm10", "so2", "co", "no2", "o3")], None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "region_id bigint, ts timestamp_ntz, pm25 double, pm10 double, so2 double, "
                                       "co double, no2 double, o3 double, created_at timestamp_ntz")


def test_index_at_needs_18_valid(spark):
    r18 = _hours(spark, [40.0] * 18)
    last = dt.datetime(2024, 1, 1, 17)
    row = index.index_at(r18, last).first()
    assert (row.score, row.dominant, row.category) == (40, "PM10", "Baik")
    row = index.index_at(_hours(spark, [40.0] * 17), dt.datetime(2024, 1, 1, 16)).first()
    assert (row.score, row.dominant, row.category) == (0, "-", "Data Tidak Valid (<75%)")


def test_all_zero_is_invalid(spark):
    row = index.index_at(_hours(spark, [0.0] * 24), dt.datetime(2024, 1, 1, 23)).first()
    assert row.score == 0 and row.category == "Data Tidak Valid (<75%)"


def test_clock_and_row_windows_disagree_on_gaps(spark):
    r = _hours(spark, [40.0] * 24, step_hours=2)
    assert index.index_at(r, dt.datetime(2024, 1, 2, 22)).first().score == 0
    rows = index.rolling_index(r).collect()
    assert len(rows) == 7 and all(x.score == 40 for x in rows)


def test_rolling_index_only_positive_scores(spark):
    assert index.rolling_index(_hours(spark, [40.0] * 17)).count() == 0


def test_tie_orders(spark):
    df = spark.createDataFrame([(25, 25, 0, 0, 0, 0)], "so2 int, co int, pm25 int, pm10 int, no2 int, o3 int")
    subs = {p: F.col(p) for p in ("pm25", "pm10", "so2", "co", "no2", "o3")}
    _, stored = ispu.composite(subs, ispu.STORED_ORDER)
    _, tl = ispu.composite(subs, ispu.TIMELINE_ORDER)
    row = df.select(stored.alias("s"), tl.alias("t")).first()
    assert (row.s, row.t) == ("SO2", "CO")
    df = spark.createDataFrame([(25, 25, 0, 0, 0, 0)], "no2 int, o3 int, pm25 int, pm10 int, so2 int, co int")
    subs = {p: F.col(p) for p in ("pm25", "pm10", "so2", "co", "no2", "o3")}
    _, stored = ispu.composite(subs, ispu.STORED_ORDER)
    _, card = ispu.composite(subs, ispu.CARD_ORDER)
    row = df.select(stored.alias("s"), card.alias("c")).first()
    assert (row.s, row.c) == ("NO2", "O3")


def test_blocks_match_one_partition(spark, sf001):
    from udara.sources.tables import Tables
    r = Tables(spark, sf001).readings
    a = sorted(index.rolling_index(r).collect())
    b = sorted(index.rolling_index(r, block_rows=50).collect())
    assert a == b and len(a) > 1000


def test_running_sums_across_blocks(spark):
    df = spark.createDataFrame([(k % 3, k, 1) for k in range(200)], "g int, t int, v int")
    pos = with_position(df, ["g"], ["t"], F.floor(F.col("t") / 10))
    out = running_sums(pos, ["g"], {"v": "cum"}, block_rows=7).collect()
    assert all(r.cum == r.pos + 1 for r in out)
    fr = blocked(pos, lookback=2, lookahead=1, block_rows=5)
    assert fr.where(~F.col("_halo")).count() == 200


def test_runs_match_with_tiny_blocks(spark, sf0001):
    """Freeze and spike runs cross many block boundaries and still give the same answer."""
    from udara.operators import diagnostics
    from udara.sources.tables import Tables
    t = Tables(spark, sf0001)
    a = sorted(diagnostics.spike_episodes(t.readings).collect())
    b = sorted(diagnostics.spike_episodes(t.readings, block_rows=7).collect())
    assert a == b
    c = sorted(diagnostics.sensor_freeze(t.readings, t.regions).collect())
    d = sorted(diagnostics.sensor_freeze(t.readings, t.regions, block_rows=7).collect())
    assert c == d and len(c) > 0
