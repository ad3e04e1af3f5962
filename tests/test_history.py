"""Reports on stored scores and forecasts: against SQL, and against the index worked out row by row."""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, duck
from udara import POLLUTANTS
from udara.functions import ispu
from udara.operators import evaluation, history, timeline
from udara.operators.moments import day_sums, last_known
from udara.plans import evaluation as evaluation_jobs
from udara.plans import reference_sql, reports, scoring
from udara.session import deal_out
from udara.sources import writes
from udara.sources.store import Store
from udara.sources.tables import SCHEMAS, Tables, read_table

JOBS = {"air_quality_days": scoring.air_quality_days, "unhealthy_episodes": scoring.unhealthy_episodes,
        "refetch_plan": reports.refetch_plan, "model_scorecard": evaluation_jobs.model_scorecard}
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(JOBS[name](spark, folder), duck(folder, reference_sql(name)))


def _index(rows: pd.DataFrame) -> tuple[int, str]:
    """Score and dominant pollutant of the rows of one window, band by band."""
    best = (0, "-")
    for p in ispu.STORED_ORDER:
        values = rows[p][rows[p] >= 0]
        if len(values) < 18:
            continue
        mean, score = values.mean(), 500
        for (low, high), (first, last) in zip(ispu.CONCENTRATION_BANDS[p], ispu.INDEX_BANDS):
            if low <= mean <= high:
                score = round((last - first) / (high - low) * (mean - low) + first)
        if score > best[0]:
            best = (score, p.upper())
    return best


def test_outdated_scores_match_every_window(spark, sf0001):
    t = Tables(spark, sf0001)
    readings = t.readings.toPandas()
    stored = t.index_history.where("region_id IS NOT NULL").toPandas().sort_values("index_id")
    stored = stored.drop_duplicates(["region_id", "ts"], keep="last")
    got = {(r.region_id, r.ts): r for r in history.outdated_scores(t.readings, t.index_history).collect()}
    differ = 0
    for row in stored.itertuples():
        near = readings[(readings.region_id == row.region_id) & (readings.ts >= row.ts - 23 * HOUR) & (readings.ts <= row.ts)]
        found = got.get((row.region_id, row.ts))
        if near.empty:
            assert found is None
            continue
        score, dominant = _index(near)
        if found:
            assert found.reading_ts == near.ts.max() and found.old_score == row.score
        differ += (found.score, found.dominant) != (score, dominant) if found else (row.score, row.dominant) != (score, dominant)
    assert got and differ <= len(stored) // 1000


def test_rescoring_twice(spark, sf0001):
    store = Store(spark, tempfile.mkdtemp(prefix="udara-store-"))
    store.seed_from(sf0001, ("index_history",))
    before, readings = store.read("index_history").count(), read_table(spark, sf0001, "readings")
    changed = writes.rescore_history(store, readings)
    after = store.read("index_history")
    assert changed.count() > 0 and after.count() <= before
    assert after.join(changed, ["index_id", "region_id", "ts", "score", "category"]).count() == changed.count()
    assert writes.rescore_history(store, readings).isEmpty()


def _rows(spark, hours_and_values, region=1):
    start = dt.datetime(2024, 1, 1)
    rows = [(region, start + h * HOUR, *[v if p == "pm10" else None for p in POLLUTANTS], None) for h, v in hours_and_values]
    return spark.createDataFrame(rows, SCHEMAS["readings"])


def test_day_sums_include_both_ends(spark):
    rows = _rows(spark, [(0.25, 1.0), (0.5, 2.0), (0.5, 4.0), (10, 8.0), (23.5, 16.0), (23.75, 32.0)])
    at = dt.datetime(2024, 1, 1) + 23.5 * HOUR
    moments = spark.createDataFrame([(1, at), (1, at), (1, at + 90 * HOUR), (2, at)], "region_id bigint, ts timestamp_ntz")
    [row] = day_sums(rows, moments).collect()
    assert (row.ts, row.reading_ts, row.sum_pm10, row.n_pm10, row.n_pm25) == (at, at, 30.0, 4, 0)


def test_last_known_value_of_any_age(spark):
    rows = _rows(spark, [(0, 5.0), (30, None), (100, 7.0)])
    start = dt.datetime(2024, 1, 1)
    moments = spark.createDataFrame([(1, start + h * HOUR) for h in (-1, 0, 30, 99, 100, 900)], "region_id bigint, ts timestamp_ntz")
    assert [r.pm10 for r in last_known(rows, moments).orderBy("ts").collect()] == [None, 5.0, 5.0, 5.0, 7.0, 7.0]


def test_warning_is_the_worst_step_of_each_timeline(spark, sf0001):
    t = Tables(spark, sf0001)
    got = {r.region_id: r for r in timeline.early_warning(t.readings, t.forecasts, t.regions).collect()}
    assert got
    for region, as_of in t.readings.groupBy("region_id").agg({"ts": "max"}).limit(4).collect():
        one = t.readings.where(f"region_id = {region}"), t.forecasts.where(f"region_id = {region}")
        steps = [r for r in timeline.forecast_timeline(*one, anchor=as_of).collect() if r.is_forecast and r.score > 0]
        if not steps:
            assert region not in got
            continue
        worst = min(steps, key=lambda r: (-r.score, r.ts))
        row = got[region]
        assert (row.as_of, row.peak_ts, row.peak_score, row.dominant) == (as_of, worst.ts, worst.score, worst.dominant)
        assert row.unhealthy_hours == sum(r.score > 100 for r in steps) and row.advice == timeline.ADVICE[worst.category]


def test_warning_skill_counts_each_hour(spark):
    """A day of clean air, then a bad one that is forecast six hours late; made up for the test."""
    readings = _rows(spark, [(h, 40.0 if h < 24 else 340.0) for h in range(48)])
    ahead = _rows(spark, [(h, 40.0 if h < 30 else 340.0) for h in range(48)]).selectExpr(
        "1L AS forecast_id", "region_id", "1L AS model_id", "ts - INTERVAL 1 HOUR AS issued_at", "ts AS target_ts",
        *POLLUTANTS, "'PENDING' AS status")
    regions = spark.createDataFrame([(1, "A", 0.0, 0.0)], SCHEMAS["regions"])
    [row] = evaluation.warning_skill(readings, ahead, regions).collect()

    def score(series, at):
        return _index(pd.DataFrame({p: [series[h] if p == "pm10" else None for h in range(max(0, at - 23), at + 1)]
                                    for p in POLLUTANTS}, dtype=float))[0]
    came = {h: score([40.0 if i < 24 else 340.0 for i in range(48)], h) for h in range(17, 48)}
    warned = {h: score([40.0 if i < 30 else 340.0 for i in range(48)], h) for h in range(17, 48)}
    assert row.hours + row.gap_hours >= len(came)
    assert row.misses == sum(came[h] > 100 >= warned[h] for h in came) > 0 and row.false_alarms == 0
    assert row.hits >= sum(came[h] > 100 and warned[h] > 100 for h in came) > 0


def test_shuffles_have_a_partition_for_each_hundred_thousand_readings(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    deal_out(spark, 30_000_000)
    assert int(spark.conf.get(name)) >= 300
    deal_out(spark, 0)
    assert spark.conf.get(name) == spark.conf.get("spark.sql.shuffle.partitions")
