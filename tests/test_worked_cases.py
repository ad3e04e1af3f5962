"""Small worked cases with known answers for features, runs, trends, accuracy, merges and ingest."""

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from udara import POLLUTANTS, session
from udara.operators import diagnostics, evaluation, hourly, reports, splits, timeline
from udara.operators.forecasting import explode_horizons
from udara.sources import payloads as PL
from udara.sources import uploads as UP
from udara.sources.tables import Tables

READING = ("region_id bigint, ts timestamp_ntz, pm25 double, pm10 double, so2 double, co double, no2 double, "
           "o3 double, created_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def _series(spark, col_values, region=1, step=1, created=None):
    n = len(next(iter(col_values.values())))
    rows = []
    for i in range(n):
        vals = [col_values.get(p, [None] * n)[i] for p in POLLUTANTS]
        rows.append((region, T0 + dt.timedelta(hours=i * step), *[None if v is None else float(v) for v in vals], created))
    return spark.createDataFrame(rows, READING)


def test_interpolate_forward_and_both(spark):
    df = _series(spark, {"pm25": [None, 10, None, None, 40, None]})
    h = hourly.resample_hourly(df)
    fwd = [r.pm25 for r in hourly.interpolate(h, "forward").orderBy("ts").collect()]
    both = [r.pm25 for r in hourly.interpolate(h, "both").orderBy("ts").collect()]
    assert fwd[0] is None and np.allclose(fwd[1:], [10, 20, 30, 40, 40])
    assert np.allclose(both, [10, 10, 20, 30, 40, 40])


def test_interpolate_matches_pandas(spark, sf001):
    from udara.sources.tables import read_table
    r = read_table(spark, sf001, "readings").where(F.col("region_id").isin(101, 104))
    got = hourly.interpolate(hourly.mask_nonpositive(hourly.resample_hourly(r)), "forward").toPandas()
    base = hourly.mask_nonpositive(hourly.resample_hourly(r)).toPandas()
    for region, g in base.groupby("region_id"):
        g = g.sort_values("ts").reset_index(drop=True)
        exp = g["pm25"].interpolate(method="linear")
        mine = got[got.region_id == region].sort_values("ts")["pm25"].reset_index(drop=True)
        assert np.allclose(mine.fillna(-1), exp.fillna(-1))


def test_ordered_split_and_folds(spark):
    df = spark.createDataFrame([(1, T0 + dt.timedelta(hours=i)) for i in range(11)], "region_id bigint, ts timestamp_ntz")
    s = splits.ordered_split(df)
    assert s.where("split = 'train'").count() == 8 and s.where("split = 'test'").count() == 3
    ten = splits.ordered_split(spark.createDataFrame([(1, T0 + dt.timedelta(hours=i)) for i in range(13)],
                                                     "region_id bigint, ts timestamp_ntz"))
    folds = splits.expanding_folds(ten).groupBy("fold", "role").count().toPandas()
    sizes = folds[folds.role == "train"].sort_values("fold")["count"].tolist()
    assert sizes == [4, 6, 8]
    assert folds[folds.role == "validate"]["count"].tolist() == [2, 2, 2]


def test_sensor_freeze_case(spark):
    df = _series(spark, {"pm10": [5, 5, 5, 5, 7, 7, 7, None, None, None, None]})
    regions = spark.createDataFrame([(1, "Kota A", 0.0, 0.0)], "region_id bigint, region_name string, latitude double, longitude double")
    row = diagnostics.sensor_freeze(df, regions).where("pollutant = 'pm10'").first()
    assert row.freeze_hours == 4


def test_spike_case(spark):
    v = [10.0] * 40
    for i in (5, 10, 11, 20, 21, 22):
        v[i] = 100.0
    ep = diagnostics.spike_episodes(_series(spark, {"pm25": v}))
    row = ep.where("pollutant = 'pm25'").first()
    assert (row.short, row.long) == (2, 1)
    s = diagnostics.spike_summary(ep).where("pollutant = 'pm25'").first()
    assert s.short_share == 66.7


def test_daily_trend_half_even_and_midnight(spark):
    hist = spark.createDataFrame([(1, 1, T0 + dt.timedelta(hours=1), 50), (2, 1, T0 + dt.timedelta(hours=2), 51),
                                  (3, 1, dt.datetime(2023, 12, 31, 16), 10), (4, 1, dt.datetime(2023, 12, 31, 17), 20)],
                                 "index_id bigint, region_id bigint, ts timestamp_ntz, score int")
    hist = hist.withColumns({"reading_ts": F.col("ts"), "category": F.lit("x"), "dominant": F.lit("x")})
    d = {r.label: r for r in reports.daily_trend(hist).collect()}
    assert (d["01 Jan"].avg_score, d["01 Jan"].hours) == (40, 3)
    assert "31 Dec" in d and d["31 Dec"].avg_score == 10
    two = hist.where("index_id <= 2")
    assert reports.daily_trend(two).first().avg_score == 50


def test_area_summary_half_up(spark):
    tl = spark.createDataFrame([(1, 0, 50), (2, 0, 51)], "region_id bigint, step int, score int")
    row = timeline.area_summary(tl).first()
    assert row.mean_score == 51 and row.worst_region_id == 2 and row.cleanest_region_id == 1


def test_timeline_padding(spark):
    r = _series(spark, {"pm10": [10, 34]})
    f = spark.createDataFrame([(1, 1, 1, T0, T0 + dt.timedelta(hours=2 + i), None, v, None, None, None, None, "PENDING")
                               for i, v in enumerate([46.0, 22.0])],
                              "forecast_id bigint, region_id bigint, model_id bigint, issued_at timestamp_ntz, "
                              "target_ts timestamp_ntz, pm25 double, pm10 double, so2 double, co double, no2 double, "
                              "o3 double, status string")
    f = f.withColumn("forecast_id", F.monotonically_increasing_id())
    scores = [r.score for r in timeline.forecast_timeline(r, f).orderBy("step").collect()]
    assert scores == [11, 12, 13]
    r2 = _series(spark, {"pm10": [None, 34]})
    assert timeline.forecast_timeline(r2, f.limit(0)).first().score == 0


def test_live_accuracy_case(spark):
    logs = spark.createDataFrame([(i, i, 1, T0 + dt.timedelta(hours=i), *[2.0] * 6, T0 + dt.timedelta(hours=12))
                                  for i in range(10)],
                                 "validation_id bigint, forecast_id bigint, region_id bigint, ts timestamp_ntz, "
                                 + ", ".join(f"err_{p} double" for p in POLLUTANTS) + ", validated_at timestamp_ntz")
    r = _series(spark, {p: [20.0] * 10 for p in POLLUTANTS})
    row = evaluation.live_accuracy(logs, r).first()
    assert row.n_logs == 10 and row.pooled_mae == 2 and row.index_mae_estimate == 2.5 and abs(row.fit_score - 94) < 1e-9
    few = evaluation.live_accuracy(logs.limit(9), r).first()
    assert few.status == "INSUFFICIENT_DATA" and few.fit_score is None


def test_r2_is_not_squared_correlation(spark):
    pairs = spark.createDataFrame([("pm25", 1, float(a), float(a + 1)) for a in (1, 2, 3)],
                                  "pollutant string, horizon int, actual double, predicted double")
    row = evaluation.metrics_by_horizon(pairs).first()
    assert row.mae == 1 and abs(row.r2 + 0.5) < 1e-12


def test_audit_skips_any_null(spark):
    r = _series(spark, {p: [1.0] for p in POLLUTANTS})
    f = spark.createDataFrame([(1, 1, 1, T0, T0, 1.0, 1.0, 1.0, 1.0, 1.0, None, "PENDING")],
                              "forecast_id bigint, region_id bigint, model_id bigint, issued_at timestamp_ntz, "
                              "target_ts timestamp_ntz, pm25 double, pm10 double, so2 double, co double, no2 double, "
                              "o3 double, status string")
    v = spark.createDataFrame([], "forecast_id bigint")
    assert evaluation.audit_forecasts(f, r, v).count() == 0


def test_upsert_and_append_new(spark):
    stored = _series(spark, {"pm25": [1.0]})
    incoming = _series(spark, {"pm25": [2.0]}).drop("created_at")
    merged = UP.merge_readings(stored, incoming, T0)
    assert [r.pm25 for r in merged.collect()] == [2.0]
    assert PL.not_stored(incoming, stored).count() == 0


def test_explode_horizons_case(spark):
    f = spark.createDataFrame([(1, 1, 1, T0, T0 + dt.timedelta(hours=1), -0.5, None, None, None, None, None, "P"),
                               (2, 1, 1, T0, T0 + dt.timedelta(hours=2), 3.0, None, None, None, None, None, "P")],
                              "forecast_id bigint, region_id bigint, model_id bigint, issued_at timestamp_ntz, "
                              "target_ts timestamp_ntz, pm25 double, pm10 double, so2 double, co double, no2 double, "
                              "o3 double, status string")
    out = explode_horizons(f, F.lit(T0).cast("timestamp_ntz")).orderBy("step").collect()
    assert len(out) == 24 and out[0].pm25 == 0 and all(r.pm25 == 3 for r in out[1:]) and out[5].pm10 == 0


def test_name_keys(spark):
    df = spark.createDataFrame([("Kota Malang",), ("Kabupaten Malang",), ("Kab. Malang",)], "n string")
    assert {r.k for r in df.select(reports.name_key(F.col("n")).alias("k")).collect()} == {"MALANG"}


def test_payload_absent_key_is_zero_and_null_stays(spark):
    # A made-up provider response for the test.
    body = json.dumps({"list": [{"dt": 1704067200, "components": {"pm2_5": 35.0, "pm10": 100.0, "co": 2000.0,
                                                                    "no2": None, "o3": 60.0}}]})
    p = spark.createDataFrame([(1, 1, "history", T0, None, None, T0, 200, body)],
                              "payload_id bigint, region_id bigint, endpoint string, requested_for timestamp_ntz, "
                              "window_start timestamp_ntz, window_end timestamp_ntz, fetched_at timestamp_ntz, "
                              "status_code int, body string")
    row = PL.history_candidates(p).first()
    assert row.ts == T0 and row.so2 == 0.0 and row.no2 is None and row.pm25 == 35.0


def test_upload_parsing(spark):
    # Made-up upload lines for the test: one good, one with an unknown city, one with a bad time.
    up = spark.createDataFrame([(1, "f", "2024-01-01 07:00:00", "Kota Surabaya", "35", "100", "26", "2000", "40", "60"),
                                (2, "f", "2024-01-01 07:00:00", "Surabaya", "1", "1", "1", "1", "1", "1"),
                                (3, "f", "2024-13-01 07:00:00", "Kota Surabaya", "NaN", "-", "", "x", "1e2", "3")],
                               "line_no bigint, file_name string, local_time string, city string, pm25 string, "
                               "pm10 string, so2 string, co string, no2 string, o3 string")
    regions = spark.createDataFrame([(7, "Kota Surabaya", 0.0, 0.0)],
                                    "region_id bigint, region_name string, latitude double, longitude double")
    acc = UP.accepted_lines(up, regions).collect()
    assert len(acc) == 1 and acc[0].ts == T0 and acc[0].pm25 == 35.0
    bad = {r.line_no: r.reason for r in UP.quarantined_lines(up, regions).collect()}
    assert bad == {2: "unknown_city", 3: "bad_time"}
    row = up.select(*[UP.parse_number(F.col(c)).alias(c) for c in ("pm25", "pm10", "so2", "co", "no2")]).collect()[2]
    assert row.pm25 is None and row.pm10 is None and row.so2 is None and row.co is None and row.no2 == 100.0


def test_more_readings_are_dealt_to_more_partitions(spark, tmp_path, monkeypatch):
    columns = ["CAST(id % 7 AS BIGINT) AS region_id", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(id AS INT)) AS ts",
               *[f"CAST(1 AS DOUBLE) AS {p}" for p in POLLUTANTS], "CAST(NULL AS TIMESTAMP_NTZ) AS created_at"]
    spark.range(3000).selectExpr(*columns).write.parquet(f"{tmp_path}/readings.parquet")
    dealt = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "READINGS_A_PARTITION", 100)
    assert Tables(spark, str(tmp_path)).readings.count() == 3000 and spark.conf.get(dealt) == "30"
    monkeypatch.undo()
    assert Tables(spark, str(tmp_path)).readings.count() == 3000 and spark.conf.get(dealt) == spark.conf.get("spark.sql.shuffle.partitions")
