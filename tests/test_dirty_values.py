"""Small made-up rows with values that once gave wrong answers."""

import datetime as dt
import json

from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.operators import diagnostics, evaluation
from udara.session import scratch_dir
from udara.sources import payloads
from udara.sources.store import Store
from udara.sources.tables import schema_of
from udara.streaming.cycle import persistence_predictions

START = dt.datetime(2024, 1, 1)


def readings(spark, values, region=1):
    rows = [(region, START + dt.timedelta(hours=n), *[v] * 6, START) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, schema_of("readings"))


def test_rewrite_after_a_stopped_one(spark):
    store = Store(spark, scratch_dir(spark, "store"))
    store.rewrite("notes", spark.range(2))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        store._gen_path("notes", 2))
    assert store.read("notes").count() == 2
    store.rewrite("notes", spark.range(5))
    assert store.read("notes").count() == 5


def test_constant_series_has_no_autocorrelation(spark):
    assert diagnostics.acf(readings(spark, [0.1] * 50)).count() == 0
    assert diagnostics.acf(readings(spark, [0.1, 0.2] * 25)).count() > 0


def test_accuracy_ignores_nan(spark):
    values = [5.0] * 11 + [float("nan")]
    logs = spark.createDataFrame([(n, n, 1, START + dt.timedelta(hours=n), *[1.0] * 6, START) for n in range(12)],
                                 schema_of("validations"))
    row = evaluation.live_accuracy(logs, readings(spark, values)).first()
    assert row["status"] == "OK" and row["pooled_actual"] == 5.0 and abs(row["fit_score"] - 88) < 1e-9


def test_payload_values_sent_as_text_and_blank_bodies(spark):
    body = json.dumps({"list": [{"dt": 1704067200, "components": {"co": "12.5", "pm2_5": 3, "o3": None, "so2": "-"}}]})
    rows = [(1, 7, "current", START, None, None, START, 200, body), (2, 7, "current", START, None, None, START, 200, " \n")]
    table = spark.createDataFrame(rows, schema_of("payloads"))
    found = payloads.current_candidates(table).first()
    assert [found[p] for p in ("co", "pm25", "o3", "so2", "no2")] == [12.5, 3.0, None, None, 0.0]
    assert [(r["payload_id"], r["reason"]) for r in payloads.quarantine(table).collect()] == [(2, "no_body")]


def test_persistence_repeats_the_last_valid_value(spark):
    table = readings(spark, [4.0, float("nan"), -9999.0, None])
    rows = persistence_predictions(table, F.lit(START + dt.timedelta(hours=3)).cast("timestamp_ntz")).collect()
    assert len(rows) == 24 and all(r[p] == 4.0 for r in rows for p in POLLUTANTS)


def test_payloads_without_components_give_no_reading(spark):
    items = {1: {}, 2: {"components": None}, 3: {"components": [1]}, 4: {"components": {}}}
    rows = [(n, n, "current", START, None, None, START, 200, json.dumps({"list": [{"dt": 1704067200, **item}]})) for n, item in items.items()]
    found = payloads.current_candidates(spark.createDataFrame(rows, schema_of("payloads"))).collect()
    assert [(r["region_id"], r["co"]) for r in found] == [(4, 0.0)]
