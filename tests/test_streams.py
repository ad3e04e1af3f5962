"""Streams equal their batch jobs, and a restart from the checkpoint adds nothing."""

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from udara.operators import evaluation, index
from udara.session import scratch_dir
from udara.sources import payloads as PL
from udara.sources.store import Store
from udara.sources.tables import read_table, stream_source_path
from udara.streaming import index_stream, readings_stream, validation_stream
from udara.streaming.common import run_available


def _split_copy(spark, tables_dir, name, parts, order):
    """The table rewritten as several files in arrival order, to feed several micro-batches."""
    out = tempfile.mkdtemp(prefix=f"udara-{name}-")
    df = read_table(spark, tables_dir, name)
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.mode("overwrite").parquet(out)
    for age, path in enumerate(sorted(glob.glob(f"{out}/part-*"), reverse=True)):  # a stream takes the oldest file first
        os.utime(path, (time.time() - 10 * age,) * 2)
    return out


def test_stream_readings_equals_batch(spark, sf001):
    src = _split_copy(spark, sf001, "payloads", 4, "fetched_at")
    out = tempfile.mkdtemp(prefix="udara-sr-")
    for q in readings_stream.start(spark, src, out, lateness_hours=100000, files_per_trigger=1):
        run_available(q)
    got = readings_stream.final_readings(spark, out)
    exp = PL.current_candidates(read_table(spark, sf001, "payloads"))
    assert_same_rows(got, exp.toPandas())
    before = got.count()
    for q in readings_stream.start(spark, src, out, lateness_hours=100000, files_per_trigger=1):
        run_available(q)
    assert readings_stream.final_readings(spark, out).count() == before
    assert spark.read.parquet(f"{out}/quarantine").count() == PL.quarantine(read_table(spark, sf001, "payloads")).count()


def test_stream_index_equals_index_at(spark, sf0001):
    out = tempfile.mkdtemp(prefix="udara-si-")
    run_available(index_stream.start(spark, stream_source_path(sf0001, "readings"), out, lateness_hours=100000))
    got = index_stream.final_index(spark, out).cache()
    readings = read_table(spark, sf0001, "readings")
    hours = [r.ts for r in got.select("ts").distinct().orderBy("ts").limit(400).collect()][::40]
    for h in hours:
        exp = index.index_at(readings, h).select("region_id", "ts", "reading_ts", "score", "category", "dominant")
        assert_same_rows(got.where(F.col("ts") == h), exp.toPandas())


def test_stream_validation_equals_audit(spark, sf001):
    src = _split_copy(spark, sf001, "readings", 3, "created_at")
    out = tempfile.mkdtemp(prefix="udara-sv-")
    f, v = read_table(spark, sf001, "forecasts"), read_table(spark, sf001, "validations")
    run_available(validation_stream.start(spark, src, f, v, out))
    got = validation_stream.final_logs(spark, out)
    exp = evaluation.audit_forecasts(f, read_table(spark, sf001, "readings"), v)
    assert_same_rows(got, exp.toPandas())
    run_available(validation_stream.start(spark, src, f, v, out))
    assert validation_stream.final_logs(spark, out).count() == got.count()
    assert os.path.isdir(f"{out}/_checkpoint")


def _store(spark, tables_dir, *names):
    store = Store(spark, scratch_dir(spark, "store"))
    store.seed_from(tables_dir, names)
    return store


def _repeats(df, *keys):
    return df.groupBy(*keys).count().where("count > 1").count()


def test_streamed_readings_reach_the_table_once(spark, sf001):
    src, out = _split_copy(spark, sf001, "payloads", 2, "fetched_at"), tempfile.mkdtemp(prefix="udara-sr-")
    store = _store(spark, sf001, "readings")
    before = store.read("readings")
    new = PL.not_stored(PL.current_candidates(read_table(spark, sf001, "payloads")), before).count()
    stored, repeated = before.count(), _repeats(before, "region_id", "ts")
    for run in range(2):
        # The second run has lost its checkpoint, so every batch comes again.
        for q in readings_stream.start(spark, src, f"{out}/{run}", lateness_hours=100000, files_per_trigger=1, store=store):
            run_available(q)
        assert store.read("readings").count() == stored + new > stored
    assert _repeats(store.read("readings"), "region_id", "ts") == repeated


def test_closed_hours_reach_the_index_history_once(spark, sf0001):
    src, out = _split_copy(spark, sf0001, "readings", 3, "ts"), tempfile.mkdtemp(prefix="udara-si-")
    store = _store(spark, sf0001, "index_history")
    store.rewrite("index_history", store.read("index_history").where("false"))
    for run in range(2):
        run_available(index_stream.start(spark, src, f"{out}/{run}", lateness_hours=2, store=store, files_per_trigger=1))
        last = read_table(spark, sf0001, "readings").agg(F.max("ts")).first()[0]
        closed = index_stream.final_index(spark, f"{out}/{run}").where(F.col("ts") < F.lit(last).cast("timestamp_ntz") - F.expr("INTERVAL 2 HOURS"))
        stored = store.read("index_history")
        assert_same_rows(stored.drop("index_id"), closed.toPandas())
        assert _repeats(stored, "index_id") == 0


def test_logged_forecasts_are_validated_once(spark, sf001):
    src, out = _split_copy(spark, sf001, "readings", 2, "created_at"), tempfile.mkdtemp(prefix="udara-sv-")
    store = _store(spark, sf001, "forecasts", "validations")
    f, v = store.read("forecasts"), store.read("validations")
    due = {r[0] for r in evaluation.audit_forecasts(f, read_table(spark, sf001, "readings"), v).select("forecast_id").collect()}
    stored = v.count()
    for run in range(2):
        run_available(validation_stream.start(spark, src, f, v, f"{out}/{run}", store=store))
        validation_stream.mark_logged(store)
        assert store.read("validations").count() == stored + len(due) > stored
    open_ = {r[0] for r in store.read("forecasts").where("status = 'PENDING'").select("forecast_id").collect()}
    assert not due & open_
