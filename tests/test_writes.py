"""Writes into a table store are repeatable: a second run adds nothing and changes nothing."""

import tempfile

from tests.helpers import assert_same_rows
from udara.sources import uploads, writes
from udara.sources.store import Store
from udara.sources.tables import read_table
from udara.streaming import cycle


def _store(spark, tables_dir):
    s = Store(spark, tempfile.mkdtemp(prefix="udara-store-"))
    s.seed_from(tables_dir, cycle.TABLES + ("upload_rows",))
    return s


def test_backfill_index_twice(spark, sf0001):
    s = _store(spark, sf0001)
    assert writes.backfill_index(s) > 0
    assert writes.backfill_index(s) == 0


def test_bulk_load_twice(spark, sf0001):
    s = _store(spark, sf0001)
    up = read_table(spark, sf0001, "upload_rows")
    writes.bulk_load(s, up, "2025-01-01 00:00:00")
    first = s.read("readings").toPandas()
    writes.bulk_load(s, up, "2025-01-01 00:00:00")
    assert_same_rows(s.read("readings"), first)
    assert s.read("unknown_cities").count() > 0


def test_cycle_repeat_writes_nothing(spark, sf0001):
    s = _store(spark, sf0001)
    hour = s.read("payloads").where("endpoint = 'current'").agg({"requested_for": "max"}).first()[0]
    cycle.run_cycle(spark, s, hour)
    sizes = {n: s.read(n).count() for n in ("readings", "validations", "forecasts", "index_history")}
    again = {r.step: r.rows for r in cycle.run_cycle(spark, s, hour).collect()}
    assert again["ingest"] == 0 and again["audit"] == 0
    assert {n: s.read(n).count() for n in sizes} == sizes


def test_backfill_late_twice(spark, sf0001):
    s = _store(spark, sf0001)
    late, scores = cycle.run_backfill(s)
    assert late > 0 and scores > 0
    assert cycle.run_backfill(s) == (0, 0)


def test_exported_files_load_in_line_order(spark, sf0001, tmp_path):
    """Two files, cut into many splits, give one city the same hours again; the last line of each hour wins. Made-up values."""
    city = spark.read.parquet(f"{sf0001}/regions.parquet").orderBy("region_id").first()
    header = ",".join(uploads.CSV_HEADERS)
    for name, first in (("a.csv", 0), ("b.csv", 1000)):
        lines = [f"2031-01-01 {n % 24:02d}:00:00,{city.region_name},{first + n},,NaN,-,1.5,2" for n in range(200)]
        (tmp_path / name).write_text("\n".join([header, *lines, ""]), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500b")
    try:
        read = uploads.read_upload_csv(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 2
        rows = read.orderBy("line_no").collect()
        assert [r.line_no for r in rows] == list(range(1, 401))
        assert [r.pm25 for r in rows] == [str(first + n) for first in (0, 1000) for n in range(200)]
        s = _store(spark, sf0001)
        writes.bulk_load(s, read, "2031-01-02 00:00:00")
        loaded = s.read("readings").where("ts >= '2030-12-31'").orderBy("ts").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = {n % 24: 1000.0 + n for n in range(200)}
    assert [(r.region_id, (r.ts.hour + 7) % 24, r.pm25, r.pm10, r.so2, r.no2) for r in loaded] == [
        (city.region_id, hour, last[hour], None, None, 1.5) for hour in range(24)]
