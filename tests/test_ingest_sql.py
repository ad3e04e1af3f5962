"""Payload and upload jobs against their DuckDB statements, and the bulk upsert's invariants."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from udara.plans import ingest, reference_sql
from udara.sources import uploads as UP
from udara.sources.tables import Tables

JOBS = ["resolve_regions", "payload_quarantine", "normalize_pollutants", "ingest_current_hour", "ingest_history"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(ingest, name)(spark, sf001), duck(sf001, reference_sql(name)))


@pytest.mark.parametrize("name", JOBS)
def test_odd_tables(spark, odd, name):
    assert_same_rows(getattr(ingest, name)(spark, odd), duck(odd, reference_sql(name)))


def test_bulk_load_is_repeatable_and_keeps_other_rows(spark, sf001):
    t = Tables(spark, sf001)
    once = ingest.bulk_load_csv(spark, sf001, loaded_at="2025-01-01 00:00:00")
    accepted = UP.accepted_lines(t.upload_rows, t.regions)
    twice = UP.merge_readings(once, accepted, "2025-01-01 00:00:00")
    assert_same_rows(once, twice.toPandas())
    untouched = t.readings.join(accepted.select("region_id", "ts"), ["region_id", "ts"], "left_anti")
    assert once.count() == untouched.count() + accepted.count()
    assert_same_rows(once.join(accepted.select("region_id", "ts"), ["region_id", "ts"], "left_anti"), untouched.toPandas())
