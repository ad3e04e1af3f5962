"""Ingest jobs: provider payloads and bulk uploads into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from udara.sources import payloads as PL
from udara.sources import uploads as UP
from udara.sources.tables import Tables


def ingest_current_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from current-hour payloads for region hours not stored yet."""
    t = Tables(spark, tables_dir)
    return PL.not_stored(PL.current_candidates(t.payloads, t.regions), t.readings)


def ingest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from history payload items for region times not stored yet."""
    t = Tables(spark, tables_dir)
    return PL.not_stored(PL.history_candidates(t.payloads), t.readings)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that yield no reading, with the reason."""
    return PL.quarantine(Tables(spark, tables_dir).payloads)


def normalize_pollutants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component keys found in payloads with their canonical pollutant."""
    return PL.component_keys(Tables(spark, tables_dir).payloads)


def bulk_load_csv(spark: SparkSession, tables_dir: str, loaded_at=None) -> DataFrame:
    """The readings table after upserting accepted bulk upload lines."""
    t = Tables(spark, tables_dir)
    return UP.merge_readings(t.readings, UP.accepted_lines(t.upload_rows, t.regions), loaded_at)


def resolve_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct uploaded city text resolves to a region."""
    t = Tables(spark, tables_dir)
    return UP.city_report(t.upload_rows, t.regions)
