"""Forecast audit and accuracy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from udara.operators import evaluation as E
from udara.sources.tables import Tables


def audit_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute errors of forecasts whose target hour now has a reading."""
    t = Tables(spark, tables_dir)
    return E.audit_forecasts(t.forecasts, t.readings, t.validations)


def mark_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast statuses brought in line with the audit log."""
    t = Tables(spark, tables_dir)
    return E.mark_validated(t.forecasts, t.validations)


def live_accuracy(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The accuracy panel over the last 24 hours of audit logs."""
    t = Tables(spark, tables_dir)
    return E.live_accuracy(t.validations, t.readings, as_of)


def _pairs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return E.scored_pairs(t.forecasts, t.readings), t


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per pollutant of stored forecasts against readings."""
    return E.forecast_metrics(_pairs(spark, tables_dir)[0])


def metrics_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared and MAE per pollutant and lead hour."""
    return E.metrics_by_horizon(_pairs(spark, tables_dir)[0])


def metrics_by_region(spark: SparkSession, tables_dir: str, pollutant: str = "pm25") -> DataFrame:
    """MAE of one pollutant per region."""
    pairs, t = _pairs(spark, tables_dir)
    return E.metrics_by_region(pairs, t.regions, pollutant)


def forecast_trace(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Actual against predicted for one seeded forecast origin."""
    return E.forecast_trace(_pairs(spark, tables_dir)[0], seed)


def grade_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast metrics graded good, warning or bad."""
    return E.grade_metrics(E.forecast_metrics(_pairs(spark, tables_dir)[0]))


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly error of every model's stored forecasts against repeating the last known value."""
    t = Tables(spark, tables_dir)
    return E.model_scorecard(t.forecasts, t.readings, t.models)


def warning_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses and false alarms of the forecasts as warnings of unhealthy air."""
    t = Tables(spark, tables_dir)
    return E.warning_skill(t.readings, t.forecasts, t.regions)
