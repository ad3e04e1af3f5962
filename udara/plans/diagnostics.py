"""Exploratory and sensor-diagnostic jobs over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from udara.operators import diagnostics as D
from udara.sources.tables import Tables


def quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, negative and zero counts per pollutant."""
    return D.quality_audit(Tables(spark, tables_dir).readings)


def describe_pollutants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, 75th percentile and maximum per pollutant."""
    return D.describe_pollutants(Tables(spark, tables_dir).readings)


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based percentiles per pollutant for cluster-scale caps and limits."""
    return D.approx_quantiles(Tables(spark, tables_dir).readings)


def histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each pollutant."""
    return D.histogram(Tables(spark, tables_dir).readings, bins)


def density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each pollutant on an even grid."""
    return D.density(Tables(spark, tables_dir).readings, points)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics per pollutant."""
    return D.box_stats(Tables(spark, tables_dir).readings)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation between pollutants."""
    return D.correlation_matrix(Tables(spark, tables_dir).readings)


def diurnal_profile(spark: SparkSession, tables_dir: str, zone_offset_hours: int = 0) -> DataFrame:
    """Mean of each pollutant by hour of day."""
    return D.diurnal_profile(Tables(spark, tables_dir).readings, zone_offset_hours)


def top_regions(spark: SparkSession, tables_dir: str, pollutant: str = "co", k: int = 10) -> DataFrame:
    """Regions with the highest mean of a pollutant."""
    t = Tables(spark, tables_dir)
    return D.top_regions(t.readings, t.regions, pollutant, k)


def sensor_freeze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stuck-sensor rows per region and pollutant, top five regions each."""
    t = Tables(spark, tables_dir)
    return D.sensor_freeze(t.readings, t.regions)


def spike_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short spikes and long episodes above the outlier limit per region and pollutant."""
    return D.spike_episodes(Tables(spark, tables_dir).readings)


def spike_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode totals per pollutant and the share of short spikes."""
    return D.spike_summary(D.spike_episodes(Tables(spark, tables_dir).readings))


def sensor_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily coverage, frozen rows and short spikes of every region's six sensors."""
    return D.sensor_health(Tables(spark, tables_dir).readings)


def acf(spark: SparkSession, tables_dir: str, pollutant: str = "pm25", lags: int = 72) -> DataFrame:
    """Autocorrelation of each region's hourly series with 95% bands."""
    return D.acf(Tables(spark, tables_dir).readings, pollutant, lags)


def pacf(spark: SparkSession, tables_dir: str, pollutant: str = "pm25", lags: int = 72) -> DataFrame:
    """Partial autocorrelation of each region's hourly series."""
    return D.pacf(Tables(spark, tables_dir).readings, pollutant, lags)


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and day, how many hours have readings and valid values per pollutant."""
    return D.daily_coverage(Tables(spark, tables_dir).readings)
