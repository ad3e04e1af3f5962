"""Dashboard jobs: the forecast timeline, rankings, snapshots and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from udara.operators import reports, timeline
from udara.sources.tables import Tables


def dedup_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast per region and target hour, the latest issued."""
    return timeline.dedup_forecasts(Tables(spark, tables_dir).forecasts)


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past 24 hours of readings stitched to the next 24 forecasts, scored per step."""
    t = Tables(spark, tables_dir)
    return timeline.forecast_timeline(t.readings, t.forecasts)


def leaderboard(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five worst and five cleanest regions at each timeline step."""
    t = Tables(spark, tables_dir)
    return timeline.leaderboard(timeline.forecast_timeline(t.readings, t.forecasts), t.regions, k)


def area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province-wide mean index, worst and cleanest region per timeline step."""
    t = Tables(spark, tables_dir)
    return timeline.area_summary(timeline.forecast_timeline(t.readings, t.forecasts))


def nest_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested timeline document per region."""
    t = Tables(spark, tables_dir)
    return timeline.nest_timeline(timeline.forecast_timeline(t.readings, t.forecasts), t.regions)


def stitch_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly scores followed by forecast steps, for the trend chart."""
    t = Tables(spark, tables_dir)
    return reports.stitch_trend(reports.hourly_trend(t.index_history),
                                timeline.forecast_timeline(t.readings, t.forecasts))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region's score at the latest stored hour, with local time."""
    t = Tables(spark, tables_dir)
    return reports.latest_snapshot(t.index_history, t.regions)


def latest_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's own newest reading."""
    t = Tables(spark, tables_dir)
    return reports.latest_per_region(t.readings, t.regions)


def find_region(spark: SparkSession, tables_dir: str, term: str = "raya") -> DataFrame:
    """Resolve a search term to one region."""
    return reports.find_region(Tables(spark, tables_dir).regions, term)


def match_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map feature names to regions and their current scores."""
    t = Tables(spark, tables_dir)
    return reports.match_boundaries(t.areas, t.regions, reports.latest_snapshot(t.index_history, t.regions))


def hourly_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored scores of the last 24 hours per region."""
    return reports.hourly_trend(Tables(spark, tables_dir).index_history, as_of)


def daily_trend(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Mean stored index per region and local day."""
    return reports.daily_trend(Tables(spark, tables_dir).index_history, as_of, days)


def forecast_time_labels(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Local-time labels of every stored forecast."""
    return reports.forecast_time_labels(Tables(spark, tables_dir).forecasts, as_of)


def missing_regions(spark: SparkSession, tables_dir: str, hour=None) -> DataFrame:
    """Regions with no reading at the given hour."""
    t = Tables(spark, tables_dir)
    return reports.missing_regions(t.regions, t.readings, hour)


def recent_readings(spark: SparkSession, tables_dir: str, as_of=None, lookback_hours: int = 96) -> DataFrame:
    """Readings in a lookback ending at an anchor hour."""
    return reports.recent_readings(Tables(spark, tables_dir).readings, as_of, lookback_hours)


def region_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city page document of every region."""
    t = Tables(spark, tables_dir)
    return reports.region_history_report(t.regions, t.readings, t.index_history)


def early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's worst forecast hour of the next day, with health advice."""
    t = Tables(spark, tables_dir)
    return timeline.early_warning(t.readings, t.forecasts, t.regions)


def refetch_plan(spark: SparkSession, tables_dir: str, start="2024-05-18 00:00:00", end=None) -> DataFrame:
    """Provider history requests that would fill every missing hour."""
    t = Tables(spark, tables_dir)
    return reports.refetch_plan(t.regions, t.readings, start, end)
