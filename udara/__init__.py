"""udara: hourly air-quality analytics on Spark.

Ingests provider payloads and bulk uploads, cleans pollutant readings, scores
the national air pollution index (ISPU), diagnoses faulty sensors, builds
forecasting features, trains and audits 24-hour forecasts, and produces the
rankings and trends a dashboard serves, in batch and as streams.
"""

POLLUTANTS = ("pm25", "pm10", "so2", "co", "no2", "o3")

__all__ = ["POLLUTANTS"]
