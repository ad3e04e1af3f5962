"""Current reading per key and masking of impossible values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from udara import POLLUTANTS


def _null_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def current_readings(readings: DataFrame, carry=()) -> DataFrame:
    """One row per (region_id, ts): the row stored last.

    Latest created_at wins (null is oldest); remaining ties go to the greatest
    pm25, then pm10, so2, co, no2, o3, with null and NaN lowest. A hash
    aggregate with a fixed-size partial buffer, so repeated keys are combined
    map-side and a dense region spreads over many shuffle partitions.
    ``carry`` names columns that depend only on (region_id, ts), such as its
    hour, kept as grouping keys so an existing partitioning on them is reused.
    """
    order = F.struct(F.col("created_at"), *[_null_nan(F.col(p)).alias(p) for p in POLLUTANTS])
    row = F.struct(*[F.col(p) for p in POLLUTANTS], F.col("created_at"))
    return (readings.groupBy("region_id", *carry, "ts")
            .agg(F.max_by(row, order).alias("_r"))
            .select("region_id", *carry, "ts", *[F.col(f"_r.{p}").alias(p) for p in POLLUTANTS],
                    F.col("_r.created_at").alias("created_at")))


def mask_invalid(df: DataFrame, zero_is_valid: bool = True, cols=POLLUTANTS) -> DataFrame:
    """Null out NaN and negative values; with ``zero_is_valid=False`` zeros too."""
    def keep(c: Column) -> Column:
        ok = ~F.isnan(c) & ((c >= 0) if zero_is_valid else (c > 0))
        return F.when(ok, c)
    return df.withColumns({p: keep(F.col(p)) for p in cols})


def clean_readings(readings: DataFrame, zero_is_valid: bool = True) -> DataFrame:
    """The cleaned reading base: current row per key, impossible values nulled."""
    return mask_invalid(current_readings(readings), zero_is_valid)
