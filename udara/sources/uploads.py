"""Bulk CSV history uploads: city names to regions, UTC+7 wall time to UTC, text to numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.functions.localtime import from_local
from udara.sources.tables import schema_of

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Header names of a seed CSV export, in column order, mapped to upload columns.
CSV_HEADERS = {"Waktu": "local_time", "Kota": "city", "PM2.5 (µg/m³)": "pm25", "PM10 (µg/m³)": "pm10",
               "SO2 (µg/m³)": "so2", "CO (µg/m³)": "co", "NO2 (µg/m³)": "no2", "Ozon (µg/m³)": "o3"}


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of exported CSV files as text, numbered from 1 through all files in the order of their paths.

    A later line thus has a greater ``line_no`` however Spark splits the files:
    the lines of each split are counted first, then numbered from where the
    splits before it end.
    """
    text_schema = ", ".join(f"`{h}` string" for h in CSV_HEADERS)
    split = ["file_name", "_start"]
    lines = (spark.read.option("header", True).schema(text_schema).csv(path)
             .select("*", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_row"))
             .withColumnsRenamed(CSV_HEADERS))
    splits = lines.groupBy(*split).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = F.coalesce(F.sum("_lines").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select(*split, (before - F.col("_first") + 1).alias("_shift"))
    return (lines.join(splits, split).withColumn("line_no", F.col("_row") + F.col("_shift"))
            .select(schema_of("upload_rows").fieldNames()))


def parse_number(text: Column) -> Column:
    """A decimal or integer written as text; anything else (empty, NaN, '-') is null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def parse_local_time(text: Column) -> Column:
    """UTC time of a ``yyyy-MM-dd HH:mm:ss`` UTC+7 wall time; null when malformed."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    local = F.try_to_timestamp(text, F.lit(TIME_FORMAT)).cast("timestamp_ntz")
    return F.when(ok, from_local(local))


def region_names(regions: DataFrame) -> DataFrame:
    """Exact region name to its lowest region id."""
    return regions.groupBy("region_name").agg(F.min("region_id").alias("region_id"))


def resolve(uploads: DataFrame, regions: DataFrame) -> DataFrame:
    """Upload lines with region_id (exact name match) and UTC ts; nulls where unknown or malformed."""
    names = region_names(regions)
    j = uploads.join(names, uploads.city == names.region_name, "left").drop("region_name")
    return j.withColumns({"ts": parse_local_time(F.col("local_time")),
                          **{p: parse_number(F.col(p)) for p in POLLUTANTS}})


def accepted_lines(uploads: DataFrame, regions: DataFrame) -> DataFrame:
    """One reading per (region_id, ts) from accepted lines; the greatest line number wins."""
    r = resolve(uploads, regions).where(F.col("region_id").isNotNull() & F.col("ts").isNotNull())
    best = r.groupBy("region_id", "ts").agg(F.max_by(F.struct(*POLLUTANTS), F.col("line_no")).alias("_r"))
    return best.select("region_id", "ts", *[F.col(f"_r.{p}").alias(p) for p in POLLUTANTS])


def quarantined_lines(uploads: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines rejected for an unknown city or a malformed time, with the reason."""
    r = resolve(uploads, regions)
    reason = F.when(F.col("region_id").isNull(), "unknown_city").when(F.col("ts").isNull(), "bad_time")
    return r.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("line_no", "file_name", "local_time", "city", "reason")


def city_report(uploads: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct city text, its region id (lowest on a shared name), line count and whether known."""
    names = region_names(regions)
    counts = uploads.groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
    j = counts.join(names, counts.city == names.region_name, "left")
    return j.select("city", "region_id", "lines", F.col("region_id").isNotNull().alias("known"))


def merge_readings(readings: DataFrame, incoming: DataFrame, loaded_at=None) -> DataFrame:
    """Readings after the upsert: every stored row of an incoming key is replaced by the incoming row."""
    cols = ["region_id", "ts", *POLLUTANTS, "created_at"]
    kept = readings.join(incoming.select("region_id", "ts"), ["region_id", "ts"], "left_anti").select(*cols)
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    new = incoming.select("region_id", "ts", *POLLUTANTS, stamp.alias("created_at"))
    return kept.unionByName(new)
