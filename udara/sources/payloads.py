"""Provider payloads: parsing air-pollution API responses into readings.

Bodies are parsed with an explicit schema. Components are read as a map so
an absent key (the provider omitted the pollutant; recorded as 0) can be
told apart from a key sent as JSON null (kept null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from udara import POLLUTANTS

BODY_SCHEMA = T.StructType([
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("components", T.MapType(T.StringType(), T.StringType())),
    ]))),
])

# Provider component keys of the six pollutants, by our column name.
COMPONENT_KEYS = {"pm25": "pm2_5", "pm10": "pm10", "so2": "so2", "co": "co", "no2": "no2", "o3": "o3"}


def parsed(payloads: DataFrame) -> DataFrame:
    """Payloads with ``_body`` parsed and ``_is_object`` telling whether the body is a JSON object."""
    return payloads.withColumns({"_body": F.from_json(F.col("body"), BODY_SCHEMA),
                                 "_is_object": F.json_object_keys(F.col("body")).isNotNull()})


def component_values(components: Column) -> dict[str, Column]:
    """Six pollutant values from a components map: absent key 0, JSON null stays null, as does what is no number."""
    out = {}
    for p, key in COMPONENT_KEYS.items():
        present = F.coalesce(F.map_contains_key(components, F.lit(key)), F.lit(False))
        out[p] = F.when(present, components.getItem(key).try_cast("double")).otherwise(F.lit(0.0))
    return out


def first_components() -> Column:
    """Components object of a parsed payload's first list item; null where there is none, which gives no reading."""
    return F.get(F.col("_body.list"), F.lit(0)).getField("components")


def current_candidates(payloads: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """One reading per (region_id, requested_for) from current payloads; first fetch wins."""
    p = parsed(payloads.where((F.col("endpoint") == "current") & (F.col("status_code") == 200)))
    first = first_components()
    p = p.where(F.col("_is_object") & first.isNotNull())
    if regions is not None:
        p = p.join(regions.select("region_id"), "region_id", "left_semi")
    vals = component_values(first)
    rows = p.select("region_id", F.col("requested_for").alias("ts"), "fetched_at", "payload_id",
                    *[vals[c].alias(c) for c in POLLUTANTS])
    best = rows.groupBy("region_id", "ts").agg(
        F.min_by(F.struct(*POLLUTANTS), F.struct("fetched_at", "payload_id")).alias("_r"))
    return best.select("region_id", "ts", *[F.col(f"_r.{c}").alias(c) for c in POLLUTANTS])


def history_candidates(payloads: DataFrame) -> DataFrame:
    """One reading per (region_id, ts) from history payload items; earliest fetch, id and position win."""
    p = parsed(payloads.where((F.col("endpoint") == "history") & (F.col("status_code") == 200)))
    p = p.where(F.col("_is_object"))
    items = p.select("region_id", "fetched_at", "payload_id", F.posexplode(F.col("_body.list")).alias("_pos", "_it"))
    items = items.where(F.col("_it.dt").isNotNull())
    vals = component_values(F.col("_it.components"))
    rows = items.select("region_id", F.timestamp_seconds(F.col("_it.dt")).cast("timestamp_ntz").alias("ts"),
                        "fetched_at", "payload_id", "_pos", *[vals[c].alias(c) for c in POLLUTANTS])
    best = rows.groupBy("region_id", "ts").agg(
        F.min_by(F.struct(*POLLUTANTS), F.struct("fetched_at", "payload_id", "_pos")).alias("_r"))
    return best.select("region_id", "ts", *[F.col(f"_r.{c}").alias(c) for c in POLLUTANTS])


def not_stored(candidates: DataFrame, readings: DataFrame) -> DataFrame:
    """Candidate readings whose (region_id, ts) is not stored yet."""
    return candidates.join(readings.select("region_id", "ts"), ["region_id", "ts"], "left_anti")


def quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no reading, with the first reason that applies."""
    p = parsed(payloads)
    lst = F.get_json_object(F.col("body"), "$.list")
    has_components = F.exists(F.coalesce(F.col("_body.list"), F.array()), lambda x: x["components"].isNotNull())
    reason = (F.when(F.col("status_code") != 200, "http_error")
              .when(F.col("body").isNull() | ~F.col("body").rlike(r"\S"), "no_body")
              .when(~F.col("_is_object"), "bad_json")
              .when(F.coalesce(F.json_array_length(lst), F.lit(0)) == 0, "empty_list")
              .when(~has_components, "no_components"))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payload_id", "region_id", "endpoint", "fetched_at", "reason"))


POLLUTANT_MATCH = ("PM25", "PM10", "SO2", "CO", "NO2")


def canonical_pollutant(key: Column) -> Column:
    """Canonical pollutant of a component key: dots, underscores and blanks removed, upper-cased, matched."""
    k = F.upper(F.regexp_replace(key, r"[._\s]", ""))
    e = F.lit(None).cast("string")
    expr = None
    for name in POLLUTANT_MATCH:
        expr = F.when(F.contains(k, F.lit(name)), F.lit(name)) if expr is None else expr.when(F.contains(k, F.lit(name)), F.lit(name))
    return expr.when(F.contains(k, F.lit("O3")) | F.contains(k, F.lit("OZON")), F.lit("O3")).otherwise(e)


def component_keys(payloads: DataFrame) -> DataFrame:
    """Every distinct component key text in parseable bodies, its canonical pollutant and object count."""
    p = parsed(payloads).where(F.col("_is_object"))
    items = p.select(F.explode(F.col("_body.list")).alias("_it")).where(F.col("_it.components").isNotNull())
    keys = items.select(F.explode(F.map_keys(F.col("_it.components"))).alias("key_text"))
    return (keys.groupBy("key_text").agg(F.count(F.lit(1)).alias("occurrences"))
            .select("key_text", canonical_pollutant(F.col("key_text")).alias("pollutant"), "occurrences"))
