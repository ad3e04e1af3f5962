"""Index jobs over the stored tables: cleaning, scoring and the index history.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame; writing is left to ``udara.sources.store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara import POLLUTANTS
from udara.functions import ispu
from udara.operators import clean, history, index
from udara.session import scratch_dir
from udara.sources import writes
from udara.sources.store import Store
from udara.sources.tables import Tables


def clean_readings(spark: SparkSession, tables_dir: str, zero_is_valid: bool = True) -> DataFrame:
    """One current row per region and timestamp with impossible values nulled."""
    return clean.clean_readings(Tables(spark, tables_dir).readings, zero_is_valid)


def sub_index(spark: SparkSession, tables_dir: str, gap: str = "cap") -> DataFrame:
    """Six sub-indices of every stored reading."""
    return index.sub_index_rows(Tables(spark, tables_dir).readings, gap)


def rolling_index(spark: SparkSession, tables_dir: str, gap: str = "cap") -> DataFrame:
    """Index at every reading over the region's last 24 readings."""
    return index.rolling_index(Tables(spark, tables_dir).readings, gap)


def latest_region_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's latest valid index and the pollutant driving it."""
    t = Tables(spark, tables_dir)
    return index.latest_region_index(t.readings, t.regions)


def index_at(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each region's index at one hour over the preceding 24 clock hours."""
    return index.index_at(Tables(spark, tables_dir).readings, as_of)


def score_current_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The index history after upserting the cycle hour's scores."""
    t = Tables(spark, tables_dir)
    return index.merge_index(t.index_history, index.index_at(t.readings, as_of))


def backfill_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling scores for reading hours the index history has not scored yet."""
    t = Tables(spark, tables_dir)
    return index.unscored_hours(index.rolling_index(t.readings), t.index_history)


def rescore_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores that late or corrected readings have made wrong, after replacing them in a store."""
    store = Store(spark, scratch_dir(spark, "store"))
    store.seed_from(tables_dir, ("index_history",))
    return writes.rescore_history(store, Tables(spark, tables_dir).readings).drop("index_id")


def air_quality_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per index category and the worst day of each region and month."""
    t = Tables(spark, tables_dir)
    return history.air_quality_days(t.index_history, t.regions)


def unhealthy_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of unhealthy air per region."""
    t = Tables(spark, tables_dir)
    return history.unhealthy_episodes(t.index_history, t.regions)


def categorize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each stored score and check the stored category against it."""
    return categorize(Tables(spark, tables_dir).index_history)


# Stored or English category text (lower-cased) to the upper-case Indonesian display label.
DISPLAY_LABELS = {
    "baik": "BAIK", "good": "BAIK",
    "sedang": "SEDANG", "moderate": "SEDANG",
    "tidak sehat": "TIDAK SEHAT", "unhealthy": "TIDAK SEHAT",
    "sangat tidak sehat": "SANGAT TIDAK SEHAT", "very unhealthy": "SANGAT TIDAK SEHAT",
    "v. unhealthy": "SANGAT TIDAK SEHAT",
    "berbahaya": "BERBAHAYA", "hazardous": "BERBAHAYA",
    "menunggu data": "MENUNGGU DATA", "waiting for data": "MENUNGGU DATA",
}


def categorize(index_history: DataFrame) -> DataFrame:
    label = ispu.label(F.col("score"))
    key = F.lower(F.trim(F.col("category")))
    lookup = F.create_map(*[F.lit(x) for kv in DISPLAY_LABELS.items() for x in kv])
    display = F.coalesce(F.try_element_at(lookup, key), F.upper(F.col("category")))
    consistent = ((F.col("category") == label)
                  | ((F.col("score") == 0) & (F.col("category") == F.lit(ispu.INVALID_CATEGORY))))
    return index_history.select("index_id", "score", label.alias("label"), display.alias("display"),
                                F.coalesce(consistent, F.lit(False)).alias("consistent"))


def pollutant_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six sub-scores of each region's current index, dominant one marked in card order."""
    idx = index.index_at(Tables(spark, tables_dir).readings)
    subs = {p: F.coalesce(F.col(f"s_{p}"), F.lit(0)) for p in POLLUTANTS}
    _, card_dom = ispu.composite(subs, ispu.CARD_ORDER)
    idx = idx.withColumn("_card", card_dom)
    stack = F.explode(F.array(*[F.struct(F.lit(p.upper()).alias("pollutant"), F.col(f"s_{p}").alias("sub_score"))
                                for p in POLLUTANTS]))
    return (idx.select("region_id", "score", "_card", stack.alias("_x"))
            .select("region_id", F.col("_x.pollutant").alias("pollutant"), F.col("_x.sub_score").alias("sub_score"),
                    ((F.col("score") > 0) & (F.col("_x.pollutant") == F.col("_card"))).alias("is_dominant")))
