"""Stored tables: explicit schemas and readers.

Every table is one Parquet dataset named after the table inside a tables
folder. Reading with an explicit schema keeps column types stable whatever
wrote the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from udara.session import deal_out, prepare

_SIX = ", ".join(f"{p} double" for p in ("pm25", "pm10", "so2", "co", "no2", "o3"))
_SIX_TEXT = ", ".join(f"{p} string" for p in ("pm25", "pm10", "so2", "co", "no2", "o3"))
_ERRS = ", ".join(f"err_{p} double" for p in ("pm25", "pm10", "so2", "co", "no2", "o3"))

SCHEMAS: dict[str, str] = {
    "regions": "region_id bigint, region_name string, latitude double, longitude double",
    "readings": f"region_id bigint, ts timestamp_ntz, {_SIX}, created_at timestamp_ntz",
    "upload_rows": f"line_no bigint, file_name string, local_time string, city string, {_SIX_TEXT}",
    "payloads": ("payload_id bigint, region_id bigint, endpoint string, requested_for timestamp_ntz, "
                 "window_start timestamp_ntz, window_end timestamp_ntz, fetched_at timestamp_ntz, "
                 "status_code int, body string"),
    "models": ("model_id bigint, algorithm string, version string, params map<string,string>, "
               "trained_at timestamp_ntz, is_active boolean"),
    "forecasts": (f"forecast_id bigint, region_id bigint, model_id bigint, issued_at timestamp_ntz, "
                  f"target_ts timestamp_ntz, {_SIX}, status string"),
    "validations": (f"validation_id bigint, forecast_id bigint, region_id bigint, ts timestamp_ntz, "
                    f"{_ERRS}, validated_at timestamp_ntz"),
    "index_history": ("index_id bigint, region_id bigint, ts timestamp_ntz, reading_ts timestamp_ntz, "
                      "score int, category string, dominant string"),
    "areas": "feature_id bigint, kabkot string",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def stream_source_path(tables_dir: str, name: str) -> str:
    """Path a file stream can watch for a table.

    A landing folder is watched as it is. A table stored as a single file is
    matched by a glob that names exactly that file, since file streams need a
    folder or a pattern.
    """
    path = table_path(tables_dir, name)
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        return f"{tables_dir.rstrip('/')}/{name}[.]parquet"
    return path


class Tables:
    """Lazy accessor for the stored tables of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            table = read_table(self.spark, self.dir, name)
            if name == "readings":
                deal_out(self.spark, table.count())
            return table
        raise AttributeError(name)
