"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "udara",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled.

    All stored timestamps are naive UTC, so the session zone must be UTC for
    hour truncation and casts between timestamp kinds to be exact.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", os.environ.get("UDARA_DRIVER_MEMORY", "8g")))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


#: Readings for each partition of a shuffle, and the size up to which small partitions are joined. Windows and joins over
#: readings need up to 40 times a partition's size in memory.
READINGS_A_PARTITION, PARTITION_SIZE = 100_000, "6m"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job needs, applied to whatever session runs it.

    Stored times are naive UTC, so casts between timestamp kinds (streams
    need them for watermarks) must run in the UTC zone. The index is a wide
    generated CASE per pollutant; the optimizer's constraint inference
    over such projections grows combinatorially, and these jobs need none of
    the filters it would infer, so it is switched off.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_SIZE)
    ship_by_value()
    return spark


def deal_out(spark: SparkSession, readings: int) -> None:
    """Have shuffles deal rows to more partitions the more readings there are, so that a task's memory doesn't grow with them."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", max(least, readings // READINGS_A_PARTITION))


def ship_by_value() -> None:
    """Send this package's executor-side functions to Python workers by value.

    Grouped pandas functions are pickled by reference by default, which needs
    the package installed on every executor. Pickling the modules that define
    them by value lets jobs run where only the driver has the package.
    """
    from pyspark import cloudpickle

    import udara.operators.diagnostics as diagnostics
    import udara.operators.kernels as kernels

    for module in (diagnostics, kernels):
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this run."""
    path = f"{checkpoint_root(spark)}/udara/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df, options=None):
    """Write a frame to the cluster's shared folder and read it back, which cuts its lineage.

    Used where one derived frame feeds several passes (the two passes of an
    exact quantile and the capping that follows). The frame is computed once;
    an eager checkpoint would compute its last stage twice, to count and to write.
    ``options`` are those of the Parquet writer.
    """
    path = f"{scratch_dir(df.sparkSession, 'rows')}/table"
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.parquet(path)
