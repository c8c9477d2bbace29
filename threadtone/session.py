"""Spark session defaults and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_SETTING = "spark.threadtone.broadcastBytes"
GROUP_ROWS_SETTING = "spark.threadtone.maxGroupRows"
TASK_ROWS_SETTING = "spark.threadtone.taskRows"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, such as tokenization; the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Text processing is CPU-intensive, so split even small files across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Optimize skewed joins even when that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds one key per comment, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, using the ``spark-submit`` master unless ``master`` is given.

    The defaults affect only performance and are overridden by ``settings`` and the cluster configuration.
    """
    builder = SparkSession.builder.appName("threadtone").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULTS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: bool | int | None
) -> Iterator[None]:
    """Override a Spark setting within a ``with`` block; a ``value`` of None leaves it unchanged."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, previous_value if value is None else value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the library's broadcast threshold, as a table's in-memory size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a group to be sorted in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "100000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the approximate number of terms or term pairs that one task may count in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "8000000"))
