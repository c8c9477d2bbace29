"""Manage intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the planner size statistics
for choosing join strategies. Each application uses its own subdirectory, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from threadtone.session import temporary_setting
from threadtone.sources import filesystem

# Tasks writing fewer partitions than this keep one file open per partition, avoiding a sort before the write.
_MAX_OPEN_FILES = 4

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_PARTITION_COLUMNS: WeakKeyDictionary[DataFrame, str | None] = WeakKeyDictionary()
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("scoped")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is accessible to all executors for the lifetime of the application."""
    app_dir = _get_application_folder(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )
    return f"{app_dir}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table, optionally partitioned on column ``by``, and read it back."""
    path = scratch_path(rows.sparkSession, name)
    with temporary_setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        rows.write.parquet(path, partitionBy=by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df], _PARTITION_COLUMNS[materialized_df] = path, by
    _SCOPED_TABLES.get([]).append(materialized_df)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete a table created by :func:`materialize`; it must not be read again. No-op for other DataFrames."""
    if path := _MATERIALIZED_PATHS.pop(df, None):
        filesystem.remove_folder(df.sparkSession.sparkContext, path)


def release_partition(df: DataFrame, value: int) -> None:
    """Delete one partition of a table created by :func:`materialize`; subsequent reads must filter it out."""
    if df in _MATERIALIZED_PATHS and (partition_col := _PARTITION_COLUMNS[df]):
        filesystem.remove_folder(
            df.sparkSession.sparkContext,
            f"{_MATERIALIZED_PATHS[df]}/{partition_col}={value:d}",
        )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the ``with`` block."""
    scoped_tables: list[DataFrame] = []
    token = _SCOPED_TABLES.set(scoped_tables)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        for df in scoped_tables:
            release(df)


def detach_from_scope(df: DataFrame) -> DataFrame:
    """Exclude a table from the current :func:`scratch_scope` cleanup, retaining it until the application exits."""
    scoped_tables = _SCOPED_TABLES.get([])
    scoped_tables[:] = [scoped_df for scoped_df in scoped_tables if scoped_df is not df]
    return df


def materialize_with_metrics(
    rows: DataFrame, name: str, /, by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(key) for key, expr in metrics.items())),
        name,
        by,
    )
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` with its current partitioning and unpersist it on exit.

    Lineage is preserved, so partitions are recomputed if an executor is lost.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_application_folder(context: SparkContext, configured: str | None) -> str:
    base_dir = configured or context.getCheckpointDir()
    if not base_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    app_dir = f"{base_dir.rstrip('/')}/threadtone-{uuid.uuid4().hex}"
    filesystem.create_temporary_folder(context, app_dir)
    return app_dir
