"""Row numbers, running totals and lag within groups of any size.

A plain window sorts each group in a single task, so these operators use one only for groups known
to be small. The remaining rows are range-partitioned into slices by group and sort order, so a
large group spans many slices. Each slice is processed independently and then adjusted by the
carryover from the group's preceding slices. Only one group can cross each slice boundary, so there
are fewer carryover rows than slices, regardless of data size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from threadtone.functions.scoring import zero_if_null
from threadtone.operators.skew import SizedTable
from threadtone.scratch import materialize, materialize_with_metrics
from threadtone.session import get_max_group_rows

SortOrder = Sequence[Column | str]


def top_rows(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: int, name: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1."""
    # Up to this threshold, Spark applies the per-group limit in each task before the shuffle.
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = rows.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        numbered = with_row_number(rows, by, order, name)
    return numbered.filter(col(name) <= limit).withColumn(name, col(name).cast("int"))


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(rows, by, order, {name: lit(1)})


def slice_rows(rows: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, counting in order of a unique, non-null ``key``.

    Only the keys are sorted. The full rows are selected by a range filter on the scan.
    """
    positions = with_row_number(rows.select(key), [], [key], "position")
    selected_keys = positions.filter(
        col("position").between(offset + 1, offset + limit)
    )
    min_key, max_key = selected_keys.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(lit(min_key), lit(max_key)))


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``amounts``.

    If an upper bound on rows per group is known, passing it as ``max_group_size`` can avoid materializing and counting.
    """
    sliced, large = _split_large_groups(rows, by, order, max_group_size)
    window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = sliced.withColumns(
        {
            name: zero_if_null(F.sum(value).over(window))
            for name, value in amounts.items()
        }
    )
    if large is not None:
        preceding_slices = _slice_window(by).rowsBetween(Window.unboundedPreceding, -1)
        summaries = large.groupBy("_slice", *by).agg(
            *(F.sum(value).alias(name) for name, value in amounts.items())
        )
        carryover = struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in amounts)
        )
        totals = _with_slice_carryover(totals, by, summaries, carryover)
        totals = totals.withColumns(
            {name: col(name) + zero_if_null(f"_carry.{name}") for name in amounts}
        )
    return totals.drop("_slice", "_carry")


def with_previous_row(
    rows: DataFrame, by: Sequence[str], key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``, or null for the first row of a group.

    Rows are ordered by ascending ``key``, which must not be null.
    """
    sliced, large = _split_large_groups(rows, by, [key])
    values = struct(*columns)
    lagged = sliced.withColumn(
        "previous", lag(values).over(Window.partitionBy("_slice", *by).orderBy(key))
    )
    if large is not None:
        summaries = large.groupBy("_slice", *by).agg(max_by(values, key).alias("last"))
        lagged = _with_slice_carryover(
            lagged, by, summaries, lag("last").over(_slice_window(by))
        )
        lagged = lagged.withColumn("previous", coalesce("previous", "_carry"))
    return lagged.drop("_slice", "_carry")


def _split_large_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    max_group_size: float = math.inf,
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows with a ``_slice`` id (0 for small groups), and the rows of large groups, if any."""
    limit = get_max_group_rows(rows.sparkSession)
    if max_group_size <= limit:
        return rows.withColumn("_slice", lit(0)), None
    materialized, metrics = materialize_with_metrics(rows, "unordered", rows=count("*"))
    unsplit = materialized.withColumn("_slice", lit(0))
    if metrics["rows"] <= limit:
        return unsplit, None
    keyed = unsplit.withColumn("_group", struct("_slice", *by))
    group_sizes = keyed.groupBy("_group").agg(count("*").alias("_n"))
    large_groups = SizedTable.of(group_sizes.filter(col("_n") > limit), "large-groups")
    if not large_groups.count:
        return unsplit, None
    joined = large_groups.joined_to(
        keyed, ["_group"], struct(*materialized.columns), "left"
    )
    small, large = (
        joined.filter(predicate).select(*unsplit.columns)
        for predicate in ("_n IS NULL", "_n IS NOT NULL")
    )
    # Range boundaries are sampled and vary between evaluations, so materialize the slices.
    large = materialize(
        large.repartitionByRange(*by, *order).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    return small.union(large), large


def _slice_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("_slice")


def _with_slice_carryover(
    rows: DataFrame, by: Sequence[str], summaries: DataFrame, carryover: Column
) -> DataFrame:
    """Add ``_carry`` by evaluating ``carryover`` over the per-slice ``summaries``; null in a group's first slice."""
    slice_key = struct("_slice", *by)
    has_previous = lag("_slice").over(_slice_window(by)).isNotNull()
    carryovers = summaries.select(
        slice_key.alias("_place"), when(has_previous, carryover).alias("_carry")
    ).dropna()
    return rows.join(broadcast(carryovers), slice_key == col("_place"), "left").drop(
        "_place"
    )
