"""Helpers that mitigate data skew by spreading hot keys across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from threadtone.scratch import materialize_with_metrics
from threadtone.session import get_broadcast_bytes, get_max_group_rows, get_task_rows

_BROADCAST_ROW_BYTES = 64
_SALT_COLUMNS = ("_left_part", "_right_part")


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and whether it fits the broadcast budget."""

    rows: DataFrame
    count: int
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Self:
        # A broadcast stores each key twice: as the hash key and in its row.
        row_bytes = (
            2 * octet_length(struct(*df.columns).cast("string")) + _BROADCAST_ROW_BYTES
        )
        materialized, metrics = materialize_with_metrics(
            df, name, rows=F.count("*"), size=F.sum(row_bytes)
        )
        return cls(
            materialized,
            metrics["rows"],
            (metrics["size"] or 0) <= get_broadcast_bytes(df.sparkSession),
        )

    def join_side(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they fit the budget."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def joined_to(
        self, df: DataFrame, keys: Sequence[str], spread_by: Column, how: str
    ) -> DataFrame:
        """Join ``df`` to this table, which must be unique on ``keys``. See :func:`join_lookup`."""
        if self.fits_broadcast:
            return df.join(broadcast(self.rows), list(keys), how)
        salt_col = unique_column_name(df, "salt")
        salted = df.withColumn(
            salt_col, pmod(xxhash64(spread_by), lit(_get_shuffle_partitions(df)))
        )
        replicated = (
            salted.select(*keys, salt_col).distinct().join(self.rows, list(keys))
        )
        return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def enable_skew_split(df: DataFrame, *keys: str) -> DataFrame:
    """Let adaptive query execution (AQE) split hot keys in a join adjacent to an aggregation on the same ``keys``.

    Call this between the two, whichever comes first. Spark otherwise shares one shuffle between them,
    which prevents skew splitting. Wrapping the keys in an identity expression forces separate shuffles.
    Broadcast joins are not affected.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``lookup`` table with unique keys.

    The lookup is materialized, and broadcast if it fits the budget. Otherwise ``df`` is salted by
    its ``spread_by`` column, and each lookup row is replicated only for the salts that occur with its key.
    """
    return SizedTable.of(lookup, "lookup").joined_to(df, [key], col(spread_by), how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key. Each side is scanned twice.

    AQE detects skew from input bytes, so it misses keys whose few rows fan out into a huge output.
    This join first counts rows per key on both sides. Where the product is large, each side is
    salted into buckets, and every pair of left and right buckets is joined in its own task.
    Pass ``right_counts``, the right side's ``count`` per key, to skip the first scan of that side.
    """
    limit = get_max_group_rows(left.sparkSession)
    num_partitions = _get_shuffle_partitions(left)
    count_source, right_rows = (
        (right, lit(1)) if right_counts is None else (right_counts, col("count"))
    )
    sides = [
        left.select(*keys, lit(1).alias("_left_rows"), lit(0).alias("_right_rows")),
        count_source.select(
            *keys, lit(0).alias("_left_rows"), right_rows.alias("_right_rows")
        ),
    ]
    counts = [F.sum(name).cast("double") for name in ("_left_rows", "_right_rows")]
    buckets = array(
        *(
            least(ceil(count / math.sqrt(limit)), lit(num_partitions))
            for count in counts
        )
    )
    sizes = (
        DataFrame.union(*sides)
        .groupBy(*keys)
        .agg(when(counts[0] * counts[1] > limit, buckets).alias("_parts"))
    )
    hot_keys = SizedTable.of(sizes.dropna(), "large-keys")
    if not hot_keys.count:
        return left.join(right, list(keys))
    # The salted key must have exactly the same type on both sides, or Spark adds a cast and another shuffle.
    key_type = left.select(
        *keys, *(lit(0).cast("bigint").alias(name) for name in _SALT_COLUMNS)
    ).schema.simpleString()

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        row_hash = xxhash64(*df.columns)
        own_buckets, other_buckets = (
            coalesce(get("_parts", i), lit(1)) for i in (side, 1 - side)
        )
        return (
            hot_keys.joined_to(
                df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)),
                keys,
                row_hash,
                "left",
            )
            .withColumn(_SALT_COLUMNS[side], pmod(row_hash, own_buckets))
            .withColumn(
                _SALT_COLUMNS[1 - side], explode(sequence(lit(0), other_buckets - 1))
            )
            .select(
                struct(*keys, *_SALT_COLUMNS).cast(key_type).alias("_tile"),
                *df.drop(*keys).columns,
            )
            # An explicit partition count stops AQE from coalescing partitions because of their small input size.
            .repartition(num_partitions, "_tile")
        )

    return (
        add_salt(left, 0)
        .join(add_salt(right, 1), "_tile")
        .select(*(f"_tile.{key}" for key in keys), "*")
        .drop("_tile")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    A row with n copies is first exploded into about sqrt(n) chunks, which are rebalanced across the
    cluster. Even with billions of copies, the arrays stay short and many tasks share the work.
    """
    chunk_size = ceil(sqrt(count_col))
    last_index = col(count_col) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "_first", explode(sequence(lit(0), last_index, chunk_size))
    )
    indices = sequence("_first", least(col("_first") + chunk_size - 1, last_index))
    return (
        chunks.hint("rebalance")
        .withColumn(index_col, explode(indices))
        .drop("_first", count_col)
    )


def repartition_for_explode(materialized: DataFrame, exploded_count: int) -> DataFrame:
    """Evenly repartition a materialized DataFrame, scaling the partition count with its row count after exploding.

    Spark sizes tasks by compressed bytes, a poor predictor of key cardinality when aggregating the
    exploded rows. Rows are partitioned by their position in the files, so duplicates are spread out too.
    """
    spark = materialized.sparkSession
    num_partitions = max(
        math.ceil(exploded_count / get_task_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return materialized.repartition(num_partitions, monotonically_increasing_id())


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
