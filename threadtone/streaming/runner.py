"""Run streaming queries that commit each micro-batch to a table exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from threadtone.operators.skew import enable_skew_split
from threadtone.scratch import cached, scratch_scope
from threadtone.session import temporary_setting
from threadtone.sources.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state settings for a streaming query.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped; without one, it
    processes the available input and terminates.

    By default, deduplication state is retained indefinitely, which keeps results exact. ``memory`` sets
    a retention period, such as "30 days", that bounds the state: duplicates that arrive further apart
    are no longer detected. ``state_partitions`` defaults to the session's shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    memory: str | None = None
    state_partitions: int | None = None

    def distinct(self, df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Deduplicate the stream, keeping the first row for each key."""
        df = df.mapInArrow(
            lambda batches: _deduplicate_within_partition(batches, key_cols), df.schema
        )
        if self.memory is None:
            deduped_df = df.dropDuplicates(key_cols)
        else:
            # The watermark uses processing time, so no row is dropped as late.
            watermarked_df = df.withColumn(
                "_arrived", current_timestamp()
            ).withWatermark("_arrived", self.memory)
            deduped_df = watermarked_df.dropDuplicatesWithinWatermark(key_cols).drop(
                "_arrived"
            )
        # Spark misses the cache when a plan reads a batch twice and the batch retains its output partitioning.
        return enable_skew_split(deduped_df, *key_cols)

    def start(
        self,
        df: DataFrame,
        target: VersionedTable,
        write_batch: BatchWriter,
        mode: str = "append",
        keep: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its tag, unless ``target`` has the tag.

        Spark retries an interrupted batch on restart, so ``write_batch`` must tag all its commits and
        commit to ``target`` last. Its scratch tables are deleted after each batch so that a
        long-running query does not fill the shared scratch directory.

        Streaming state advances only if the batch is fully computed, which no sink guarantees, so the
        batch is computed and cached first. Only stateless queries may set ``keep`` to False.
        """

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it survives restarts and moving the directory.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            tag = f"{query_id}-{batch_id}"
            with scratch_scope(), cached(batch_df) if keep else nullcontext():
                if not target.has(tag):
                    # Spark disables AQE for stateful queries, but skewed joins need it.
                    with temporary_setting(
                        batch_df.sparkSession, "spark.sql.adaptive.enabled", True
                    ):
                        write_batch(batch_df, tag)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        with temporary_setting(
            df.sparkSession, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return writer.foreachBatch(write_batch_once).trigger(**trigger).start()


def add_stored_totals(
    increments: DataFrame, table: VersionedTable, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the existing ``sum_cols`` totals in ``table`` to ``increments`` by key; two nulls sum to null.

    If the increments are cached, Spark knows their size and can look up existing rows without a shuffle.
    """
    key_cols = list(table.layout.key)
    existing_df = table.read().join(increments, key_cols, "left_semi")
    combined_df = increments.select(*key_cols, *sum_cols).union(
        existing_df.select(*key_cols, *sum_cols)
    )
    return combined_df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch], key_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which in a stream sends all rows of a key to one task."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(key_cols)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        yield batch.take(first_indices.combine_chunks())
