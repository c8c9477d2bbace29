"""Streaming file sources, and replay of stored tables for backfills."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from threadtone.scratch import scratch_path
from threadtone.sources.files import (
    JSON_LINE_BREAK,
    to_file_lines,
    build_text_schema,
    unpack_files,
)

# Limits the micro-batch size, and thus how many rows of a hot key one stateful task processes at a time.
FILES_PER_BATCH = 1_000

_MIN_ROWS_PER_TASK = 10_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


def read_json_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a directory of JSON Lines files as a stream of ``file_name`` and unparsed ``line``."""
    reader = _create_stream_reader(
        spark, build_text_schema(spark, path), files_per_batch
    )
    return to_file_lines(reader.text(path, lineSep=JSON_LINE_BREAK), path)


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay ``df`` as a stream of about ``num_batches`` micro-batches, or more if they would be too large."""
    spark = df.sparkSession
    staging_dir = scratch_path(spark, "arrivals")
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_core = max(
        math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_TASK,
    )
    df.write.option("maxRecordsPerFile", min(rows_per_batch, rows_per_core)).parquet(
        staging_dir
    )
    return read_parquet_stream(
        spark,
        staging_dir,
        df.schema,
        _compute_files_per_batch(spark, staging_dir, num_batches),
    )


def replay_json_lines(lines: DataFrame, num_batches: int = 3) -> DataFrame:
    """Reconstruct the source files from a table of lines and replay them like :func:`replay_as_stream`."""
    spark = lines.sparkSession
    staging_dir = scratch_path(spark, "arrivals")
    unpack_files(lines, staging_dir)
    return read_json_lines_stream(
        spark, staging_dir, _compute_files_per_batch(spark, staging_dir, num_batches)
    )


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _compute_files_per_batch(spark: SparkSession, path: str, num_batches: int) -> int:
    num_files = spark.read.format("binaryFile").load(path).count()
    return min(max(math.ceil(num_files / num_batches), 1), FILES_PER_BATCH)
