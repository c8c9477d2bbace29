"""A directory of input tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadtone import schemas

TABLE_SCHEMAS = {
    "review_lines": schemas.LINES,
    "reviews": schemas.REVIEWS,
    "training_texts": schemas.TRAINING_TEXTS,
    "requests": schemas.REQUESTS,
    "threads": schemas.THREADS,
    "raw_comments": schemas.COMMENTS,
    "thread_trees": schemas.THREAD_TREES,
    "jobs": schemas.JOBS,
    "messages": schemas.MESSAGES,
    "status_updates": schemas.STATUS_UPDATES,
    "job_results": schemas.JOB_RESULTS,
    "csv_lines": schemas.LINES,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to a data directory: ``data["jobs"]`` reads that table with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name].ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )
