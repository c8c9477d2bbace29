"""Settings and scratch table helpers shared across queries."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from threadtone.operators.lexicon import train_lexicon, build_weight_lookup
from threadtone.operators.lookup import WordLookup
from threadtone.operators.search import SearchSettings
from threadtone.plans.job_store import JobStore
from threadtone.plans.training import train
from threadtone.schemas import LEXICON, TableSchema
from threadtone.scratch import scratch_path
from threadtone.sources.dataset import Dataset
from threadtone.sources.tables import CatalogTable, ParquetFiles
from threadtone.sources.versioned import VersionedTable

# Fixed reference timestamp that the queries use for searches and job creation.
AS_OF = datetime(2024, 1, 1, tzinfo=UTC).timestamp()
SEARCH_SETTINGS = SearchSettings(AS_OF)


def train_weights(dataset: Dataset) -> WordLookup:
    return build_weight_lookup(train_lexicon(dataset["training_texts"]))


def materialize_lexicon(dataset: Dataset) -> DataFrame:
    table = create_scratch_table(dataset.spark, "lexicon", LEXICON)
    train(dataset["training_texts"], table)
    return table.read()


def create_scratch_table(
    spark: SparkSession, name: str, schema: TableSchema
) -> VersionedTable:
    return VersionedTable(spark, scratch_path(spark, name), schema)


def create_scratch_parquet(spark: SparkSession, name: str) -> ParquetFiles:
    return ParquetFiles(spark, scratch_path(spark, name))


def create_scratch_job_store(spark: SparkSession) -> JobStore:
    return JobStore.at(spark, scratch_path(spark, "job-store"))


def create_scratch_catalog_table(spark: SparkSession, name: str) -> CatalogTable:
    """Return a catalog table in a new, uniquely named database to avoid name collisions."""
    database = f"threadtone_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, 'database')}'"
    )
    return CatalogTable(spark, f"{database}.{name}")


def most_frequent_value(df: DataFrame, column: Column) -> str:
    """Return the mode of ``column`` (the smallest value on ties), or an empty string if ``df`` is empty."""
    top_row = (
        df.groupBy(column.alias("value"))
        .count()
        .orderBy(desc("count"), "value")
        .first()
    )
    return top_row["value"] if top_row else ""
