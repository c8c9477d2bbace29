"""Resolve location strings, such as command-line arguments, to tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from threadtone.schemas import TableSchema
from threadtone.sources.jdbc import Database, JdbcTable
from threadtone.sources.tables import CatalogTable, ParquetFiles, Table
from threadtone.sources.versioned import VersionedTable

LOCATION_FORMATS = """tables are named as:
  catalog:NAME               a table in Spark's catalog
  jdbc:URL#TABLE[#COLUMN]    a database table, read in parallel ranges of COLUMN
  PATH.parquet               plain Parquet, which is read or added to but never replaced
  PATH                       a versioned table, whose changes survive a stop"""


def open_table(
    spark: SparkSession,
    location: str,
    schema: TableSchema | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> Table:
    """Open the table at ``location`` (see ``LOCATION_FORMATS``). Without a schema, any path is plain Parquet."""
    if location.startswith("catalog:"):
        return CatalogTable(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        url, *table_args = location.split("#")
        if len(table_args) not in (1, 2):
            raise ValueError(
                "Name a database table as jdbc:URL#TABLE or jdbc:URL#TABLE#COLUMN."
            )
        return JdbcTable(spark, open_database(url, jdbc_options or {}), *table_args)
    if schema is None or location.rstrip("/").endswith(".parquet"):
        return ParquetFiles(spark, location)
    return VersionedTable(spark, location, schema)


def open_database(url: str, jdbc_options: Mapping[str, str]) -> Database:
    return Database(
        url, jdbc_options, int(jdbc_options.get("numPartitions", Database.connections))
    )
