"""Table protocols and their Parquet and Spark catalog implementations."""

from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession


class Table(Protocol):
    """A table that supports reads and appends."""

    def read(self) -> DataFrame: ...

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, failing if it already exists."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""


@runtime_checkable
class ReplaceableTable(Table, Protocol):
    """A table that can also be overwritten or truncated."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def truncate(self) -> None:
        """Delete all rows, preserving the table and its schema."""


@dataclass(frozen=True)
class ParquetFiles:
    """A plain Parquet file or directory, for interoperability with other tools."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def create(self, df: DataFrame) -> None:
        df.write.parquet(self.path, mode="errorifexists")

    def append(self, df: DataFrame) -> None:
        df.write.parquet(self.path, mode="append")


@dataclass(frozen=True)
class CatalogTable:
    """A named table in the session's catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="errorifexists")

    def append(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="append")

    def replace(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="overwrite")

    def truncate(self) -> None:
        self.spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": self.name})
