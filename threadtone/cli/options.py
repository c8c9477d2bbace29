"""Command-line option types and their conversion to job arguments."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators.search import PERIODS, SearchSettings
from threadtone.plans.database_store import DatabaseStore
from threadtone.plans.job_store import JobStore
from threadtone.schemas import TableSchema
from threadtone.sources.files import read_numbered_lines
from threadtone.sources.locations import open_database, open_table
from threadtone.sources.tables import ReplaceableTable, Table
from threadtone.sources.versioned import VersionedTable
from threadtone.streaming.inputs import read_json_lines_stream, read_parquet_stream
from threadtone.streaming.runner import StreamRun


class UsageError(ValueError):
    """Raised when an option value is invalid for the command."""


@dataclass(frozen=True)
class Context:
    """The Spark session and global settings for a command."""

    spark: SparkSession
    jdbc_options: Mapping[str, str]
    interval: str | None
    memory: str | None
    period: str
    order: str

    def search(self, as_of: float) -> SearchSettings:
        return SearchSettings(as_of, PERIODS[self.period], order=self.order)

    def database_store(self, url: str) -> DatabaseStore:
        return DatabaseStore.open(self.spark, open_database(url, self.jdbc_options))

    def table(self, location: str, schema: TableSchema | None) -> Table:
        return open_table(self.spark, location, schema, self.jdbc_options)


@dataclass(frozen=True)
class Option:
    """A command-line option definition.

    ``parse`` validates the raw value before Spark starts; ``open`` converts the parsed value to the
    job argument. An option without a ``metavar`` is a boolean flag and takes no value.
    """

    metavar: str | None
    help: str
    parse: Callable[[str], Any] = str
    open: Callable[[Context, Any], Any] = lambda _, value: value
    flag: str | None = None


def rows(schema: TableSchema | None) -> Option:
    def read(context: Context, location: str) -> DataFrame:
        source = context.table(location, schema)
        if isinstance(source, VersionedTable) and not source.exists():
            raise UsageError(f"There is no table at {location}.")
        return source.read()

    return Option("TABLE", "table to read", open=read)


def external_table_option(schema: TableSchema) -> Option:
    """Build an option for an input table that may come from another system with different column names."""

    def read(context: Context, location: str) -> DataFrame:
        return schema.by_name_or_position(rows(schema).open(context, location))

    return Option(
        "TABLE",
        f"table of {', '.join(schema.columns)}, by these names or in this order",
        open=read,
    )


def table(schema: TableSchema | None) -> Option:
    return Option(
        "TABLE",
        "table to write to",
        open=lambda context, location: context.table(location, schema),
    )


def overwrite_table_option(schema: TableSchema) -> Option:
    def open_replaceable(context: Context, location: str) -> ReplaceableTable:
        target = context.table(location, schema)
        if not isinstance(target, ReplaceableTable):
            raise UsageError(f"{location} is plain Parquet, which is never replaced.")
        return target

    return Option("TABLE", "table whose rows are replaced", open=open_replaceable)


def versioned(schema: TableSchema) -> Option:
    return Option(
        "PATH",
        "versioned table",
        open=lambda context, path: VersionedTable(context.spark, path, schema),
    )


def stream_source_option(schema: TableSchema) -> Option:
    def read_stream(context: Context, folder: str) -> DataFrame:
        return read_parquet_stream(context.spark, folder, schema.ddl)

    return Option("FOLDER", "folder in which Parquet files arrive", open=read_stream)


def epoch_seconds(time: str) -> float:
    """Parse an ISO 8601 timestamp to epoch seconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(time)
    return (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).timestamp()


def text(help_text: str) -> Option:
    return Option("TEXT", help_text)


def number_option(help_text: str) -> Option:
    return Option("NUMBER", help_text, parse=float)


def count(help_text: str) -> Option:
    return Option("N", help_text, parse=int)


def flag_option(help_text: str) -> Option:
    return Option(None, help_text)


INPUT_PATH = Option("PATH", "file or folder to read")
OUTPUT_FOLDER = Option("FOLDER", "new folder to write")
TIME = Option("TIME", "time such as 2024-01-01T00:00", parse=epoch_seconds)
SEARCH_TIME = Option(
    "TIME", "time of the search", epoch_seconds, Context.search, flag="as_of"
)
STORE = Option(
    "FOLDER",
    "job store",
    open=lambda context, folder: JobStore.at(context.spark, folder),
)
DATABASE = Option(
    "URL",
    "JDBC URL of the database that holds the jobs",
    open=Context.database_store,
    flag="database",
)
NUMBERED_LINES = Option(
    "PATH",
    "JSON Lines files to read",
    open=lambda context, path: read_numbered_lines(context.spark, path),
)
JSON_LINES_STREAM = Option(
    "FOLDER",
    "folder in which JSON Lines files arrive",
    open=lambda context, folder: read_json_lines_stream(context.spark, folder),
)
STREAM_CHECKPOINT = Option(
    "FOLDER",
    "where the stream keeps its progress",
    open=lambda context, folder: StreamRun(folder, context.interval, context.memory),
    flag="checkpoint",
)
