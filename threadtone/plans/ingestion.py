"""Load tables from dumps, exports and columns of other tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadtone.analytics.authorship import build_comment_versions
from threadtone.functions.text import bracketed, get_comma_field
from threadtone.operators.comments import get_latest_fetches
from threadtone.operators.lexicon import build_weight_lookup
from threadtone.schemas import COMMENTS, THREADS
from threadtone.sources.files import read_csv, read_json_lines, read_lines, write_lines
from threadtone.sources.tables import ReplaceableTable, Table
from threadtone.sources.versioned import VersionedTable


def ingest_dumps(
    spark: SparkSession,
    thread_dump: str,
    comment_dump: str,
    threads: Table,
    comments: Table,
) -> None:
    """Append JSON Lines dumps of threads and comment fetches to their tables, keeping all columns."""
    threads.append(read_json_lines(spark, thread_dump, THREADS))
    comments.append(read_json_lines(spark, comment_dump, COMMENTS))


def merge_fetches(fetches: DataFrame, comments: VersionedTable) -> None:
    """Upsert a batch of fetches into the current comments table. Only a newer fetch replaces an existing row."""
    existing = comments.read().selectExpr("comment_id", "retrieved_utc AS known_utc")
    joined = get_latest_fetches(fetches).join(existing, "comment_id", "left")
    comments.upsert(joined.filter("known_utc IS NULL OR retrieved_utc > known_utc"))


def store_comment_history(
    fetches: DataFrame, lexicon: DataFrame, target: ReplaceableTable
) -> None:
    """Overwrite ``target`` with every version of each comment's text and its sentiment."""
    target.replace(build_comment_versions(fetches, build_weight_lookup(lexicon)))


def import_csv(
    spark: SparkSession,
    path: str,
    target: Table,
    columns_if_empty: Sequence[str] = (),
    line_break: str | None = None,
) -> None:
    """Import CSV files into a new table of string columns, taking column names from the header."""
    target.create(read_csv(spark, path, columns_if_empty, line_break))


def filter_lines(
    spark: SparkSession,
    path: str,
    output: str,
    field: int = 6,
    length: int = 1,
    line_break: str | None = None,
) -> None:
    """Write the lines whose comma-separated field at 0-based index ``field`` has exactly ``length`` characters."""
    lines = read_lines(spark, path, line_break).select("line")
    write_lines(
        lines.filter(F.length(get_comma_field("line", field)) == length), output
    )


def copy_column(
    rows: DataFrame, column: str, target: Table, export: Table | None = None
) -> None:
    """Create ``target`` with ``column`` as bracketed text in ``scores``; optionally copy it to a new ``export`` table."""
    target.create(rows.select(bracketed(col(column)).alias("scores")))
    if export is not None:
        export.create(target.read())
