"""Load review files into the review table."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, when

from threadtone.operators.ordering import with_row_number
from threadtone.operators.reviews import (
    to_rejected_lines,
    to_reviews,
    clean_reviews,
    has_valid_text,
    is_malformed,
    parse_review_lines,
)
from threadtone.scratch import materialize, materialize_with_metrics
from threadtone.sources.files import JSON_LINE_BREAK, read_lines
from threadtone.sources.tables import ReplaceableTable, Table
from threadtone.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

LINES_PER_BATCH = 100_000

_MAX_LOGGED_FILES = 20
_BATCH_KEY = ["file_name", "batch"]


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse the JSON Lines files under ``path`` and materialize the result for reuse across outputs.

    The raw ``line`` is retained only for rows with a non-null ``fault``.
    """
    parsed = parse_review_lines(read_lines(spark, path, JSON_LINE_BREAK))
    return materialize(
        parsed.withColumn("line", when(col("fault").isNotNull(), col("line"))),
        "reviews",
    )


def load_reviews(spark: SparkSession, path: str, target: Table, failures: Table) -> int:
    """Append reviews with valid text, rejecting any file that contains a malformed line.

    Record each rejected file in ``failures`` and return the number of rejected files.
    """
    parsed = read_review_files(spark, path)
    malformed_by_file = parsed.filter(is_malformed()).groupBy("file_name")
    rejected_files, metrics = materialize_with_metrics(
        malformed_by_file.agg(
            count("*").alias("malformed_lines"), F.min("line").alias("example")
        ),
        "failed",
        files=count("*"),
    )
    failures.append(rejected_files)
    target.append(
        to_reviews(clean_reviews(parsed).join(rejected_files, "file_name", "left_anti"))
    )
    if metrics["files"]:
        file_names = ", ".join(
            row.file_name
            for row in rejected_files.select("file_name")
            .sort("file_name")
            .head(_MAX_LOGGED_FILES)
        )
        logger.warning(
            "Refused %d review file(s) with malformed lines, starting with: %s",
            metrics["files"],
            file_names,
        )
    return metrics["files"]


def load_tagged_reviews(
    spark: SparkSession,
    path: str,
    target: Table,
    quarantine: Table,
    source: str | None = None,
) -> None:
    """Append records that have a rating and text, tagged with their source, and quarantine the rest."""
    parsed = read_review_files(spark, path)
    target.append(to_reviews(parsed.filter(col("fault").isNull()), source))
    quarantine.append(to_rejected_lines(parsed.filter(col("fault").isNotNull())))


def reload_reviews(reviews: DataFrame, target: ReplaceableTable) -> None:
    """Truncate the table and reload it with the reviews that have valid text."""
    # Materialize before truncating: the input may read from the target, and a failed read must not cause data loss.
    valid_reviews = materialize(clean_reviews(reviews), "reviews")
    target.truncate()
    target.append(valid_reviews)


def load_in_batches(
    lines: DataFrame,
    target: VersionedTable,
    ledger: VersionedTable,
    lines_per_batch: int = LINES_PER_BATCH,
    batches_per_commit: int = 10_000,
) -> None:
    """Load each file in numbered batches of lines, skipping batches that ``ledger`` records as complete.

    Batches are loaded in parallel and committed in groups, first to ``target`` and then to the ledger.
    If a run fails between the two writes, the next run finds those batches in the target and only
    updates the ledger. Files are identified by name and must not change once loading has started.
    """
    numbered = with_row_number(
        lines.select("file_name", "line_id"), ["file_name"], ["line_id"], "line_no"
    )
    batched = numbered.withColumn(
        "batch", expr(f"(line_no - 1) DIV {lines_per_batch:d}")
    )
    is_batch_start = (col("line_no") - 1) % lines_per_batch == 0
    pending, metrics = materialize_with_metrics(
        batched.join(ledger.read(), _BATCH_KEY, "left_anti"),
        "pending",
        batches=count_if(is_batch_start),
    )
    num_commits = math.ceil(metrics["batches"] / batches_per_commit)
    if not num_commits:
        return

    parsed = parse_review_lines(pending.join(lines, ["file_name", "line_id"])).drop(
        "line"
    )
    staged = materialize(
        parsed.withColumn("commit", pmod(F.hash(*_BATCH_KEY), lit(num_commits))),
        "staged",
        by="commit",
    )
    loaded_batches = (
        target.read().selectExpr("review_source AS file_name", "batch").distinct()
    )
    unrecorded_batches = materialize(
        loaded_batches.join(ledger.read(), _BATCH_KEY, "left_anti"), "unrecorded"
    )
    for commit_index in range(num_commits):
        commit_rows = staged.filter(col("commit") == commit_index)
        reviews = clean_reviews(commit_rows).join(
            unrecorded_batches, _BATCH_KEY, "left_anti"
        )
        target.append(reviews.withColumnRenamed("file_name", "review_source"))
        ledger.append(_summarize_batches(commit_rows))


def _summarize_batches(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy(*_BATCH_KEY).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        count("*").alias("lines"),
        count_if(has_valid_text()).alias("loaded"),
    )
