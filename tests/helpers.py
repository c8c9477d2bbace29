"""Test helpers for building inputs, collecting results and simulating job failures."""

import math
import string
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.operators.lexicon import build_weight_lookup
from threadtone.schemas import LEXICON
from threadtone.session import BROADCAST_SETTING, GROUP_ROWS_SETTING
from threadtone.sources import filesystem
from threadtone.sources.dataset import TABLE_SCHEMAS

# Exercise large-data code paths on small inputs: no automatic broadcast joins, many partitions, a sharded lexicon.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_SETTING: "500",
    GROUP_ROWS_SETTING: "1",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(spark, table_schema, records):
    """Create a DataFrame with a table schema or DDL string, from tuples or from dicts that may omit columns."""
    schema = StructType.fromDDL(getattr(table_schema, "ddl", table_schema))
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def create_weights_df(spark, **weights):
    """Build a weight lookup from ``word=weight`` keyword arguments."""
    counts = [
        (word, max(weight, 0) + 1, max(-weight, 0) + 1)
        for word, weight in weights.items()
    ]
    return build_weight_lookup(create_df(spark, LEXICON, counts))


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted so that the order does not depend on partitioning."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def sort_rows(records):
    def sort_key(record):
        values = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in record
        )
        return [
            (0, 0) if value is None else (2, 0) if value != value else (1, value)
            for value in values
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def reference_tokenize(text):
    """Split a text into words in pure Python, as a reference for the Spark tokenizer."""
    if text is None:
        return []
    normalized = "".join(
        char for char in text if char == "." or char not in string.punctuation
    ).lower()
    tokens = normalized.split(" ")
    while normalized and tokens and not tokens[-1]:
        tokens.pop()
    return [token for token in tokens if token not in ("the", "was", "i", "a", "is")]


def build_reference_lexicon(examples):
    counts = Counter(
        (word, label)
        for text, label in examples
        if label in (0, 1)
        for word in reference_tokenize(text)
    )
    return sorted({(word, counts[word, 1], counts[word, 0]) for word, _ in counts})


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopped_after(commits, *, leaving_files=True):
    """Inject a crash after ``commits`` commits to versioned tables and assert that the enclosed job fails.

    With ``leaving_files``, the crash occurs just before the next commit, after its data files have been written.
    """
    original_claim, commit_count = filesystem.claim, 0

    def claim_or_crash(*args):
        nonlocal commit_count
        if commit_count < commits:
            claimed = original_claim(*args)
            commit_count += 1
            if commit_count < commits or leaving_files:
                return claimed
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(filesystem, "claim", claim_or_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_writes():
    """Capture the optimized plan of every Parquet write in the enclosed job."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
