"""Schemas of the tables that the jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and SQL types, plus the key columns used for upserts."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this schema's columns from ``df`` in order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def by_name_or_position(self, df: DataFrame) -> DataFrame:
        """Conform an external table to this schema by column name, or by position if any name is missing."""
        if self.columns.keys() <= {name.lower() for name in df.columns}:
            return self.conform(df)
        if len(df.columns) < len(self.columns):
            raise ValueError(
                f"The columns {df.columns} are too few to stand for {list(self.columns)}."
            )
        extra_cols = (
            f"_{index}" for index in range(len(self.columns), len(df.columns))
        )
        return self.conform(df.toDF(*self.columns, *extra_cols))

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)


# Reviews, training data and lexicons.

LINES = TableSchema({"line_id": "bigint", "file_name": "string", "line": "string"})
REJECTED_LINES = TableSchema(
    {"file_name": "string", "reason": "string", "line": "string"}
)
FAILED_FILES = TableSchema(
    {"file_name": "string", "malformed_lines": "bigint", "example": "string"}
)
REVIEWS = TableSchema(
    {
        "review_id": "bigint",
        "overall": "double",
        "review_text": "string",
        "review_source": "string",
    }
)
LOADED_REVIEWS = TableSchema(
    {"overall": "double", "review_text": "string", "review_source": "string"}
)
BATCHED_REVIEWS = TableSchema({**LOADED_REVIEWS.columns, "batch": "bigint"})
LOAD_LEDGER = TableSchema(
    {
        "file_name": "string",
        "batch": "bigint",
        "first_line_id": "bigint",
        "last_line_id": "bigint",
        "lines": "bigint",
        "loaded": "bigint",
    }
)
LABELLED_TEXTS = TableSchema({"text": "string", "label": "int"})
TRAINING_TEXTS = TableSchema({"text_id": "bigint", **LABELLED_TEXTS.columns})
LEXICON = TableSchema(
    {"word": "string", "pos_count": "bigint", "neg_count": "bigint"}, key=("word",)
)
PAIR_LEXICON = TableSchema(
    {
        "first_word": "string",
        "second_word": "string",
        "pos_count": "bigint",
        "neg_count": "bigint",
        "reverses": "boolean",
    }
)

# Threads and comments.

VOTE_COLUMNS = {
    "total_awards_received": "int",
    "ups": "int",
    "downs": "int",
    "score": "int",
    "gilded": "int",
}
COMMENT_CONTENT = {
    "author": "string",
    "body": "string",
    "score": "int",
    "ups": "int",
    "downs": "int",
    "gilded": "int",
    "total_awards_received": "int",
    "created_utc": "double",
    "permalink": "string",
    "subreddit_name_prefixed": "string",
}


def reply_tree_type(max_depth: int) -> str:
    """Return the SQL type of a comment array with nested ``replies``, ``max_depth`` levels deep in total."""
    fields = {"comment_id": "string", **COMMENT_CONTENT}
    if max_depth > 1:
        fields["replies"] = reply_tree_type(max_depth - 1)
    return f"array<struct<{TableSchema(fields).ddl}>>"


THREADS = TableSchema(
    {
        "thread_id": "string",
        "subreddit": "string",
        "title": "string",
        "created_utc": "double",
    }
)
THREAD_TREES = TableSchema({"thread_id": "string", "comments": reply_tree_type(5)})
COMMENTS = TableSchema(
    {
        "comment_id": "string",
        "thread_id": "string",
        "parent_id": "string",
        "depth": "int",
        **COMMENT_CONTENT,
        "retrieved_utc": "bigint",
    },
    key=("comment_id",),
)
COMMENT_VERSIONS = TableSchema(
    {
        "comment_id": "string",
        "version": "bigint",
        "valid_from": "bigint",
        "valid_to": "bigint",
        "change": "string",
        "body": "string",
        "sentiment": "bigint",
        "shift": "bigint",
    }
)

# Jobs, messages and verdicts.

REQUESTS = TableSchema(
    {"id": "bigint", "subreddit": "string", "topic": "string", "min_messages": "int"}
)
REFUSED_REQUESTS = TableSchema({**REQUESTS.columns, "outcome": "string"}, key=("id",))
JOBS = TableSchema(
    {
        "id": "bigint",
        "guid": "string",
        "created_datetime": "timestamp",
        "ended_datetime": "timestamp",
        "job_status": "string",
        "subreddit": "string",
        "topic": "string",
        "min_messages": "int",
    },
    key=("id",),
)
UPDATED_JOBS = TableSchema({**JOBS.columns, "last_seq": "bigint"}, JOBS.key)
TRACKED_JOBS = TableSchema(
    {**UPDATED_JOBS.columns, "collection_id": "string", "messages": "bigint"}, JOBS.key
)
JOB_IDS = TableSchema({"id": "bigint"}, JOBS.key)
STATUS_UPDATES = TableSchema(
    {"guid": "string", "status": "string", "seq": "bigint", "updated_at": "timestamp"}
)
MESSAGE_CONTENT = {
    **VOTE_COLUMNS,
    "created": "timestamp",
    "body": "string",
    "permalink": "string",
    "subreddit_name_prefixed": "string",
}
MESSAGES = TableSchema({"job_guid": "string", **MESSAGE_CONTENT}, key=("job_guid",))
JOB_RESULTS = TableSchema({"jobid": "string", "results": "int"})
SCORED_RESULTS = TableSchema(
    {**JOB_RESULTS.columns, "score": "bigint", "collection_id": "string"}
)
COMPACT_RESULTS = TableSchema(
    {
        "jobid": "string",
        "runs": "bigint",
        "positive_runs": "bigint",
        "conflict": "boolean",
        "results": "int",
    }
)
CLASSIFIED_MESSAGES = TableSchema(
    {
        "job_guid": "string",
        "body": "string",
        "copies": "bigint",
        "probability": "double",
        "predicted": "int",
    }
)

# Tables maintained by streaming queries.

LIVE_SCORES = TableSchema(
    {
        "jobid": "string",
        "messages": "bigint",
        "score": "decimal(38, 0)",
        "results": "int",
    },
    key=("jobid",),
)
QUOTA_PROGRESS = TableSchema(
    {
        "guid": "string",
        "messages": "bigint",
        "progress": "string",
        "quota_met": "boolean",
    },
    key=("guid",),
)
DAILY_SENTIMENT = TableSchema(
    {"subreddit": "string", "day": "date", "comments": "bigint", "sentiment": "bigint"},
    key=("subreddit", "day"),
)
ROUTED_COMMENTS = TableSchema(
    {
        "job_guid": "string",
        "comment_id": "string",
        "retrieved_utc": "bigint",
        "thread_id": "string",
        "score": "int",
        "body": "string",
    }
)
EARLY_COMMENTS = TableSchema(
    {
        "comment_id": "string",
        "retrieved_utc": "bigint",
        "thread_id": "string",
        "subreddit": "string",
        "delay_seconds": "double",
        "body": "string",
    }
)
THREAD_OPENINGS = TableSchema(
    {"thread_id": "string", "subreddit": "string", "opened_utc": "double"}
)
PENDING_COMMENTS = TableSchema(
    {
        name: COMMENTS.columns[name]
        for name in ("comment_id", "retrieved_utc", "thread_id", "created_utc", "body")
    },
    key=("thread_id",),
)
BURSTS = TableSchema(
    {
        "thread_id": "string",
        "started": "timestamp",
        "ended": "timestamp",
        "comments": "bigint",
    },
    key=("thread_id",),
)
