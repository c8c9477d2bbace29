"""Operators for requests, jobs, job statuses and results."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    when,
)

from threadtone.functions.documents import to_document
from threadtone.functions.guids import guid_for, normalize_guid
from threadtone.functions.scoring import POSITIVE
from threadtone.functions.times import from_epoch_seconds
from threadtone.operators.skew import enable_skew_split
from threadtone.schemas import JOBS, REQUESTS

# Job statuses, in lifecycle order.
CREATED = "CREATED"
FETCHING = "FETCHING MESSAGES"
SCORING = "CALLED SPARK"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
DELETED = "DELETED"

# Number of messages to collect when a request does not set min_messages.
DEFAULT_QUOTA = 5_000


def effective_quota() -> Column:
    """Return the message quota of a request or job, falling back to the default."""
    return coalesce("min_messages", lit(DEFAULT_QUOTA))


def with_progress(counts: DataFrame) -> DataFrame:
    """Derive ``progress`` (e.g. "12 / 5000") and ``quota_met`` from ``messages`` and ``quota``, then drop ``quota``."""
    columns = {
        "progress": concat_ws(" / ", "messages", "quota"),
        "quota_met": col("messages") >= col("quota"),
    }
    return counts.withColumns(columns).drop("quota")


def build_single_request(
    spark: SparkSession,
    subreddit: str,
    topic: str,
    min_messages: int | None,
    occasion: object,
) -> DataFrame:
    """Build a one-row requests DataFrame. The id is a hash of the request and ``occasion``, and is at least 2^62."""
    fingerprint = hashlib.sha256(
        repr((subreddit, topic, min_messages, occasion)).encode()
    ).digest()
    values = (
        1 << 62 | int.from_bytes(fingerprint[:8]) >> 2,
        subreddit,
        topic,
        min_messages,
    )
    return REQUESTS.conform(
        spark.range(1, numPartitions=1)
        .select(*map(lit, values))
        .toDF(*REQUESTS.columns)
    )


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid ones, with their quota filled in, and rejected ones, with the reason in ``outcome``."""
    no_subreddit, no_topic = (
        coalesce(name, lit("")) == "" for name in ("subreddit", "topic")
    )
    is_invalid = no_subreddit | no_topic
    outcome = (
        when(no_subreddit & no_topic, "missing_both")
        .when(no_subreddit, "missing_subreddit")
        .when(no_topic, "missing_topic")
        .otherwise("valid")
    )
    validated = requests.withColumns(
        {"min_messages": when(~is_invalid, effective_quota()), "outcome": outcome}
    )
    return validated.filter(~is_invalid), validated.filter(is_invalid)


def create_new_jobs(
    valid_requests: DataFrame, jobs: DataFrame, now: float
) -> DataFrame:
    """Create a job for each request whose id is not in ``jobs``. ``now`` is the creation time in epoch seconds."""
    fields = {
        "guid": guid_for(col("id")),
        "created_datetime": from_epoch_seconds(lit(now)),
        "ended_datetime": lit(None),
        "job_status": lit(CREATED),
    }
    return JOBS.conform(
        valid_requests.join(jobs, "id", "left_anti").withColumns(fields)
    )


def with_latest_update(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the jobs that have updates, with the ``seq`` and ``status`` of their latest update.

    ``deleted`` is true if any update, not just the latest, requests deletion of the job.
    """
    latest = updates.groupBy(normalize_guid("guid").alias("_key")).agg(
        F.max("seq").alias("seq"),
        max_by("status", "seq").alias("status"),
        bool_or(col("status") == DELETED).alias("deleted"),
    )
    return jobs.join(latest, normalize_guid("guid") == col("_key")).drop("_key")


def apply_newer_status(jobs_with_updates: DataFrame) -> DataFrame:
    """Apply updates from :func:`with_latest_update` that are newer than ``last_seq``, returning only those jobs."""
    stale_jobs = jobs_with_updates.filter(
        col("last_seq").isNull() | (col("seq") > col("last_seq"))
    )
    return stale_jobs.withColumns({"job_status": col("status"), "last_seq": col("seq")})


def cluster_by_job(messages: DataFrame) -> DataFrame:
    """Rebalance and sort messages by job, so output files are evenly sized and support data skipping."""
    return messages.hint("rebalance", "job_guid").sortWithinPartitions("job_guid")


def get_active_job_messages(
    messages: DataFrame, jobs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the deduplicated messages of jobs that exist and are not marked for deletion."""
    deleted = (
        updates.filter(col("status") == DELETED)
        .select(normalize_guid("guid").alias("_key"))
        .distinct()
    )
    active = jobs.select(normalize_guid("guid").alias("_key")).join(
        deleted, "_key", "left_anti"
    )
    return messages.join(
        enable_skew_split(active, "_key"),
        normalize_guid("job_guid") == col("_key"),
        "left_semi",
    ).distinct()


def filter_unscored_jobs(jobs: DataFrame, results: DataFrame) -> DataFrame:
    scored_keys = results.select(normalize_guid("jobid").alias("_key")).distinct()
    return jobs.join(scored_keys, normalize_guid("guid") == col("_key"), "left_anti")


def list_jobs(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per job and stored ``result``. Unscored jobs appear once, with a null ``result``."""
    job_info = jobs.select(*(name for name in JOBS.columns if name != "min_messages"))
    # Unlike an outer join, an inner join lets Spark split the skewed partition of a job with many results.
    scored = job_info.join(results, normalize_guid("guid") == normalize_guid("jobid"))
    scored = scored.select(*job_info.columns, col("results").alias("result"))
    return scored.unionByName(
        filter_unscored_jobs(job_info, results), allowMissingColumns=True
    )


def to_job_documents(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Serialize each row of the job listing as a JSON ``document``."""
    listing = list_jobs(jobs, results)
    return listing.select(to_document(*listing.columns).alias("document"))


def job_details(results: DataFrame, guid: str) -> DataFrame:
    """Return all stored results of one job, each with a JSON ``document``. The guid match is case-insensitive."""
    job_results = results.filter(normalize_guid("jobid") == normalize_guid(lit(guid)))
    return job_results.select(
        "jobid", "results", to_document("jobid", "results").alias("document")
    )


def compact_results(results: DataFrame) -> DataFrame:
    """Aggregate results into run counts and one verdict per job. The verdict is null if the runs ``conflict``."""
    has_conflict = F.min("results") != F.max("results")
    return results.groupBy(normalize_guid("jobid").alias("jobid")).agg(
        count("*").alias("runs"),
        count_if(col("results") == POSITIVE).alias("positive_runs"),
        has_conflict.alias("conflict"),
        when(~has_conflict, F.min("results")).alias("results"),
    )
