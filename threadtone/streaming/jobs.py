"""Streaming queries that process job requests and track job status, progress and scores."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from threadtone.functions.scoring import verdict
from threadtone.operators.collection import CollectionCache
from threadtone.operators.jobs import (
    effective_quota,
    build_single_request,
    apply_newer_status,
    with_latest_update,
    with_progress,
)
from threadtone.operators.lexicon import build_weight_lookup
from threadtone.operators.search import SearchSettings
from threadtone.operators.words import with_tokens
from threadtone.plans.job_store import JobStore
from threadtone.plans.workflow import process_jobs
from threadtone.schemas import LEXICON
from threadtone.scratch import cached
from threadtone.sources.versioned import VersionedTable
from threadtone.streaming.runner import StreamRun, add_stored_totals


def answer_requests(
    requests: DataFrame,
    store: JobStore,
    threads: DataFrame,
    comments: DataFrame,
    lexicon: DataFrame,
    search: SearchSettings,
    run: StreamRun,
) -> StreamingQuery:
    """Compute verdicts for incoming requests, persisting each job status transition.

    The job store is the only state: a retried batch finds its jobs there and completes the unfinished ones.
    The threads, comments and lexicon are treated as static until the query restarts.
    """
    weights = build_weight_lookup(LEXICON.by_name_or_position(lexicon))
    cache = CollectionCache(threads, comments)

    def process_batch(batch_df: DataFrame, _tag: str) -> None:
        process_jobs(
            store,
            batch_df.dropDuplicates(["id"]),
            threads,
            comments,
            weights,
            search,
            cache,
        )

    return run.start(requests, store.jobs, process_batch, keep=False)


def submit_request(
    spark: SparkSession,
    requests: str,
    subreddit: str,
    topic: str,
    min_messages: int | None = None,
) -> DataFrame:
    """Append one request to the request stream's input directory and return it with its generated ID."""
    request = build_single_request(
        spark, subreddit, topic, min_messages, occasion=uuid.uuid4()
    )
    request.write.parquet(requests, mode="append")
    return request


def track_statuses(
    updates: DataFrame, jobs: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Apply status updates and deletions to the job table, tolerating out-of-order arrival.

    The table is the only state: ``last_seq`` rejects stale updates, and a deleted job has no row to update.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(with_latest_update(jobs.read(), batch_df)) as job_updates:
            changed_jobs = apply_newer_status(job_updates.filter("NOT deleted"))
            jobs.exchange(
                job_updates.filter("deleted").unionByName(changed_jobs),
                changed_jobs,
                tag,
            )

    return run.start(updates, jobs, write_batch, keep=False)


def track_quotas(
    messages: DataFrame, jobs: DataFrame, target: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain one row per job with its quota progress; message counts are not capped at the quota."""
    quotas = jobs.select("guid", effective_quota().alias("quota"))
    target.replace(with_progress(quotas.withColumn("messages", lit(0))), tag="start")

    def write_batch(counts: DataFrame, tag: str) -> None:
        target.upsert(with_progress(counts.join(quotas, "guid")), tag)

    totals = messages.groupBy(col("job_guid").alias("guid")).agg(
        count("*").alias("messages")
    )
    return run.start(totals, target, write_batch, mode="update")


def track_scores(
    messages: DataFrame, lexicon: DataFrame, target: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain each job's score and verdict using a static lexicon; both are null until a token matches it."""
    weights = build_weight_lookup(lexicon)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        totals = weights.totals(with_tokens(batch_df, "body"), ["job_guid"], wide=True)
        with cached(
            totals.selectExpr(
                "job_guid AS jobid", "texts AS messages", "weight AS score"
            )
        ) as increments:
            scores = add_stored_totals(increments, target, ["messages", "score"])
            target.upsert(scores.withColumn("results", verdict(col("score"))), tag)

    return run.start(
        messages.select("job_guid", "body"), target, write_batch, keep=False
    )
