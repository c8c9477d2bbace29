"""Orchestrate the job workflow: accept requests, collect messages and compute verdicts.

Each step selects jobs by their persisted status and advances them only after writing its output.
Steps are therefore idempotent: a rerun, with or without a prior failure, completes pending work
without writing duplicates.

A job and its result both reference the job's latest collection ID. A re-collected job therefore
has no result until it is rescored, even if earlier results exist for its GUID.
"""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from threadtone.functions.guids import normalize_guid
from threadtone.functions.scoring import zero_if_null
from threadtone.functions.times import from_epoch_seconds
from threadtone.operators.collection import Collection, CollectionCache, collect
from threadtone.operators.jobs import (
    COMPLETED,
    CREATED,
    FAILED,
    FETCHING,
    SCORING,
    cluster_by_job,
    build_single_request,
)
from threadtone.operators.lexicon import build_weight_lookup
from threadtone.operators.lookup import WordLookup
from threadtone.operators.scoring import score_jobs
from threadtone.operators.search import SearchSettings
from threadtone.operators.skew import SizedTable, enable_skew_split
from threadtone.plans.job_store import JobStore, accept_requests
from threadtone.schemas import MESSAGES, SCORED_RESULTS
from threadtone.scratch import materialize
from threadtone.sources.tables import Table

# Sentinel collection ID for jobs whose messages were collected externally.
_ADOPTED = "adopted"


def collect_messages(
    jobs: DataFrame,
    threads: DataFrame,
    comments: DataFrame,
    search: SearchSettings,
    target: Table,
) -> Collection:
    """Collect comments for every job, regardless of status, and append them to a message table."""
    collection = collect(jobs, threads, comments, search)
    messages = materialize(collection.messages, "messages")
    target.append(cluster_by_job(MESSAGES.conform(messages)))
    return replace(collection, messages=messages)


def ask(
    store: JobStore,
    subreddit: str,
    topic: str,
    threads: DataFrame,
    comments: DataFrame,
    lexicon: DataFrame,
    search: SearchSettings,
    min_messages: int | None = None,
) -> DataFrame:
    """Run a single request. Repeating it with the same search settings reuses the same job."""
    request = build_single_request(
        threads.sparkSession, subreddit, topic, min_messages, occasion=search
    )
    return run_jobs(store, request, threads, comments, lexicon, search)


def run_jobs(
    store: JobStore,
    requests: DataFrame,
    threads: DataFrame,
    comments: DataFrame,
    lexicon: DataFrame,
    search: SearchSettings,
) -> DataFrame:
    """Accept requests, collect and score all open jobs, and return the outcomes of the requested jobs."""
    process_jobs(
        store, requests, threads, comments, build_weight_lookup(lexicon), search
    )
    return get_job_outcomes(store).join(requests, "id", "left_semi")


def process_jobs(
    store: JobStore,
    requests: DataFrame,
    threads: DataFrame,
    comments: DataFrame,
    weights: WordLookup,
    search: SearchSettings,
    shared: CollectionCache | None = None,
) -> None:
    """Accept requests and run every open job to a terminal status.

    Scoring reads only the rows written by this call, unless a previous run left jobs awaiting scoring.
    """
    has_scoring_backlog = not _filter_scoring_jobs(store.jobs.read()).isEmpty()
    jobs_version = store.jobs.version()
    messages_version = store.messages.version()
    accept_requests(store, requests, search.as_of)
    collect_open_jobs(store, threads, comments, search, shared)
    if has_scoring_backlog:
        jobs = store.jobs.read()
        messages = store.messages.read()
        results = store.results.read()
    else:
        jobs = store.jobs.added_since(jobs_version)
        messages = store.messages.added_since(messages_version)
        results = SCORED_RESULTS.empty(jobs.sparkSession)
    _score_pending_jobs(store, weights, search.as_of, jobs, messages, results)


def get_job_outcomes(store: JobStore) -> DataFrame:
    """Return every job with the message count and verdict of its latest collection.

    The count is null if this store has not run a collection for the job.
    """
    jobs_with_verdicts = _with_verdict(store.jobs.read(), store.results.read())
    return jobs_with_verdicts.selectExpr(
        "id",
        "subreddit",
        "topic",
        "messages",
        "score",
        "results AS result",
        "job_status",
    )


def collect_open_jobs(
    store: JobStore,
    threads: DataFrame,
    comments: DataFrame,
    search: SearchSettings,
    shared: CollectionCache | None = None,
) -> DataFrame:
    """Collect messages for jobs that are new or were interrupted during collection, replacing any partial output.

    Each job advances to scoring, or fails if no thread matches. Return the ``discarded`` and
    ``collected`` message counts per job.
    """
    jobs_version = store.jobs.version()
    open_jobs = store.jobs.read().filter(col("job_status").isin(CREATED, FETCHING))
    _upsert_statuses(store, open_jobs, lit(FETCHING), search.as_of)
    # Re-read the same jobs as a plain scan: each use of ``open_jobs`` would merge the table's changes again.
    jobs = store.jobs.added_since(jobs_version)
    guids = jobs.selectExpr("guid AS job_guid")
    existing_counts = (
        store.messages.read().groupBy("job_guid").agg(count("*").alias("discarded"))
    )
    collection = collect(jobs, threads, comments, search, shared)
    messages = cluster_by_job(collection.messages)
    if guids.join(existing_counts, "job_guid").isEmpty():
        store.messages.append(messages)
    else:
        store.messages.exchange(guids, messages)

    status = when(col("matched"), SCORING).otherwise(FAILED)
    collected_jobs = jobs.drop("messages").join(collection.progress, "guid")
    _upsert_statuses(
        store,
        collected_jobs.withColumn("collection_id", lit(uuid.uuid4().hex)),
        status,
        search.as_of,
    )
    report = collection.progress.join(
        existing_counts, col("guid") == col("job_guid"), "left"
    )
    columns = {
        "guid": "guid",
        "discarded": zero_if_null("discarded"),
        "collected": "messages",
        "job_status": status,
    }
    return report.select(*columns.values()).toDF(*columns)


def score_pending_jobs(
    store: JobStore, lexicon: DataFrame, now: float, messages: DataFrame | None = None
) -> DataFrame:
    """Score jobs in ``SCORING`` status that have no result yet. Jobs with no lexicon match are marked as failed.

    ``messages`` defaults to the store's message table.
    """
    messages = store.messages.read() if messages is None else messages
    return _score_pending_jobs(
        store,
        build_weight_lookup(lexicon),
        now,
        store.jobs.read(),
        messages,
        store.results.read(),
    )


def _score_pending_jobs(
    store: JobStore,
    weights: WordLookup,
    now: float,
    jobs: DataFrame,
    messages: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Score and finalize the ``jobs`` in ``SCORING`` status, given their ``messages`` and existing ``results``."""
    results_version = store.results.version()
    scoring_jobs = _filter_scoring_jobs(jobs)
    pending = _with_verdict(scoring_jobs, results).filter("results IS NULL")
    pending = pending.select(
        col("guid").alias("job_guid"), _collection().alias("collection_id")
    )
    unscored_messages = enable_skew_split(
        messages.join(SizedTable.of(pending, "pending").join_side(), "job_guid"),
        "job_guid",
    )
    store.results.append(score_jobs(unscored_messages, weights, keep=["collection_id"]))
    results = results.union(store.results.added_since(results_version))

    # Include jobs scored by a previous run of this step, which may have failed before updating their statuses.
    finished_jobs = _with_verdict(scoring_jobs, results).filter(
        "results IS NULL OR scored_here"
    )
    status = when(col("results").isNull(), FAILED).otherwise(COMPLETED)
    _upsert_statuses(store, finished_jobs, status, now)
    return finished_jobs.select(
        col("guid").alias("jobid"), "score", "results", status.alias("job_status")
    )


def _filter_scoring_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.filter(col("job_status") == SCORING)


def _upsert_statuses(
    store: JobStore, jobs: DataFrame, status: Column, now: float
) -> None:
    ended_at = when(status.isin(COMPLETED, FAILED), from_epoch_seconds(lit(now)))
    store.jobs.upsert(
        jobs.withColumns({"job_status": status, "ended_datetime": ended_at})
    )


def _collection() -> Column:
    return coalesce("collection_id", lit(_ADOPTED))


def _with_verdict(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Add the ``score``, ``results`` and ``scored_here`` columns for each job's latest collection."""
    verdicts = results.groupBy(
        normalize_guid("jobid").alias("_guid"), _collection().alias("_collection")
    ).agg(
        F.max("score").alias("score"),
        F.max("results").alias("results"),
        (count("collection_id") > 0).alias("scored_here"),
    )
    return jobs.join(
        verdicts,
        (normalize_guid("guid") == col("_guid"))
        & (_collection() == col("_collection")),
        "left",
    )
