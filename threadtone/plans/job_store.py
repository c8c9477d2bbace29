"""Storage and maintenance of the tables for jobs and their outputs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadtone import schemas
from threadtone.operators.jobs import (
    cluster_by_job,
    compact_results,
    to_job_documents,
    get_active_job_messages,
    create_new_jobs,
    apply_newer_status,
    validate_requests,
    with_latest_update,
)
from threadtone.sources.files import write_lines
from threadtone.sources.tables import ReplaceableTable
from threadtone.sources.versioned import VersionedTable


@dataclass(frozen=True)
class JobStore:
    """Tables for jobs, rejected requests, collected messages and results."""

    jobs: VersionedTable
    refused: VersionedTable
    messages: VersionedTable
    results: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> Self:
        """Open the store whose tables are under ``base_path``. A new directory gives an empty store."""
        return cls(
            jobs=VersionedTable(spark, f"{base_path}/jobs", schemas.TRACKED_JOBS),
            refused=VersionedTable(
                spark, f"{base_path}/refused", schemas.REFUSED_REQUESTS
            ),
            messages=VersionedTable(spark, f"{base_path}/messages", schemas.MESSAGES),
            results=VersionedTable(
                spark, f"{base_path}/results", schemas.SCORED_RESULTS
            ),
        )


def adopt_tables(
    store: JobStore,
    jobs: DataFrame,
    messages: DataFrame | None = None,
    results: DataFrame | None = None,
) -> None:
    """Initialize an empty store with copies of external tables."""
    store.jobs.create(_with_null_tracking_columns(jobs))
    if messages is not None:
        store.messages.create(cluster_by_job(messages))
    if results is not None:
        store.results.create(
            results.withColumns({"score": lit(None), "collection_id": lit(None)})
        )


def accept_requests(store: JobStore, requests: DataFrame, now: float) -> None:
    """Create a job for each valid request that has none yet, and record rejected requests with their reason."""
    valid, rejected = validate_requests(requests)
    store.refused.upsert(rejected)
    store.jobs.append(
        _with_null_tracking_columns(create_new_jobs(valid, store.jobs.read(), now))
    )


def apply_status_updates(store: JobStore, updates: DataFrame) -> None:
    """Set each job's status from its latest update, unless a newer update has already been applied."""
    store.jobs.upsert(
        apply_newer_status(with_latest_update(store.jobs.read(), updates))
    )


def delete_jobs(store: JobStore, updates: DataFrame) -> None:
    """Delete the jobs that any update marks for deletion. Other updates are not applied."""
    store.jobs.delete(with_latest_update(store.jobs.read(), updates).filter("deleted"))


def compact_messages(store: JobStore, updates: DataFrame) -> None:
    """Deduplicate messages and drop those whose job is unknown or marked for deletion."""
    store.messages.replace(
        cluster_by_job(
            get_active_job_messages(store.messages.read(), store.jobs.read(), updates)
        )
    )


def store_compact_results(results: DataFrame, target: ReplaceableTable) -> None:
    """Overwrite ``target`` with one result row per job, flagging jobs with conflicting verdicts."""
    target.replace(compact_results(results))


def export_job_list(jobs: DataFrame, results: DataFrame, path: str) -> None:
    """Write the job listing and its results to a new directory as JSON Lines files."""
    write_lines(to_job_documents(jobs, results), path)


def _with_null_tracking_columns(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns(
        dict.fromkeys(["last_seq", "collection_id", "messages"], lit(None))
    )
