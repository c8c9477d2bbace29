"""Tests for the job store workflow from requests to verdicts, including failure recovery."""

from datetime import datetime
from unittest import mock

import pytest

from tests.helpers import (
    get_executed_plan,
    create_df,
    rows,
    session_settings,
    stopped_after,
)
from threadtone import schemas
from threadtone.operators.jobs import job_details, list_jobs
from threadtone.operators.search import SearchSettings
from threadtone.plans import job_store, workflow
from threadtone.plans.job_store import JobStore

NOW = 1704067200.0
REQUESTS = [
    (1, "films", "cat", 1),
    (2, "films", "dog", None),
    (3, "films", "eel", 5),
    (4, "films", "fox", 5),
    (5, "", "cat", 5),
]


@pytest.fixture
def store(spark, tmp_path):
    return JobStore.at(spark, str(tmp_path))


@pytest.fixture
def lexicon(spark):
    return create_df(spark, schemas.LEXICON, [("good", 2, 0), ("bad", 0, 3)])


@pytest.fixture
def discussions(spark):
    bodies = [
        ("cat", "good"),
        ("cat", "good good"),
        ("dog", "good bad"),
        ("eel", "unheard"),
    ]
    default_fields = {"depth": 0, "author": "u", "score": 1, "retrieved_utc": 1}
    comments = [
        {"comment_id": body, "thread_id": topic, "body": body, **default_fields}
        for topic, body in bodies
    ]
    threads = [(topic, "films", topic, NOW) for topic in ("cat", "dog", "eel")]
    return create_df(spark, schemas.THREADS, threads), create_df(
        spark, schemas.COMMENTS, comments
    )


def jobs(spark, *records):
    job_dicts = [
        dict(zip(["guid", "job_status", "topic"], record)) for record in records
    ]
    return create_df(
        spark,
        schemas.JOBS,
        [
            {"id": job_id, "subreddit": "films", **job}
            for job_id, job in enumerate(job_dicts)
        ],
    )


def messages(spark, *records):
    return create_df(
        spark,
        schemas.MESSAGES,
        [{"job_guid": guid, "body": body} for guid, body in records],
    )


def create_updates_df(spark, *records):
    return create_df(
        spark, schemas.STATUS_UPDATES, [(*record, None) for record in records]
    )


# The second case fails between writing messages and updating the job status; the third does the same for verdicts.
@pytest.mark.parametrize(
    "commits, status", [(2, "CREATED"), (4, "FETCHING MESSAGES"), (6, "CALLED SPARK")]
)
def test_restarted_run_writes_no_duplicates(
    spark, store, discussions, lexicon, commits, status
):
    def run_workflow():
        return workflow.run_jobs(
            store,
            create_df(spark, schemas.REQUESTS, REQUESTS),
            *discussions,
            lexicon,
            SearchSettings(NOW)
        )

    with stopped_after(commits):
        run_workflow()
    assert rows(store.jobs.read().filter("id = 1"), "job_status") == [(status,)]
    assert rows(run_workflow(), "id", "messages", "score", "result", "job_status") == [
        (1, 2, 6, 1, "COMPLETED"),
        (2, 1, -1, 0, "COMPLETED"),
        (3, 1, None, None, "FAILED"),
        (4, 0, None, None, "FAILED"),
    ]
    assert rows(store.jobs.read(), "id", "ended_datetime") == [
        (job_id, datetime(2024, 1, 1)) for job_id in (1, 2, 3, 4)
    ]
    assert rows(store.refused.read(), "id", "outcome") == [(5, "missing_subreddit")]
    assert rows(store.messages.read(), "body") == [
        ("good",),
        ("good bad",),
        ("good good",),
        ("unheard",),
    ]
    assert rows(store.results.read(), "results", "score") == [(0, -1), (1, 6)]


def test_deleted_job_is_rescored_when_resubmitted(spark, store, discussions, lexicon):
    def run_workflow(comments):
        requests = create_df(spark, schemas.REQUESTS, REQUESTS[:2])
        outcomes = workflow.run_jobs(
            store, requests, threads, comments, lexicon, SearchSettings(NOW)
        )
        return rows(outcomes, "id", "score", "result", "job_status")

    threads, comments = discussions
    assert run_workflow(comments) == [(1, 6, 1, "COMPLETED"), (2, -1, 0, "COMPLETED")]
    job_store.delete_jobs(
        store, store.jobs.read().selectExpr("guid", "'DELETED' AS status", "id AS seq")
    )
    edited_comments = comments.replace(
        {"good": "bad", "good good": "bad bad", "good bad": "unheard"}, subset="body"
    )
    assert run_workflow(edited_comments) == [
        (1, -9, 0, "COMPLETED"),
        (2, None, None, "FAILED"),
    ]


def test_incremental_run_reads_only_new_messages_without_a_shuffle(
    spark, store, discussions, lexicon
):
    def run_workflow(request):
        requests = create_df(spark, schemas.REQUESTS, [request])
        return rows(
            workflow.run_jobs(
                store, requests, *discussions, lexicon, SearchSettings(NOW)
            ),
            "id",
            "score",
        )

    assert run_workflow(REQUESTS[0]) == [(1, 6)]
    existing_files = set(store.messages.read().inputFiles())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(
            workflow, "score_jobs", wraps=workflow.score_jobs
        ) as score_jobs_spy:
            assert run_workflow(REQUESTS[1]) == [(2, -1)]
        input_df = score_jobs_spy.call_args.args[0]
        assert existing_files.isdisjoint(
            input_df.inputFiles()
        ) and "Exchange hashpartitioning" not in get_executed_plan(input_df)


def test_restarted_collection_replaces_messages_only_for_interrupted_jobs(
    spark, store, discussions
):
    existing_jobs = jobs(
        spark,
        ("A", "FETCHING MESSAGES", "dog"),
        ("B", "CREATED", "fox"),
        ("C", "CALLED SPARK", "cat"),
    )
    job_store.adopt_tables(
        store,
        existing_jobs,
        messages(
            spark, ("A", "partial"), ("a", "other"), ("B", "partial"), ("C", "done")
        ),
    )

    report = workflow.collect_open_jobs(store, *discussions, SearchSettings(NOW))
    assert rows(report) == [("A", 1, 1, "CALLED SPARK"), ("B", 1, 0, "FAILED")]
    assert (
        rows(workflow.collect_open_jobs(store, *discussions, SearchSettings(NOW))) == []
    )
    assert rows(store.messages.read(), "job_guid", "body") == [
        ("A", "good bad"),
        ("C", "done"),
        ("a", "other"),
    ]
    assert rows(store.jobs.read(), "guid", "job_status") == [
        ("A", "CALLED SPARK"),
        ("B", "FAILED"),
        ("C", "CALLED SPARK"),
    ]


def test_scoring_skips_jobs_with_results_and_is_idempotent(spark, store, lexicon):
    existing_jobs = jobs(
        spark,
        ("A", "CALLED SPARK"),
        ("B", "CALLED SPARK"),
        ("C", "CALLED SPARK"),
        ("D", "CREATED"),
    )
    existing_messages = messages(spark, ("A", "good"), ("B", "good"), ("D", "good"))
    job_store.adopt_tables(
        store,
        existing_jobs,
        existing_messages,
        create_df(spark, schemas.JOB_RESULTS, [("b", 0)]),
    )

    assert rows(workflow.score_pending_jobs(store, lexicon, NOW)) == [
        ("A", 2, 1, "COMPLETED"),
        ("C", None, None, "FAILED"),
    ]
    assert rows(workflow.score_pending_jobs(store, lexicon, NOW)) == []
    assert rows(store.results.read(), "jobid", "results") == [("A", 1), ("b", 0)]
    assert dict(rows(store.jobs.read(), "guid", "job_status")) == {
        "A": "COMPLETED",
        "B": "CALLED SPARK",
        "C": "FAILED",
        "D": "CREATED",
    }


def test_empty_store_and_lexicon_produce_no_results(store, discussions, lexicon):
    assert (
        rows(workflow.collect_open_jobs(store, *discussions, SearchSettings(NOW))) == []
    )
    assert rows(workflow.score_pending_jobs(store, lexicon.limit(0), NOW)) == []


def test_stale_update_does_not_overwrite_newer_status(spark, store):
    job_store.adopt_tables(store, jobs(spark, ("A", "CREATED"), ("B", "CREATED")))
    job_store.apply_status_updates(
        store,
        create_updates_df(
            spark, ("a", "FAILED", 9), ("A", "CALLED SPARK", 8), ("X", "FAILED", 1)
        ),
    )
    job_store.apply_status_updates(
        store, create_updates_df(spark, ("A", "FETCHING MESSAGES", 7))
    )
    assert rows(store.jobs.read(), "guid", "job_status") == [
        ("A", "FAILED"),
        ("B", "CREATED"),
    ]


@pytest.mark.parametrize(
    "step",
    [job_store.apply_status_updates, job_store.delete_jobs, job_store.compact_messages],
)
def test_maintenance_steps_are_restartable_and_idempotent(spark, store, step):
    def read_snapshot():
        return rows(store.jobs.read()), rows(store.messages.read())

    job_store.adopt_tables(
        store,
        jobs(spark, ("A", "CREATED"), ("B", "CREATED")),
        messages(spark, ("A", "x"), ("B", "y")),
    )
    updates = create_updates_df(spark, ("a", "DELETED", 1), ("A", "FAILED", 2))
    before = read_snapshot()
    with stopped_after(0):
        step(store, updates)
    assert read_snapshot() == before
    step(store, updates)
    after = read_snapshot()
    step(store, updates)
    assert read_snapshot() == after != before


def test_list_jobs_includes_jobs_with_zero_one_or_multiple_results(spark):
    results = create_df(
        spark, schemas.JOB_RESULTS, [("B", 0), ("c", 1), ("C", 1), ("X", 1)]
    )
    listing = list_jobs(jobs(spark, ("A",), ("B",), ("C",)), results)
    assert rows(listing, "guid", "result") == [
        ("A", None),
        ("B", 0),
        ("C", 1),
        ("C", 1),
    ]
    assert rows(job_details(results, "c"), "document") == [
        ('{"jobid":"C","results":1}',),
        ('{"jobid":"c","results":1}',),
    ]
    assert rows(job_details(results, "unknown")) == []
