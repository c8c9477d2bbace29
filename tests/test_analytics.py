"""Edge-case tests for the analyses, with hand-computed expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import create_df, rows, create_weights_df
from threadtone import schemas
from threadtone.analytics.authorship import detect_automated_authors
from threadtone.analytics.freshness import find_reusable_verdicts, compute_verdict_drift
from threadtone.operators.search import SearchSettings

NOW = datetime(2024, 1, 1, tzinfo=UTC)


def make_job(guid, days_ago, quota=None):
    search_fields = {"subreddit": "films", "topic": "cat", "min_messages": quota}
    return {
        "guid": guid,
        "created_datetime": NOW - timedelta(days_ago),
        **search_fields,
    }


def comments(spark, *records):
    defaults = {
        "thread_id": "t",
        "depth": 0,
        "author": "u",
        "score": 1,
        "retrieved_utc": 1,
    }
    return create_df(
        spark,
        schemas.COMMENTS,
        [
            {"comment_id": str(n), **defaults, **overrides}
            for n, overrides in enumerate(records)
        ],
    )


@pytest.mark.parametrize(
    "limits, expected",
    [
        ({}, [(1, "SMALL"), (2, "FULL")]),
        ({"max_age_days": 400}, [(1, "SMALL"), (2, "FULL"), (3, "OLD")]),
        ({"min_quota_share": 0.5}, [(1, "SMALL"), (2, "FULL"), (3, "FULL")]),
    ],
)
def test_verdict_reuse_respects_age_and_quota_limits(spark, limits, expected):
    jobs = [
        make_job("OLD", 365, 9_000),
        make_job("FULL", 30),
        make_job("SMALL", 2, 100),
        make_job("DISPUTED", 1),
        make_job("FUTURE", -1),
    ]
    results_df = create_df(
        spark,
        schemas.JOB_RESULTS,
        [*((job["guid"], 1) for job in jobs), ("disputed", 0)],
    )
    quotas = {1: 100, 2: None, 3: 9_000}
    requests_df = create_df(
        spark,
        schemas.REQUESTS,
        [(request_id, "Films", "CAT", quota) for request_id, quota in quotas.items()],
    )
    reusable_df = find_reusable_verdicts(
        requests_df,
        create_df(spark, schemas.JOBS, jobs),
        results_df,
        NOW.timestamp(),
        **limits,
    )
    assert rows(reusable_df, "id", "job_guid") == expected


def test_drift_flag_is_null_when_prior_comments_are_out_of_vocabulary(spark):
    created_at_by_body = {
        "unheard": NOW - timedelta(9),
        "good": NOW - timedelta(7),
        "bad": NOW - timedelta(5),
    }
    comments_df = comments(
        spark,
        *(
            {"body": body, "created_utc": created_at.timestamp()}
            for body, created_at in created_at_by_body.items()
        ),
    )
    jobs_df = create_df(
        spark, schemas.JOBS, [make_job("BLANK", 8), make_job("GLAD", 6)]
    )
    threads_df = create_df(
        spark, schemas.THREADS, [("t", "films", "cat", NOW.timestamp())]
    )
    drift_df = compute_verdict_drift(
        jobs_df,
        threads_df,
        comments_df,
        create_weights_df(spark, good=1, bad=-2),
        SearchSettings(NOW.timestamp()),
    )
    assert rows(drift_df) == [("BLANK", 1, 2, 0, -1, None), ("GLAD", 2, 1, 1, -2, True)]


def test_flags_author_only_if_at_least_half_of_comments_are_cross_thread_duplicates(
    spark,
):
    # The accounts are synthetic. Each letter in the last field is the thread ID of one comment.
    posts = [
        ("bot", "good", "aab"),
        ("bot", "Good", "ccc"),
        ("fan", "good", "abc"),
        ("fan", "other", "aaaa"),
    ]
    records = (
        {"author": author, "body": body, "thread_id": thread_id}
        for author, body, thread_ids in posts
        for thread_id in thread_ids
    )
    authors_df = detect_automated_authors(
        comments(spark, *records), create_weights_df(spark, good=2)
    )
    assert rows(authors_df) == [("bot", 6, 3, 6, True), ("fan", 7, 3, 6, False)]
