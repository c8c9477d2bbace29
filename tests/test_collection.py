"""Tests for comment filtering, thread search and quota-based collection."""

import pytest

from tests.helpers import CLUSTER_LIKE_CONF, create_df, rows, session_settings
from threadtone.operators.collection import collect
from threadtone.operators.comments import (
    filter_latest_comments,
    flatten_trees,
    is_usable,
    rank_comments,
)
from threadtone.operators.search import SearchSettings, search_threads
from threadtone.schemas import COMMENTS, JOBS, THREAD_TREES, THREADS
from threadtone.session import BROADCAST_SETTING

NOW = 1_000_000.0


@pytest.fixture(
    params=[{}, CLUSTER_LIKE_CONF], ids=["known to be small", "sliced and tiled"]
)
def either_plan(request, spark):
    with session_settings(spark, request.param):
        yield


def make_job(guid, topic, quota=None, subreddit="films"):
    return {"guid": guid, "subreddit": subreddit, "topic": topic, "min_messages": quota}


def comment(comment_id, **overrides):
    defaults = {
        "thread_id": "t",
        "depth": 0,
        "author": "u",
        "body": "fine",
        "score": 1,
        "retrieved_utc": 1,
    }
    return {"comment_id": comment_id, **defaults, **overrides}


def test_filters_out_unusable_comments(spark):
    valid_comments = [
        comment("plain"),
        comment("deleted", body="[deleted]"),
        comment("empty", body=""),
    ]
    invalid_overrides = [
        {"score": 0},
        {"score": None},
        {"body": "[removed]"},
        {"body": None},
        {"author": None},
    ]
    comments_df = create_df(
        spark,
        COMMENTS,
        valid_comments
        + [comment("dropped", **overrides) for overrides in invalid_overrides],
    )
    assert rows(comments_df.filter(is_usable()), "comment_id") == [
        ("deleted",),
        ("empty",),
        ("plain",),
    ]


def test_filter_applies_to_latest_fetch_of_each_comment(spark):
    fetches = [
        comment("removed"),
        comment("removed", body="[removed]", retrieved_utc=2),
        comment("upvoted", score=0),
        *[comment("upvoted", score=4, retrieved_utc=2)] * 2,
    ]
    latest_df = filter_latest_comments(create_df(spark, COMMENTS, fetches), is_usable())
    assert rows(latest_df, "comment_id", "score") == [("upvoted", 4)]


def test_comments_rank_by_score_then_id(spark):
    comments_df = create_df(
        spark,
        COMMENTS,
        [comment("a", score=None), comment("c"), comment("b"), comment("d", score=-1)],
    )
    assert rows(rank_comments(comments_df), "rank", "comment_id") == [
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, "a"),
    ]
    assert rows(rank_comments(comments_df, limit=2), "rank", "comment_id") == [
        (1, "b"),
        (2, "c"),
    ]


@pytest.mark.parametrize("levels, visited", [(1, "a"), (4, "acd"), (9, "acde")])
def test_flatten_includes_replies_to_rejected_comments(spark, levels, visited):
    replies = None
    for comment_id in "edcba":
        replies = [comment(comment_id, score=int(comment_id != "b"), replies=replies)]
    expected_by_id = {
        "a": ("a", None, 0),
        "c": ("c", "b", 2),
        "d": ("d", "c", 3),
        "e": ("e", "d", 4),
    }
    flattened_df = flatten_trees(
        create_df(spark, THREAD_TREES, [("t", replies)]), levels
    )
    assert rows(flattened_df, "comment_id", "parent_id", "depth") == [
        expected_by_id[comment_id] for comment_id in visited
    ]


def test_search_matches_all_terms_within_subreddit_and_time_window(spark):
    threads = [
        *[("twice", "Films", "Dog bites cat, cat flees", NOW)] * 2,
        ("first day", "films", "cat/dog", NOW - 86_400),
        ("also once", "films", "dog and cat", NOW),
        ("too old", "films", "cat dog", NOW - 86_401),
        ("future", "films", "cat dog", NOW + 1),
        ("one term", "films", "cat dogs", NOW),
        ("elsewhere", "books", "cat dog", NOW),
    ]
    jobs_df = create_df(
        spark,
        JOBS,
        [
            make_job("J", "cat DOG cat", subreddit="FILMS"),
            make_job("K", "?!"),
            make_job("L", "cat unheard"),
        ],
    )
    matches_df = search_threads(
        jobs_df,
        create_df(spark, THREADS, threads),
        SearchSettings(NOW, days=1, page_size=2),
    )
    assert rows(matches_df) == [
        ("J", "also once", 2, 2, 0),
        ("J", "first day", 2, 3, 1),
        ("J", "twice", 3, 1, 0),
    ]


@pytest.mark.parametrize(
    "budget",
    ["1000000", "200", "0"],
    ids=["searches fit", "vocabulary fits", "nothing fits"],
)
def test_search_handles_nulls_and_duplicate_ids(spark, budget):
    threads = [
        *[("copied", "films", "cat cat", NOW)] * 2,
        ("retitled", "films", "cat", NOW),
        ("retitled", "films", "a dog", NOW),
        ("other community", "books", "cat", NOW),
        ("no community", None, "cat", NOW),
        ("no title", "films", None, NOW),
        ("empty title", "films", "", NOW),
        ("no time", "films", "cat", None),
    ]
    jobs = [
        make_job("J", "cat"),
        make_job("J", "cat"),
        make_job("K", "dog cat"),
        make_job("L", None),
        make_job("M", ""),
    ]
    jobs += [
        make_job("N", "cat", subreddit=None),
        make_job("O", "dog", subreddit="books"),
    ]
    with session_settings(spark, {BROADCAST_SETTING: budget}):
        matches_df = search_threads(
            create_df(spark, JOBS, jobs),
            create_df(spark, THREADS, threads),
            SearchSettings(NOW),
        )
        assert rows(matches_df, "job_guid", "thread_id", "relevance", "rank") == [
            *[("J", "copied", 2, 1)] * 2,
            *[("J", "retitled", 1, 2)] * 2,
            ("K", "retitled", 2, 1),
        ]


@pytest.mark.parametrize("page_sizes", [[3, 0, 4, 2], [0, 0, 1, 0]])
def test_pagination_matches_reference_loop(spark, either_plan, page_sizes):
    quotas = [-1, 0, 1, 2, 3, 4, 7, 8, 9, 20]
    threads = [(f"t{page}", "films", "cat", NOW) for page in range(len(page_sizes))]
    pages = [
        [f"c{page}-{index}" for index in range(size)]
        for page, size in enumerate(page_sizes)
    ]
    comments = [
        comment(comment_id, thread_id=f"t{page}")
        for page, comment_ids in enumerate(pages)
        for comment_id in comment_ids
    ]
    jobs = [make_job(f"Q{quota}", "cat", quota) for quota in quotas] + [
        make_job("unmatched", "dog")
    ]

    expected_progress = [("unmatched", 5000, 0, 0, False)]
    expected_messages = []
    for quota in quotas:
        collected_ids, page = [], 0
        while len(collected_ids) < quota and page < len(pages):
            collected_ids, page = collected_ids + pages[page], page + 1
        expected_progress.append((f"Q{quota}", quota, page, len(collected_ids), True))
        expected_messages += [(f"Q{quota}", comment_id) for comment_id in collected_ids]

    tables = (
        create_df(spark, JOBS, jobs),
        create_df(spark, THREADS, threads),
        create_df(spark, COMMENTS, comments),
    )
    collection = collect(*tables, SearchSettings(NOW, page_size=1))
    assert rows(collection.progress) == sorted(expected_progress)
    assert rows(collection.messages, "job_guid", "comment_id") == sorted(
        expected_messages
    )


@pytest.mark.parametrize(
    "other_threads", [1, 50], ids=["whole dump", "picked out first"]
)
def test_latest_fetch_determines_comment_thread(spark, other_threads):
    threads = [
        ("t", "films", "cat", NOW),
        *((f"u{index}", "films", "dog", NOW) for index in range(other_threads)),
    ]
    fetches = [
        *[comment("stayed")] * 2,
        comment("left"),
        comment("left", thread_id="u0", retrieved_utc=2),
        comment("came", thread_id="u0"),
        comment("came", retrieved_utc=2),
        comment("elsewhere", thread_id="u0"),
    ]
    tables = (
        create_df(spark, JOBS, [make_job("J", "cat")]),
        create_df(spark, THREADS, threads),
        create_df(spark, COMMENTS, fetches),
    )
    assert rows(collect(*tables, SearchSettings(NOW)).messages, "comment_id") == [
        ("came",),
        ("stayed",),
    ]
