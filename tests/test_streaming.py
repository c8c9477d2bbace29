"""Tests for exactly-once processing when streaming queries fail and restart.

The second input batch contains rows that are duplicates of, older than, or in conflict with the first.
"""

import os
from datetime import UTC, date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import broadcast

from tests.helpers import (
    create_df,
    build_reference_lexicon,
    recorded_writes,
    rows,
    session_settings,
    stopped_after,
)
from threadtone import schemas
from threadtone.operators.search import SearchSettings
from threadtone.plans.job_store import JobStore
from threadtone.plans.workflow import get_job_outcomes
from threadtone.sources.versioned import VersionedTable
from threadtone.streaming import discussions, jobs, training
from threadtone.streaming.inputs import (
    replay_as_stream,
    read_json_lines_stream,
    read_parquet_stream,
)
from threadtone.streaming.runner import StreamRun


class StreamingHarness:
    """Test harness that feeds file-based streams and injects failures around commits."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.run = StreamRun(str(base_dir / "checkpoint"))

    def table(self, schema, name="target"):
        return VersionedTable(self.spark, str(self.folder / name), schema)

    def deliver(self, schema, records, input_dir="inbox"):
        """Append a Parquet file to the input directory and return a stream that reads the directory."""
        path = str(self.folder / input_dir)
        create_df(self.spark, schema, records).coalesce(1).write.parquet(
            path, mode="append"
        )
        return read_parquet_stream(self.spark, path, schema.ddl)

    def drain_with_stops(self, start_query):
        """Fail before the sink commit, then between the sink and checkpoint commits, then run to completion."""
        with stopped_after(0):
            start_query().awaitTermination()
        with stopped_after(1, leaving_files=False):
            start_query().awaitTermination()
        start_query().awaitTermination()

    def feed(self, schema, first_batch, second_batch, start_query):
        start_query(self.deliver(schema, first_batch)).awaitTermination()
        stream = self.deliver(schema, second_batch)
        self.drain_with_stops(lambda: start_query(stream))


@pytest.fixture
def harness(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamingHarness(spark, tmp_path)


@pytest.fixture
def lexicon(spark):
    return create_df(spark, schemas.LEXICON, [("good", 2, 0), ("bad", 0, 3)])


def make_message(guid, body, **fields):
    return {"job_guid": guid, "body": body, **fields}


def make_fetch(comment_id, created=0.0, retrieved=1, thread_id="t", score=1):
    timestamps = {"created_utc": created, "retrieved_utc": retrieved}
    return {
        "comment_id": comment_id,
        "thread_id": thread_id,
        "depth": 0,
        "author": "u",
        "body": "",
        "score": score,
        **timestamps,
    }


def test_load_reviews_ingests_each_file_once_and_quarantines_malformed_lines(
    spark, harness, tmp_path
):
    target = harness.table(schemas.LOADED_REVIEWS)
    quarantine = harness.table(schemas.REJECTED_LINES, "quarantine")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_query():
        return training.load_reviews(
            read_json_lines_stream(spark, str(input_dir)),
            target,
            quarantine,
            harness.run,
        )

    # The malformed line is synthetic test data.
    content = '{"overall": 5, "reviewText": "ok"}\n{broken\n{"overall": 1}\n'
    (input_dir / "a.jsonl").write_text(content)
    start_query().awaitTermination()
    (input_dir / "b.jsonl").write_text(content)
    os.utime(input_dir / "b.jsonl", (0, datetime(2001, 1, 1).timestamp()))
    harness.drain_with_stops(start_query)
    assert rows(target.read()) == [(5.0, "ok", "a.jsonl"), (5.0, "ok", "b.jsonl")]
    assert rows(quarantine.read(), "file_name", "line") == [
        ("a.jsonl", "{broken"),
        ("b.jsonl", "{broken"),
    ]


def test_word_counts_keep_accumulating_after_batch_replay(harness):
    target = harness.table(schemas.LEXICON)

    def start_query(texts):
        return training.count_words(texts, target, harness.run)

    harness.feed(
        schemas.LABELLED_TEXTS,
        [("good film", 1)],
        [("bad film", 0), ("skipped", 2)],
        start_query,
    )
    start_query(
        harness.deliver(schemas.LABELLED_TEXTS, [("film", 1)])
    ).awaitTermination()
    assert rows(target.read()) == [("bad", 0, 1), ("film", 2, 1), ("good", 1, 0)]


def test_stream_merges_counts_into_existing_lexicon(spark, harness):
    initial_texts = [("good film", 1)] * 1000 + [("good", 0)] * 10
    new_texts = [("good", 0), ("new", 1)]
    target = harness.table(schemas.LEXICON)
    target.create(
        create_df(spark, schemas.LEXICON, build_reference_lexicon(initial_texts))
    )
    training.count_words(
        harness.deliver(schemas.LABELLED_TEXTS, new_texts), target, harness.run
    ).awaitTermination()
    assert rows(target.read()) == build_reference_lexicon(initial_texts + new_texts)


def test_job_scores_accumulate_across_batches(harness, lexicon):
    target = harness.table(schemas.LIVE_SCORES)
    first_batch = [
        make_message("A", "good"),
        make_message("B", None),
        make_message("C", "good"),
        make_message("D", "unheard"),
    ]
    second_batch = [
        make_message("A", "bad"),
        make_message("B", "good"),
        make_message("C", "unheard"),
        make_message("D", None),
    ]
    harness.feed(
        schemas.MESSAGES,
        first_batch,
        second_batch,
        lambda stream: jobs.track_scores(stream, lexicon, target, harness.run),
    )
    assert rows(target.read()) == [
        ("A", 2, -1, 0),
        ("B", 2, 2, 1),
        ("C", 2, 2, 1),
        ("D", 2, None, None),
    ]


def test_track_statuses_handles_out_of_order_updates_and_deletes(spark, harness):
    target = harness.table(schemas.TRACKED_JOBS)
    initial_jobs = [
        {"id": job_id, "guid": guid, "job_status": "CREATED"}
        for job_id, guid in enumerate("ABCDE")
    ]
    target.create(create_df(spark, schemas.TRACKED_JOBS, initial_jobs))
    first_batch = [
        ("a", "FAILED", 5, None),
        ("B", "DELETED", 2, None),
        ("C", "FAILED", 9, None),
    ]
    second_batch = [
        ("A", "CALLED SPARK", 4, None),
        ("B", "FAILED", 7, None),
        ("c", "DELETED", 1, None),
        ("D", "FAILED", 3, None),
    ]
    harness.feed(
        schemas.STATUS_UPDATES,
        first_batch,
        second_batch,
        lambda stream: jobs.track_statuses(stream, target, harness.run),
    )
    assert rows(target.read(), "guid", "job_status", "last_seq") == [
        ("A", "FAILED", 5),
        ("D", "FAILED", 3),
        ("E", "CREATED", None),
    ]


def test_quota_progress_accumulates_across_batches(spark, harness):
    target = harness.table(schemas.QUOTA_PROGRESS)
    quotas = create_df(
        spark, schemas.JOBS, [{"guid": "A", "min_messages": 2}, {"guid": "B"}]
    )
    first_batch = [make_message("A", None), make_message("b", None)]
    second_batch = [make_message("A", None)] * 2
    harness.feed(
        schemas.MESSAGES,
        first_batch,
        second_batch,
        lambda stream: jobs.track_quotas(stream, quotas, target, harness.run),
    )
    assert rows(target.read()) == [("A", 3, "3 / 2", True), ("B", 0, "0 / 5000", False)]


def test_route_comments_deduplicates_fetches(spark, harness):
    target = harness.table(schemas.ROUTED_COMMENTS)
    subscribed_jobs = create_df(
        spark,
        schemas.JOBS,
        [{"guid": guid, "subreddit": "films", "topic": "cat"} for guid in "AB"],
    )
    threads = create_df(
        spark, schemas.THREADS, [("t", "films", "cat", 0.0), ("u", "films", "dog", 0.0)]
    )

    def start_query(comments):
        return discussions.route_comments(
            comments, subscribed_jobs, threads, SearchSettings(0), target, harness.run
        )

    second_batch = [
        make_fetch("c"),
        make_fetch("c", retrieved=2),
        make_fetch("c", retrieved=3, score=0),
        make_fetch("d", thread_id="u"),
    ]
    harness.feed(schemas.COMMENTS, [make_fetch("c")], second_batch, start_query)
    assert rows(target.read(), "job_guid", "retrieved_utc") == [
        ("A", 1),
        ("A", 2),
        ("B", 1),
        ("B", 2),
    ]


def test_daily_sentiment_deduplicates_comments_and_accepts_late_data(harness, lexicon):
    def make_dated_message(guid, body, year):
        return make_message(
            guid,
            body,
            created=datetime(year, 1, 1, tzinfo=UTC),
            subreddit_name_prefixed="r/Films",
        )

    def start_query(messages):
        return discussions.track_daily_sentiment(messages, lexicon, target, harness.run)

    target = harness.table(schemas.DAILY_SENTIMENT)
    second_batch = [
        make_dated_message("B", "good", 2023),
        make_dated_message("B", "bad", 2023),
        make_dated_message("B", None, 2001),
    ]
    harness.feed(
        schemas.MESSAGES,
        [make_dated_message("A", "good", 2023)],
        second_batch,
        start_query,
    )
    assert rows(target.read()) == [
        ("r/films", date(2001, 1, 1), 1, 0),
        ("r/films", date(2023, 1, 1), 2, -1),
    ]


def test_late_comment_merges_two_bursts(harness):
    def to_datetime(seconds):
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)

    target = harness.table(schemas.BURSTS)
    first_batch = [
        make_fetch("a", 0.0),
        make_fetch("c", 7200.0),
        make_fetch("d", 10800.5),
        make_fetch("e", 5.0, thread_id="quiet"),
    ]
    second_batch = [
        make_fetch("b", 3600.0),
        make_fetch("a", 0.0, retrieved=2),
        make_fetch("untimed", None),
    ]
    harness.feed(
        schemas.COMMENTS,
        first_batch,
        second_batch,
        lambda stream: discussions.track_bursts(stream, target, harness.run),
    )
    assert rows(target.read()) == [
        ("quiet", to_datetime(5), to_datetime(5), 1),
        ("t", to_datetime(0), to_datetime(7200), 3),
        ("t", to_datetime(10800.5), to_datetime(10800.5), 1),
    ]


def test_early_comment_is_joined_to_late_arriving_thread(harness):
    def start_query():
        return discussions.pair_early_comments(threads, comments, target, harness.run)

    target = harness.table(schemas.EARLY_COMMENTS)
    threads = harness.deliver(schemas.THREADS, [("t", "films", "", 0.0)], "threads")
    comments = harness.deliver(
        schemas.COMMENTS,
        [make_fetch("a", 0.0), make_fetch("waits", 10.0, thread_id="u")],
    )
    start_query().awaitTermination()
    harness.deliver(
        schemas.THREADS, [("t", "films", "", 0.0), ("u", None, "", 4.0)], "threads"
    )
    harness.deliver(
        schemas.COMMENTS,
        [
            make_fetch("a", 0.0),
            make_fetch("b", 3600.0),
            make_fetch("late", 3600.5),
            make_fetch("before", -1.0),
        ],
    )
    harness.drain_with_stops(start_query)
    assert rows(target.read(), "comment_id", "delay_seconds") == [
        ("a", 0.0),
        ("b", 3600.0),
        ("waits", 6.0),
    ]


def test_only_unmatched_comments_are_buffered(harness):
    target = harness.table(schemas.EARLY_COMMENTS)
    pending_table = harness.table(schemas.PENDING_COMMENTS, "checkpoint/waiting")
    comments = harness.deliver(
        schemas.COMMENTS,
        [
            make_fetch("early"),
            make_fetch("late", 9e3),
            make_fetch("waits", thread_id="u"),
        ],
    )
    for thread, expected_pending in [
        (("t", "films", "", 0.0), [("waits",)]),
        (("u", "films", "", None), []),
    ]:
        threads = harness.deliver(schemas.THREADS, [thread], "threads")
        query = discussions.pair_early_comments(threads, comments, target, harness.run)
        query.awaitTermination()
        assert (
            rows(pending_table.read(), "comment_id") == expected_pending
            and not query.lastProgress.stateOperators
        )
    assert rows(target.read(), "comment_id") == [("early",)]


def test_pair_early_comments_handles_nulls_and_duplicates(harness):
    target = harness.table(schemas.EARLY_COMMENTS)
    pending_table = harness.table(schemas.PENDING_COMMENTS, "checkpoint/waiting")
    fetches = [
        *[
            make_fetch("early", 1.0),
            make_fetch("late", 9e3),
            make_fetch("orphan", thread_id="never listed"),
        ]
        * 2,
        make_fetch("untimed", None),
        make_fetch("not a number", float("nan")),
        make_fetch("no thread", thread_id=None),
        make_fetch("untimed thread", thread_id="u"),
        {**make_fetch("no body"), "body": None},
    ]
    for thread_batch in [
        [(None, "films", "", 0.0)],
        [("t", None, None, 0.0)] * 2 + [("u", "films", "", None)],
        [],
    ]:
        threads = harness.deliver(schemas.THREADS, thread_batch, "threads")
        comments = harness.deliver(schemas.COMMENTS, fetches)
        discussions.pair_early_comments(
            threads, comments, target, harness.run
        ).awaitTermination()
    assert rows(target.read()) == [("early", 1, "t", None, 1.0, "")]
    assert rows(pending_table.read(), "comment_id") == [("orphan",)] * 3


def test_pair_early_comments_uses_one_skew_join_per_batch(spark, harness):
    def record_and_unpersist(cached_df):
        cached_plans.append(
            cached_df.select("*")._jdf.queryExecution().executedPlan().toString()
        )
        return original_unpersist(cached_df)

    threads = harness.deliver(
        schemas.THREADS, [(str(i), "films", "", 0.0) for i in range(50)], "threads"
    )
    fetches = spark.range(3_000, numPartitions=6).selectExpr(
        "string(id) AS comment_id", "string(if(id % 3 = 0, id % 100, 0)) AS thread_id"
    )
    fetches = fetches.crossJoin(
        broadcast(
            create_df(spark, schemas.COMMENTS, [make_fetch("")]).drop(*fetches.columns)
        )
    )
    fetches.write.parquet(str(harness.folder / "inbox"))
    comments = harness.deliver(schemas.COMMENTS, [])
    target = harness.table(schemas.EARLY_COMMENTS)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    cached_plans = []
    original_unpersist = type(fetches).unpersist
    with session_settings(spark, settings), recorded_writes() as write_plans:
        with mock.patch.object(type(fetches), "unpersist", record_and_unpersist):
            discussions.pair_early_comments(
                threads, comments, target, harness.run
            ).awaitTermination()
    assert target.read().count() == 2_500
    assert not any(
        "Join Inner" in plan or "Join LeftAnti, (thread_id" in plan
        for plan in write_plans
    )
    assert sum("SortMergeJoin(skew=true)" in plan for plan in cached_plans) == 1


def test_requests_are_processed_exactly_once_across_restarts(
    spark, harness, lexicon, tmp_path
):
    def start_query():
        return jobs.answer_requests(
            requests,
            store,
            threads,
            comments,
            renamed_lexicon,
            SearchSettings(0),
            harness.run,
        )

    store = JobStore.at(spark, str(tmp_path / "store"))
    renamed_lexicon = lexicon.toDF("term", "posCount", "negCount")
    threads = create_df(spark, schemas.THREADS, [("t", "films", "cat", 0.0)])
    comments = create_df(
        spark, schemas.COMMENTS, [{**make_fetch("c"), "body": "good bad"}]
    )
    requests = harness.deliver(
        schemas.REQUESTS,
        [(1, "films", "cat", 5), (1, "films", "cat", 5), (2, "films", "", 5)],
    )
    submitted_id = (
        jobs.submit_request(spark, str(tmp_path / "inbox"), "films", "dog").first().id
    )
    with stopped_after(6):
        start_query().awaitTermination()
    start_query().awaitTermination()
    outcomes = rows(get_job_outcomes(store), "id", "messages", "score", "job_status")
    assert outcomes == [(1, 1, -1, "COMPLETED"), (submitted_id, 0, None, "FAILED")]
    assert [
        table.read().count() for table in (store.messages, store.results, store.refused)
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    "other_threads, reductions",
    [(0, 1), (50, 2)],
    ids=["whole dump once", "picked out"],
)
def test_request_batches_share_latest_comments(
    spark, harness, lexicon, tmp_path, other_threads, reductions
):
    thread_records = [
        ("t", "films", "cat", 0.0),
        *[("u", "films", "dog", 0.0)] * 2,
        ("v", None, None, None),
    ]
    threads = create_df(
        spark,
        schemas.THREADS,
        thread_records + [(f"w{n}", "films", "eel", 0.0) for n in range(other_threads)],
    )
    fetches = [
        *[{**make_fetch("twice"), "body": "good"}] * 2,
        {**make_fetch("moved"), "body": "good"},
        {**make_fetch("moved", retrieved=2, thread_id="u"), "body": "bad"},
        {**make_fetch("no body"), "body": None},
        make_fetch("empty", thread_id="u"),
        make_fetch("no thread", thread_id=None),
    ]
    harness.deliver(schemas.REQUESTS, [(1, "films", "cat", None), (2, None, "cat", 5)])
    harness.deliver(
        schemas.REQUESTS, [(3, "films", "dog", 5)] * 2 + [(4, "films", "?", 5)]
    )
    requests = read_parquet_stream(
        spark, str(tmp_path / "inbox"), schemas.REQUESTS.ddl, files_per_batch=1
    )
    store = JobStore.at(spark, str(tmp_path / "store"))
    static_inputs = (threads, create_df(spark, schemas.COMMENTS, fetches))
    with recorded_writes() as write_plans:
        jobs.answer_requests(
            requests, store, *static_inputs, lexicon, SearchSettings(0), harness.run
        ).awaitTermination()
    assert rows(get_job_outcomes(store), "id", "messages", "score") == [
        (1, 1, 2),
        (3, 2, -3),
        (4, 0, None),
    ]
    assert (
        sum(plan.count("WindowGroupLimit [comment_id") for plan in write_plans)
        == reductions
    )


def test_stream_identity_depends_on_checkpoint_not_path_format(
    harness, lexicon, tmp_path
):
    target = harness.table(schemas.LIVE_SCORES)
    messages = harness.deliver(schemas.MESSAGES, [make_message("A", "good")])

    def run_query(checkpoint):
        jobs.track_scores(
            messages, lexicon, target, StreamRun(checkpoint)
        ).awaitTermination()

    with stopped_after(1, leaving_files=False):
        run_query(f"{tmp_path}/first")
    run_query(f"file://{tmp_path}/first")
    assert rows(target.read(), "messages") == [(1,)]
    run_query(f"{tmp_path}/second")
    assert rows(target.read(), "messages") == [(2,)]


def test_processing_time_trigger_keeps_query_running(harness):
    target = harness.table(schemas.LEXICON)
    texts = harness.deliver(schemas.LABELLED_TEXTS, [("film", 1)])
    query = training.count_words(
        texts, target, StreamRun(harness.run.checkpoint, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert rows(target.read()) == [("film", 1, 0)]
        harness.deliver(schemas.LABELLED_TEXTS, [("film", 0)])
        # The first call may return based on a directory listing that started before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
        assert rows(target.read()) == [("film", 1, 1)]
    finally:
        query.stop()


def test_stream_continues_when_no_job_matches(spark, harness):
    target = harness.table(schemas.QUOTA_PROGRESS)
    empty_jobs = create_df(spark, schemas.JOBS, [])
    for _ in range(2):
        messages = harness.deliver(schemas.MESSAGES, [make_message("A", None)])
        jobs.track_quotas(messages, empty_jobs, target, harness.run).awaitTermination()
    assert rows(target.read()) == []


@pytest.mark.parametrize("memory, remembered", [("1 hour", 3), ("1 millisecond", 1)])
def test_retention_period_bounds_state_size(harness, memory, remembered):
    target = harness.table(schemas.BURSTS)
    run = StreamRun(harness.run.checkpoint, memory=memory)
    for comment_id in "abc":
        query = discussions.track_bursts(
            harness.deliver(schemas.COMMENTS, [make_fetch(comment_id)] * 2), target, run
        )
        query.awaitTermination()
    assert rows(target.read(), "comments") == [(3,)]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [remembered]


def test_duplicates_are_dropped_before_the_shuffle(harness):
    comments = harness.deliver(
        schemas.COMMENTS, [make_fetch("hot")] * 5_000 + [make_fetch("other")]
    )
    query = discussions.track_bursts(
        comments, harness.table(schemas.BURSTS), harness.run
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_replay_emits_all_rows_across_multiple_batches(spark, harness):
    target = harness.table(schemas.LEXICON)
    batches = []
    stream = replay_as_stream(spark.range(10, numPartitions=1))
    harness.run.start(
        stream, target, lambda batch, _: batches.append(rows(batch))
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(zip(range(10)))
