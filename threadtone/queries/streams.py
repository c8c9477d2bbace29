"""Streaming queries that replay their input tables and stop once all rows are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone import schemas
from threadtone.operators.lexicon import train_lexicon
from threadtone.plans.job_store import adopt_tables
from threadtone.plans.workflow import get_job_outcomes
from threadtone.queries import sql_parts as sql
from threadtone.queries.collection import RUN_JOBS_SQL
from threadtone.queries.support import (
    SEARCH_SETTINGS,
    create_scratch_job_store,
    create_scratch_table,
    materialize_lexicon,
)
from threadtone.scratch import scratch_path
from threadtone.sources.dataset import Dataset
from threadtone.streaming import discussions, jobs, training
from threadtone.streaming.inputs import replay_as_stream, replay_json_lines
from threadtone.streaming.runner import StreamRun


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review files as they arrive, quarantining malformed lines."""
    lines = replay_json_lines(Dataset(spark, data_dir)["review_lines"])
    target = create_scratch_table(spark, "reviews", schemas.LOADED_REVIEWS)
    quarantine = create_scratch_table(spark, "quarantine", schemas.REJECTED_LINES)
    training.load_reviews(
        lines, target, quarantine, _create_stream_run(spark)
    ).awaitTermination()
    return target.read().drop("review_source")


STREAM_REVIEW_FILES_SQL = f"""
    WITH {sql.PARSED_LINES_CTES} SELECT overall, review_text FROM parsed WHERE length(review_text) <= 8000
"""


def stream_lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the lexicon as labelled texts arrive."""
    texts = replay_as_stream(Dataset(spark, data_dir)["training_texts"])
    target = create_scratch_table(spark, "lexicon", schemas.LEXICON)
    training.count_words(texts, target, _create_stream_run(spark)).awaitTermination()
    return target.read()


STREAM_LEXICON_COUNTS_SQL = sql.lexicon_query("training_texts")


def stream_run_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process incoming requests end to end in a new job store and return the job outcomes."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_job_store(spark)
    static_inputs = (
        dataset["threads"],
        dataset["raw_comments"],
        materialize_lexicon(dataset),
    )
    jobs.answer_requests(
        replay_as_stream(dataset["requests"]),
        store,
        *static_inputs,
        SEARCH_SETTINGS,
        _create_stream_run(spark),
    ).awaitTermination()
    return get_job_outcomes(store)


STREAM_RUN_JOBS_SQL = RUN_JOBS_SQL


def stream_job_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each job's score and verdict as its messages arrive."""
    dataset = Dataset(spark, data_dir)
    target = create_scratch_table(spark, "scores", schemas.LIVE_SCORES)
    messages = replay_as_stream(dataset["messages"].select("job_guid", "body"))
    jobs.track_scores(
        messages,
        train_lexicon(dataset["training_texts"]),
        target,
        _create_stream_run(spark),
    ).awaitTermination()
    return target.read().withColumn("score", col("score").try_cast("bigint"))


STREAM_JOB_SCORES_SQL = f"""
    WITH {sql.SCORED_MESSAGES_CTES}
    SELECT job_guid AS jobid, count(*) AS messages, sum(sentiment) FILTER (known > 0)::BIGINT AS score,
           (sum(sentiment) FILTER (known > 0) >= 0)::INT AS results
    FROM scored GROUP BY job_guid
"""


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status updates and deletes to the jobs table, handling late, duplicate and out-of-order events."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_job_store(spark)
    adopt_tables(store, dataset["jobs"])
    jobs.track_statuses(
        replay_as_stream(dataset["status_updates"]),
        store.jobs,
        _create_stream_run(spark),
    ).awaitTermination()
    return store.jobs.read().select("id", "guid", "job_status", "last_seq")


STREAM_JOB_STATUS_SQL = """
    SELECT id, jobs.guid, coalesce(arg_max(status, seq), job_status) AS job_status, max(seq) AS last_seq
    FROM jobs LEFT JOIN status_updates ON upper(jobs.guid) = upper(status_updates.guid)
    GROUP BY id, jobs.guid, jobs.job_status HAVING count(*) FILTER (status = 'DELETED') = 0
"""


def stream_quota_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each job's progress toward its quota as messages are stored."""
    dataset = Dataset(spark, data_dir)
    target = create_scratch_table(spark, "progress", schemas.QUOTA_PROGRESS)
    messages = replay_as_stream(dataset["messages"].select("job_guid"))
    jobs.track_quotas(
        messages, dataset["jobs"], target, _create_stream_run(spark)
    ).awaitTermination()
    return target.read()


STREAM_QUOTA_PROGRESS_SQL = """
    SELECT guid, count(job_guid) AS messages, count(job_guid) || ' / ' || coalesce(min_messages, 5000) AS progress,
           count(job_guid) >= coalesce(min_messages, 5000) AS quota_met
    FROM jobs LEFT JOIN messages ON job_guid = guid GROUP BY id, guid, min_messages
"""


def stream_route_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming comment to every job whose subreddit and topic match its thread."""
    dataset = Dataset(spark, data_dir)
    target = create_scratch_table(spark, "routed", schemas.ROUTED_COMMENTS)
    comments = replay_as_stream(dataset["raw_comments"])
    run = _create_stream_run(spark)
    discussions.route_comments(
        comments, dataset["jobs"], dataset["threads"], SEARCH_SETTINGS, target, run
    ).awaitTermination()
    return target.read()


STREAM_ROUTE_COMMENTS_SQL = f"""
    WITH {sql.matches_ctes("jobs")}
    SELECT DISTINCT guid AS job_guid, comment_id, retrieved_utc, thread_id, score, body
    FROM raw_comments JOIN matches USING (thread_id) JOIN asked USING (id) WHERE depth < 4 AND {sql.USABLE_PREDICATE}
"""


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment per subreddit, deduplicating comments across jobs."""
    dataset = Dataset(spark, data_dir)
    target = create_scratch_table(spark, "days", schemas.DAILY_SENTIMENT)
    messages = replay_as_stream(dataset["messages"])
    lexicon_df = train_lexicon(dataset["training_texts"])
    discussions.track_daily_sentiment(
        messages, lexicon_df, target, _create_stream_run(spark)
    ).awaitTermination()
    return target.read()


STREAM_DAILY_SENTIMENT_SQL = f"""
    WITH {sql.SCORED_MESSAGES_CTES}
    SELECT lower(subreddit_name_prefixed) AS subreddit, {sql.to_utc("created")}::DATE AS day, count(*) AS comments,
           sum(sentiment)::BIGINT AS sentiment
    FROM (SELECT DISTINCT subreddit_name_prefixed, created, permalink, body, sentiment FROM scored)
    WHERE subreddit_name_prefixed IS NOT NULL AND created IS NOT NULL GROUP BY ALL
"""


def stream_thread_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize comments into activity bursts to detect when a thread is inactive and ready to collect."""
    comments = replay_as_stream(
        Dataset(spark, data_dir)["raw_comments"].select(
            "thread_id", "comment_id", "created_utc"
        )
    )
    target = create_scratch_table(spark, "bursts", schemas.BURSTS)
    discussions.track_bursts(
        comments, target, _create_stream_run(spark)
    ).awaitTermination()
    return target.read()


STREAM_THREAD_BURSTS_SQL = f"""
    WITH moments AS (
        SELECT thread_id, {sql.CREATED} AS moment, count(*) AS size
        FROM (SELECT DISTINCT thread_id, comment_id, created_utc FROM raw_comments) GROUP BY ALL),
    gaps AS (
        SELECT *, epoch_ms(moment) - epoch_ms(lag(moment) OVER (PARTITION BY thread_id ORDER BY moment)) AS gap
        FROM moments WHERE moment IS NOT NULL),
    bursts AS (
        SELECT *, count(*) FILTER (gap > 3600000) OVER (PARTITION BY thread_id ORDER BY moment) AS burst FROM gaps)
    SELECT thread_id, min(moment) AS started, max(moment) AS ended, sum(size)::BIGINT AS comments
    FROM bursts GROUP BY thread_id, burst
"""


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the thread and comment streams to find comments posted in each thread's first hour."""
    dataset = Dataset(spark, data_dir)
    target = create_scratch_table(spark, "early", schemas.EARLY_COMMENTS)
    threads = replay_as_stream(dataset["threads"])
    comments = replay_as_stream(dataset["raw_comments"])
    discussions.pair_early_comments(
        threads, comments, target, _create_stream_run(spark)
    ).awaitTermination()
    return target.read()


STREAM_EARLY_COMMENTS_SQL = f"""
    SELECT DISTINCT comment_id, retrieved_utc, thread_id, subreddit,
           raw_comments.created_utc - threads.created_utc AS delay_seconds, body
    FROM raw_comments JOIN threads USING (thread_id) WHERE delay_seconds BETWEEN 0 AND 3600 AND {sql.USABLE_PREDICATE}
"""


def _create_stream_run(spark: SparkSession) -> StreamRun:
    # Use one state partition per core, since each partition adds files and a task to every micro-batch.
    return StreamRun(
        scratch_path(spark, "stream"),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
