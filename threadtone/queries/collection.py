"""Queries for thread search, comment collection and job scoring."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.analytics import freshness
from threadtone.operators import search
from threadtone.operators.collection import compute_expected_progress
from threadtone.operators.jobs import with_progress
from threadtone.operators.lexicon import train_lexicon
from threadtone.plans import workflow
from threadtone.plans.job_store import adopt_tables
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import (
    AS_OF,
    SEARCH_SETTINGS,
    create_scratch_job_store,
    create_scratch_table,
    train_weights,
)
from threadtone.schemas import MESSAGES
from threadtone.sources.dataset import Dataset


def search_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's matching threads from the past year, ranked by relevance and paginated."""
    data = Dataset(spark, data_dir)
    return search.search_threads(data["jobs"], data["threads"], SEARCH_SETTINGS)


SEARCH_THREADS_SQL = f"""
    WITH {sql.matches_ctes("jobs")}
    SELECT guid AS job_guid, thread_id, relevance, rank, page FROM matches JOIN asked USING (id)
"""


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's expected thread and message counts, and its progress against the quota."""
    data = Dataset(spark, data_dir)
    return with_progress(
        compute_expected_progress(
            data["jobs"], data["threads"], data["raw_comments"], SEARCH_SETTINGS
        ).drop("matched")
    )


COLLECTION_PROGRESS_SQL = f"""
    WITH {sql.collection_ctes("jobs")},
    counts AS (
        SELECT guid, quota, (SELECT count(*) FROM taken WHERE taken.id = asked.id) AS threads,
               (SELECT count(*) FROM collected WHERE collected.id = asked.id) AS messages
        FROM asked)
    SELECT guid, threads, messages, messages || ' / ' || quota AS progress, messages >= quota AS quota_met FROM counts
"""


def collect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every job's comments, page by page until its quota is met, and store them as messages."""
    data = Dataset(spark, data_dir)
    target = create_scratch_table(spark, "messages", MESSAGES)
    collection = workflow.collect_messages(
        data["jobs"], data["threads"], data["raw_comments"], SEARCH_SETTINGS, target
    )
    return collection.messages


COLLECT_MESSAGES_SQL = f"""
    WITH {sql.collection_ctes("jobs")}
    SELECT guid AS job_guid, comment_id, {sql.MESSAGE_COLUMNS} FROM collected JOIN asked USING (id)
"""


def resume_stopped_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart jobs interrupted before or during collection, replacing their partially collected messages."""
    data = Dataset(spark, data_dir)
    store = create_scratch_job_store(spark)
    adopt_tables(store, data["jobs"], messages=data["messages"])
    return workflow.collect_open_jobs(
        store, data["threads"], data["raw_comments"], SEARCH_SETTINGS
    )


RESUME_STOPPED_COLLECTION_SQL = f"""
    WITH {sql.collection_ctes("jobs WHERE job_status IN ('CREATED', 'FETCHING MESSAGES')")}
    SELECT guid, (SELECT count(*) FROM messages WHERE job_guid = guid) AS discarded,
           (SELECT count(*) FROM collected WHERE collected.id = asked.id) AS collected,
           if(id IN (SELECT id FROM matches), 'CALLED SPARK', 'FAILED') AS job_status
    FROM asked
"""


def score_pending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the jobs in ``SCORING`` status that have no result yet."""
    data = Dataset(spark, data_dir)
    store = create_scratch_job_store(spark)
    adopt_tables(store, data["jobs"], results=data["job_results"])
    return workflow.score_pending_jobs(
        store, train_lexicon(data["training_texts"]), AS_OF, data["messages"]
    )


SCORE_PENDING_JOBS_SQL = f"""
    WITH {sql.WEIGHTS_CTE},
    totals AS (
        SELECT job_guid AS guid, sum(weight)::BIGINT AS score
        FROM {sql.MESSAGE_WORDS} JOIN weights USING (word) GROUP BY ALL)
    SELECT guid AS jobid, score, (score >= 0)::INT AS results, if(score IS NULL, 'FAILED', 'COMPLETED') AS job_status
    FROM jobs LEFT JOIN totals USING (guid)
    WHERE jobs.job_status = 'CALLED SPARK' AND upper(guid) NOT IN (SELECT upper(jobid) FROM job_results)
"""


def run_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the requests end to end in a new job store and return their verdicts."""
    data = Dataset(spark, data_dir)
    lexicon = train_lexicon(data["training_texts"])
    return workflow.run_jobs(
        create_scratch_job_store(spark),
        data["requests"],
        data["threads"],
        data["raw_comments"],
        lexicon,
        SEARCH_SETTINGS,
    )


RUN_JOBS_SQL = f"""
    WITH {sql.collection_ctes("requests WHERE subreddit <> '' AND topic <> ''")}, {sql.WEIGHTS_CTE}, {sql.scored_cte("collected")},
    totals AS (
        SELECT id, count(*) AS size, sum(sentiment) FILTER (known > 0)::BIGINT AS total FROM scored GROUP BY id)
    SELECT id, subreddit, topic, coalesce(size, 0) AS messages, total AS score, (total >= 0)::INT AS result,
           if(total IS NULL, 'FAILED', 'COMPLETED') AS job_status
    FROM asked LEFT JOIN totals USING (id)
"""


def reusable_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new requests to the verdicts of recent jobs with the same search and an equal or larger quota."""
    data = Dataset(spark, data_dir)
    return freshness.find_reusable_verdicts(
        data["requests"], data["jobs"], data["job_results"], AS_OF
    )


_SEARCH = f"lower(subreddit) AS community, list_sort(list_distinct({sql.terms_expr('topic')})) AS wanted"

REUSABLE_VERDICTS_SQL = f"""
    WITH undisputed AS (
        SELECT upper(jobid) AS key, min(results) AS result FROM job_results
        GROUP BY key HAVING count(DISTINCT results) = 1),
    answered AS (
        SELECT guid, created_datetime AS made, result, coalesce(min_messages, 5000) AS offered, {_SEARCH}
        FROM jobs JOIN undisputed ON upper(guid) = key
        WHERE {sql.to_utc("made")} BETWEEN TIMESTAMP '2023-12-02' AND TIMESTAMP '2024-01-01'),
    waiting AS (
        SELECT id, coalesce(min_messages, 5000) AS quota, {_SEARCH}
        FROM requests ANTI JOIN jobs USING (id) WHERE subreddit <> '')
    SELECT id, guid AS job_guid, {sql.to_utc("made")} AS created_datetime, result
    FROM waiting JOIN answered USING (community, wanted) WHERE len(wanted) > 0 AND offered >= quota
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY made DESC, guid DESC) = 1
"""


def overtaken_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments posted on each job's topic since the job was created, and flag verdicts that they reverse."""
    data = Dataset(spark, data_dir)
    return freshness.compute_verdict_drift(
        data["jobs"],
        data["threads"],
        data["raw_comments"],
        train_weights(data),
        SEARCH_SETTINGS,
    )


OVERTAKEN_VERDICTS_SQL = f"""
    WITH {sql.matches_ctes("jobs")}, {sql.SCORED_COMMENTS_CTES},
    said AS (
        SELECT guid, sentiment, known, {sql.CREATED} <= {sql.to_utc("created_datetime")} AS earlier
        FROM scored JOIN matches USING (thread_id) JOIN asked USING (id) WHERE depth < 4)
    SELECT guid, count(*) FILTER (earlier) AS comments_before, count(*) FILTER (NOT earlier) AS comments_since,
           sum(if(earlier, sentiment, 0))::BIGINT AS sentiment_before,
           sum(if(earlier, 0, sentiment))::BIGINT AS sentiment_since,
           if(sum(known) FILTER (earlier) > 0, (sentiment_before >= 0) <> (sum(sentiment) >= 0), NULL) AS overtaken
    FROM said WHERE earlier IS NOT NULL GROUP BY guid
"""
