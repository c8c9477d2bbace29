"""Sentiment and vocabulary queries for threads, subreddits and topics."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.analytics import authorship, discussions, vocabulary
from threadtone.operators.comments import get_latest_fetches, rank_comments
from threadtone.operators.lexicon import train_lexicon
from threadtone.plans.ingestion import store_comment_history
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import create_scratch_table, train_weights
from threadtone.schemas import COMMENT_VERSIONS
from threadtone.sources.dataset import Dataset


def rank_thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank comments by score within each thread, using the latest fetch of each comment."""
    comments = get_latest_fetches(Dataset(spark, data_dir)["raw_comments"])
    return rank_comments(comments.select("comment_id", "thread_id", "score"))


RANK_THREAD_COMMENTS_SQL = f"""
    WITH {sql.LATEST_COMMENTS_CTE}
    SELECT comment_id, thread_id, score,
           row_number() OVER (PARTITION BY thread_id ORDER BY score DESC NULLS LAST, comment_id) AS rank
    FROM latest
"""


def comment_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments kept and dropped by the collection filters, by subreddit and drop reason."""
    return discussions.compute_filter_funnel(Dataset(spark, data_dir)["raw_comments"])


COMMENT_FILTER_FUNNEL_SQL = f"""
    WITH {sql.LATEST_COMMENTS_CTE}
    SELECT lower(subreddit_name_prefixed) AS subreddit,
           CASE WHEN depth IS NULL THEN 'no_depth' WHEN depth >= 4 THEN 'too_deep'
                WHEN score IS NULL OR author IS NULL OR body IS NULL THEN 'missing_field'
                WHEN score <= 0 THEN 'low_score' WHEN body = '[removed]' THEN 'removed' ELSE 'kept' END AS outcome,
           count(*) AS comments
    FROM latest GROUP BY ALL
"""


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each thread's sentiment and its positive and negative comment counts."""
    data = Dataset(spark, data_dir)
    return discussions.compute_thread_sentiment(
        data["raw_comments"], data["threads"], train_weights(data)
    )


THREAD_SENTIMENT_SQL = f"""
    WITH {sql.SCORED_COMMENTS_CTES}
    SELECT thread_id, title, count(*) AS comments, count(*) FILTER (sentiment > 0) AS positive,
           count(*) FILTER (sentiment < 0) AS negative, sum(sentiment)::BIGINT AS sentiment,
           CASE WHEN sum(known) > 0 THEN (sum(sentiment) >= 0)::INT END AS result
    FROM scored LEFT JOIN (SELECT DISTINCT thread_id, title FROM threads) USING (thread_id) GROUP BY thread_id, title
"""


def subreddit_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sentiment per subreddit, with a four-week moving average."""
    data = Dataset(spark, data_dir)
    return discussions.compute_weekly_trend(data["raw_comments"], train_weights(data))


SUBREDDIT_SENTIMENT_TREND_SQL = f"""
    WITH {sql.SCORED_COMMENTS_CTES},
    weekly AS (
        SELECT lower(subreddit_name_prefixed) AS subreddit, date_trunc('week', {sql.CREATED})::DATE AS week,
               count(*) AS comments, sum(sentiment)::BIGINT AS sentiment
        FROM scored GROUP BY ALL)
    SELECT *, sum(sentiment) OVER recent / sum(comments) OVER recent AS moving_mean
    FROM weekly WHERE subreddit IS NOT NULL AND week IS NOT NULL
    WINDOW recent AS (PARTITION BY subreddit ORDER BY week RANGE INTERVAL 21 DAYS PRECEDING)
"""


def topic_sentiment_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by requested topic across all subreddits, with one row per topic and subreddit."""
    data = Dataset(spark, data_dir)
    return discussions.compute_topic_sentiment(
        data["requests"], data["threads"], data["raw_comments"], train_weights(data)
    )


TOPIC_SENTIMENT_BY_SUBREDDIT_SQL = f"""
    WITH {sql.SCORED_COMMENTS_CTES},
    topics AS (SELECT DISTINCT list_sort(list_distinct({sql.terms_expr("topic")})) AS wanted FROM requests),
    titles AS (
        SELECT DISTINCT thread_id, lower(subreddit) AS subreddit, unnest({sql.terms_expr("title")}) AS term
        FROM threads WHERE subreddit IS NOT NULL),
    matches AS (
        SELECT wanted, subreddit, thread_id FROM (SELECT wanted, unnest(wanted) AS term FROM topics)
        JOIN titles USING (term) GROUP BY wanted, subreddit, thread_id HAVING count(*) = len(wanted))
    SELECT array_to_string(wanted, ' ') AS topic, subreddit, count(*) AS comments, sum(sentiment)::BIGINT AS sentiment
    FROM matches JOIN scored USING (thread_id) GROUP BY ALL
"""


def frequent_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent out-of-vocabulary words per subreddit."""
    data = Dataset(spark, data_dir)
    return vocabulary.find_frequent_oov_words(data["messages"], train_weights(data))


FREQUENT_UNKNOWN_WORDS_SQL = f"""
    WITH {sql.WEIGHTS_CTE},
    counts AS (
        SELECT lower(subreddit_name_prefixed) AS subreddit, word, count(*) AS occurrences,
               count(DISTINCT job_guid) AS jobs
        FROM {sql.MESSAGE_WORDS} ANTI JOIN weights USING (word) WHERE subreddit_name_prefixed IS NOT NULL GROUP BY ALL)
    SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY occurrences DESC, word)::INT AS rank,
           word, occurrences, jobs
    FROM counts QUALIFY rank <= 20
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that each account for at least 0.1% of all comment tokens."""
    return vocabulary.find_stop_word_candidates(
        Dataset(spark, data_dir)["raw_comments"]
    )


APPROX_FREQUENT_WORDS_SQL = f"""
    SELECT word, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_words
    FROM (SELECT unnest({sql.words("body")}) AS word FROM raw_comments)
    GROUP BY word QUALIFY occurrences * 1000 >= total_words
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and author counts per subreddit and for the whole dump."""
    return vocabulary.estimate_vocabulary_sizes(
        Dataset(spark, data_dir)["raw_comments"]
    )


def comment_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each comment's text history (SCD Type 2), with the sentiment change from each edit or removal."""
    data = Dataset(spark, data_dir)
    table = create_scratch_table(spark, "comment-versions", COMMENT_VERSIONS)
    store_comment_history(
        data["raw_comments"], train_lexicon(data["training_texts"]), table
    )
    return table.read()


COMMENT_REVISION_HISTORY_SQL = f"""
    WITH {sql.WEIGHTS_CTE}, {sql.scored_cte("(SELECT DISTINCT comment_id, retrieved_utc, body FROM raw_comments)")},
    starts AS (
        SELECT comment_id, retrieved_utc AS valid_from, body, if(body = '[removed]', 0, sentiment) AS mood FROM scored
        WINDOW fetched AS (PARTITION BY comment_id ORDER BY retrieved_utc)
        QUALIFY row_number() OVER fetched = 1 OR body IS DISTINCT FROM lag(body) OVER fetched)
    SELECT comment_id, row_number() OVER in_order AS version, valid_from, lead(valid_from) OVER in_order AS valid_to,
           CASE WHEN version = 1 THEN 'first' WHEN body = '[removed]' THEN 'removed' ELSE 'edited' END AS change,
           body, mood AS sentiment, mood - lag(mood) OVER in_order AS shift
    FROM starts WINDOW in_order AS (PARTITION BY comment_id ORDER BY valid_from)
"""


def find_automated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that repeatedly post duplicate text across threads, and sum the sentiment of those duplicates."""
    data = Dataset(spark, data_dir)
    return authorship.detect_automated_authors(
        data["raw_comments"], train_weights(data)
    )


FIND_AUTOMATED_AUTHORS_SQL = f"""
    WITH {sql.SCORED_COMMENTS_CTES},
    marked AS (
        SELECT author, sentiment, min(thread_id) OVER same <> max(thread_id) OVER same AS copied
        FROM scored WHERE author <> '[deleted]' WINDOW same AS (PARTITION BY author, body))
    SELECT author, count(*) AS comments, count(*) FILTER (copied) AS copies,
           sum(if(copied, sentiment, 0))::BIGINT AS copied_sentiment,
           copies >= 3 AND 2 * copies >= comments AS automated
    FROM marked GROUP BY author
"""
