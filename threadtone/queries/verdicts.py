"""Queries for scoring stored messages and analysing job verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.analytics import alternatives, evidence, uncertainty
from threadtone.operators.lexicon import train_lexicon
from threadtone.operators.reviews import label_reviews
from threadtone.operators.words import count_words
from threadtone.plans import scoring
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import (
    most_frequent_value,
    create_scratch_table,
    materialize_lexicon,
    train_weights,
)
from threadtone.schemas import JOB_RESULTS
from threadtone.sources.dataset import Dataset


def score_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every job's messages against the stored lexicon and append the verdicts."""
    dataset = Dataset(spark, data_dir)
    return scoring.score_all(
        dataset["messages"],
        materialize_lexicon(dataset),
        create_scratch_table(spark, "results", JOB_RESULTS),
    )


SCORE_JOBS_SQL = f"""
    WITH {sql.WEIGHTS_CTE}
    SELECT job_guid AS jobid, sum(weight)::BIGINT AS score, (sum(weight) >= 0)::INT AS results
    FROM {sql.MESSAGE_WORDS} JOIN weights USING (word) GROUP BY job_guid
"""


def score_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the job with the most messages and append its verdict."""
    dataset = Dataset(spark, data_dir)
    job_guid = most_frequent_value(dataset["messages"], col("job_guid"))
    return scoring.score_one(
        job_guid,
        dataset["messages"],
        materialize_lexicon(dataset),
        create_scratch_table(spark, "results", JOB_RESULTS),
    )


SCORE_ONE_JOB_SQL = f"""
    SELECT * FROM ({SCORE_JOBS_SQL})
    WHERE jobid = (SELECT job_guid FROM messages GROUP BY job_guid ORDER BY count(*) DESC, job_guid LIMIT 1)
"""


def job_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in each job's messages."""
    return count_words(Dataset(spark, data_dir)["messages"], "body", ["job_guid"])


JOB_WORD_COUNTS_SQL = f"SELECT job_guid, word, count(*) AS occurrences FROM {sql.MESSAGE_WORDS} GROUP BY ALL"


def explain_job_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by absolute contribution to each job's score."""
    dataset = Dataset(spark, data_dir)
    return evidence.find_top_contributing_words(
        dataset["messages"], train_weights(dataset)
    )


EXPLAIN_JOB_VERDICTS_SQL = f"""
    WITH {sql.WEIGHTS_CTE}
    SELECT job_guid,
           row_number() OVER (PARTITION BY job_guid ORDER BY abs(occurrences * weight) DESC, word)::INT AS rank,
           word, occurrences, weight, occurrences * weight AS contribution,
           sum(occurrences * weight) OVER (PARTITION BY job_guid)::BIGINT AS job_score
    FROM ({JOB_WORD_COUNTS_SQL}) JOIN weights USING (word) QUALIFY rank <= 10
"""


def extreme_job_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's three most positive and three most negative messages."""
    dataset = Dataset(spark, data_dir)
    return evidence.find_most_polar_messages(
        dataset["messages"], train_weights(dataset)
    )


EXTREME_JOB_MESSAGES_SQL = f"""
    WITH {sql.SCORED_MESSAGES_CTES}
    SELECT job_guid, if(sentiment > 0, 'positive', 'negative') AS side,
           row_number() OVER (PARTITION BY job_guid, sentiment > 0 ORDER BY abs(sentiment) DESC, body)::INT AS rank,
           body, sentiment
    FROM (SELECT DISTINCT job_guid, body, sentiment FROM scored WHERE sentiment <> 0) QUALIFY rank <= 3
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each job's tokens that appear in the lexicon."""
    dataset = Dataset(spark, data_dir)
    return evidence.compute_lexicon_coverage(
        dataset["messages"], train_weights(dataset)
    )


LEXICON_COVERAGE_SQL = f"""
    WITH {sql.SCORED_MESSAGES_CTES}
    SELECT job_guid, count(*) AS messages, count(*) FILTER (known > 0) AS scored_messages,
           sum(size)::BIGINT AS words, sum(known)::BIGINT AS known_words, sum(known) / nullif(sum(size), 0) AS coverage
    FROM (SELECT *, coalesce(len({sql.words("body")}), 0) AS size FROM scored) GROUP BY job_guid
"""


def verdict_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many messages each job's verdict needed to converge, to help tune the quota."""
    dataset = Dataset(spark, data_dir)
    return evidence.compute_verdict_convergence(
        dataset["messages"], train_weights(dataset)
    )


VERDICT_CONVERGENCE_SQL = f"""
    WITH {sql.SCORED_MESSAGES_CTES},
    running AS (
        SELECT DISTINCT job_guid, created, sum(sentiment) OVER so_far AS total, count(*) OVER so_far AS seen
        FROM scored WHERE created IS NOT NULL WINDOW so_far AS (PARTITION BY job_guid ORDER BY created)),
    steps AS (
        SELECT *, (total >= 0) <> lag(total >= 0) OVER (PARTITION BY job_guid ORDER BY created) AS flip FROM running)
    SELECT job_guid, max(seen) AS messages, arg_max(total, seen)::BIGINT AS final_score,
           count(*) FILTER (flip) AS flips,
           coalesce(max(seen) FILTER (flip), min(seen)) AS settled_after
    FROM steps GROUP BY job_guid
"""


def vote_weighted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote-weighted and unweighted verdicts for each job."""
    dataset = Dataset(spark, data_dir)
    return alternatives.compute_vote_weighted_verdicts(
        dataset["messages"], train_weights(dataset)
    )


VOTE_WEIGHTED_VERDICTS_SQL = f"""
    WITH {sql.SCORED_MESSAGES_CTES}
    SELECT job_guid, sum(sentiment)::BIGINT AS plain_score, (plain_score >= 0)::INT AS plain_result,
           sum(sentiment * score)::BIGINT AS weighted_score, (weighted_score >= 0)::INT AS weighted_result
    FROM scored WHERE known > 0 GROUP BY job_guid
"""


def class_balanced_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each job against a lexicon trained on reviews, with and without correcting for class imbalance."""
    dataset = Dataset(spark, data_dir)
    lexicon_df = train_lexicon(label_reviews(dataset["reviews"]))
    return alternatives.compute_class_balanced_verdicts(dataset["messages"], lexicon_df)


CLASS_BALANCED_VERDICTS_SQL = f"""
    WITH counts AS ({sql.lexicon_query(sql.LABELLED_REVIEWS)}),
    hits AS (
        SELECT job_guid, sum(pos_count)::BIGINT AS pos_hits, sum(neg_count)::BIGINT AS neg_hits
        FROM {sql.MESSAGE_WORDS} JOIN counts USING (word) GROUP BY job_guid),
    balanced AS (
        SELECT *, (pos_hits >= neg_hits)::INT AS raw_result,
               pos_hits / (SELECT greatest(sum(pos_count), 1) FROM counts)
               - neg_hits / (SELECT greatest(sum(neg_count), 1) FROM counts) AS balanced_score
        FROM hits)
    SELECT *, (balanced_score >= 0)::INT AS balanced_result FROM balanced
"""


def community_relative_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's sentiment with the baseline sentiment of its messages' subreddits."""
    dataset = Dataset(spark, data_dir)
    return alternatives.compute_community_relative_verdicts(
        dataset["messages"], dataset["raw_comments"], train_weights(dataset)
    )


COMMUNITY_RELATIVE_VERDICTS_SQL = f"""
    WITH {sql.SCORED_COMMENTS_CTES},
    usual AS (
        SELECT lower(subreddit_name_prefixed) AS subreddit, sum(sentiment) / sum(known) AS rate
        FROM scored WHERE known > 0 GROUP BY ALL)
    SELECT job_guid, sum(weight)::BIGINT AS score, sum(rate) AS expected_score,
           (sum(weight) >= sum(rate))::INT AS relative_result
    FROM {sql.MESSAGE_WORDS} JOIN weights USING (word) JOIN usual ON lower(subreddit_name_prefixed) = subreddit
    GROUP BY job_guid
"""


def verdict_flips_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag verdicts that would change if the reviews were added to the training data."""
    dataset = Dataset(spark, data_dir)
    review_lexicon_df = train_lexicon(label_reviews(dataset["reviews"]))
    return alternatives.detect_verdict_flips(
        dataset["messages"], train_lexicon(dataset["training_texts"]), review_lexicon_df
    )


VERDICT_FLIPS_AFTER_RETRAINING_SQL = f"""
    WITH {sql.WEIGHTS_CTE},
    everything AS (SELECT text, label FROM training_texts UNION ALL SELECT text, label FROM {sql.LABELLED_REVIEWS})
    SELECT job_guid, sum(weight)::BIGINT AS old_score, sum(pos_count - neg_count)::BIGINT AS new_score,
           (old_score < 0) <> (new_score < 0) AS flipped
    FROM {sql.MESSAGE_WORDS} JOIN ({sql.lexicon_query("everything")}) USING (word) LEFT JOIN weights USING (word)
    GROUP BY job_guid
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of message sentiment for each job."""
    dataset = Dataset(spark, data_dir)
    return uncertainty.compute_sentiment_quantiles(
        dataset["messages"], train_weights(dataset)
    )


def sampled_job_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's verdict from a random sample of up to 100 of its messages."""
    dataset = Dataset(spark, data_dir)
    return uncertainty.compute_sampled_verdicts(
        dataset["messages"], train_weights(dataset)
    )


def bootstrap_verdict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's probability of a positive verdict by bootstrap resampling its messages."""
    dataset = Dataset(spark, data_dir)
    return uncertainty.compute_bootstrap_confidence(
        dataset["messages"], train_weights(dataset)
    )
