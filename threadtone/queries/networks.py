"""Graph queries over reply trees, author interactions and jobs that share comments."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.analytics import overlap, replies
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import train_weights
from threadtone.sources.dataset import Dataset

_ANCESTORS = """ancestors(descendant, ancestor) AS (
        SELECT comment_id, comment_id FROM latest
        UNION SELECT descendant, parent_id FROM ancestors JOIN latest ON ancestor = comment_id)"""
_STORED_COMMENTS = "stored AS (SELECT DISTINCT job_guid, permalink FROM messages WHERE permalink IS NOT NULL)"


def reply_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often replies agree or disagree with their parent's sentiment, per subreddit."""
    dataset = Dataset(spark, data_dir)
    return replies.compute_reply_agreement(
        dataset["raw_comments"], train_weights(dataset)
    )


REPLY_SENTIMENT_AGREEMENT_SQL = f"""
    WITH {sql.SCORED_COMMENTS_CTES}
    SELECT lower(reply.subreddit_name_prefixed) AS subreddit, sign(parent.sentiment)::INT AS parent_sign,
           sign(reply.sentiment)::INT AS reply_sign, count(*) AS pairs
    FROM scored reply
    JOIN scored parent ON reply.parent_id = parent.comment_id AND reply.comment_id <> parent.comment_id
    GROUP BY ALL
"""


def resolve_comment_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each comment to its root comment, flagging orphans and cycles."""
    return replies.find_comment_roots(Dataset(spark, data_dir)["raw_comments"])


RESOLVE_COMMENT_ROOTS_SQL = f"""
    WITH RECURSIVE {sql.LATEST_COMMENTS_CTE}, {_ANCESTORS},
    ends AS (
        SELECT descendant, ancestor, if(parent_id IS NULL, 'rooted', 'orphan') AS outcome
        FROM ancestors JOIN latest ON ancestor = comment_id
        WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM latest))
    SELECT comment_id, ancestor AS root_id, coalesce(outcome, 'loop') AS outcome
    FROM latest LEFT JOIN ends ON comment_id = descendant
"""


def reply_subtree_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total sentiment of each comment's descendants."""
    dataset = Dataset(spark, data_dir)
    return replies.compute_subtree_sentiment(
        dataset["raw_comments"], train_weights(dataset)
    )


REPLY_SUBTREE_SENTIMENT_SQL = f"""
    WITH RECURSIVE {sql.SCORED_COMMENTS_CTES}, {_ANCESTORS}
    SELECT latest.comment_id, count(descendant) AS descendants, count(sentiment) AS kept_descendants,
           coalesce(sum(sentiment), 0)::BIGINT AS sentiment
    FROM latest LEFT JOIN ancestors ON ancestor = latest.comment_id AND descendant <> ancestor
    LEFT JOIN scored ON scored.comment_id = descendant
    GROUP BY latest.comment_id
"""


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's influence using PageRank on the reply graph."""
    return replies.compute_author_pagerank(Dataset(spark, data_dir)["raw_comments"])


_RANK_ITERATIONS = ", ".join(
    f"""ranks{iteration + 1} AS MATERIALIZED (
        SELECT author, n, 0.15 / n + 0.85 * (coalesce(received, 0)
            + (SELECT coalesce(sum(rank), 0) FROM ranks{iteration}
               WHERE author NOT IN (SELECT source FROM edges)) / n) AS rank
        FROM ranks0 LEFT JOIN (
            SELECT target AS author, sum(rank * share) AS received
            FROM ranks{iteration} JOIN edges ON source = author GROUP BY target) USING (author))"""
    for iteration in range(20)
)

AUTHOR_INFLUENCE_SQL = f"""
    WITH {sql.LATEST_COMMENTS_CTE}, authored AS (SELECT * FROM latest WHERE author <> '[deleted]'),
    edges AS MATERIALIZED (
        SELECT reply.author AS source, parent.author AS target, count(*) AS weight,
               count(*) / sum(count(*)) OVER (PARTITION BY reply.author) AS share
        FROM authored reply
        JOIN authored parent ON reply.parent_id = parent.comment_id AND reply.author <> parent.author
        GROUP BY reply.author, parent.author),
    ranks0 AS MATERIALIZED (SELECT author, count(*) OVER () AS n, 1 / n AS rank FROM authored GROUP BY author),
    {_RANK_ITERATIONS}
    SELECT author, (SELECT coalesce(sum(weight), 0) FROM edges WHERE target = author)::BIGINT AS replies_received,
           rank AS influence
    FROM ranks20
"""


def job_message_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of jobs that share comments and compute their Jaccard similarity."""
    return overlap.compute_job_overlaps(Dataset(spark, data_dir)["messages"])


JOB_MESSAGE_OVERLAP_SQL = f"""
    WITH {_STORED_COMMENTS}, sized AS (SELECT *, count(*) OVER (PARTITION BY job_guid) AS comments FROM stored)
    SELECT a.job_guid AS job_a, b.job_guid AS job_b, count(*) AS shared, a.comments AS comments_a,
           b.comments AS comments_b, count(*) / (a.comments + b.comments - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.permalink = b.permalink AND a.job_guid < b.job_guid
    GROUP BY a.job_guid, b.job_guid, a.comments, b.comments
"""


def overlapping_job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of jobs that share comments, so reports can count each discussion once."""
    return overlap.find_job_components(Dataset(spark, data_dir)["messages"])


OVERLAPPING_JOB_GROUPS_SQL = f"""
    WITH RECURSIVE {_STORED_COMMENTS},
    links AS (SELECT DISTINCT a.job_guid AS source, b.job_guid AS target FROM stored a JOIN stored b USING (permalink)),
    reached(job_guid, other) AS (
        SELECT DISTINCT job_guid, job_guid FROM messages
        UNION SELECT job_guid, target FROM reached JOIN links ON other = source)
    SELECT job_guid, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY job_guid
"""
