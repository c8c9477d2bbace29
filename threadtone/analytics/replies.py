"""Reply graph analytics: comment trees, sentiment agreement and author influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from threadtone.functions.scoring import zero_if_null
from threadtone.operators.comments import (
    normalized_community,
    filter_latest_comments,
    is_usable,
    get_latest_fetches,
)
from threadtone.operators.forests import aggregate_descendants, find_roots
from threadtone.operators.graphs import page_rank
from threadtone.operators.lookup import WordLookup
from threadtone.operators.scoring import score_groups
from threadtone.scratch import materialize

# Placeholder author shared by all deleted accounts.
DELETED_AUTHOR = "[deleted]"


def compute_reply_agreement(fetches: DataFrame, weights: WordLookup) -> DataFrame:
    """Count parent-reply pairs of usable comments by community and the sentiment sign of each comment."""
    comments = filter_latest_comments(fetches, is_usable()).withColumn(
        "subreddit", normalized_community()
    )
    group_keys = ["comment_id", "parent_id", "subreddit"]
    scored = score_groups(comments, weights, group_keys)
    signs = materialize(
        scored.select(*group_keys, signum("sentiment").cast("int").alias("sign")),
        "signs",
    )

    reply_counts = (
        _filter_replies(signs)
        .groupBy("parent_id", "subreddit", col("sign").alias("reply_sign"))
        .count()
    )
    parents = signs.selectExpr("comment_id AS parent_id", "sign AS parent_sign")
    pairs = reply_counts.join(parents, "parent_id").groupBy(
        "subreddit", "parent_sign", "reply_sign"
    )
    return pairs.agg(F.sum("count").alias("pairs"))


def find_comment_roots(fetches: DataFrame) -> DataFrame:
    """Return each comment's topmost available ancestor and whether its chain is rooted, orphaned or cyclic."""
    edges = get_latest_fetches(fetches).selectExpr(
        "comment_id AS node", "parent_id AS parent"
    )
    return find_roots(edges).toDF("comment_id", "root_id", "outcome")


def compute_subtree_sentiment(fetches: DataFrame, weights: WordLookup) -> DataFrame:
    """Return the count and total sentiment of each comment's descendants. Only usable comments add sentiment."""
    flagged = fetches.withColumns(
        {
            "kept": zero_if_null(is_usable().cast("bigint")),
            "body": when(is_usable(), col("body")),
        }
    )
    scored = score_groups(
        get_latest_fetches(flagged), weights, ["comment_id", "parent_id", "kept"]
    )
    nodes = scored.selectExpr(
        "comment_id AS node",
        "parent_id AS parent",
        "1L AS descendants",
        "kept AS kept_descendants",
        "sentiment",
    )
    totals = aggregate_descendants(
        nodes, ["descendants", "kept_descendants", "sentiment"]
    )
    return totals.withColumnRenamed("node", "comment_id")


def compute_author_pagerank(fetches: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each author's PageRank in the reply graph, excluding self-replies."""
    authored = filter_latest_comments(fetches, col("author") != DELETED_AUTHOR)
    comments = materialize(
        authored.select("comment_id", "parent_id", "author"), "authored"
    )

    reply_counts = (
        _filter_replies(comments)
        .groupBy("parent_id", col("author").alias("source"))
        .count()
    )
    author_pairs = reply_counts.join(
        comments.selectExpr("comment_id AS parent_id", "author AS target"), "parent_id"
    )
    edges = (
        author_pairs.filter("source != target")
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    edges = materialize(edges, "replies")

    ranks = page_rank(
        comments.selectExpr("author AS node").distinct(), edges, iterations
    )
    replies_received = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    return ranks.join(replies_received, "node", "left").selectExpr(
        "node AS author",
        "coalesce(received, 0) AS replies_received",
        "rank AS influence",
    )


def _filter_replies(comments: DataFrame) -> DataFrame:
    return comments.filter("parent_id != comment_id")
