"""Comment edit history and detection of automated accounts that post duplicate text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, countDistinct, expr, when

from threadtone.operators.comments import (
    REMOVED_BODY,
    filter_latest_comments,
    is_usable,
)
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import with_row_number, with_previous_row
from threadtone.operators.scoring import score_bodies, score_groups

# Placeholder author name shared by all deleted accounts.
DELETED_AUTHOR = "[deleted]"


def build_comment_versions(fetches: DataFrame, weights: WordLookup) -> DataFrame:
    """Build an SCD Type 2 history of comment bodies.

    Consecutive fetches of a comment with the same body form one version, with a validity period
    and a sentiment ``shift`` from the previous version. Ordering and change detection use digests
    in place of the full text; bodies are joined back only to the resulting versions.
    """
    flagged = fetches.withColumn("removed", col("body").eqNullSafe(REMOVED_BODY))
    scored = score_bodies(flagged, weights, ["comment_id", "retrieved_utc", "removed"])
    scored = scored.withColumn("sentiment", expr("if(removed, 0, sentiment)"))
    lagged = with_previous_row(
        scored, ["comment_id"], "retrieved_utc", ["digest", "sentiment"]
    )
    changes = lagged.filter("NOT previous.digest <=> digest").selectExpr(
        "comment_id",
        "retrieved_utc AS valid_from",
        "CASE WHEN previous IS NULL THEN 'first' WHEN removed THEN 'removed' ELSE 'edited' END AS change",
        "sentiment",
        "sentiment - previous.sentiment AS shift",
    )
    versions = with_row_number(changes, ["comment_id"], ["valid_from"], "version")
    reversed_versions = versions.withColumn("countdown", -col("version"))
    end_dated_versions = with_previous_row(
        reversed_versions, ["comment_id"], "countdown", ["valid_from"]
    )
    bodies = fetches.selectExpr(
        "comment_id", "retrieved_utc AS valid_from", "body"
    ).distinct()
    return end_dated_versions.join(bodies, ["comment_id", "valid_from"]).selectExpr(
        "comment_id",
        "version",
        "valid_from",
        "previous.valid_from AS valid_to",
        "change",
        "body",
        "sentiment",
        "shift",
    )


def detect_automated_authors(
    fetches: DataFrame,
    weights: WordLookup,
    min_duplicates: int = 3,
    min_duplicate_ratio: float = 0.5,
) -> DataFrame:
    """Return each author's usable comment count, duplicate count and total sentiment of the duplicates.

    A comment is a duplicate if its author posted the same body in another thread. An author is
    flagged as ``automated`` with at least ``min_duplicates`` duplicates that make up at least
    ``min_duplicate_ratio`` of their comments. Only duplicated bodies are scored, once each.
    """
    comments = filter_latest_comments(
        fetches, is_usable() & (col("author") != DELETED_AUTHOR)
    )
    body_counts = comments.groupBy("author", "body").agg(
        count("*").alias("uses"), (countDistinct("thread_id") > 1).alias("copied")
    )
    masked_bodies = body_counts.withColumn("body", when(col("copied"), col("body")))
    author_stats = (
        score_groups(masked_bodies, weights, ["author", "uses", "copied"])
        .groupBy("author")
        .agg(
            expr("sum(texts * uses) AS comments"),
            expr("sum(if(copied, texts * uses, 0)) AS copies"),
            expr("sum(sentiment * uses) AS copied_sentiment"),
        )
    )
    is_automated = (col("copies") >= min_duplicates) & (
        col("copies") >= min_duplicate_ratio * col("comments")
    )
    return author_stats.withColumn("automated", is_automated)
