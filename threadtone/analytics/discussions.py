"""Sentiment by thread, community and topic over a full data dump, independent of jobs and quotas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, when

from threadtone.functions.scoring import verdict
from threadtone.functions.text import canonical_topic
from threadtone.functions.times import from_epoch_seconds, utc_week
from threadtone.operators.comments import (
    normalized_community,
    filter_latest_comments,
    filter_outcome,
    is_usable,
    get_latest_fetches,
)
from threadtone.operators.lookup import WordLookup
from threadtone.operators.scoring import score_groups
from threadtone.operators.search import match_titles
from threadtone.operators.skew import enable_skew_split


def compute_filter_funnel(fetches: DataFrame) -> DataFrame:
    """Count comments per community by collection filter outcome: kept, or the reason they are dropped."""
    classified_fetches = fetches.withColumns(
        {"subreddit": normalized_community(), "outcome": filter_outcome()}
    )
    return (
        get_latest_fetches(classified_fetches)
        .groupBy("subreddit", "outcome")
        .agg(count("*").alias("comments"))
    )


def compute_thread_sentiment(
    fetches: DataFrame, threads: DataFrame, weights: WordLookup
) -> DataFrame:
    """Return each thread's verdict and its counts of positive and negative usable comments."""
    comment_scores = score_groups(
        filter_latest_comments(fetches, is_usable()),
        weights,
        ["thread_id", "comment_id"],
    )
    thread_scores = comment_scores.groupBy("thread_id").agg(
        count("*").alias("comments"),
        count_if(col("sentiment") > 0).alias("positive"),
        count_if(col("sentiment") < 0).alias("negative"),
        F.sum("sentiment").alias("sentiment"),
        when(F.sum("known_words") > 0, verdict(F.sum("sentiment"))).alias("result"),
    )
    joined = thread_scores.join(
        threads.dropDuplicates(["thread_id"]), "thread_id", "left"
    )
    return joined.select(
        "thread_id", "title", "comments", "positive", "negative", "sentiment", "result"
    )


def compute_weekly_trend(
    fetches: DataFrame, weights: WordLookup, window_weeks: int = 4
) -> DataFrame:
    """Return each community's sentiment per UTC week and its moving average per comment.

    The moving average covers the trailing ``window_weeks`` calendar weeks.
    """
    fetches_with_week = fetches.withColumns(
        {
            "subreddit": normalized_community(),
            "week": utc_week(from_epoch_seconds(col("created_utc"))),
        }
    )
    comments = filter_latest_comments(fetches_with_week, is_usable()).dropna(
        subset=["subreddit", "week"]
    )
    weekly_scores = score_groups(comments, weights, ["subreddit", "week"])
    # Window partitions stay small: one row per calendar week, regardless of comment volume.
    trailing_window = (
        Window.partitionBy("subreddit")
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * (window_weeks - 1), 0)
    )
    moving_mean = F.sum("sentiment").over(trailing_window) / F.sum("texts").over(
        trailing_window
    )
    return weekly_scores.select(
        "subreddit",
        "week",
        col("texts").alias("comments"),
        "sentiment",
        moving_mean.alias("moving_mean"),
    )


def compute_topic_sentiment(
    requests: DataFrame, threads: DataFrame, fetches: DataFrame, weights: WordLookup
) -> DataFrame:
    """Aggregate sentiment by requested topic and community, scoring each thread once for all its topics."""
    matches = match_titles(
        requests.select(canonical_topic("topic").alias("query")), threads
    )
    thread_scores = score_groups(
        filter_latest_comments(fetches, is_usable()), weights, ["thread_id"]
    )
    topic_groups = matches.join(
        enable_skew_split(thread_scores, "thread_id"), "thread_id"
    ).groupBy(col("query").alias("topic"), col("community").alias("subreddit"))
    return topic_groups.agg(
        F.sum("texts").alias("comments"), F.sum("sentiment").alias("sentiment")
    )
