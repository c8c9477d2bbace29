"""Alternative scoring methods to compare with the baseline word-count score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from threadtone.functions.scoring import (
    verdict,
    word_frequency,
    word_weight,
    zero_if_null,
)
from threadtone.operators.comments import (
    normalized_community,
    filter_latest_comments,
    is_usable,
)
from threadtone.operators.lookup import WordLookup
from threadtone.operators.scoring import score_groups
from threadtone.operators.skew import enable_skew_split
from threadtone.operators.words import with_tokens


def compute_vote_weighted_verdicts(
    messages: DataFrame, weights: WordLookup
) -> DataFrame:
    """Return each job's unweighted verdict and its verdict with messages weighted by net votes."""
    scores_by_votes = score_groups(messages, weights, ["job_guid", "score"]).filter(
        "known_words > 0"
    )
    plain_score = F.sum("sentiment")
    weighted_score = F.sum(col("sentiment") * col("score"))
    return scores_by_votes.groupBy("job_guid").agg(
        plain_score.alias("plain_score"),
        verdict(plain_score).alias("plain_result"),
        weighted_score.alias("weighted_score"),
        verdict(weighted_score).alias("weighted_result"),
    )


def compute_class_balanced_verdicts(
    messages: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return each job's raw verdict and a verdict corrected for class imbalance.

    The raw verdict is biased towards the class with more training text.
    """
    count_lookup = WordLookup(lexicon.withColumn("frequency", word_frequency()))
    pos_total, neg_total = count_lookup.table.agg(
        F.sum("pos_count"), F.sum("neg_count")
    ).first()
    job_counts = count_lookup.totals(
        with_tokens(messages, "body"), ["job_guid"]
    ).filter("known_words > 0")
    pos_share = zero_if_null(try_divide("pos_count", lit(pos_total)))
    neg_share = zero_if_null(try_divide("neg_count", lit(neg_total)))
    return job_counts.select(
        "job_guid",
        col("pos_count").alias("pos_hits"),
        col("neg_count").alias("neg_hits"),
        verdict(word_weight()).alias("raw_result"),
        (pos_share - neg_share).alias("balanced_score"),
        verdict(pos_share - neg_share).alias("balanced_result"),
    )


def compute_community_relative_verdicts(
    messages: DataFrame, fetches: DataFrame, weights: WordLookup
) -> DataFrame:
    """Compare each job's score with the baseline sentiment of its communities.

    ``expected_score`` is the score of the same number of known words at each community's mean
    sentiment per known word. Subtracting it removes both lexicon bias and community bias. Messages
    are excluded if their community has no usable comment with a known word in ``fetches``.
    """
    comments = filter_latest_comments(fetches, is_usable()).withColumn(
        "subreddit", normalized_community()
    )
    community_scores = score_groups(comments, weights, ["subreddit"]).filter(
        "known_words > 0"
    )
    baseline_rates = community_scores.selectExpr(
        "subreddit", "sentiment / known_words AS usual_rate"
    )
    job_scores = score_groups(
        messages.withColumn("subreddit", normalized_community()),
        weights,
        ["job_guid", "subreddit"],
    )
    joined = job_scores.filter("known_words > 0").join(
        enable_skew_split(baseline_rates, "subreddit"), "subreddit"
    )
    score = F.sum("sentiment")
    expected_score = F.sum(col("known_words") * col("usual_rate"))
    return joined.groupBy("job_guid").agg(
        score.alias("score"),
        expected_score.alias("expected_score"),
        verdict(score - expected_score).alias("relative_result"),
    )


def detect_verdict_flips(
    messages: DataFrame, lexicon: DataFrame, lexicon_delta: DataFrame
) -> DataFrame:
    """Score each job before and after merging ``lexicon_delta`` into ``lexicon``, and flag changed verdicts.

    Both scores are computed in a single pass over the messages.
    """
    combined_lexicon = lexicon.withColumn("old_score", word_weight()).unionByName(
        lexicon_delta, allowMissingColumns=True
    )
    weights = combined_lexicon.groupBy("word").agg(
        F.sum(word_frequency()).alias("frequency"),
        F.sum("old_score").alias("old_score"),
        F.sum(word_weight()).alias("new_score"),
    )
    scores = (
        WordLookup(weights)
        .totals(with_tokens(messages, "body"), ["job_guid"])
        .filter("known_words > 0")
    )
    is_flipped = verdict(col("old_score")) != verdict(col("new_score"))
    return scores.select(
        "job_guid", "old_score", "new_score", is_flipped.alias("flipped")
    )
