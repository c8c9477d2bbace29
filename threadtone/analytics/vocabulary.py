"""Vocabulary statistics for lexicons and discussions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    desc,
    grouping,
    when,
)

from threadtone.functions.scoring import opposite_signs, polarity_label, word_weight
from threadtone.operators.comments import normalized_community
from threadtone.operators.lexicon import train_lexicon
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import top_rows
from threadtone.operators.reviews import label_reviews
from threadtone.operators.skew import enable_skew_split
from threadtone.operators.words import with_tokens, count_words, explode_tokens_outer
from threadtone.scratch import materialize


def find_most_polar_words(lexicon: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top words by absolute weight for each polarity, excluding zero-weight words."""
    weighted = lexicon.withColumn("weight", word_weight()).filter("weight != 0")
    labelled = weighted.withColumn("side", polarity_label(col("weight")))
    top_words = top_rows(labelled, ["side"], [F.abs("weight").desc(), "word"], limit)
    return top_words.select("side", "rank", "word", "pos_count", "neg_count", "weight")


def compute_polarity_by_source(reviews: DataFrame) -> DataFrame:
    """Train a lexicon per review source; ``opposed`` flags words with the opposite polarity across the other sources."""
    lexicons = materialize(
        train_lexicon(label_reviews(reviews), by=["review_source"]), "lexicons"
    )
    total_weights = lexicons.groupBy("word").agg(F.sum(word_weight()).alias("overall"))
    other_sources_weight = col("overall") - word_weight()
    return lexicons.join(enable_skew_split(total_weights, "word"), "word").select(
        *lexicons.columns,
        other_sources_weight.alias("weight_elsewhere"),
        opposite_signs(word_weight(), other_sources_weight).alias("opposed"),
    )


def find_frequent_oov_words(
    messages: DataFrame, lexicon: WordLookup, limit: int = 20
) -> DataFrame:
    """Return each community's most frequent out-of-vocabulary words and the number of jobs they appear in."""
    normalized = messages.withColumn("subreddit", normalized_community()).dropna(
        subset="subreddit"
    )
    oov_counts_by_job = lexicon.unknown(
        count_words(normalized, "body", ["subreddit", "job_guid"])
    )
    oov_counts = oov_counts_by_job.groupBy("subreddit", "word").agg(
        F.sum("occurrences").alias("occurrences"), count("*").alias("jobs")
    )
    top_words = top_rows(
        oov_counts, ["subreddit"], [desc("occurrences"), "word"], limit
    )
    return top_words.select("subreddit", "rank", "word", "occurrences", "jobs")


def find_stop_word_candidates(
    comments: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return candidates for the stop word list: words with a relative frequency of at least ``min_share``.

    With map-side aggregation, exact counts take a single pass over the text, the same as an
    approximate sketch would.
    """
    word_counts = count_words(comments, "body")
    total_words = word_counts.agg(F.sum("occurrences")).scalar()
    return word_counts.withColumn("total_words", total_words).filter(
        col("occurrences") / col("total_words") >= min_share
    )


def estimate_vocabulary_sizes(
    comments: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct words and authors with HyperLogLog, per community and overall (null ``subreddit``)."""
    normalized = comments.withColumn("subreddit", normalized_community()).dropna(
        subset="subreddit"
    )
    tokens = explode_tokens_outer(
        with_tokens(normalized, "body"), ["subreddit", "author"]
    )
    # A rollup over empty input has no grand total, so add a placeholder row that does not affect the counts.
    placeholder_row = comments.sparkSession.range(1, numPartitions=1).selectExpr(
        "false AS opens_text"
    )
    groups = tokens.unionByName(placeholder_row, allowMissingColumns=True).rollup(
        "subreddit"
    )
    estimates = groups.agg(
        grouping("subreddit").alias("is_total"),
        count_if("opens_text").alias("row_count"),
        approx_count_distinct("word", relative_error).alias("words"),
        approx_count_distinct(
            when(col("opens_text"), col("author")), relative_error
        ).alias("authors"),
    )
    return estimates.filter("is_total = 1 OR subreddit IS NOT NULL").drop("is_total")
