"""Verdict explainability: top words and messages, lexicon coverage and convergence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from threadtone.functions.scoring import polarity_label, verdict
from threadtone.functions.text import digest
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import with_running_totals, top_rows
from threadtone.operators.scoring import score_bodies, score_groups
from threadtone.operators.words import count_words


def find_top_contributing_words(
    messages: DataFrame, weights: WordLookup, limit: int = 10
) -> DataFrame:
    """Return each job's top words by absolute contribution, with ``job_score``, the sum over all its words."""
    word_counts = count_words(messages.dropna(subset="job_guid"), "body", ["job_guid"])
    contributions = weights.known(word_counts).withColumn(
        "contribution", col("occurrences") * col("weight")
    )
    job_scores = contributions.groupBy("job_guid").agg(
        F.sum("contribution").alias("job_score")
    )
    top_words = top_rows(
        contributions, ["job_guid"], [F.abs("contribution").desc(), "word"], limit
    )
    return top_words.join(job_scores, "job_guid").select(
        "job_guid", "rank", "word", "occurrences", "weight", "contribution", "job_score"
    )


def find_most_polar_messages(
    messages: DataFrame, weights: WordLookup, limit: int = 3
) -> DataFrame:
    """Return each job's most positive and most negative distinct message bodies."""
    scored = score_bodies(messages, weights, ["job_guid"]).filter("sentiment != 0")
    bodies = messages.select(
        "job_guid", digest("body").alias("digest"), "body"
    ).dropDuplicates(["job_guid", "digest"])
    labelled = scored.join(bodies, ["job_guid", "digest"]).withColumn(
        "side", polarity_label(col("sentiment"))
    )
    top_messages = top_rows(
        labelled, ["job_guid", "side"], [F.abs("sentiment").desc(), "body"], limit
    )
    return top_messages.select("job_guid", "side", "rank", "body", "sentiment")


def compute_lexicon_coverage(messages: DataFrame, weights: WordLookup) -> DataFrame:
    """Count each job's messages and words covered by the lexicon. Low coverage makes a verdict less reliable."""
    body_scores = score_groups(
        messages.withColumn("digest", digest("body")), weights, ["job_guid", "digest"]
    )
    job_counts = body_scores.groupBy("job_guid").agg(
        F.sum("texts").alias("messages"),
        F.sum(when(col("known_words") > 0, col("texts")).otherwise(0)).alias(
            "scored_messages"
        ),
        F.sum("words").alias("words"),
        F.sum("known_words").alias("known_words"),
    )
    return job_counts.withColumn("coverage", try_divide("known_words", "words"))


def compute_verdict_convergence(messages: DataFrame, weights: WordLookup) -> DataFrame:
    """Count how often each job's running verdict changed and how many messages it took to converge.

    Messages with the same timestamp are applied together; those with a null timestamp are excluded.
    """
    scores_by_time = score_groups(
        messages.dropna(subset="created"), weights, ["job_guid", "created"]
    )
    running_totals = with_running_totals(
        scores_by_time.select("job_guid", "created", "sentiment", "texts"),
        ["job_guid"],
        ["created"],
        {"score": col("sentiment"), "seen": col("texts")},
    )
    is_first = col("seen") == col("texts")
    verdict_changed = ~is_first & (
        verdict(col("score")) != verdict(col("score") - col("sentiment"))
    )
    return running_totals.groupBy("job_guid").agg(
        F.sum("texts").alias("messages"),
        F.sum("sentiment").alias("final_score"),
        count_if(verdict_changed).alias("flips"),
        F.max(when(is_first | verdict_changed, col("seen"))).alias("settled_after"),
    )
