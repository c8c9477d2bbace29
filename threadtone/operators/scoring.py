"""Score texts by summing the weights of their known words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtone.functions.scoring import verdict, zero_if_null
from threadtone.functions.text import digest
from threadtone.operators.lookup import WordLookup
from threadtone.operators.words import with_tokens


def score_groups(
    df: DataFrame, weights: WordLookup, by: Sequence[str], text: str = "body"
) -> DataFrame:
    """Compute the total ``sentiment`` of each group's texts, or 0 if the group has no known words.

    ``texts``, ``words`` and ``known_words`` are the counts behind each score.
    """
    totals = weights.totals(with_tokens(df, text), by)
    return totals.withColumn("sentiment", zero_if_null("weight")).drop("weight")


def score_bodies(df: DataFrame, weights: WordLookup, by: Sequence[str]) -> DataFrame:
    """Compute the ``sentiment`` of each distinct body per group, for rows without a unique key.

    Each body is identified by its ``digest``, and ``copies`` counts the rows that share it.
    """
    scored = score_groups(
        df.withColumn("digest", digest("body")), weights, [*by, "digest"]
    )
    return scored.selectExpr(
        *by, "digest", "texts AS copies", "sentiment DIV texts AS sentiment"
    )


def score_jobs(
    messages: DataFrame, weights: WordLookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each job's ``score`` and verdict (``results``), passing through the job-level columns in ``keep``.

    Jobs with no known words are omitted, since a score of 0 would be classified as positive. If a
    score overflows 64 bits, the job still gets a verdict but its score is null.
    """
    totals = weights.totals(
        with_tokens(messages, "body"), ["job_guid", *keep], wide=True
    ).filter("known_words > 0")
    scored = totals.withColumns(
        {"score": col("weight").try_cast("bigint"), "results": verdict(col("weight"))}
    )
    return scored.selectExpr("job_guid AS jobid", "score", "results", *keep)
