"""Tokenize texts and count words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    posexplode_outer,
    when,
)

from threadtone.functions.text import STOP_WORDS, normalize, split_words


def with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``tokens``, an array of the text's words including stop words, or null if the text is null."""
    # Use two projections so the text is normalized only once, although splitting references it several times.
    return df.withColumn("tokens", normalize(text_col)).withColumn(
        "tokens", split_words(col("tokens"))
    )


def explode_values(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode a computed array column into ``output_col``, with one row per non-null element."""
    # With a plain explode, Spark first filters on the array's size, which evaluates the array two more times.
    return df.withColumn(output_col, explode_outer(array_col)).filter(
        col(output_col).isNotNull()
    )


def tokenize(
    df: DataFrame, text_col: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Explode the text into one row per ``word`` occurrence, excluding stop words."""
    words = explode_values(with_tokens(df, text_col), "tokens", "word").drop("tokens")
    return words.filter(~col("word").isin(*stop_words))


def explode_tokens_outer(
    texts: DataFrame, keep: Sequence[str], stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Explode ``tokens``, keeping at least one row per text so that texts can still be counted.

    ``word`` is null for stop words, and ``opens_text`` is true for the first row of each text.
    """
    exploded = texts.select(
        *keep, posexplode_outer("tokens").alias("position", "token")
    )
    word = when(~col("token").isin(*stop_words), col("token"))
    return exploded.select(
        *keep, word.alias("word"), expr("coalesce(position, 0) = 0 AS opens_text")
    )


def count_words(
    df: DataFrame,
    text_col: str,
    by: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count the ``occurrences`` of each word per group (term frequency, not document frequency)."""
    return (
        tokenize(df, text_col, stop_words)
        .groupBy(*by, "word")
        .agg(count("*").alias("occurrences"))
    )
