"""Train and manage lexicons of per-word counts in positive and negative texts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, struct, when

from threadtone.functions.scoring import (
    NEGATIVE,
    POSITIVE,
    opposite_signs,
    word_frequency,
    word_weight,
)
from threadtone.functions.text import STOP_WORDS, adjacent_pairs
from threadtone.operators.lookup import WordLookup
from threadtone.operators.words import tokenize, with_tokens


def filter_labelled(training: DataFrame) -> DataFrame:
    """Keep rows labelled positive or negative. Other labels and nulls are not useful for training."""
    return training.filter(col("label").isin(POSITIVE, NEGATIVE))


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the positive and negative rows in a group."""
    return [
        count_if(col("label") == POSITIVE).alias("pos_count"),
        count_if(col("label") == NEGATIVE).alias("neg_count"),
    ]


def train_lexicon(
    training: DataFrame, by: Sequence[str] = (), stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Count each word in ``text`` per ``label`` in a single scan. Pass ``by`` to train one lexicon per group."""
    return (
        tokenize(filter_labelled(training), "text", stop_words)
        .groupBy(*by, "word")
        .agg(*class_count_aggregates())
    )


def merge_lexicons(*lexicons: DataFrame) -> DataFrame:
    """Sum word counts across ``lexicons``, which is equivalent to training on their combined texts."""
    combined = reduce(DataFrame.unionByName, lexicons)
    return combined.groupBy("word").agg(
        F.sum("pos_count").alias("pos_count"), F.sum("neg_count").alias("neg_count")
    )


def diff_lexicons(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``change`` column that marks each word as inserted, updated or unchanged."""
    previous_counts = before.select(
        "word", struct("pos_count", "neg_count").alias("earlier")
    )
    change = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == struct("pos_count", "neg_count"), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_counts, "word", "left").select(
        "word", "pos_count", "neg_count", change.alias("change")
    )


def build_weight_lookup(
    lexicon: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> WordLookup:
    """Build a lookup of each lexicon word's ``weight`` for scoring."""
    weights = lexicon.select(
        "word", word_frequency().alias("frequency"), word_weight().alias("weight")
    )
    return WordLookup(weights, stop_words)


def train_pair_lexicon(training: DataFrame) -> DataFrame:
    """Count bigrams per class to capture negations such as "not good".

    ``reverses`` flags bigrams whose polarity is opposite to that of their second word alone.
    """
    texts = with_tokens(filter_labelled(training), "text")
    texts = texts.withColumn(
        "tokens", F.filter("tokens", lambda word: ~word.isin(*STOP_WORDS))
    )
    bigrams = texts.select("label", inline(adjacent_pairs(col("tokens"))))
    counts = bigrams.groupBy("first_word", col("second_word").alias("word")).agg(
        *class_count_aggregates()
    )
    weighted = build_weight_lookup(train_lexicon(training)).known(counts)
    return weighted.select(
        "first_word",
        col("word").alias("second_word"),
        "pos_count",
        "neg_count",
        opposite_signs(word_weight(), col("weight")).alias("reverses"),
    )
