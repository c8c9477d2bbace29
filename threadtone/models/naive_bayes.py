"""Multinomial naive Bayes built from the lexicon's counts. The model stays a DataFrame regardless of size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log1p

from threadtone.functions.scoring import verdict, word_frequency
from threadtone.functions.text import digest
from threadtone.operators.lexicon import class_count_aggregates, train_lexicon
from threadtone.operators.lookup import WordLookup
from threadtone.operators.words import with_tokens


def predict_job_probabilities(training: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each job's mean positive-class probability over its messages with at least one in-vocabulary word.

    Priors and word likelihoods use add-one (Laplace) smoothing.
    """
    count_log_odds = log1p("pos_count") - log1p("neg_count")
    model = WordLookup(
        train_lexicon(training).withColumns(
            {"frequency": word_frequency(), "count_odds": count_log_odds}
        )
    )
    prior_log_odds = _log_count_ratio(
        *(count + 1 for count in training.agg(*class_count_aggregates()).first())
    )
    log_size_ratio = _log_count_ratio(
        *model.table.agg(
            F.sum(col("pos_count") + 1), F.sum(col("neg_count") + 1)
        ).first()
    )

    body_totals = model.totals(
        with_tokens(messages.withColumn("digest", digest("body")), "body"),
        ["job_guid", "digest"],
    )
    # The totals are summed over all duplicates of a body, so divide to get per-message values.
    log_odds = prior_log_odds + (
        col("count_odds") - col("known_words") * log_size_ratio
    ) / col("texts")
    probability = 1 / (1 + exp(-log_odds))
    job_scores = (
        body_totals.filter("known_words > 0")
        .groupBy("job_guid")
        .agg(
            F.sum("texts").alias("scored_messages"),
            (F.sum(probability * col("texts")) / F.sum("texts")).alias(
                "mean_probability"
            ),
        )
    )
    return job_scores.withColumn("result", verdict(col("mean_probability"), 0.5))


def _log_count_ratio(pos_count: int | None, neg_count: int | None) -> float:
    return math.log(pos_count) - math.log(neg_count) if pos_count and neg_count else 0.0
