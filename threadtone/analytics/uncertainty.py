"""Per-job sentiment distribution and verdict confidence.

Random draws are derived from hashes of a seed and the row contents, so they are deterministic
regardless of input order, partitioning or task retries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    least,
    lit,
    log,
    pandas_udf,
    percentile_approx,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from threadtone.functions.scoring import verdict
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import with_running_totals, top_rows
from threadtone.operators.scoring import score_bodies, score_groups
from threadtone.operators.skew import join_lookup, repeat_rows
from threadtone.scratch import materialize

_VALUES_PER_BLOCK = 1_000


def compute_sentiment_quantiles(
    messages: DataFrame, weights: WordLookup, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the p10, p50 and p90 message sentiment per job, with a relative rank error of ``1 / accuracy``."""
    message_scores = repeat_rows(
        score_bodies(messages, weights, ["job_guid"]), "copies", "copy"
    )
    quantiles = message_scores.groupBy("job_guid").agg(
        count("*").alias("messages"),
        percentile_approx("sentiment", [0.1, 0.5, 0.9], accuracy).alias("cuts"),
    )
    return quantiles.selectExpr(
        "job_guid", "messages", "cuts[0] AS p10", "cuts[1] AS p50", "cuts[2] AS p90"
    )


def compute_sampled_verdicts(
    messages: DataFrame, weights: WordLookup, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Compute each job's verdict by scoring only a uniform sample of at most ``sample_size`` messages.

    Each message gets an exponentially distributed sort key, and the smallest keys per job form the
    sample. Duplicate bodies are collapsed to a count, and only their smallest keys are generated,
    as cumulative sums of the spacings between exponential order statistics.
    """
    row_hash = xxhash64(lit(seed), "job_guid", "body").alias("identity")
    body_counts = messages.groupBy("job_guid", "body", row_hash).agg(
        count("*").alias("copies")
    )

    def add_exponential_spacing(acc: Column, copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("identity", copy_index), 11) + 1
        ) / 2.0**53
        return acc - log(uniform) / (col("copies") - copy_index)

    candidates = body_counts.withColumn(
        "copy", explode_outer(sequence(lit(0), least("copies", lit(sample_size)) - 1))
    )
    keyed = candidates.withColumn(
        "wait", aggregate(sequence(lit(0), "copy"), lit(0.0), add_exponential_spacing)
    )
    scored = score_groups(
        top_rows(keyed, ["job_guid"], ["wait", "identity"], sample_size),
        weights,
        ["job_guid"],
    )
    sample_means = scored.selectExpr(
        "job_guid", "texts AS sampled", "sentiment / texts AS mean_sentiment"
    )
    job_sizes = body_counts.groupBy("job_guid").agg(F.sum("copies").alias("messages"))
    return job_sizes.join(sample_means, "job_guid").withColumn(
        "result", verdict(col("mean_sentiment"))
    )


def compute_bootstrap_confidence(
    messages: DataFrame, weights: WordLookup, num_resamples: int = 400, seed: int = 0
) -> DataFrame:
    """Compute ``p_positive``, the fraction of bootstrap resamples of each job's messages that score at least 0.

    Jobs whose messages are all negative or all non-negative skip resampling, as the fraction is exactly 0 or 1.
    """
    body_scores = score_bodies(messages, weights, ["job_guid"])
    histogram = materialize(
        body_scores.groupBy("job_guid", "sentiment").agg(
            F.sum("copies").alias("copies")
        ),
        "sentiments",
    )
    job_stats = histogram.groupBy("job_guid").agg(
        F.sum("copies").alias("messages"),
        F.sum(col("sentiment") * col("copies")).alias("score"),
        ((F.min("sentiment") < 0) & (F.max("sentiment") >= 0)).alias("mixed"),
    )
    mixed_polarity = join_lookup(
        histogram,
        job_stats.where("mixed").select("job_guid", "messages"),
        "job_guid",
        spread_by="sentiment",
    )
    estimates = job_stats.join(
        _bootstrap_positive_share(mixed_polarity, num_resamples, seed),
        "job_guid",
        "left",
    )
    p_positive = coalesce("share", verdict(col("score")).cast("double"))
    return estimates.select(
        "job_guid", "messages", "score", p_positive.alias("p_positive")
    )


def _bootstrap_positive_share(
    histogram: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Bootstrap each job by splitting its sorted sentiment histogram into blocks that each sum their own draws."""

    @pandas_udf("array<bigint>")
    def resampled_sums(blocks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _resample_block_sums(*block, num_resamples)
                for block in blocks.itertuples(index=False)
            ]
        )

    cumulative_counts = with_running_totals(
        histogram, ["job_guid"], ["sentiment"], {"end": col("copies"), "number": lit(1)}
    )
    blocks = cumulative_counts.groupBy(
        "job_guid", "messages", ceil(col("number") / _VALUES_PER_BLOCK)
    ).agg(
        F.min(col("end") - col("copies")).alias("start"),
        F.max("end").alias("end"),
        sort_array(collect_list(struct("sentiment", "copies"))).alias("values"),
    )
    job_seed = shiftrightunsigned(xxhash64(lit(seed), "job_guid"), 1).alias("job_seed")
    block_sums = resampled_sums(
        struct(
            job_seed, "messages", "start", "end", "values.sentiment", "values.copies"
        )
    )
    # Most jobs fit in a single block, so their block sums are the final scores and need no shuffle.
    is_single_block = (col("end") - col("start") == col("messages")).alias("whole")
    block_scores = blocks.select(
        "job_guid",
        is_single_block,
        posexplode_outer(block_sums).alias("resample", "score"),
    )
    multi_block_scores = (
        block_scores.where("NOT whole")
        .groupBy("job_guid", "whole", "resample")
        .agg(F.sum("score").alias("score"))
    )
    scores = block_scores.where("whole").unionByName(multi_block_scores)
    return scores.groupBy("job_guid").agg(avg(verdict(col("score"))).alias("share"))


def _resample_block_sums(
    job_seed: int,
    num_messages: int,
    start: int,
    end: int,
    sentiments: np.ndarray,
    counts: np.ndarray,
    num_resamples: int,
) -> np.ndarray:
    draws_before_start, draws_before_end = (
        _count_draws_before(offset, num_messages, job_seed, num_resamples)
        for offset in (start, end)
    )
    rng = np.random.default_rng([job_seed, start, start])
    return (
        rng.multinomial(draws_before_end - draws_before_start, counts / (end - start))
        @ sentiments
    )


def _count_draws_before(
    offset: int, num_messages: int, job_seed: int, num_resamples: int
) -> np.ndarray:
    """Count the draws in each resample that select a message before ``offset``.

    The index range is repeatedly bisected, and a seeded binomial divides the draws at each split. All
    blocks compute the same splits, so their counts form a single multinomial draw without any data exchange.
    """
    low, high = 0, num_messages
    draws_before = np.zeros(num_resamples, np.int64)
    draws_in_range = np.full(num_resamples, num_messages)
    while low < offset < high:
        mid = (low + high) // 2
        left_draws = np.random.default_rng([job_seed, low, high]).binomial(
            draws_in_range, (mid - low) / (high - low)
        )
        if offset < mid:
            high, draws_in_range = mid, left_draws
        else:
            low = mid
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before if offset == low else draws_before + draws_in_range
