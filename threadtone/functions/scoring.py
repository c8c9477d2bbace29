"""Column expressions for sentiment labels, word weights and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, shiftright, signum, when

POSITIVE = 1
NEGATIVE = 0

# This split supports up to 2^45 terms and a sum of 2^81 without overflow.
_LOW_BITS = 18


def rating_label(
    stars: Column, positive_from: float = 4.0, negative_to: float = 2.0
) -> Column:
    """Map a star rating to a binary label, or null if it is missing or between the thresholds."""
    # Spark orders NaN above every number, so it would otherwise be labelled positive.
    return when((stars >= positive_from) & ~isnan(stars), POSITIVE).when(
        stars <= negative_to, NEGATIVE
    )


def word_weight() -> Column:
    """Return a lexicon word's score contribution per occurrence."""
    return col("pos_count") - col("neg_count")


def word_frequency() -> Column:
    """Return a lexicon word's total count in the training data."""
    return col("pos_count") + col("neg_count")


def verdict(score: Column, threshold: float = 0) -> Column:
    """Return 1 if the score is at or above the threshold, 0 if below, and null if the score is null."""
    return (score >= threshold).cast("int")


def polarity_label(score: Column) -> Column:
    """Return ``positive`` or ``negative`` based on the sign of the score, or null for 0."""
    return when(score > 0, "positive").when(score < 0, "negative")


def opposite_signs(left: Column, right: Column) -> Column:
    """Check whether one value is positive and the other negative."""
    return signum(left) * signum(right) < 0


def wide_sum(column: str) -> Column:
    """Sum an integer column exactly, returning a decimal to avoid 64-bit overflow.

    The high and low bits are summed separately, which is several times faster than summing decimals.
    """
    high = F.sum(shiftright(column, _LOW_BITS))
    low = F.sum(col(column).bitwiseAND((1 << _LOW_BITS) - 1))
    return high.cast("decimal(20, 0)") * (1 << _LOW_BITS) + low


def zero_if_null(count: Column | str) -> Column:
    return coalesce(count, lit(0))
