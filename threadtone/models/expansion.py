"""Propagate polarity from strongly polar review words to the slang of unlabelled discussions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    signum,
    when,
)

from threadtone.functions.scoring import word_frequency, word_weight
from threadtone.functions.text import STOP_WORDS, digest
from threadtone.operators.lookup import WordLookup
from threadtone.operators.words import with_tokens
from threadtone.scratch import cached, materialize_with_metrics


@dataclass(frozen=True)
class ExpansionRules:
    """Thresholds for assigning a polarity to a word.

    A seed needs ``seed_uses`` occurrences in training, ``seed_percent`` of them under one label. Any other
    word needs ``min_messages`` non-neutral messages, and a rate in one class over ``ratio`` times the other's.
    """

    seed_uses: int = 20
    seed_percent: int = 70
    min_messages: int = 10
    ratio: int = 3
    passes: int = 5


def expand_lexicon(
    lexicon: DataFrame, messages: DataFrame, rules: ExpansionRules = ExpansionRules()
) -> DataFrame:
    """Return each polar ``word`` with its ``polarity`` (1 or -1) and the ``round`` that found it (0 for seeds).

    In each round, messages are labelled by the sum of their distinct words' polarities, and words that
    are markedly more frequent in one class are permanently assigned its polarity.
    """
    polar_words = _select_seed_words(lexicon, rules)
    # Cache the bodies partitioned by digest, so they are shuffled once rather than in every round.
    with cached(_build_word_sets(messages)) as bodies:
        for round_number in range(1, rules.passes + 1):
            lookup = WordLookup(polar_words)
            new_words = _find_new_polar_words(bodies, lookup, rules).withColumn(
                "round", lit(round_number)
            )
            new_words, metrics = materialize_with_metrics(
                new_words, "polar", words=count("*")
            )
            polar_words = lookup.table.unionByName(new_words)
            if not metrics["words"]:
                break
    return polar_words.select("word", "polarity", "round")


def _select_seed_words(lexicon: DataFrame, rules: ExpansionRules) -> DataFrame:
    is_polar = (
        greatest("pos_count", "neg_count") * 100
        >= word_frequency() * rules.seed_percent
    )
    return lexicon.filter((word_frequency() >= rules.seed_uses) & is_polar).select(
        "word",
        word_frequency().alias("frequency"),
        signum(word_weight()).cast("int").alias("polarity"),
        lit(0).alias("round"),
    )


def _build_word_sets(messages: DataFrame) -> DataFrame:
    """Return each distinct body's ``digest``, number of ``copies`` and distinct ``tokens``, excluding stop words."""
    groups = messages.groupBy(digest("body").alias("digest"))
    bodies = with_tokens(
        groups.agg(first("body").alias("body"), count("*").alias("copies")), "body"
    )
    return bodies.select(
        "digest",
        "copies",
        array_except("tokens", lit(list(STOP_WORDS))).alias("tokens"),
    )


def _find_new_polar_words(
    bodies: DataFrame, lookup: WordLookup, rules: ExpansionRules
) -> DataFrame:
    polar_bodies = lookup.totals(bodies, ["digest", "copies"]).filter("polarity != 0")
    polar_bodies, totals = materialize_with_metrics(
        polar_bodies.selectExpr(
            "digest",
            "if(polarity > 0, copies, 0) AS pos",
            "if(polarity < 0, copies, 0) AS neg",
        ),
        "leaning",
        pos=F.sum("pos"),
        neg=F.sum("neg"),
    )
    occurrences = bodies.join(polar_bodies, "digest").select(
        explode("tokens").alias("word"), "pos", "neg"
    )
    counts = lookup.unknown(
        occurrences.groupBy("word").agg(
            F.sum("pos").alias("pos_count"), F.sum("neg").alias("neg_count")
        )
    )

    # Cross-multiply to compare the two rates, using decimals because the products can overflow 64 bits.
    pos_rate = col("pos_count").cast("decimal(19, 0)") * (totals["neg"] or 0)
    neg_rate = col("neg_count").cast("decimal(19, 0)") * (totals["pos"] or 0)
    polarity = when(pos_rate > neg_rate * rules.ratio, 1).when(
        neg_rate > pos_rate * rules.ratio, -1
    )
    candidates = counts.select(
        "word", word_frequency().alias("frequency"), polarity.alias("polarity")
    )
    return candidates.filter(col("frequency") >= rules.min_messages).dropna(
        subset="polarity"
    )
