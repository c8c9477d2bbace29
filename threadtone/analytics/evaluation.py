"""Out-of-sample evaluation of the sentiment lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, desc, lit, pmod, when

from threadtone.functions.scoring import (
    NEGATIVE,
    POSITIVE,
    verdict,
    word_frequency,
    word_weight,
)
from threadtone.operators.lexicon import (
    class_count_aggregates,
    filter_labelled,
    train_lexicon,
    build_weight_lookup,
)
from threadtone.operators.lookup import WordLookup
from threadtone.operators.ordering import with_running_totals
from threadtone.operators.scoring import score_groups
from threadtone.operators.words import with_tokens
from threadtone.scratch import materialize_with_metrics

NUM_FOLDS = 5


def train_test_split(
    df: DataFrame, key_col: str, num_folds: int = NUM_FOLDS
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets. Test rows are those whose ``key_col`` is divisible by ``num_folds``."""
    is_test = col(key_col) % num_folds == 0
    return df.filter(~is_test), df.filter(is_test)


def cross_validate(train_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the confusion matrix of each fold, using a lexicon trained on the remaining folds.

    Word counts are additive, so one pass trains all the lexicons and a second scores all the folds.
    """
    texts = filter_labelled(train_df).withColumn(
        "fold", pmod("text_id", lit(num_folds)).cast("int")
    )
    weight_cols = [f"without_{fold}" for fold in range(num_folds)]
    weights = (
        train_lexicon(texts, by=["fold"])
        .groupBy("word")
        .agg(
            F.sum(word_frequency()).alias("frequency"),
            *(
                F.sum(when(col("fold") != fold, word_weight())).alias(name)
                for fold, name in enumerate(weight_cols)
            ),
        )
    )
    scores = WordLookup(weights).totals(
        with_tokens(texts, "text"), ["text_id", "fold", "label"]
    )
    predictions = scores.withColumn(
        "predicted", verdict(array(*weight_cols)[col("fold")])
    )

    predicted = col("predicted")
    is_correct = col("predicted") == col("label")
    return predictions.groupBy("fold").agg(
        count_if((predicted == POSITIVE) & is_correct).alias("true_pos"),
        count_if((predicted == POSITIVE) & ~is_correct).alias("false_pos"),
        count_if((predicted == NEGATIVE) & is_correct).alias("true_neg"),
        count_if((predicted == NEGATIVE) & ~is_correct).alias("false_neg"),
        count_if(predicted.isNull()).alias("unscored"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )


def compute_threshold_curve(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the confusion matrix on ``test_df`` with each observed score used as the decision threshold."""
    weights = build_weight_lookup(train_lexicon(train_df))
    scored = score_groups(
        filter_labelled(test_df), weights, ["text_id", "label"], "text"
    ).filter("known_words > 0")
    histogram, totals = materialize_with_metrics(
        scored.groupBy(col("sentiment").alias("threshold")).agg(
            *class_count_aggregates()
        ),
        "scores",
        positive=F.sum("pos_count"),
        negative=F.sum("neg_count"),
    )
    total_pos = lit(totals["positive"]).cast("bigint")
    total_neg = lit(totals["negative"]).cast("bigint")
    cumulative_counts = with_running_totals(
        histogram,
        [],
        [desc("threshold")],
        {"true_pos": col("pos_count"), "false_pos": col("neg_count")},
    )
    true_neg = total_neg - col("false_pos")
    return cumulative_counts.select(
        "threshold",
        "true_pos",
        "false_pos",
        (total_pos - col("true_pos")).alias("false_neg"),
        true_neg.alias("true_neg"),
        ((col("true_pos") + true_neg) / (total_pos + total_neg)).alias("accuracy"),
    )
