"""Score document quality with boosted trees over text statistics, as filter rules or as a classifier.

Statistics and scores are computed on the executors. To fit the trees, only the statistics of a bounded
number of labelled documents (``BoostingConfig.max_examples``) are collected to the driver.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from threadtone.llm.batches import Kernel, make_batch_udf
from threadtone.llm.boosting import BoostingConfig, Forest, fit_forest
from threadtone.llm.columns import to_valid_text, with_struct_fields
from threadtone.llm.statistics import (
    COUNTS,
    FEATURES,
    build_feature_matrix,
    make_text_counter,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Monotonic constraints, whatever the labels: increasing a feature never raises (-1) or never lowers (1) the score.
RULE_DIRECTIONS = {
    "n_words": 1,
    "letter_share": 1,
    "distinct_word_share": 1,
    "capital_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    directions: Mapping[str, int] = RULE_DIRECTIONS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit trees with monotonic constraints on the features named in ``directions``.

    ``labels`` has ``doc_id`` and ``quality`` columns. Labels other than 0 and 1, or with no matching document,
    are ignored. Labels are deduplicated by id, keeping the lowest. Without labels, all scores are 0.5.
    """
    if unknown_features := directions.keys() - FEATURES.keys():
        raise ValueError(f"No such features: {sorted(unknown_features)}")
    constraints = np.array([directions.get(name, 0) for name in FEATURES])
    return fit_forest(
        *_collect_training_examples(docs, labels, config.max_examples),
        constraints,
        config,
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit unconstrained histogram-based trees on the text statistics; ``labels`` is handled as in :func:`fit_rules`."""
    return fit_forest(
        *_collect_training_examples(docs, labels, config.max_examples),
        np.zeros(len(FEATURES)),
        config,
    )


def apply_rules(
    docs: DataFrame, rules: Forest, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add the ``COUNTS`` columns, ``base_failed``, the model's ``rule_score`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words, or over half of them are in repeated windows. Any
    other text is kept if it scores at least ``min_score``. Null and empty texts have all-zero counts and fail.
    Rows are processed independently, and output columns overwrite input columns of the same name.
    """
    return with_struct_fields(
        docs,
        _evaluate_rules(rules, min_score, text),
        *COUNTS,
        "base_failed",
        "rule_score",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame, rules: Forest, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`apply_rules` marks as ``kept``, unchanged."""
    return docs.filter(_evaluate_rules(rules, min_score, text)["kept"])


def classify_quality(
    docs: DataFrame, classifier: Forest, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text, and ``predicted``, 1 if the score is at least 0.5.

    A null text is scored as an empty text, with all-zero statistics. Rows are processed independently,
    and output columns overwrite input columns of the same name.
    """

    def make_kernel() -> Kernel:
        compute_counts = make_text_counter()
        return lambda texts: pa.array(
            classifier.probability(build_feature_matrix(compute_counts(texts)))
        )

    score = make_batch_udf("double", make_kernel)(to_valid_text(text))
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _evaluate_rules(rules: Forest, min_score: float, text: str) -> Column:
    def make_kernel() -> Kernel:
        compute_counts = make_text_counter()

        def evaluate_batch(texts: pa.Array) -> pa.Array:
            counts = compute_counts(texts)
            word_counts = counts["n_words"]
            score = rules.probability(build_feature_matrix(counts))
            base_failed = (word_counts < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
            )
            fields = {name: counts[name] for name in COUNTS}
            fields |= {
                "base_failed": base_failed,
                "rule_score": score,
                "kept": ~base_failed & (score >= min_score),
            }
            return pa.record_batch(fields).to_struct_array()

        return evaluate_batch

    schema_fields = [
        *(f"{name} bigint" for name in COUNTS),
        "base_failed boolean",
        "rule_score double",
        "kept boolean",
    ]
    return make_batch_udf(", ".join(schema_fields), make_kernel)(to_valid_text(text))


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for at most ``limit`` documents, independent of row order and partitioning."""

    def make_kernel() -> Kernel:
        compute_counts = make_text_counter()
        return lambda texts: pa.array(
            list(build_feature_matrix(compute_counts(texts))), pa.list_(pa.float64())
        )

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    features = make_batch_udf("array<double>", make_kernel)(to_valid_text("text"))
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return feature_matrix, examples["label"].to_numpy().astype(float)
