"""Test document statistics against a pure-Python reference, and the boosted trees on held-out rows."""

from collections import Counter

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_documents_df,
    create_documents_with_ids,
    generate_prose,
    generate_fuzz_texts,
)
from threadtone.llm import quality, queries
from threadtone.llm.boosting import BoostingConfig, fit_forest
from threadtone.llm.statistics import COUNTS, FEATURES

LABELS_SCHEMA = "doc_id bigint, quality int"


def plain_counts(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_low_quality_text(seed):
    """Generate deliberately corrupted prose for the tests."""
    return generate_prose(seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_prose(seed) if seed % 3 else generate_low_quality_text(seed)
        for seed in range(90)
    ]
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(90)),
        (1, None),
        (2, 7),
        (None, 1),
        (500, 0),
        (4, 1),
    ]
    return create_documents_df(spark, texts), create_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def rules(training):
    return quality.fit_rules(*training)


def test_counts_match_reference_on_edge_cases(spark, rules):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a b c",
        "a a a a",
        *generate_fuzz_texts(2000),
        generate_prose(1, 100_000),
    ]
    result_rows = sorted(
        quality.apply_rules(create_documents_df(spark, texts), rules)
        .select("doc_id", *COUNTS)
        .collect()
    )
    assert [row[1:] for row in result_rows] == list(map(plain_counts, texts))


def test_base_rules_take_precedence_over_model(spark, rules):
    repeated = " ".join(f"w{n}" for n in range(15))
    unique = " ".join(f"v{n}" for n in range(30))
    texts = [
        None,
        generate_prose(100, 49),
        generate_prose(100, 50),
        generate_low_quality_text(101),
        f"{repeated} {unique} {repeated}",
        f"{repeated} {unique[3:]} {repeated}",
    ]
    result_df = quality.apply_rules(create_documents_df(spark, texts), rules)
    assert collect_column(result_df, "base_failed") == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert collect_column(result_df, "kept")[:4] == [False, False, True, False]
    assert collect_column(
        quality.drop_low_quality(create_documents_df(spark, texts[:4]), rules), "text"
    ) == [texts[2]]


def test_classifier_scores_every_text(spark, training):
    docs_df = create_documents_df(
        spark, [None, "", generate_prose(200), generate_low_quality_text(201)]
    )
    scored_df = quality.classify_quality(docs_df, quality.fit_classifier(*training))
    null_score, empty_score, good_score, bad_score = collect_column(scored_df, "score")
    assert null_score == empty_score and 0 < bad_score < 0.1 and 0.9 < good_score < 1


def test_empty_training_set_gives_neutral_scores(spark, training):
    docs_df, labels_df = training
    scored_df = quality.classify_quality(
        docs_df, quality.fit_classifier(docs_df.limit(0), labels_df)
    )
    assert scored_df.select("score", "predicted").distinct().collect() == [(0.5, 1)]


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark, training):
    docs_df, labels_df = training
    duplicated_df = (
        docs_df.union(docs_df)
        .union(create_documents_with_ids(spark, [(None, "x")]))
        .repartition(5)
    )
    features, labels = quality._collect_training_examples(docs_df, labels_df, 20)
    assert features.shape == (20, len(FEATURES)) and len(labels) == 20
    assert np.array_equal(
        quality._collect_training_examples(duplicated_df, labels_df, 20)[0], features
    )


def test_monotonic_constraints_hold_despite_conflicting_labels():
    rng = np.random.default_rng(3)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(float)
    unconstrained, constrained = (
        fit_forest(features, labels, np.array(signs), BoostingConfig())
        for signs in ([0, 0, 0], [1, -1, 0])
    )

    def compute_deltas(forest, feature_index):
        sweep = np.repeat(features[:100], 60, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(-0.5, 1.5, 60), 100)
        return np.diff(forest.probability(sweep).reshape(100, 60))

    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(unconstrained, 0).min() < -0.1
        and compute_deltas(unconstrained, 1).max() > 0.1
    )
    assert np.mean((unconstrained.probability(features) >= 0.5) == labels) > 0.97


def test_vectorized_scoring_matches_tree_traversal():
    rng = np.random.default_rng(4)
    features = rng.integers(0, 6, (300, 4)).astype(float)
    forest = fit_forest(
        features,
        (features[:, 0] > features[:, 1]).astype(float),
        np.zeros(4),
        BoostingConfig(trees=8),
    )

    def traverse_tree(node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected = [
        1 / (1 + np.exp(-sum(traverse_tree(root, row) for root in forest.roots)))
        for row in features
    ]
    assert forest.probability(features) == pytest.approx(expected)


def test_rejects_unknown_feature(training):
    with pytest.raises(ValueError, match="colour"):
        quality.fit_rules(*training, directions={"colour": 1})


def test_rules_agree_with_labels_on_sample_data(spark, sample_dir, sample_texts):
    result_rows = sorted(queries.quality_rules(spark, sample_dir).collect())
    assert [row[1:6] for row in result_rows] == list(map(plain_counts, sample_texts))
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    matches_label = [
        row["kept"] == labels[row[0]]
        for row in result_rows
        if row[0] in labels and not row["base_failed"]
    ]
    assert np.mean(matches_label) > 0.98


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )
