"""Tests for ML models: holdout quality on the sample data and recovery of known structure in synthetic discussions."""

import math
import random
from collections import Counter
from string import ascii_lowercase
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

from tests.helpers import (
    CLUSTER_LIKE_CONF,
    create_df,
    build_reference_lexicon,
    reference_tokenize,
    rows,
    run_sql,
    session_settings,
    create_weights_df,
)
from threadtone.models import classifier, neighbours, ratings, themes
from threadtone.models.expansion import ExpansionRules, expand_lexicon
from threadtone.plans import modelling
from threadtone.queries import models
from threadtone.queries.discussions import THREAD_SENTIMENT_SQL
from threadtone.schemas import LABELLED_TEXTS, LEXICON, REVIEWS
from threadtone.session import TASK_ROWS_SETTING
from threadtone.sources import filesystem
from threadtone.sources.dataset import Dataset

SUBJECTS = {
    "baking": ["oven", "flour", "yeast", "dough", "crust", "knead"],
    "sailing": ["mast", "keel", "harbour", "anchor", "tide", "rudder"],
    "chess": ["rook", "pawn", "gambit", "bishop", "castle", "endgame"],
}


def generate_discussions(spark, threads_per_subject):
    rng = random.Random(0)
    texts = [
        (f"{subject}-{index}", " ".join(rng.choices([*words, "really", "good"], k=12)))
        for subject, words in SUBJECTS.items()
        for index in range(threads_per_subject)
    ]
    rng.shuffle(texts)
    return create_df(
        spark,
        "thread_id string, text string",
        [*texts, ("idle", "really good"), ("idle", None), ("idle", "")],
    )


def test_classifier_is_accurate_on_holdout_set(spark, sample_dir):
    result = rows(models.train_sentiment_classifier(spark, sample_dir))
    query = "SELECT text_id, label FROM training_texts WHERE text_id % 5 = 0 AND label IN (0, 1) AND text IS NOT NULL"
    assert [row[:2] for row in result] == sorted(run_sql(sample_dir, query)[1])
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in result
    )
    assert np.mean([label == predicted for _, label, _, predicted in result]) >= 0.8


def test_holdout_labels_affect_metrics_but_not_saved_model(
    spark, awkward_dir, tmp_path
):
    texts_df = Dataset(spark, awkward_dir)["training_texts"]
    flipped_df = texts_df.withColumn(
        "label", expr("if(text_id % 5 = 0, 1 - label, label)")
    )
    baseline_evaluation = modelling.assess_classifier(texts_df, str(tmp_path / "plain"))
    flipped_evaluation = modelling.assess_classifier(
        flipped_df, str(tmp_path / "flipped")
    )
    assert baseline_evaluation.metric == pytest.approx(1 - flipped_evaluation.metric)
    assert (
        spark.read.json(str(tmp_path / "plain" / "assessment")).first().accuracy
        == baseline_evaluation.metric
    )

    holdout_df = classifier.examples(texts_df).filter("text_id % 5 = 0")
    reloaded_predictions_df = classifier.classify(
        PipelineModel.load(str(tmp_path / "flipped")), holdout_df
    )
    assert rows(reloaded_predictions_df, "text_id", "probability") == rows(
        baseline_evaluation.predictions, "text_id", "probability"
    )


def test_bigram_features_capture_negation(spark):
    non_negated = [("good", 1), ("bad", 0)]
    negated = [("not good", 0), ("not bad", 1)]
    examples = non_negated + negated
    # Non-negated examples are more frequent, so unigrams alone would misclassify both negations.
    model = classifier.fit_classifier(
        create_df(spark, LABELLED_TEXTS, non_negated * 30 + negated * 10)
    )
    predictions_df = classifier.classify(
        model, create_df(spark, LABELLED_TEXTS, examples)
    )
    assert rows(predictions_df, "text", "predicted") == sorted(examples)


def test_classifier_falls_back_to_prior_without_frequent_terms_or_second_class(spark):
    texts_df = create_df(spark, LABELLED_TEXTS, [("lone", 1), ("", 1)])
    predictions_df = classifier.classify(classifier.fit_classifier(texts_df), texts_df)
    # The prior odds are 4:2 (two positive texts, plus one empty text and Spark's own smoothing for each class).
    assert rows(predictions_df, "probability") == [(pytest.approx(4 / 6),)] * 2


def test_rare_term_odds_are_stable_as_corpus_grows(spark):
    def compute_rare_term_odds(num_filler_texts):
        filler_df = spark.range(num_filler_texts).selectExpr(
            f"'{' '.join(ascii_lowercase)}' AS text", "int(id % 2) AS label"
        )
        model = classifier.fit_classifier(
            filler_df.union(create_df(spark, LABELLED_TEXTS, [("gem", 1)] * 4)),
            min_documents=3,
        )
        probability = (
            classifier.classify(model, create_df(spark, LABELLED_TEXTS, [("gem", 1)]))
            .first()
            .probability
        )
        return probability / (1 - probability)

    assert [
        compute_rare_term_odds(num_texts) for num_texts in (1_000, 120_000)
    ] == pytest.approx([5, 5], rel=0.02)


def test_message_predictions_agree_with_strongly_polar_words(spark, sample_dir):
    counts = build_reference_lexicon(
        run_sql(sample_dir, "SELECT text, label FROM training_texts")[1]
    )
    polarity_by_word = {
        word: np.sign(pos - neg)
        for word, pos, neg in counts
        if 20 <= pos + neg <= max(pos, neg) / 0.7
    }
    result = rows(models.classify_job_messages(spark, sample_dir))
    query = "SELECT job_guid, body, count(*) FROM messages WHERE body IS NOT NULL GROUP BY ALL"
    assert [row[:3] for row in result] == sorted(run_sql(sample_dir, query)[1])
    scored_predictions = [
        (
            sum(polarity_by_word.get(word, 0) for word in reference_tokenize(body)),
            predicted,
        )
        for _, body, _, _, predicted in result
    ]
    assert (
        np.mean(
            [
                (score > 0) == predicted
                for score, predicted in scored_predictions
                if abs(score) >= 2
            ]
        )
        >= 0.8
    )


def test_rating_model_outperforms_mean_baseline(spark, sample_dir):
    result = rows(models.predict_star_ratings(spark, sample_dir))
    training_predicate = (
        "coalesce(overall BETWEEN 1 AND 5 AND review_id % 5 <> 0, false)"
    )
    reviews_with_text_sql = "FROM reviews WHERE review_text IS NOT NULL"
    _, non_training_reviews = run_sql(
        sample_dir,
        f"SELECT review_id, overall {reviews_with_text_sql} AND NOT {training_predicate}",
    )
    assert [row[:2] for row in result] == sorted(non_training_reviews)
    assert all(1 <= predicted <= 5 for *_, predicted in result)

    [(mean_rating,)] = run_sql(
        sample_dir,
        f"SELECT avg(overall) {reviews_with_text_sql} AND {training_predicate}",
    )[1]
    actual, predicted = np.array(
        [row[1:] for row in result if row[1] is not None and 1 <= row[1] <= 5]
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - mean_rating
    )


def test_unrated_reviews_are_scored_but_excluded_from_training(spark, tmp_path):
    training_reviews = [
        (index * 5 + 1, *review, None)
        for index, review in enumerate([(5.0, "fine"), (1.0, "poor")] * 20)
    ]
    non_training_reviews = [
        (2, None, "fine", None),
        (3, 0.0, "fine", None),
        (4, float("nan"), "", None),
        (5, 1.0, "poor", None),
    ]
    reviews_df = create_df(
        spark,
        REVIEWS,
        [*training_reviews, *non_training_reviews, (10, 5.0, None, None)],
    )
    evaluation = modelling.assess_rating_model(reviews_df, str(tmp_path / "model"))
    predicted = dict(rows(evaluation.predictions, "review_id", "predicted"))
    assert predicted == pytest.approx({2: 5, 3: 5, 4: 3, 5: 1}, abs=0.2)
    assert evaluation.metric < 0.2


@pytest.mark.parametrize("stars, expected", [(None, 3.0), (5.0, 4.0)])
def test_rating_model_falls_back_to_smoothed_mean_without_frequent_words(
    spark, stars, expected
):
    reviews_df = create_df(spark, REVIEWS, [(1, stars, "lone", None)])
    assert rows(
        ratings.predict_ratings(ratings.fit_rating_model(reviews_df), reviews_df),
        "predicted",
    ) == [(expected,)]


def test_polarity_propagates_one_hop_per_iteration(spark):
    lexicon_df = create_df(
        spark,
        LEXICON,
        [("good", 14, 6), ("bad", 0, 20), ("mixed", 13, 7), ("rare", 19, 0)],
    )
    bodies = [
        "good lit",
        "lit fire",
        "fire peak",
        "bad mid mid",
        "good bad tied",
        None,
    ] * 10 + ["bad seldom"] * 9
    expanded_df = expand_lexicon(
        lexicon_df,
        create_df(spark, "body string", zip(bodies)),
        ExpansionRules(passes=2),
    )
    assert rows(expanded_df) == [
        ("bad", -1, 0),
        ("fire", 1, 2),
        ("good", 1, 0),
        ("lit", 1, 1),
        ("mid", -1, 1),
    ]


def test_themes_separate_subjects_and_exclude_background_words(spark):
    texts_df = generate_discussions(spark, 40)
    background_df = create_df(spark, "text string", [("really good",)] * 50)
    assignments_df = themes.assign_themes(
        texts_df, background_df, themes.ThemeSettings(themes=8)
    )
    assignments = rows(assignments_df)
    assert len(assignments) == 120
    for thread_id, _, terms in assignments:
        assert terms.split()[0] in SUBJECTS[thread_id.split("-")[0]]

    comments_df = texts_df.withColumnRenamed("text", "body")
    report = rows(
        themes.aggregate_theme_sentiment(
            assignments_df, comments_df, create_weights_df(spark, good=1)
        )
    )
    assert report[0] == (None, None, 1, 3, 1, 1 / 3, 1)


def test_themes_are_independent_of_partitioning(spark):
    texts_df = generate_discussions(spark, 40)
    settings = themes.ThemeSettings(themes=8, iterations=3)
    expected = rows(themes.assign_themes(texts_df, texts_df.limit(0), settings))
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert (
            rows(
                themes.assign_themes(
                    texts_df.repartition(5), texts_df.limit(0), settings
                )
            )
            == expected
        )


@pytest.mark.parametrize("texts_per_core", [400, 2000])
def test_terms_per_task_stay_bounded_as_input_grows(spark, texts_per_core):
    ids_df = spark.range(
        texts_per_core * spark.sparkContext.defaultParallelism, numPartitions=1
    )
    texts_df = ids_df.selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS thread_id", "'a b c d e' AS text"
    )
    with (
        session_settings(spark, {TASK_ROWS_SETTING: "1000"}),
        mock.patch.object(
            themes, "_term_uses", wraps=themes._term_uses
        ) as term_uses_spy,
        mock.patch.object(filesystem, "remove_folder"),
    ):
        assignments_df = themes.assign_themes(
            texts_df, texts_df.limit(0), themes.ThemeSettings(themes=2, iterations=1)
        )
    partition_sizes_df = (
        themes._term_uses(*term_uses_spy.call_args_list[0].args)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(rows(partition_sizes_df, "count")) < (1500,)
    assert assignments_df.count() == ids_df.count() // 2 + 1


def test_themes_account_for_every_usable_comment(spark, sample_dir):
    report = models.discover_discussion_themes(spark, sample_dir).collect()
    [totals] = run_sql(
        sample_dir,
        f"SELECT sum(comments), sum(sentiment) FROM ({THREAD_SENTIMENT_SQL})",
    )[1]
    assert (
        sum(row.comments for row in report),
        sum(row.sentiment for row in report),
    ) == totals
    assert len({row.theme for row in report}) == len(report) > 10


def test_nearest_neighbours_belong_to_same_subject(spark):
    neighbours_df = neighbours.find_nearest_words(
        neighbours.train_word_vectors(generate_discussions(spark, 500)), limit=5
    )
    subject_by_word = {
        word: subject for subject, words in SUBJECTS.items() for word in words
    }
    pairs = [
        (word, neighbour)
        for word, neighbour in rows(neighbours_df, "word", "neighbour")
        if word in subject_by_word
    ]
    assert len(pairs) == 5 * len(subject_by_word)
    assert all(
        subject_by_word[word] == subject_by_word.get(neighbour)
        for word, neighbour in pairs
    )


def test_neighbour_search_is_exact_within_bucket(spark):
    matrix = np.random.default_rng(0).normal(size=(60, 6))
    vectors_df = create_df(
        spark,
        "word string, vector array<float>",
        [(f"{index:02}", row) for index, row in enumerate(matrix.tolist())],
    )
    unit_vectors = [row / np.linalg.norm(row) for row in matrix - matrix.mean(axis=0)]
    expected = [
        (f"{word:02}", rank, f"{neighbour:02}")
        for word in range(60)
        for rank, neighbour in enumerate(
            np.argsort([-unit_vectors[word] @ row for row in unit_vectors])[1:4], 1
        )
    ]
    assert (
        rows(
            neighbours.find_nearest_words(vectors_df, limit=3),
            "word",
            "rank",
            "neighbour",
        )
        == expected
    )


def test_neighbour_search_has_high_recall_with_small_buckets_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(100, 32)), 6, axis=0) + rng.normal(
        scale=0.5, size=(600, 32)
    )
    duplicate_vectors = np.tile(rng.normal(size=32), (300, 1))
    word_vectors = [
        (f"{index // 6}-{index % 6}", row)
        for index, row in enumerate(np.vstack([matrix, duplicate_vectors]).tolist())
    ]
    neighbours_df = neighbours.find_nearest_words(
        create_df(spark, "word string, vector array<float>", word_vectors),
        5,
        bucket_words=50,
    )
    cluster_pairs = [
        [int(word.split("-")[0]) for word in pair]
        for pair in rows(neighbours_df, "word", "neighbour")
    ]
    assert len(cluster_pairs) == 5 * 900
    assert (
        np.mean(
            [
                word_cluster == neighbour_cluster
                for word_cluster, neighbour_cluster in cluster_pairs
                if word_cluster < 100
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("words, bucket_words", [(1500, 100), (40, 3), (4, 2), (1, 1)])
def test_neighbour_search_is_exact_across_buckets_and_breaks_ties_by_word(
    spark, words, bucket_words
):
    matrix = np.random.default_rng(2).normal(size=(words, 64)).astype(np.float32)
    matrix[10:30] = matrix[0]
    word_vectors = [(f"{index:04}", row) for index, row in enumerate(matrix.tolist())]
    centred = matrix.astype(float) - matrix.mean(axis=0, dtype=float).astype(np.float32)
    unit_vectors = np.array([row / (np.linalg.norm(row) or 1) for row in centred])
    expected = [
        (f"{word:04}", rank, f"{neighbour:04}")
        for word, ranked_indices in enumerate(
            np.argsort(-(unit_vectors @ unit_vectors.T).round(9), kind="stable")
        )
        for rank, neighbour in enumerate(ranked_indices[ranked_indices != word][:10], 1)
    ]
    neighbours_df = neighbours.find_nearest_words(
        create_df(spark, "word string, vector array<float>", word_vectors),
        bucket_words=bucket_words,
    )
    assert rows(neighbours_df, "word", "rank", "neighbour") == expected


def test_neighbours_too_close_for_single_precision_are_ranked_exactly(spark):
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.normal(size=(4, 64)), 100, axis=0)
    matrix = (centroids + rng.normal(scale=3e-4, size=centroids.shape)).astype(
        np.float32
    )
    word_vectors = [(f"{index:03}", row) for index, row in enumerate(matrix.tolist())]
    centred = matrix.astype(float) - matrix.mean(axis=0, dtype=float).astype(np.float32)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    cosine_similarities = (unit_vectors @ unit_vectors.T).round(9)
    expected = [
        (f"{word:03}", rank, f"{neighbour:03}", cosine_similarities[word, neighbour])
        for word, ranked_indices in enumerate(
            np.argsort(-cosine_similarities, kind="stable")
        )
        for rank, neighbour in enumerate(ranked_indices[ranked_indices != word][:10], 1)
    ]
    neighbours_df = neighbours.find_nearest_words(
        create_df(spark, "word string, vector array<float>", word_vectors),
        bucket_words=6,
    )
    assert rows(neighbours_df) == expected


def test_neighbour_search_shuffles_only_top_candidates_across_buckets(spark):
    word_vectors = [
        (str(index), row)
        for index, row in enumerate(
            np.random.default_rng(4).normal(size=(400, 8)).tolist()
        )
    ]
    with mock.patch.object(
        neighbours, "top_rows", wraps=neighbours.top_rows
    ) as top_rows_spy:
        neighbours.find_nearest_words(
            create_df(spark, "word string, vector array<float>", word_vectors),
            bucket_words=25,
        )
    assert top_rows_spy.call_args.args[0].count() == 10 * len(word_vectors)


@pytest.mark.parametrize(
    "settings", [{}, {**CLUSTER_LIKE_CONF, TASK_ROWS_SETTING: "500"}]
)
def test_word_vectors_use_pmi_weights_over_symmetric_context_window(spark, settings):
    rng = random.Random(5)
    sentences = [
        rng.choices(ascii_lowercase, range(1, 27), k=rng.randrange(12))
        for _ in range(60)
    ]
    sentences += [["z"] * 30, *[["lone"]] * 10]
    word_counts = Counter()
    cooccurrence_counts = Counter()
    marginal_counts = Counter()
    for terms in sentences:
        for position, word in enumerate(terms):
            word_counts[word] += 1
            for context in (
                terms[max(position - 5, 0) : position]
                + terms[position + 1 : position + 6]
            ):
                cooccurrence_counts[word, context] += 1
                marginal_counts[word] += 1
    hashes = dict(
        rows(
            create_df(spark, "word string", zip(word_counts)),
            "word",
            xxhash64(lit(0), "word"),
        )
    )
    raw_vectors = {}
    for (word, context), count in cooccurrence_counts.items():
        pmi = math.log(
            (count - 0.9)
            * marginal_counts.total()
            / marginal_counts[word]
            / marginal_counts[context]
        )
        if word_counts[word] >= 10 and pmi > 0:
            weight = math.ceil(1000 * pmi * math.sqrt(count - 0.9)) * np.sign(
                hashes[context]
            )
            raw_vectors.setdefault(word, np.zeros(16))[hashes[context] % 16] += weight

    texts_df = create_df(
        spark, "text string", [(None,), *((" ".join(terms),) for terms in sentences)]
    )
    with session_settings(spark, settings):
        actual = dict(neighbours.train_word_vectors(texts_df, size=16).collect())
    assert actual == {
        word: pytest.approx(list(vector / np.linalg.norm(vector)))
        for word, vector in raw_vectors.items()
    }


def test_every_frequent_word_has_ten_neighbours(spark, awkward_dir):
    neighbour_counts = Counter(
        row.word for row in models.learn_word_neighbours(spark, awkward_dir).collect()
    )
    assert neighbour_counts["good"] == 10 and set(neighbour_counts.values()) == {10}


def test_insufficient_text_produces_no_themes_or_neighbours(spark):
    texts_df = create_df(
        spark, "thread_id string, text string", [("t", "few words"), ("u", None)]
    )
    assert rows(themes.assign_themes(texts_df, texts_df)) == []
    assert (
        rows(neighbours.find_nearest_words(neighbours.train_word_vectors(texts_df)))
        == []
    )
