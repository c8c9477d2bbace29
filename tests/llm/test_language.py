"""Tests for language identification on synthetic languages and held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm.corpus import collect_column, create_documents_df, generate_prose
from threadtone.llm import queries
from threadtone.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "north": ("sk", "ja", "øy", "en", "ta"),
    "south": ("ta", "qui", "ño", "la", "en"),
    "east": ("ст", "ов", "на"),
}


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (lang, generate_prose(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    return create_df(
        spark,
        LABELLED_SCHEMA,
        [*texts, (None, "unlabelled"), ("north", None), ("mute", "123")],
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mostly_east = generate_prose(50, 2_000, SYLLABLES["north"]) + generate_prose(
        51, 60_000, SYLLABLES["east"]
    )
    texts = [None, "", " 12 + 3 🙂", "SKJAØY", "quiño", mostly_east]
    predictions_df = identify_languages(create_documents_df(spark, texts), model)
    assert collect_column(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "north",
        "south",
        "east",
    ]
    assert collect_column(predictions_df, "score") == pytest.approx(
        [0, 0, 0, 1, 1, 1], abs=0.01
    )


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        ]

    examples = [("a", "banana band"), ("a", "Nab"), ("b", "dan and ann")]
    counts = {
        label: Counter(
            ngram
            for lang, text in examples
            if lang == label
            for ngram in extract_ngrams(text)
        )
        for label in "ab"
    }

    def compute_joint_likelihood(label, prior):
        known_ngrams = [
            ngram
            for ngram in extract_ngrams("Ban ax")
            if counts["a"][ngram] + counts["b"][ngram]
        ]
        total = counts[label].total() + 0.1 * 2**16
        return prior * math.prod(
            (counts[label][ngram] + 0.1) / total for ngram in known_ngrams
        ) ** (1 / 3)

    result = identify_languages(
        create_documents_df(spark, ["Ban ax"]),
        fit_language_model(create_df(spark, LABELLED_SCHEMA, examples)),
    ).first()
    assert result["lang_pred"] == "a"
    assert result["score"] == pytest.approx(
        compute_joint_likelihood("a", 2)
        / (compute_joint_likelihood("a", 2) + compute_joint_likelihood("b", 1)),
        abs=1e-5,
    )


def test_counts_do_not_depend_on_partitioning(examples, model):
    assert model.languages == ["east", "north", "south"]
    assert np.array_equal(
        fit_language_model(examples.repartition(5)).log_probabilities,
        model.log_probabilities,
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert identify_languages(create_documents_df(spark, ["same"]), tied_model).select(
        "lang_pred", "score"
    ).collect() == [("a", 0.5)]


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    docs = create_documents_df(spark, ["text"])
    assert identify_languages(docs, empty_model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert filter_by_language(docs, empty_model).collect() == []


def test_filter_drops_null_texts_and_unknown_or_excluded_languages(spark, model):
    docs = create_documents_df(spark, [None, "42", "日本語", "skjaøy", "quiño"])
    assert collect_column(filter_by_language(docs, model), "doc_id") == [3, 4]
    assert collect_column(
        filter_by_language(docs, model, wanted=["south"]), "doc_id"
    ) == [4]


def test_unseen_script_scores_zero_unless_quoted_in_known_language(spark, model):
    greek = generate_prose(1, 300, ("κα", "το", "μεν", "ος"))
    north = generate_prose(2, 300, SYLLABLES["north"])
    docs = create_documents_df(
        spark,
        [
            greek,
            f"{greek} skjaøy",
            "α β γ 1 2 3",
            f"{north} {greek[:200]}",
            "skjaøy" + "🙂" * 50,
        ],
    )
    predictions_df = identify_languages(docs, model)
    assert collect_column(predictions_df, "score") == pytest.approx(
        [0, 0, 0, 1, 1], abs=0.01
    )
    assert set(collect_column(predictions_df, "lang_pred")) <= set(model.languages)
    assert collect_column(filter_by_language(docs, model), "doc_id") == [3, 4]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
