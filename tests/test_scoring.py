"""Tests for lexicon training and sentiment scoring."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    get_executed_plan,
    create_df,
    build_reference_lexicon,
    reference_tokenize,
    rows,
    session_settings,
)
from threadtone.operators.lexicon import (
    merge_lexicons,
    train_lexicon,
    build_weight_lookup,
)
from threadtone.operators.scoring import score_bodies, score_groups, score_jobs
from threadtone.plans import scoring
from threadtone.schemas import JOB_RESULTS, LABELLED_TEXTS, LEXICON, LOADED_REVIEWS
from threadtone.session import BROADCAST_SETTING
from threadtone.sources.dataset import Dataset
from threadtone.sources.versioned import VersionedTable

TEXTS = [
    ("Great movie, great cast!", 1),
    ("I loved the movie.", 1),
    ("The movie was bad", 0),
    ("Bad, bad  plot!", 0),
    ("great ignored", 2),
    ("bad", None),
    (None, 1),
]
WORD_COUNTS = [
    ("", 0, 1),
    ("bad", 0, 3),
    ("cast", 1, 0),
    ("great", 2, 0),
    ("loved", 1, 0),
    ("movie", 1, 1),
    ("movie.", 1, 0),
    ("plot", 0, 1),
]
BODIES_SCHEMA = "job_guid string, body string"


@pytest.fixture
def lexicon(spark):
    return create_df(spark, LEXICON, WORD_COUNTS)


@pytest.fixture
def messages(spark):
    bodies = [
        ("A", "Great cast, great plot"),
        ("A", "I loved it"),
        ("B", "bad  movie"),
        ("C", "The movie"),
    ]
    return create_df(
        spark, BODIES_SCHEMA, [*bodies, ("D", "unseen words"), ("E", None)]
    )


def test_training_counts_occurrences_per_class(spark):
    assert (
        rows(train_lexicon(create_df(spark, LABELLED_TEXTS, TEXTS)))
        == WORD_COUNTS
        == build_reference_lexicon(TEXTS)
    )


def test_merged_lexicons_match_training_on_all_texts(spark):
    class_lexicons = [
        train_lexicon(
            create_df(spark, LABELLED_TEXTS, TEXTS).filter(col("label") == label)
        )
        for label in (0, 1)
    ]
    assert rows(merge_lexicons(*class_lexicons)) == WORD_COUNTS


def test_score_jobs_treats_zero_as_positive_and_skips_jobs_without_known_words(
    lexicon, messages
):
    assert rows(score_jobs(messages, build_weight_lookup(lexicon))) == [
        ("A", 5, 1),
        ("B", -4, 0),
        ("C", 0, 1),
    ]


def test_scores_do_not_overflow_int32(spark):
    weights = build_weight_lookup(create_df(spark, LEXICON, [("good", 50_000, 0)]))
    assert rows(
        score_jobs(create_df(spark, BODIES_SCHEMA, [("A", "good " * 50_000)]), weights)
    ) == [("A", 2_500_000_000, 1)]


@pytest.mark.parametrize("budget", [0, 10**6])
def test_int64_overflow_nulls_only_the_affected_score(spark, budget):
    bodies = [
        ("A", "good good bad bad bad bad bad"),
        ("B", "good good good"),
        ("C", "good good bad"),
    ]
    with session_settings(spark, {BROADCAST_SETTING: str(budget)}):
        weights = build_weight_lookup(
            create_df(spark, LEXICON, [("good", 2**62 + 1, 0), ("bad", 0, 2**62 + 3)])
        )
        scores = rows(score_jobs(create_df(spark, BODIES_SCHEMA, bodies), weights))
    assert scores == [("A", None, 0), ("B", None, 1), ("C", 2**62 - 1, 1)]


def test_swapping_labels_negates_all_scores(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    swapped_texts = dataset["training_texts"].withColumn("label", 1 - col("label"))
    original_scores, swapped_scores = (
        rows(
            score_jobs(dataset["messages"], build_weight_lookup(train_lexicon(texts))),
            "jobid",
            "score",
        )
        for texts in (dataset["training_texts"], swapped_texts)
    )
    assert [(job, -score) for job, score in original_scores] == swapped_scores


def test_score_bodies_deduplicates_identical_bodies(spark, lexicon):
    messages = create_df(
        spark, BODIES_SCHEMA, [("A", "bad bad")] * 3 + [("A", None)] * 2 + [("A", "")]
    )
    scored = score_bodies(messages, build_weight_lookup(lexicon), ["job_guid"])
    assert rows(scored, "copies", "sentiment") == [(1, -1), (2, 0), (3, -6)]


@pytest.mark.parametrize(
    "budget, shuffles_words", [(0, True), (1_500, True), (10**6, False)]
)
def test_totals_are_independent_of_broadcast_budget(spark, budget, shuffles_words):
    rng = random.Random(1)

    def generate_text():
        return (
            " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(8)))
            + " the"
        )

    counts = build_reference_lexicon(
        [(generate_text(), rng.randrange(2)) for _ in range(200)]
    )
    weights = {word: pos_count - neg_count for word, pos_count, neg_count in counts}
    messages = [
        (str(rng.randrange(40)), rng.choice([None, generate_text(), generate_text()]))
        for _ in range(150)
    ]
    expected = []
    for job_guid in sorted({guid for guid, _ in messages}):
        bodies = [body for guid, body in messages if guid == job_guid]
        words = [word for body in bodies for word in reference_tokenize(body)]
        matched_weights = [weights[word] for word in words if word in weights]
        expected.append(
            (
                job_guid,
                len(bodies),
                len(words),
                len(matched_weights),
                sum(matched_weights),
            )
        )

    with session_settings(
        spark,
        {BROADCAST_SETTING: str(budget), "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        totals = score_groups(
            create_df(spark, BODIES_SCHEMA, messages),
            build_weight_lookup(create_df(spark, LEXICON, counts)),
            ["job_guid"],
        )
        assert rows(totals) == expected
        assert ("SortMergeJoin" in get_executed_plan(totals)) == shuffles_words


def test_rescoring_appends_another_verdict(spark, tmp_path, lexicon, messages):
    results = VersionedTable(spark, str(tmp_path), JOB_RESULTS)
    scoring.score_all(messages, lexicon, results)
    assert rows(scoring.score_one("B", messages, lexicon, results)) == [("B", -4, 0)]
    assert rows(scoring.score_one("b", messages, lexicon, results)) == []
    assert rows(results.read()) == [("A", 1), ("B", 0), ("B", 0), ("C", 1)]
