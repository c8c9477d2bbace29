"""ML queries for sentiment classification, rating prediction, topic modelling and word embeddings."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.models import expansion, naive_bayes, neighbours, themes
from threadtone.operators.comments import (
    filter_latest_comments,
    build_discussion_texts,
    is_usable,
)
from threadtone.operators.lexicon import train_lexicon
from threadtone.plans import modelling
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import create_scratch_table, train_weights
from threadtone.schemas import CLASSIFIED_MESSAGES
from threadtone.scratch import scratch_path
from threadtone.sources.dataset import Dataset


def naive_bayes_job_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean naive Bayes positive-class probability of each job's messages."""
    data = Dataset(spark, data_dir)
    return naive_bayes.predict_job_probabilities(
        data["training_texts"], data["messages"]
    )


NAIVE_BAYES_JOB_VERDICTS_SQL = f"""
    WITH model AS (
        SELECT word, ln((pos_count + 1) / sum(pos_count + 1) OVER ())
                     - ln((neg_count + 1) / sum(neg_count + 1) OVER ()) AS odds
        FROM ({sql.lexicon_query("training_texts")})),
    prior AS (SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1)) FROM training_texts),
    numbered AS (SELECT row_number() OVER () AS row_id, job_guid, body FROM messages),
    posteriors AS (
        SELECT job_guid, 1 / (1 + exp(least(700, -(FROM prior) - sum(odds)))) AS probability
        FROM (SELECT row_id, job_guid, unnest({sql.words("body")}) AS word FROM numbered) JOIN model USING (word)
        GROUP BY row_id, job_guid)
    SELECT job_guid, count(*) AS scored_messages, avg(probability) AS mean_probability,
           (mean_probability >= 0.5)::INT AS result
    FROM posteriors GROUP BY job_guid
"""


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity from high-confidence seed words in the training set to slang in the unlabelled messages."""
    data = Dataset(spark, data_dir)
    return expansion.expand_lexicon(
        train_lexicon(data["training_texts"]), data["messages"]
    )


_EXPANSION_PASSES = ", ".join(
    f"""leaning{iteration} AS MATERIALIZED (
        SELECT row_id, sum(polarity) AS lean FROM uses JOIN polar{iteration} USING (word) GROUP BY ALL),
    polar{iteration + 1} AS MATERIALIZED (
        SELECT * FROM polar{iteration} UNION ALL
        SELECT word, if(p * all_n > 3 * n * all_p, 1, -1), {iteration + 1}
        FROM (SELECT word, count(*) FILTER (lean > 0) AS p, count(*) FILTER (lean < 0) AS n,
                     (SELECT count(*) FROM leaning{iteration} WHERE lean > 0) AS all_p,
                     (SELECT count(*) FROM leaning{iteration} WHERE lean < 0) AS all_n
              FROM uses JOIN leaning{iteration} USING (row_id) ANTI JOIN polar{iteration} USING (word) GROUP BY word)
        WHERE p + n >= 10 AND (p * all_n > 3 * n * all_p OR n * all_p > 3 * p * all_n))"""
    for iteration in range(5)
)

EXPAND_LEXICON_SQL = f"""
    WITH numbered AS (SELECT row_number() OVER () AS row_id, body FROM messages),
    uses AS MATERIALIZED (SELECT DISTINCT row_id, unnest({sql.words("body")}) AS word FROM numbered),
    polar0 AS MATERIALIZED (
        SELECT word, if(pos_count > neg_count, 1, -1) AS polarity, 0 AS round FROM ({sql.lexicon_query("training_texts")})
        WHERE pos_count + neg_count >= 20 AND 10 * greatest(pos_count, neg_count) >= 7 * (pos_count + neg_count)),
    {_EXPANSION_PASSES}
    SELECT * FROM polar5
"""


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a text classifier, and return its predictions on a 20% held-out test set."""
    texts = Dataset(spark, data_dir)["training_texts"]
    return modelling.assess_classifier(
        texts, scratch_path(spark, "classifier")
    ).predictions


def classify_job_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on all training texts, save and reload it, and classify the messages."""
    data = Dataset(spark, data_dir)
    model_path = scratch_path(spark, "classifier")
    modelling.train_classifier(data["training_texts"], model_path)
    predictions = create_scratch_table(spark, "predictions", CLASSIFIED_MESSAGES)
    modelling.classify_messages(data["messages"], model_path, predictions)
    return predictions.read()


def predict_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a star rating model, and predict ratings for the held-out and unrated reviews."""
    reviews = Dataset(spark, data_dir)["reviews"]
    return modelling.assess_rating_model(
        reviews, scratch_path(spark, "rating-model")
    ).predictions


def discover_discussion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the discussions and return each theme's top terms, size and sentiment."""
    data = Dataset(spark, data_dir)
    comments = filter_latest_comments(data["raw_comments"], is_usable())
    theme_assignments = themes.assign_themes(
        build_discussion_texts(comments, data["threads"]), data["training_texts"]
    )
    return themes.aggregate_theme_sentiment(
        theme_assignments, comments, train_weights(data)
    )


def learn_word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the discussions and return each word's ten nearest neighbours."""
    data = Dataset(spark, data_dir)
    texts = build_discussion_texts(
        filter_latest_comments(data["raw_comments"], is_usable()), data["threads"]
    )
    return neighbours.find_nearest_words(neighbours.train_word_vectors(texts))
