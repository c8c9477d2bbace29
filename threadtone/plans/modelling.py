"""Train, evaluate, save and apply the ML models."""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from threadtone.analytics.evaluation import train_test_split
from threadtone.models import classifier, ratings
from threadtone.scratch import materialize_with_metrics
from threadtone.sources.files import write_json_lines
from threadtone.sources.tables import ReplaceableTable

logger = logging.getLogger(__name__)


class Assessment(NamedTuple):
    """A model's predictions for rows excluded from training, with its accuracy or error metric."""

    predictions: DataFrame
    metric: float | None


def train_classifier(training: DataFrame, model_path: str) -> None:
    """Train the sentiment classifier on all labelled texts and save it to a new directory."""
    classifier.fit_classifier(training).save(model_path)


def assess_classifier(training: DataFrame, model_path: str) -> Assessment:
    """Train and save the classifier using an 80/20 train/test split, and report its test accuracy."""
    train_df, test_df = train_test_split(classifier.examples(training), "text_id")
    model = classifier.fit_classifier(train_df)
    model.save(model_path)
    return _evaluate_and_save(
        classifier.classify(model, test_df).drop("text"),
        "accuracy",
        classifier.accuracy(),
        model_path,
    )


def classify_messages(
    messages: DataFrame, model_path: str, target: ReplaceableTable
) -> None:
    """Apply a saved classifier to each job's distinct message bodies and overwrite ``target`` with the predictions."""
    target.replace(
        classifier.classify_messages(PipelineModel.load(model_path), messages)
    )


def assess_rating_model(reviews: DataFrame, model_path: str) -> Assessment:
    """Train the rating model on 80% of the rated reviews, save it, and predict the held-out and unrated reviews."""
    train_df, test_df = train_test_split(reviews, "review_id")
    model = ratings.fit_rating_model(train_df)
    model.save(model_path)
    predictions = ratings.predict_ratings(
        model, test_df.unionByName(train_df.filter(~ratings.is_rated()))
    )
    return _evaluate_and_save(
        predictions.select("review_id", "overall", "predicted"),
        "rmse",
        ratings.rating_rmse(),
        model_path,
    )


def _evaluate_and_save(
    predictions: DataFrame, metric_name: str, metric: Column, model_path: str
) -> Assessment:
    """Compute and log the held-out metric, and write it to ``assessment`` under the model directory."""
    materialized, metrics = materialize_with_metrics(
        predictions, "predictions", metric=metric
    )
    logger.info(
        "Held-out %s of the model in %s: %s", metric_name, model_path, metrics["metric"]
    )
    metric_df = materialized.sparkSession.range(1, numPartitions=1).select(
        lit(metrics["metric"]).cast("double").alias(metric_name)
    )
    write_json_lines(metric_df, f"{model_path}/assessment")
    return Assessment(materialized, metrics["metric"])
