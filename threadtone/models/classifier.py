"""A sentiment classifier that, unlike the lexicon, uses bigrams and corrects for class imbalance."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from threadtone.functions.scoring import NEGATIVE, POSITIVE, verdict
from threadtone.models.features import fit_term_counter, make_term_hasher
from threadtone.operators.lexicon import filter_labelled


def examples(training: DataFrame) -> DataFrame:
    """Return the rows with a non-null text and a positive or negative label."""
    return filter_labelled(training).dropna(subset="text")


def fit_classifier(training: DataFrame, min_documents: int = 10) -> PipelineModel:
    """Fit naive Bayes on unigrams and bigrams. Training is not iterative: one pass finds the terms, one counts them."""
    texts = examples(training).select("text", "label")
    hasher = make_term_hasher(pairs=True)
    vectorizer = fit_term_counter(hasher.transform(texts), min_documents)
    # One empty text per class smooths the priors, so a class without examples still has a non-zero probability.
    smoothing_rows = texts.sparkSession.range(
        NEGATIVE, POSITIVE + 1, numPartitions=1
    ).selectExpr("''", "int(id)")
    features = vectorizer.transform(hasher.transform(texts.union(smoothing_rows)))
    return PipelineModel(
        [hasher, vectorizer, NaiveBayes(featuresCol="counts").fit(features)]
    )


def classify(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add the ``probability`` that each non-null ``text`` is positive, and the ``predicted`` label."""
    probability = vector_to_array(col("probability"))[POSITIVE].alias("probability")
    classified = model.transform(texts).select(*texts.columns, probability)
    return classified.withColumn("predicted", verdict(col("probability"), 0.5))


def classify_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Classify each job's distinct message bodies; ``copies`` is the number of messages with that body."""
    bodies = messages.dropna(subset="body").groupBy(
        "job_guid", col("body").alias("text")
    )
    return classify(model, bodies.agg(count("*").alias("copies"))).withColumnRenamed(
        "text", "body"
    )


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of rows predicted correctly."""
    return avg((col("predicted") == col("label")).cast("int"))
