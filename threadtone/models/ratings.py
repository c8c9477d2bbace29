"""Predict star ratings from review text for graded sentiment."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, sqrt, when

from threadtone.models.features import fit_term_counter, make_term_hasher
from threadtone.scratch import materialize

MIN_RATING = 1.0
MAX_RATING = 5.0


def is_rated() -> Column:
    return coalesce(col("overall").between(MIN_RATING, MAX_RATING), lit(False))


def fit_rating_model(
    reviews: DataFrame, min_documents: int = 3, penalty: float = 1.0
) -> PipelineModel:
    """Fit a ridge regression on binary term features of rated reviews, L2-normalized to control for review length."""
    rated_reviews = (
        reviews.filter(is_rated()).selectExpr("review_text AS text", "overall").dropna()
    )
    # Add one empty review with the midpoint rating as a prior, so predictions are neutral without training data.
    prior = reviews.sparkSession.range(1, numPartitions=1).select(
        lit(""), lit((MIN_RATING + MAX_RATING) / 2)
    )
    training_data = rated_reviews.union(prior)
    hasher = make_term_hasher(pairs=False)
    counter = fit_term_counter(
        hasher.transform(training_data), min_documents, binary=True
    )
    featurizer = PipelineModel(
        [hasher, counter, Normalizer(inputCol="counts", outputCol="features")]
    )
    # Materialize the features because the regression scans its input three times.
    vectors = materialize(
        featurizer.transform(training_data).select("features", "overall"), "features"
    )
    # Spark weighs the penalty against the mean error. Divide by the row count so regularization weakens with more data.
    reg_param = penalty / vectors.count()
    regression = LinearRegression(
        labelCol="overall",
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
        tol=1e-3,
    )
    return PipelineModel([*featurizer.stages, regression.fit(vectors)])


def predict_ratings(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating, clamped to the valid range. Reviews with null text are dropped."""
    texts = reviews.dropna(subset="review_text").withColumn("text", col("review_text"))
    clamped_rating = least(greatest("prediction", lit(MIN_RATING)), lit(MAX_RATING))
    return model.transform(texts).select(
        *reviews.columns, clamped_rating.alias("predicted")
    )


def rating_rmse() -> Column:
    """Return an aggregate expression for the root mean squared error over rated reviews."""
    return sqrt(avg(when(is_rated(), (col("predicted") - col("overall")) ** 2)))
