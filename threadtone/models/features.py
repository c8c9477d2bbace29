"""Text features shared by the models."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, expr, lit

from threadtone.functions.text import TERM_PATTERN
from threadtone.operators.words import explode_values

# Terms are hashed into this many features, which bounds the model size without dropping any term.
NUM_FEATURES = 1 << 20

# Strip apostrophes so that "wasn't" stays a single term.
_TERMS_EXPR = f"""regexp_extract_all(lower(regexp_replace(text, "['’]", '')), r'{TERM_PATTERN}', 0)"""
_BIGRAMS_EXPR = "transform(slice(_words, 2, size(_words)), (word, index) -> concat(_words[index], ' ', word))"


def text_terms() -> Column:
    """Return the lower-cased terms of ``text``, in order."""
    return expr(_TERMS_EXPR)


def make_term_hasher(pairs: bool) -> SQLTransformer:
    """Return a pipeline stage that turns ``text`` into hashed ``terms``, including bigrams if ``pairs`` is set.

    The stage is saved with the model, so the model can be applied to raw text using plain Spark.
    """
    terms = f"concat(_words, {_BIGRAMS_EXPR})" if pairs else "_words"
    hashes = f"transform({terms}, term -> string(pmod(xxhash64(term), {NUM_FEATURES})))"
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (_words), {hashes} AS terms FROM (SELECT *, {_TERMS_EXPR} AS _words FROM __THIS__)"
    )


def fit_term_counter(
    documents: DataFrame, min_documents: int, binary: bool = False
) -> CountVectorizerModel:
    """Fit a stage that vectorizes hashed ``terms`` as ``counts``, keeping those found in at least ``min_documents``."""
    occurrences = explode_values(
        documents.select(array_distinct("terms").alias("terms")), "terms", "term"
    )
    frequent_terms = (
        occurrences.groupBy("term").count().filter(col("count") >= min_documents)
    )
    # Estimators reject zero-length vectors, so always include a placeholder term that never occurs.
    vocabulary = frequent_terms.select("term").union(
        documents.sparkSession.range(1, numPartitions=1).select(lit(""))
    )
    # Fit on the vocabulary alone, since CountVectorizer counts far more slowly than an aggregation does.
    estimator = CountVectorizer(
        inputCol="terms", outputCol="counts", vocabSize=NUM_FEATURES + 1, binary=binary
    )
    # A single sorted partition makes the feature order deterministic; hashing bounds its size.
    return estimator.fit(
        vocabulary.repartition(1)
        .sortWithinPartitions("term")
        .select(array("term").alias("terms"))
    )
