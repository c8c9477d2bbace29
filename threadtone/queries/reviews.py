"""Queries for loading and preprocessing reviews."""

from pyspark.sql import DataFrame, SparkSession

from threadtone import schemas
from threadtone.operators import reviews
from threadtone.plans import review_loading, training
from threadtone.queries import sql_parts as sql
from threadtone.queries.support import (
    create_scratch_parquet,
    create_scratch_catalog_table,
    create_scratch_table,
)
from threadtone.scratch import scratch_path
from threadtone.sources.dataset import Dataset
from threadtone.sources.files import unpack_files


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews, skipping files with malformed lines and rows whose text is null or too long."""
    target = create_scratch_table(spark, "reviews", schemas.LOADED_REVIEWS)
    review_loading.load_reviews(
        spark,
        _unpack_review_files(spark, data_dir),
        target,
        create_scratch_parquet(spark, "failed-files"),
    )
    return target.read().selectExpr(
        "review_source AS file_name", "overall", "review_text"
    )


LOAD_REVIEWS_SQL = f"""
    WITH {sql.PARSED_LINES_CTES}
    SELECT file_name, overall, review_text FROM parsed
    WHERE length(review_text) <= 8000 AND file_name NOT IN (SELECT file_name FROM parsed WHERE NOT sound)
"""


def load_reviews_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete reviews tagged with their source file, quarantine other lines and return the union of both."""
    target = create_scratch_table(spark, "reviews", schemas.LOADED_REVIEWS)
    quarantine = create_scratch_table(spark, "quarantine", schemas.REJECTED_LINES)
    review_loading.load_tagged_reviews(
        spark, _unpack_review_files(spark, data_dir), target, quarantine
    )
    loaded_df = target.read().selectExpr(
        "review_source", "'loaded' AS outcome", "overall", "review_text"
    )
    rejected_df = quarantine.read().toDF("review_source", "outcome", "rejected_line")
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


LOAD_REVIEWS_TAGGED_SQL = f"""
    WITH {sql.PARSED_LINES_CTES}
    SELECT file_name AS review_source, 'loaded' AS outcome, overall, review_text, NULL::VARCHAR AS rejected_line
    FROM parsed WHERE overall IS NOT NULL AND review_text IS NOT NULL
    UNION ALL
    SELECT file_name, if(sound, 'missing_field', 'malformed'), NULL, NULL, line
    FROM parsed WHERE overall IS NULL OR review_text IS NULL
"""


def train_from_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and label the review files, then train a lexicon, writing each step's output to a table."""
    lexicon_table = create_scratch_table(spark, "lexicon", schemas.LEXICON)
    training.train_from_files(
        spark,
        _unpack_review_files(spark, data_dir),
        quarantine=create_scratch_table(spark, "quarantine", schemas.REJECTED_LINES),
        reviews=create_scratch_table(spark, "reviews", schemas.LOADED_REVIEWS),
        training=create_scratch_table(spark, "training", schemas.LABELLED_TEXTS),
        lexicon=lexicon_table,
    )
    return lexicon_table.read()


TRAIN_FROM_REVIEW_FILES_SQL = f"""
    WITH {sql.PARSED_LINES_CTES},
    texts AS (SELECT review_text AS text, {sql.STAR_LABEL_EXPR} AS label FROM parsed WHERE length(review_text) <= 8000)
    {sql.lexicon_query("texts")}
"""


def resume_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review lines in resumable batches and return the ledger of completed batches."""
    ledger = create_scratch_table(spark, "ledger", schemas.LOAD_LEDGER)
    target = create_scratch_table(spark, "reviews", schemas.BATCHED_REVIEWS)
    review_loading.load_in_batches(
        Dataset(spark, data_dir)["review_lines"], target, ledger
    )
    return ledger.read()


RESUME_REVIEW_LOAD_SQL = f"""
    WITH {sql.PARSED_LINES_CTES}
    SELECT file_name, (line_no - 1) // 100000 AS batch, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
           count(*) AS lines, count(*) FILTER (length(review_text) <= 8000) AS loaded
    FROM parsed GROUP BY ALL
"""


def review_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review lines that are malformed or missing a rating or text."""
    return reviews.line_errors(Dataset(spark, data_dir)["review_lines"])


REVIEW_LINE_ERRORS_SQL = f"""
    WITH {sql.PARSED_LINES_CTES}
    SELECT file_name, line_no,
           CASE WHEN NOT sound THEN 'malformed' WHEN overall IS NULL THEN 'missing_overall'
                ELSE 'missing_text' END AS reason
    FROM parsed WHERE overall IS NULL OR review_text IS NULL
"""


def reload_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a catalog copy of the reviews table, dropping rows whose text is null or too long."""
    table = create_scratch_catalog_table(spark, "reviews")
    table.create(Dataset(spark, data_dir)["reviews"])
    review_loading.reload_reviews(table.read(), table)
    return table.read()


RELOAD_REVIEWS_SQL = "SELECT * FROM reviews WHERE length(review_text) <= 8000"


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews to a training table, labelling ratings >= 4 as positive and <= 2 as negative."""
    table = create_scratch_catalog_table(spark, "training")
    training.store_labels(Dataset(spark, data_dir)["reviews"], table)
    return table.read()


LABEL_REVIEWS_SQL = f"SELECT review_id, review_text AS text, {sql.STAR_LABEL_EXPR} AS label FROM reviews"


def cap_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip the first review in ``review_id`` order and limit the rest to one million rows."""
    return reviews.limit_corpus(Dataset(spark, data_dir)["reviews"])


CAP_REVIEW_CORPUS_SQL = (
    "SELECT * FROM reviews ORDER BY review_id LIMIT 1000000 OFFSET 1"
)


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews and count how many times each was loaded."""
    return reviews.deduplicate_reviews(Dataset(spark, data_dir)["reviews"])


DISTINCT_REVIEWS_SQL = """
    SELECT min(review_id) AS first_review_id, overall, review_text, review_source, count(*) AS copies
    FROM reviews GROUP BY ALL
"""


def _unpack_review_files(spark: SparkSession, data_dir: str) -> str:
    output_dir = scratch_path(spark, "review-files")
    unpack_files(Dataset(spark, data_dir)["review_lines"], output_dir)
    return output_dir
