"""Parse, clean and label product reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    schema_of_variant,
    when,
)

from threadtone.functions.documents import parse_json_object
from threadtone.functions.scoring import rating_label
from threadtone.operators.ordering import with_row_number, slice_rows

# Loader limits: maximum review length and maximum size of a capped corpus.
MAX_REVIEW_CHARS = 8_000
MAX_CORPUS_REVIEWS = 1_000_000

MALFORMED = "malformed"

# A string field would accept any JSON value, so read the text as a variant to validate its type.
_REVIEW_JSON_SCHEMA = "overall double, reviewText variant"


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``line``, adding ``overall``, ``review_text`` and ``fault``.

    ``fault`` is ``malformed`` if the line is not a single JSON object or a field has the wrong type,
    otherwise ``missing_overall``, ``missing_text`` or null. Malformed lines get a null rating and text.
    """
    # The generator blocks predicate pushdown, so each line is parsed exactly once.
    parsed = lines.withColumn(
        "record", explode(array(parse_json_object(col("line"), _REVIEW_JSON_SCHEMA)))
    )
    text_type = coalesce(schema_of_variant("record.reviewText"), lit("VOID"))
    is_well_formed = col("record").isNotNull() & text_type.isin("STRING", "VOID")
    error_reason = (
        when(~is_well_formed, MALFORMED)
        .when(col("record.overall").isNull(), "missing_overall")
        .when(text_type == "VOID", "missing_text")
    )
    return parsed.select(
        *lines.columns,
        when(is_well_formed, col("record.overall")).alias("overall"),
        when(is_well_formed, col("record.reviewText").cast("string")).alias(
            "review_text"
        ),
        error_reason.alias("fault"),
    )


def is_malformed() -> Column:
    return col("fault").eqNullSafe(MALFORMED)


def has_valid_text(max_chars: int = MAX_REVIEW_CHARS) -> Column:
    """Check that the review text is non-null and at most ``max_chars`` long. Empty text is valid."""
    return length("review_text") <= max_chars


def clean_reviews(reviews: DataFrame, max_chars: int = MAX_REVIEW_CHARS) -> DataFrame:
    """Drop reviews whose text is null or too long. Ratings are not validated."""
    return reviews.filter(has_valid_text(max_chars))


def to_reviews(parsed: DataFrame, source: str | None = None) -> DataFrame:
    """Convert parsed lines to review table rows, tagged with ``source``, which defaults to the file name."""
    review_source = col("file_name") if source is None else lit(source)
    return parsed.select("overall", "review_text", review_source.alias("review_source"))


def to_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Convert invalid parsed lines to quarantine table rows."""
    reason = when(is_malformed(), MALFORMED).otherwise("missing_field")
    return parsed.select("file_name", reason.alias("reason"), "line")


def line_errors(lines: DataFrame) -> DataFrame:
    """Return the file name, line number and error reason for each line without a usable rating or text."""
    parsed = parse_review_lines(lines).select(
        "file_name", "line_id", col("fault").alias("reason")
    )
    numbered = with_row_number(parsed, ["file_name"], ["line_id"], "line_no")
    return numbered.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason"
    )


def label_reviews(
    reviews: DataFrame, min_positive: float = 4.0, max_negative: float = 2.0
) -> DataFrame:
    """Convert ``review_text`` and its star rating to ``text`` and ``label`` for training, preserving other columns."""
    label = rating_label(col("overall"), min_positive, max_negative)
    return (
        reviews.withColumn("label", label)
        .withColumnRenamed("review_text", "text")
        .drop("overall")
    )


def limit_corpus(
    reviews: DataFrame, offset: int = 1, limit: int = MAX_CORPUS_REVIEWS
) -> DataFrame:
    """Skip the first ``offset`` reviews in id order and return the next ``limit``."""
    return slice_rows(reviews, "review_id", offset, limit)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by rating, text and source, keeping the lowest id and the number of ``copies``."""
    keys = ["overall", "review_text", "review_source"]
    deduped = reviews.groupBy(*keys).agg(
        F.min("review_id").alias("first_review_id"), count("*").alias("copies")
    )
    return deduped.select("first_review_id", *keys, "copies")
