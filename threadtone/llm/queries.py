"""Queries that run each operator on the full tables in a data directory and report counts and digests.

Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    transform,
)

from threadtone.llm import (
    bpe,
    language,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    token_counts,
    vector_search,
)
from threadtone.llm.columns import to_valid_text
from threadtone.llm.statistics import COUNTS

END_OF_DOCUMENT_ID = 2

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_dot_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors found ON asking.vec_id % 100 = 0 AND asking.vec_id != found.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for verifying both results."""
    round_trip_docs = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return round_trip_docs.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", vector_search.quantize("embedding")
    )
    return vector_search.top_inner_products(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = quality.apply_rules(
        docs, quality.fit_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_docs.select("doc_id", *COUNTS, "base_failed", "kept", "rule_score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    annotated_docs = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(annotated_docs, secret_scan.SECRET_PATTERNS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the sequence length."""
    docs_with_counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    return docs_with_counts.select(
        "doc_id",
        octet_length(to_valid_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > packing.SEQUENCE_LENGTH).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of PII and of terms that reveal PII through co-occurrence in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        pii.find_personal_data(docs, pii.find_revealing_terms(docs)),
        pii.ENTITY_PATTERNS,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and report each piece's position."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two of three folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    classifier = quality.fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality.classify_quality(docs, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the word-level tokenizer and return each piece with its ``ids`` and their CRC-32."""
    pieces = packing.pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _build_span_report(
    annotated_docs: DataFrame, base_kinds: Iterable[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return annotated_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
