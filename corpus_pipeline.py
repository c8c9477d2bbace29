"""Build training sequences from raw documents: filter by language and quality, deduplicate, redact secrets, pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``documents`` and ``labels`` tables used to fit models. All stages except the last preserve the input
columns. Nulls in columns other than ``text`` pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from threadtone.llm import language, quality, secret_scan, simhash
from threadtone.llm.queries import pack_with_checksums, read_table
from threadtone.scratch import materialize, release
from threadtone.session import build_spark_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or does not confidently match a corpus language."""
    return language.filter_by_language(
        docs, language.fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or similar to examples labelled as low quality."""
    rules = quality.fit_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, radius=4)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``, if present, for modified documents. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs, length="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, pack the tokens into sequences and return the segments with their ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        output_df = materialize(stage(spark, docs, sf_dir), name)
        release(docs)
        docs = output_df
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    given = parser.parse_args()
    run(build_spark_session(), given.data).write.parquet(given.output)
