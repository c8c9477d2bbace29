"""Contract tests for column-adding operators: nulls, duplicates, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.helpers import get_executed_plan, create_df, rows
from tests.llm.corpus import create_documents_with_ids, generate_prose
from threadtone.llm import bpe, language, pii, quality, secret_scan, token_counts
from threadtone.llm.queries import get_tokenizer_path
from threadtone.llm.statistics import COUNTS

ADDED_COLUMNS = {
    "round_trip": ["ids", "decoded"],
    "count_tokens": ["n_tokens"],
    "apply_rules": [*COUNTS, "base_failed", "rule_score", "kept"],
    "classify_quality": ["score", "predicted"],
    "identify_languages": ["lang_pred", "score"],
    "find_secrets": ["spans"],
    "find_personal_data": ["spans"],
}


@pytest.fixture(scope="module")
def operators(spark):
    docs_df = create_documents_with_ids(spark, [(1, generate_prose(1))]).withColumn(
        "lang", lit("xx")
    )
    forest = quality.fit_classifier(
        docs_df, create_df(spark, "doc_id bigint, quality int", [(1, 1)])
    )
    language_model = language.fit_language_model(docs_df)
    terms_df = create_df(spark, "term string, disclosure double", [("same", 1.0)])
    return {
        "round_trip": lambda df: bpe.round_trip(
            df, get_tokenizer_path("byte_bpe_50k.json")
        ),
        "count_tokens": lambda df: token_counts.count_tokens(
            df, get_tokenizer_path("piece_bpe_32k.model")
        ),
        "apply_rules": lambda df: quality.apply_rules(df, forest),
        "classify_quality": lambda df: quality.classify_quality(df, forest),
        "identify_languages": lambda df: language.identify_languages(
            df, language_model
        ),
        "find_secrets": secret_scan.find_secrets,
        "find_personal_data": lambda df: pii.find_personal_data(df, terms_df),
    }


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_handles_edge_case_rows_and_column_collisions(spark, operators, name):
    docs_df = create_documents_with_ids(
        spark,
        [
            (None, None),
            (1, ""),
            (2, "same"),
            (2, "same"),
            (3, "a\ufffd"),
            (4, "broken"),
        ],
    )
    # Deliberately corrupt the last text: its second byte is invalid UTF-8.
    docs_df = docs_df.withColumn(
        "text", expr("if(doc_id = 4, string(X'61FF'), text)")
    ).repartition(1)
    colliding_df = docs_df.withColumns(dict.fromkeys(ADDED_COLUMNS[name], lit("stale")))
    result_df = operators[name](colliding_df)
    assert result_df.columns == colliding_df.columns

    (
        null_row,
        empty_row,
        original_row,
        duplicate_row,
        replacement_char_row,
        invalid_utf8_row,
    ) = result_rows = rows(result_df, "doc_id", "source", *ADDED_COLUMNS[name])
    assert [row[:2] for row in result_rows] == rows(docs_df, "doc_id", "source")
    assert (
        null_row[2:] == empty_row[2:]
        and original_row == duplicate_row
        and replacement_char_row[2:] == invalid_utf8_row[2:]
    )
    assert not any(value in (None, "stale") for row in result_rows for value in row[2:])
    assert get_executed_plan(result_df).count("apply_kernel(") <= 1


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_handles_empty_input(spark, operators, name):
    docs_df = create_documents_with_ids(spark, [])
    result_df = operators[name](docs_df)
    assert (
        result_df.columns == docs_df.columns + ADDED_COLUMNS[name]
        and result_df.collect() == []
    )
