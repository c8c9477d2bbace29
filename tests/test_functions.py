"""Tests for tokenization, search terms, timestamps and JSON serialization."""

import math
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import create_df, reference_tokenize, rows, session_settings
from threadtone.functions.documents import to_document
from threadtone.functions.guids import guid_for
from threadtone.functions.scoring import rating_label
from threadtone.functions.text import (
    adjacent_pairs,
    bracketed,
    canonical_topic,
    get_comma_field,
)
from threadtone.functions.times import from_epoch_seconds, utc_day, utc_week
from threadtone.operators.words import tokenize, with_tokens

EXPECTED_TOKENS = {
    "Great movie, great cast!": ["great", "movie", "great", "cast"],
    "Don't buy.": ["dont", "buy."],
    "well-made 5/5": ["wellmade", "55"],
    "The. THE": ["the.", "the"],
    "so  good": ["so", "", "good"],
    " good": ["", "good"],
    "good  ": ["good"],
    "good !": ["good"],
    "": [""],
    "!!!": [""],
    "! ?": [],
    "good\nbad": ["good\nbad"],
    "good \n": ["good", "\n"],
    "ÉTÉ ¡sí! it’s": ["été", "¡sí", "it’s"],
    "ΟΔΟΣ": ["οδος"],
    None: None,
}


def evaluate_column_function(spark, data_type, values, column_fn):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def test_with_tokens_returns_expected_tokens(spark):
    texts_df = create_df(spark, "text string", [(text,) for text in EXPECTED_TOKENS])
    assert dict(with_tokens(texts_df, "text").collect()) == EXPECTED_TOKENS


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("aAisThe .,!-_^`[]\\\n\t\u00a0éÉ’😀", max_size=12),
        min_size=30,
        max_size=60,
    )
)
def test_tokenize_matches_reference_implementation(spark, texts):
    words_df = tokenize(
        create_df(spark, "place int, text string", enumerate(texts)), "text"
    )
    expected = [
        (index, word)
        for index, text in enumerate(texts)
        for word in reference_tokenize(text)
    ]
    assert rows(words_df, "place", "word") == sorted(expected)


def test_stop_words_are_configurable(spark):
    texts_df = create_df(spark, "text string", [("The film",)])
    assert rows(tokenize(texts_df, "text", stop_words=["film"]), "word") == [("the",)]
    assert rows(tokenize(texts_df, "text", stop_words=[]), "word") == [
        ("film",),
        ("the",),
    ]


def test_equivalent_topics_have_same_canonical_form(spark):
    topics = ["Dog, cat", "cat dog DOG", "café-2", "?!", None]
    assert evaluate_column_function(spark, "string", topics, canonical_topic) == [
        "cat dog",
        "cat dog",
        "2 café",
        "",
        None,
    ]


def test_adjacent_pairs_returns_overlapping_bigrams(spark):
    bigrams = evaluate_column_function(
        spark, "array<string>", [["a", "b", "c"], ["a"], [], None], adjacent_pairs
    )
    assert bigrams == [[("a", "b"), ("b", "c")], [], [], None]


def test_bracket_formatting_and_comma_field_extraction(spark):
    assert evaluate_column_function(spark, "int", [1, -1, None], bracketed) == [
        "[1]",
        "[-1]",
        "[null]",
    ]
    lines = ["a,b,c,d", "a,", "a", '"a,b"']
    assert evaluate_column_function(
        spark, "string", lines, lambda line: get_comma_field(line, 1)
    ) == ["b", "", None, 'b"']


def test_ratings_map_to_binary_labels(spark):
    ratings = [0.0, 1.0, 2.0, 3.0, 3.5, 4.0, 5.0, None, math.nan]
    assert evaluate_column_function(spark, "double", ratings, rating_label) == [
        0,
        0,
        0,
        None,
        None,
        1,
        1,
        None,
        None,
    ]
    assert evaluate_column_function(
        spark, "double", [3.0, 4.0], lambda value: rating_label(value, 5, 3)
    ) == [0, None]


def test_epoch_seconds_are_truncated_to_milliseconds(spark):
    epoch_seconds = [1704067200.123, 1704067200.9996, math.nan, math.inf, -1e300, None]
    start = datetime(2024, 1, 1)
    expected = [
        start.replace(microsecond=123000),
        start.replace(microsecond=999000),
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate_column_function(spark, "double", epoch_seconds, from_epoch_seconds)
        == expected
    )


def test_utc_day_and_week_ignore_session_time_zone(spark):
    epoch_seconds = [1704067199.5, 1704067200.0, -0.5]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        days = evaluate_column_function(
            spark,
            "double",
            epoch_seconds,
            lambda value: utc_day(from_epoch_seconds(value)),
        )
        weeks = evaluate_column_function(
            spark,
            "double",
            epoch_seconds,
            lambda value: utc_week(from_epoch_seconds(value)),
        )
    assert days == [date(2023, 12, 31), date(2024, 1, 1), date(1969, 12, 31)]
    assert weeks == [date(2023, 12, 25), date(2024, 1, 1), date(1969, 12, 29)]


def test_guid_is_derived_from_id(spark):
    assert evaluate_column_function(spark, "bigint", [1], guid_for) == [
        "C4CA4238-A0B9-2382-0DCC-509A6F75849B"
    ]


def test_json_documents_use_minimal_escaping(spark):
    documents = evaluate_column_function(
        spark, "string", ['"\\\n\x1f/é😀\x7f', None], to_document
    )
    assert documents == ['{"value":"\\"\\\\\\n\\u001F/é😀\x7f"}', '{"value":null}']
