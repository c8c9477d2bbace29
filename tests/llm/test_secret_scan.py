"""Test secret spans against a regex reference implementation. All credentials here are fake test data."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_base64_blob,
    collect_column,
    create_documents_df,
    collect_spans,
)
from threadtone.llm import queries
from threadtone.llm.secret_scan import (
    SECRET_PATTERNS,
    CharacterClass,
    EntropyScanConfig,
    find_secrets,
    max_window_entropy,
    meets_entropy_threshold,
    redact_secrets,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zr/K2mXw9+Lp4TbV8nYc1JhD6s"


def plain_spans(text):
    text = text or ""
    matches = [
        ("assign", match)
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [*"==::  \"'\n🙂é", "token", "PassWord", "api_key", "to\u212aen"]
    fragments += ["AKIA", "Q7ZRK2MX", "0a1b2c3d4e5f", "x.y-z"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
    ]
    spans_by_doc = collect_spans(find_secrets(create_documents_df(spark, texts)))
    assert [
        [span for span in spans if span[0] in SECRET_PATTERNS] for spans in spans_by_doc
    ] == list(map(plain_spans, texts))
    assert {
        kind for spans in spans_by_doc for kind, _, _ in spans
    } >= SECRET_PATTERNS.keys()


def test_incremental_entropy_matches_brute_force(spark):
    def compute_entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(2)
    texts = [
        "a" * 9,
        "abcdefgh",
        *("".join(rng.choices("aaabbcdefgh", k=size)) for size in range(8, 80)),
    ]
    entropy_df = create_documents_df(spark, texts).withColumn(
        "peak", max_window_entropy(col("text"), "abcdefgh", 8)
    )
    expected = [
        max(compute_entropy(text[start : start + 8]) for start in range(len(text) - 7))
        for text in texts
    ]
    assert collect_column(entropy_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_detects_single_high_entropy_window_at_any_offset(spark):
    texts = [f"{'a' * offset}abcdefgh{'h' * (530 - offset)}" for offset in range(531)]
    near_misses = ["abcdefg", "abcdefgg" * 40 + "gh" * 100]
    is_high_entropy = meets_entropy_threshold(
        col("text"), CharacterClass("test", "abcdefgh", 3.0), 8
    )
    result_df = create_documents_df(
        spark, [*texts, *near_misses], partitions=4
    ).withColumn("varied", is_high_entropy)
    assert collect_column(result_df, "varied") == [True] * len(texts) + [False, False]


def test_large_encoded_blob_yields_single_span(spark):
    texts = [f"see {generate_base64_blob(750_000)} here", "0110" * 100_000 + "Zq"]
    blob_spans, low_entropy_spans = collect_spans(
        find_secrets(create_documents_df(spark, texts))
    )
    assert ("entropy_base64", 4, 1_000_004) in blob_spans
    assert low_entropy_spans == [("hex", 0, 400_000)]


def test_entropy_scan_detects_each_character_class_and_padded_keys(spark):
    texts = [
        f"é {RANDOM_KEY}.",
        "9F3A7C1E5B8D2046AF71",
        "JBSWY3DPEHPK3PXP7QZM",
        "0" * 200 + RANDOM_KEY + "0" * 200,
    ]
    spans_by_doc = collect_spans(find_secrets(create_documents_df(spark, texts)))
    assert spans_by_doc[0] == [("entropy_base64", 2, 30)]
    assert ("entropy_hex", 0, 20) in spans_by_doc[1] and (
        "entropy_base36",
        0,
        20,
    ) in spans_by_doc[2]
    assert ("entropy_base64", 0, 428) in spans_by_doc[3]


@pytest.mark.parametrize(
    "letters", ["abcdef", ascii_lowercase, ascii_uppercase, ascii_letters + "+/"]
)
def test_recall_on_min_length_random_keys_per_character_class(spark, letters):
    # The keys are synthetic test data.
    rng = random.Random(3)
    keys = ["".join(rng.choices(letters + digits, k=20)) for _ in range(1000)]
    spans_by_doc = collect_spans(find_secrets(create_documents_df(spark, keys)))
    assert (
        sum(any(span[1:] == (0, 20) for span in spans) for spans in spans_by_doc) >= 850
    )


def test_allow_list_suppresses_words_paths_and_example_keys(spark):
    texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/jackdaws-love/my_big_sphinx2/quartz-2024",
        "9f3a7c1e-5b8d-2046-af71-0c2e4b6d8a13",
        "Zq7K2mXw9Lp4TbV8nEXAMPLEKEY",
        "SCHWYZERDUTSCHJUMPINGFOX",
    ]
    docs_df = create_documents_df(spark, texts)
    assert not any(collect_spans(find_secrets(docs_df)))
    assert all(collect_spans(find_secrets(docs_df, EntropyScanConfig(allow_list=()))))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        None,
        "plain",
        f'🙂 token = "{"0a1b2c3d" * 4}"\ufeff and {RANDOM_KEY}\ufeff',
        "passwd:hunter22",
    ]
    docs_df = create_documents_df(spark, texts).withColumn("n_chars", lit(-1))
    redacted_df = redact_secrets(docs_df, length="n_chars")
    expected = [None, "plain", '🙂 [SECRET]"\ufeff and [SECRET]\ufeff', "[SECRET]"]
    assert collect_column(redacted_df, "text") == expected
    assert collect_column(redacted_df, "n_chars") == [-1, -1, len(expected[2]), 8]


def test_redaction_handles_long_runs_and_many_secrets(spark):
    texts = [
        "é secret=hunter22 " * 20_000,
        "token" + " " * 300_000,
        "Ab" * 150_000,
        "f" * 50_000,
    ]
    redacted_df = redact_secrets(create_documents_df(spark, texts, partitions=4))
    assert collect_column(redacted_df, "text") == [
        "é [SECRET] " * 20_000,
        *texts[1:3],
        "[SECRET]",
    ]


def test_query_matches_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, sample_texts
):
    result_df = queries.secret_spans(spark, sample_dir)
    for row, text in zip(sorted(result_df.collect()), sample_texts, strict=True):
        base_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in base_spans)
            for kind in SECRET_PATTERNS
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row["spans"].split(",")) and bool(
            base_spans
        ) == bool(row["spans"])
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
