"""Tests for PII detection against reference regular expressions. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.helpers import get_executed_plan, create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_documents_df,
    create_documents_with_ids,
    generate_prose,
    collect_spans,
)
from threadtone.llm import queries
from threadtone.llm.pii import (
    ENTITY_PATTERNS,
    DisclosureConfig,
    find_personal_data,
    find_revealing_terms,
    redact_pii,
)

TERMS_SCHEMA = "term string, disclosure double"


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (entity_type, *m.span())
        for entity_type, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"@.. -+_(é🙂\n",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "0255.",
        "256",
        "4111 1111 1111 1111",
        "+1 555",
        "010-99",
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "9" * 400 + ".1.1.1"]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    actual = collect_spans(
        find_personal_data(
            create_documents_df(spark, texts), create_df(spark, TERMS_SCHEMA, [])
        )
    )
    assert actual == list(map(plain_spans, texts))
    assert {
        entity_type for spans in actual for entity_type, _, _ in spans
    } == ENTITY_PATTERNS.keys()


def test_handles_long_character_runs_and_many_entities(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é x@example.org " * 10_000,
    ]
    docs = create_documents_df(spark, texts, partitions=5)
    assert collect_column(redact_pii(docs, find_revealing_terms(docs)), "text") == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 10_000,
    ]


def test_computes_disclosure_from_document_frequencies(spark, cluster_like):
    mentions = [
        f"note {n}: Quillfeather of Marrowgate, QF@example.org" for n in range(4)
    ]
    duplicates = ["Boilerplate office@example.org"] * 30
    distant_mentions = [
        f"Faraway {generate_prose(n, 30)} far@example.org x{n}" for n in range(4)
    ]
    texts = [*mentions, *duplicates, *distant_mentions, "the fair at Marrowgate", None]
    texts += [f"note of {generate_prose(n, 400)}" for n in range(60)]
    terms = dict(
        find_revealing_terms(
            create_documents_df(spark, texts), DisclosureConfig(generalise_at=0.9)
        ).collect()
    )
    marrowgate_disclosure = math.log((4 / 100) / (4 / 100 * 5 / 100)) / -math.log(
        4 / 100
    )
    assert terms == {
        "quillfeather": 1.0,
        "faraway": 1.0,
        "marrowgate": pytest.approx(marrowgate_disclosure),
    }


def test_disclosure_does_not_depend_on_distance_to_entity(spark):
    nearby_mentions = [
        f"{generate_prose(n, 40)} Quillfeather qf@example.org" for n in range(3)
    ]
    distant_mentions = [
        f"Quillfeather {generate_prose(n, 40)} qf@example.org" for n in range(3, 6)
    ]
    docs = create_documents_df(
        spark,
        [
            *nearby_mentions,
            *distant_mentions,
            distant_mentions[0],
            *(generate_prose(n, 400) for n in range(40)),
        ],
    )
    assert dict(find_revealing_terms(docs).collect()) == {"quillfeather": 1.0}


def test_disclosure_scores_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        user_ids = rng.sample(range(25), rng.randrange(3))
        words = [
            f"{prefix}{n}"
            for n in user_ids
            for prefix in ("user", "street")
            if rng.random() < 0.5
        ]
        words += [
            f"street{rng.randrange(50)}",
            "filler " * 20,
            *(f"user{n}@example.org" for n in user_ids),
        ]
        texts += [" ".join(words)] * rng.choice([1, 1, 3])

    expected = {}
    for entity in (f"user{n}@example.org" for n in range(25)):
        entity_texts = [text for text in texts if entity in text]
        for term in set(re.findall(r"\w+", " ".join(entity_texts))):
            search_term = re.compile(rf"\b{term}\b").search
            term_count, joint_count = (
                len(list(filter(search_term, subset)))
                for subset in (texts, entity_texts)
            )
            disclosure = 1 - math.log(term_count / joint_count) / math.log(
                len(texts) / len(entity_texts)
            )
            if (
                disclosure >= 0.8
                and sum(
                    bool(search_term(text.replace(entity, " ")))
                    for text in set(entity_texts)
                )
                >= 3
            ):
                expected[term] = max(disclosure, expected.get(term, 0))
    actual = dict(
        find_revealing_terms(
            create_documents_df(spark, texts), DisclosureConfig(generalise_at=0.8)
        ).collect()
    )
    assert actual == pytest.approx(expected)
    assert min(expected.values()) < 0.85 and max(expected.values()) == 1


def test_removes_or_generalises_every_term_occurrence(spark, cluster_like):
    terms_df = create_df(
        spark,
        TERMS_SCHEMA,
        [("quillfeather", 1.0), ("marrowgate", 0.96), ("221b", 0.96), ("street", 0.5)],
    )
    pairs = [
        (1, "🙂 QUILLFEATHER, 221b Marrowgate street, 192.0.2.7"),
        (2, "marrowgates, marrowgate"),
        (3, None),
    ]
    docs = create_documents_with_ids(
        spark, [*pairs, pairs[1], (None, "Quillfeather!")]
    ).selectExpr("*", "1 AS _doc", "2 AS term")
    redacted_df = redact_pii(docs, terms_df)
    assert redacted_df.columns == docs.columns
    expected = [
        (None, "!"),
        (1, "🙂 , [NUMBER] [NAME] street, [IP]"),
        *[(2, "marrowgates, [WORD]")] * 2,
        (3, None),
    ]
    assert rows(redacted_df, "doc_id", "text") == expected


def test_finds_no_terms_for_empty_input_or_entity_in_every_document(spark):
    assert find_revealing_terms(create_documents_df(spark, [])).collect() == []
    assert (
        find_revealing_terms(
            create_documents_df(
                spark, [f"w{n} desk help@example.org" for n in range(5)]
            )
        ).collect()
        == []
    )


def test_query_reports_sample_spans_without_python_udfs(
    spark, sample_dir, sample_texts
):
    result_df = queries.personal_data_spans(spark, sample_dir)
    for row, text in zip(sorted(result_df.collect()), sample_texts, strict=True):
        base_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(entity_type) for span in base_spans)
            for entity_type in ENTITY_PATTERNS
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(base_spans))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
