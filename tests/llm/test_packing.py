"""Tests that packed pieces cover both documents and sequences without gaps or overlaps."""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import get_executed_plan, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_documents_df,
    create_documents_with_ids,
    generate_fuzz_texts,
)
from threadtone.llm import queries
from threadtone.llm.packing import assemble_sequences, pack_documents


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path("word_bpe_49k.json")


def get_reference_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_contiguous_packing(pieces, expected, sequence_length):
    position, packed_counts = 0, Counter()
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert divmod(position, sequence_length) == (
            piece["sequence_id"],
            piece["offset"],
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(expected[piece["doc_id"]]),
        )
        position += piece["length"]
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == dict(enumerate(map(len, expected)))


@pytest.mark.parametrize("sequence_length", [1, 37])
def test_packs_every_token_exactly_once(spark, path, sequence_length):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(500)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        pieces = pack_documents(
            create_documents_df(spark, texts).repartition(3), path, 2, sequence_length
        ).collect()
    expected = get_reference_ids(path, texts)
    assert_contiguous_packing(pieces, expected, sequence_length)
    for doc_id, doc_pieces in groupby(
        sorted(pieces), key=lambda piece: piece["doc_id"]
    ):
        assert (
            unpacked(b"".join(piece["ids"] for piece in doc_pieces)) == expected[doc_id]
        )


def test_offsets_stay_contiguous_after_text_exceeding_batch_size(spark, path):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    word_counts = [3, 1_000_000, 0, 5]
    original_value = spark.conf.get(config_key)
    pieces_df = pack_documents(
        create_documents_df(
            spark, ["red " * count for count in word_counts], partitions=1
        ),
        path,
        2,
    )
    assert spark.conf.get(config_key) == original_value
    assert_contiguous_packing(
        pieces_df.drop("ids").collect(),
        [range(count + 1) for count in word_counts],
        4096,
    )


def test_packs_duplicate_rows_and_null_ids(spark, path):
    docs = create_documents_with_ids(
        spark, [(1, "red"), (1, "red"), (None, None)]
    ).selectExpr("*", "'x' AS task", "7 AS ids")
    pieces_df = (
        pack_documents(docs.coalesce(1), path, 2)
        .orderBy("offset")
        .select("doc_id", "offset", "length")
    )
    assert pieces_df.collect() == [(1, 0, 2), (1, 2, 2), (None, 4, 1)]


def test_empty_input_produces_no_sequences(spark, path):
    assert (
        assemble_sequences(
            pack_documents(create_documents_df(spark, []), path, 2), pad_id=0
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("last_text", "padding"), [("a b c d e", []), ("a b c d", [9] * 5)]
)
def test_pads_only_when_length_is_not_power_of_two(spark, path, last_text, padding):
    texts = ["one two three four five", last_text]
    pieces_df = pack_documents(
        create_documents_df(spark, texts, partitions=1), path, 2, sequence_length=8
    )
    first, last = sorted(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=8).collect()
    )
    assert (
        unpacked(first["ids"] + last["ids"])
        == sum(get_reference_ids(path, texts), []) + padding
    )
    assert first["boundaries"] == [(0, 6, 0, 0), (6, 2, 1, 0)]
    assert last["boundaries"] == [(0, last["n_tokens"], 1, 2)]


def test_query_packs_sample_data_without_shuffling_tokens(
    spark, path, sample_dir, sample_texts
):
    result_df = queries.packed_pieces(spark, sample_dir)
    expected = get_reference_ids(path, sample_texts)
    pieces = result_df.collect()
    assert_contiguous_packing(pieces, expected, 4096)
    for piece in pieces:
        ids = expected[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert "SortMergeJoin" not in get_executed_plan(result_df)


def test_supports_byte_level_tokenizer_but_rejects_cross_word_tokenizer(
    spark, tmp_path
):
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    texts = generate_fuzz_texts(300)
    pieces_df = pack_documents(
        create_documents_df(spark, texts), path, 2, sequence_length=10**6
    )
    assert list(map(unpacked, collect_column(pieces_df, "ids"))) == get_reference_ids(
        path, texts
    )

    prefix_space_tokenizer = Tokenizer.from_file(path)
    prefix_space_tokenizer.pre_tokenizer.add_prefix_space = True
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="from one word into the next"):
        pack_documents(
            create_documents_df(spark, texts), str(tmp_path / "prefixing.json"), 2
        )
