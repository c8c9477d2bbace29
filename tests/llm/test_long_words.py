"""Tests that chunked tokenization of very long words matches the tokenizer libraries' output on unsplit text."""

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import generate_base64_blob, collect_column, create_documents_df
from threadtone.llm.bpe import encode_texts
from threadtone.llm.packing import pack_documents
from threadtone.llm.queries import get_tokenizer_path
from threadtone.llm.token_counts import count_tokens
from threadtone.llm.words import split_for_tokenizing, are_tokens_preserved

TEXTS = [
    "mp3",
    f"<img src='{generate_base64_blob(90_000)}'> x86",
    "a1" * 20_000,
    "it's1 é2 " * 3_000,
]


def get_reference_ids(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def get_packed_ids(docs, path):
    pieces_df = pack_documents(docs, path, end_id=0, sequence_length=10**7)
    return [
        memoryview(ids).cast("I").tolist()[:-1]
        for ids in collect_column(pieces_df, "ids")
    ]


def test_splits_blob_into_short_chunks_losslessly():
    text = generate_base64_blob(750_000)
    chunks = split_for_tokenizing(pa.array([text]), at_numbers=True)[0].to_pylist()
    assert "".join(chunks) == text and max(map(len, chunks)) < 8192


def test_token_with_digit_after_letter_prevents_splitting_at_numbers():
    assert are_tokens_preserved(["a", "1", "3d"], at_numbers=True)
    assert not are_tokens_preserved(["a", "1", "mp3"], at_numbers=True)


def test_chunked_tokenization_matches_reference(spark):
    docs = create_documents_df(spark, TEXTS)
    sentencepiece_path = get_tokenizer_path("piece_bpe_32k.model")
    byte_bpe_path = get_tokenizer_path("byte_bpe_50k.json")
    word_bpe_path = get_tokenizer_path("word_bpe_49k.json")
    assert collect_column(
        encode_texts(docs, byte_bpe_path), "ids"
    ) == get_reference_ids(byte_bpe_path, TEXTS)
    assert get_packed_ids(docs, word_bpe_path) == get_reference_ids(
        word_bpe_path, TEXTS
    )
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_file=sentencepiece_path).encode(TEXTS)
    ]
    assert (
        collect_column(count_tokens(docs, sentencepiece_path), "n_tokens") == expected
    )


def test_does_not_split_alphanumeric_vocabulary_words(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 1, "mp3": 2}, "?"))
    path = str(tmp_path / "words.json")
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path)
    assert get_packed_ids(create_documents_df(spark, ["mp3 mp3"]), path) == [[2, 2]]
