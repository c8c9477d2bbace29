"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the correct BPE encoding if and only if every adjacent pair is compatible, meaning
the merge rules would leave that pair unchanged. The encoder therefore never replays merges: it picks
the longest token compatible with the previous one and backtracks when there is none. Each prefix has
a unique valid encoding, so no position is visited twice and encoding runs in linear time.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from tokenizers.pre_tokenizers import ByteLevel

from threadtone.llm.batches import (
    make_batch_udf,
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    cache_per_worker,
    iter_slices,
)
from threadtone.llm.columns import to_valid_text, with_struct_fields
from threadtone.llm.words import WordCache, are_tokens_preserved

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 17
_PLAIN_WORD_PATTERN = re.compile(" [A-Za-z]+")
# Represents a space in the byte-level alphabet.
_SPACE_MARKER = "Ġ"


def encode_texts(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column of token IDs, using a byte-level BPE file from the ``tokenizers`` library.

    Text is not truncated. No special tokens are added, but any that appear in the text map to their
    IDs. Null or empty text produces an empty array. Rows are encoded independently; other columns
    pass through, and an existing ``ids`` column is overwritten.
    """
    get_encoder = cache_per_worker(
        df.sparkSession, _Encoder, *_load_vocabulary(tokenizer_path)
    )
    encode_udf = make_batch_udf("array<int>", get_encoder, WordCache.SLICE_SIZE)
    return df.withColumn("ids", encode_udf(to_valid_text(text_col)))


def decode_ids(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode arrays of token IDs into a ``decoded`` text column, keeping special tokens.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and an incomplete
    UTF-8 sequence becomes U+FFFD.
    """
    vocab, special_tokens, _ = _load_vocabulary(tokenizer_path)
    decode_udf = make_batch_udf(
        "string", cache_per_worker(df.sparkSession, _Decoder, vocab, special_tokens)
    )
    return df.withColumn(
        "decoded", decode_udf(coalesce(ids_col, F.array().cast("array<int>")))
    )


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded`` in a single pass. See :func:`encode_texts` and :func:`decode_ids`."""
    vocab, special_tokens, merges = _load_vocabulary(tokenizer_path)
    get_encoder = cache_per_worker(
        df.sparkSession, _Encoder, vocab, special_tokens, merges
    )
    get_decoder = cache_per_worker(df.sparkSession, _Decoder, vocab, special_tokens)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        decoded = pa.concat_arrays([get_decoder()(chunk) for chunk in iter_slices(ids)])
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    round_trip_udf = make_batch_udf(
        "ids array<int>, decoded string",
        lambda: encode_and_decode,
        WordCache.SLICE_SIZE,
    )
    return with_struct_fields(
        df, round_trip_udf(to_valid_text(text_col)), "ids", "decoded"
    )


def _load_vocabulary(
    path: str,
) -> tuple[dict[str, int], dict[str, int], list[tuple[int, int, int]]]:
    """Validate a tokenizer file and return its vocabulary, special tokens and (left, right, merged) ID triples."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        not are_tokens_preserved([token["content"] for token in added_tokens]),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    ids_by_rank = [
        max(map(vocab.__getitem__, ByteLevel.alphabet())),
        *(merged for _, _, merged in merges),
    ]
    if (np.diff(ids_by_rank) <= 0).any():
        raise ValueError(f"The ids in {path} do not follow the order of its merges.")
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return vocab, special_tokens, merges


class _Encoder:
    """Encodes texts as lists of token IDs."""

    def __init__(
        self,
        vocab: dict[str, int],
        special_tokens: dict[str, int],
        merges: list[tuple[int, int, int]],
    ):
        self._merged = {(left, right): merged for left, right, merged in merges}
        self._halves = {merged: pair for pair, merged in self._merged.items()}
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._check_pair)

        reachable = {
            token: id_
            for token, id_ in vocab.items()
            if len(token) == 1 or id_ in self._halves
        }
        self._automaton = ahocorasick.Automaton()
        self._length = [0] * (max(reachable.values()) + 1)
        self._shorter = [_NO_TOKEN] * len(self._length)
        for token, id_ in reachable.items():
            self._automaton.add_word(token, id_)
            prefix = token[:-1]
            while prefix and prefix not in reachable:
                prefix = prefix[:-1]
            self._length[id_], self._shorter[id_] = len(token), reachable.get(
                prefix, _NO_TOKEN
            )
        self._automaton.make_automaton()
        self._length_array = np.array(self._length)

        self._special = special_tokens
        pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._special_pattern = re.compile(f"({pattern})")
        self._split_ordinary = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._memo = WordCache(
            self._encode_words,
            pa.binary(),
            are_tokens_preserved(list(special_tokens), at_numbers=True),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(self._memo.joined(texts))
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view(np.int32)
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        word_pieces = [self._pieces(word) for word in words]
        # The byte-level alphabet has no literal space, so matches cannot cross piece boundaries.
        matches = self._longest_matches(
            " ".join(p for pieces in word_pieces for p in pieces if isinstance(p, str))
        )
        start = 0
        for pieces in word_pieces:
            ids = array("i")
            for piece in pieces:
                if isinstance(piece, str):
                    ids.fromlist(self._backtrack(matches, start, start + len(piece)))
                    start += len(piece) + 1
                else:
                    ids.append(piece)
            yield ids.tobytes()

    def _pieces(self, word: str) -> list[str | int]:
        """Pre-tokenize a word into special token IDs and independently merged pieces (one character per byte)."""
        if _PLAIN_WORD_PATTERN.fullmatch(word) and not self._special_pattern.search(
            word
        ):
            return [_SPACE_MARKER + word[1:]]
        pieces: list[str | int] = []
        for part in self._special_pattern.split(word):
            if part in self._special:
                pieces.append(self._special[part])
            else:
                pieces += [piece for piece, _ in self._split_ordinary(part)]
        return pieces

    def _longest_matches(self, text: str) -> list[int]:
        """Find the longest token starting at each position in a single Aho-Corasick pass."""
        ends, tokens = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        lengths = self._length_array[tokens]
        best = np.zeros(len(text), np.int64)
        np.maximum.at(best, ends - lengths + 1, lengths << 32 | tokens)
        return (best & 0xFFFFFFFF).tolist()

    def _backtrack(
        self, longest_matches: list[int], position: int, end: int
    ) -> list[int]:
        lengths = self._length
        longest_prefix = self._shorter
        is_compatible = self._compatible
        tokens: list[int] = []
        while position < end:
            token = longest_matches[position]
            while tokens and not is_compatible(tokens[-1], token):
                token = longest_prefix[token]
                while token == _NO_TOKEN:
                    previous_token = tokens.pop()
                    position -= lengths[previous_token]
                    token = longest_prefix[previous_token]
            tokens.append(token)
            position += lengths[token]
        return tokens

    def _check_pair(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undo the merges next to the boundary in reverse order, checking that no merge across it takes priority.
        """
        limit = len(self._length)
        while self._merged.get((left, right), limit) >= limit:
            if left > right and left in self._halves:
                limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the merge across the boundary wins a tie.
                limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False


class _Decoder:
    """Decodes lists of token IDs to text, using a single buffer of token bytes indexed by an offset table."""

    def __init__(self, vocab: dict[str, int], special_tokens: dict[str, int]):
        # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
        alphabet = set(ByteLevel.alphabet())
        byte_map = dict(
            enumerate(
                (byte for byte in range(256) if chr(byte) not in alphabet), start=256
            )
        )
        id_to_bytes = {
            vocab[token]: token.translate(byte_map).encode("latin-1")
            for token in vocab.keys() - special_tokens.keys()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in special_tokens.items()}
        self._unknown = max(id_to_bytes) + 1
        self._table = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        data, offsets = flatten_bytes(
            self._table.take(
                np.where(ids < 0, self._unknown, np.minimum(ids, self._unknown))
            )
        )
        texts = to_binary_array(
            data, offsets[sizes_to_bounds(pc.list_value_length(id_lists).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
