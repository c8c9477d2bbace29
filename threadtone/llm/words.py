"""Split batches of texts into words and cache results per distinct word."""

from collections.abc import Callable, Iterable
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtone.llm.batches import (
    to_binary_array,
    flatten_bytes,
    iter_slices,
    pad_texts,
)

_SPACE = ord(" ")

# Unicode whitespace, one character formerly classed as whitespace, and SentencePiece's space marker.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "▁",
]
_PUNCTUATION = b".,;:!?#$%&*"

# Split where a byte starts a token type that the two preceding bytes allow.
_AT_SPACE, _AT_MARK, _AT_NUMBER = 1, 2, 4
_SPLIT_START_FLAGS = np.zeros(256, np.uint8)
(
    _SPLIT_START_FLAGS[list(b" \n")],
    _SPLIT_START_FLAGS[list(_PUNCTUATION)],
    _SPLIT_START_FLAGS[list(digits.encode())],
) = (_AT_SPACE, _AT_MARK, _AT_NUMBER)
_SPLIT_ALLOWED_FLAGS = np.full((256, 256), _AT_SPACE, np.uint8)
_SPLIT_ALLOWED_FLAGS[:, list(ascii_letters.encode())] |= _AT_MARK | _AT_NUMBER
_SPLIT_ALLOWED_FLAGS[:, [ord(char) for char in _WHITESPACE_CHARS if char.isascii()]] = 0
_SPLIT_ALLOWED_FLAGS.flat[
    [int.from_bytes(char.encode()[-2:]) for char in _WHITESPACE_CHARS]
] = 0
_BYTES_PER_NUMBER_SPLIT = 4 << 10

_MAX_CACHE_BYTES = 40 << 20
_MAX_CACHE_CHUNKS = 256
_COMPUTE_BATCH_SIZE = 32 << 10


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace. Return the words, as bytes with one trailing space, and their bounds per text."""
    data, bounds = flatten_bytes(pad_texts(texts, "", " "))
    is_space = (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_word_end = is_space & ~np.roll(is_space, 1)
    keep_mask = ~is_space | is_word_end
    compacted = data[keep_mask]
    ends = np.flatnonzero(is_word_end[keep_mask])
    compacted[ends] = _SPACE
    return to_binary_array(compacted, np.concatenate([[0], ends + 1])), np.searchsorted(
        np.flatnonzero(is_word_end), bounds
    )


def split_for_tokenizing(
    texts: pa.Array, at_numbers: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at positions where common subword tokenizers always start a new token.

    Splits occur before a space or line feed not preceded by whitespace, and before punctuation after an ASCII letter.
    ``at_numbers`` adds a split every few kilobytes before a digit that follows an ASCII letter. Tokenizing takes over
    100 bytes of memory per byte of a word, so this keeps a base64 blob from running a worker out of memory.
    """
    data, bounds = flatten_bytes(texts)
    candidates = np.flatnonzero(data < ord("A"))
    prev_bytes = data.take(candidates - 2, mode="clip").astype(
        np.uint16
    ) << 8 | data.take(candidates - 1, mode="clip")
    flags = _SPLIT_START_FLAGS.take(data.take(candidates)) & _SPLIT_ALLOWED_FLAGS.take(
        prev_bytes
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = flags & (_AT_SPACE | _AT_MARK)
    is_split[bounds] = True
    if at_numbers:
        digit_offsets = candidates[flags == _AT_NUMBER]
        digit_offsets = digit_offsets[~is_split[digit_offsets]]
        is_split[digit_offsets] = (
            np.diff(digit_offsets // _BYTES_PER_NUMBER_SPLIT, prepend=-1) > 0
        )
    split_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, split_offsets).view(
        pa.large_string()
    ), np.searchsorted(split_offsets, bounds)


def are_tokens_preserved(tokens: list[str], at_numbers: bool = False) -> bool:
    """Return whether :func:`split_for_tokenizing` leaves all of these tokens intact."""
    return len(
        split_for_tokenizing(pa.array(tokens, pa.string()), at_numbers)[0]
    ) == len(tokens)


class WordCache:
    """Applies ``compute`` to the words from :func:`split_for_tokenizing`, caching up to 40 MB."""

    # Every call scans the whole cache, so pass about this many bytes of text per call.
    SLICE_SIZE = 3 << 20

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        result_type: pa.DataType,
        at_numbers: bool = False,
    ):
        self._compute = compute
        self._result_type = result_type
        self._at_numbers = at_numbers
        self._known = pa.schema(
            {"word": pa.string(), "result": result_type}
        ).empty_table()

    def per_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every word in order, and their bounds per text."""
        words, bounds = split_for_tokenizing(texts, self._at_numbers)
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        # Look up the cached words in this batch's words, which needs a far smaller hash table than the reverse.
        positions = pc.index_in(self._known["word"], distinct)
        hits = positions.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(distinct)) == 0)
        cached_results = self._known["result"].filter(positions.is_valid())
        results = pa.concat_arrays(
            [*cached_results.chunks, self._learn(distinct.take(misses))]
        )
        return (
            results.take(np.argsort(np.concatenate([hits, misses]))).take(
                encoded.indices
            ),
            bounds,
        )

    def joined(self, texts: pa.Array) -> pa.Array:
        """Concatenate the per-word results of each text. The results must be bytes."""
        results, bounds = self.per_word(texts)
        data, offsets = flatten_bytes(results)
        return to_binary_array(data, offsets[bounds])

    def _learn(self, words: pa.Array) -> pa.Array:
        chunks = (
            chunk.to_numpy(zero_copy_only=False).tolist()
            for chunk in iter_slices(words, _COMPUTE_BATCH_SIZE)
        )
        computed = [
            pa.array(list(self._compute(chunk)), self._result_type) for chunk in chunks
        ]
        results = pa.chunked_array(computed, self._result_type).combine_chunks()
        batches = [
            *self._known.to_batches(),
            pa.record_batch([words, results], self._known.schema),
        ]
        # Frequent words tend to be cached first, so evict the newer half.
        while (
            sum(batch.nbytes for batch in batches) > _MAX_CACHE_BYTES
            or len(batches) > _MAX_CACHE_CHUNKS
        ):
            batches = batches[: len(batches) // 2]
        self._known = pa.Table.from_batches(batches, self._known.schema)
        return results
