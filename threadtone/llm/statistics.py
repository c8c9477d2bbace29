"""Document-level text statistics for quality filtering in any language with whitespace-delimited words."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from threadtone.llm.batches import (
    sizes_to_bounds,
    to_code_points,
    get_segment_ids,
    segment_sums,
)
from threadtone.llm.words import split_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Input features of the quality models, as (numerator, denominator) count names.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

# Character classes that each get their own count.
_CHARS_BY_CLASS = {
    "n_symbols": "#*$%&|<>",
    "n_digits": "0123456789",
    "n_stops": ".?。",
    "n_exclamations": "!",
}
_CHARACTER_CLASSES = ("n_other", "n_letters", "n_capitals", *_CHARS_BY_CLASS)
_SHORT_WORD_BYTES = 3
_WINDOW_WORDS = 3

Counts = dict[str, np.ndarray]


def make_text_counter() -> Callable[[pa.Array], Counts]:
    """Return a function that computes all counts for a batch of texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words in trigrams that occur more than once, including the first occurrence.
    """
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    class_lookup = np.strings.isalpha(characters) * (
        1 + np.strings.isupper(characters).astype(np.uint8)
    )
    for name, class_chars in _CHARS_BY_CLASS.items():
        class_lookup[list(map(ord, class_chars))] = _CHARACTER_CLASSES.index(name)
    return (
        lambda texts: _count_characters(texts, class_lookup)
        | _count_words(texts)
        | _count_lines(texts)
    )


def build_feature_matrix(counts: Counts) -> np.ndarray:
    """Build a matrix with one row per text and one column per ``FEATURES`` entry. A ratio of 0/0 is 0."""
    columns = [
        counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(columns)


def _count_characters(texts: pa.Array, class_lookup: np.ndarray) -> Counts:
    code_points, bounds = to_code_points(texts)
    bin_ids = np.repeat(
        np.arange(len(texts)) * len(_CHARACTER_CLASSES), np.diff(bounds)
    )
    bin_ids += class_lookup[code_points]
    histogram = np.bincount(
        bin_ids, minlength=len(texts) * len(_CHARACTER_CLASSES)
    ).reshape(-1, len(_CHARACTER_CLASSES))
    counts = dict(zip(_CHARACTER_CLASSES, histogram.T, strict=True))
    return counts | {"n_letters": counts["n_letters"] + counts["n_capitals"]}


def _count_words(texts: pa.Array) -> Counts:
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    text_ids = get_segment_ids(bounds)
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.view(pa.large_string())
    word_lengths = pc.utf8_length(vocabulary).to_numpy() - 1
    is_short = pc.binary_length(vocabulary).to_numpy() - 1 <= _SHORT_WORD_BYTES

    # Build collision-free n-gram ids one word at a time, scoped to each text.
    ngram_ids, text_word_keys = pd.factorize(text_ids * len(vocabulary) + word_ids)
    for offset in range(1, _WINDOW_WORDS):
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-1] * len(vocabulary) + word_ids[offset:]
        )
    starts = np.flatnonzero(text_ids[: len(ngram_ids)] == text_ids[_WINDOW_WORDS - 1 :])
    repeated_starts = starts[np.bincount(ngram_ids[starts])[ngram_ids[starts]] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return {
        "n_words": np.diff(bounds),
        "word_chars": segment_sums(word_lengths[word_ids], bounds),
        "n_short_words": segment_sums(is_short[word_ids], bounds),
        "n_distinct_words": np.bincount(
            text_word_keys // len(vocabulary), minlength=len(texts)
        ),
        "n_repeat_words": segment_sums(is_repeated, bounds),
    }


def _count_lines(texts: pa.Array) -> Counts:
    lines = pc.split_pattern(texts, "\n")
    bounds = sizes_to_bounds(pc.list_value_length(lines).to_numpy())
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[line_ids]
    is_duplicate = pd.Index(
        get_segment_ids(bounds) * len(encoded.dictionary) + line_ids
    ).duplicated()
    return {
        "n_lines": segment_sums(has_word, bounds),
        "n_dup_lines": segment_sums(has_word & is_duplicate, bounds),
    }
