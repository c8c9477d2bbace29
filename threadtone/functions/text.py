"""Text normalization and tokenization for scoring and search."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    substring,
    unhex,
    when,
)

# Words excluded from both training and scoring.
STOP_WORDS = ("the", "was", "i", "a", "is")

# Characters stripped from text: all ASCII punctuation and symbols except the full stop.
PUNCTUATION = r"""!"#$%&'()*+,-/:;<=>?@[\]^_`{|}~"""

# A search term is a sequence of Unicode letters and numbers.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def strip_punctuation(text: Column | str) -> Column:
    """Remove punctuation without inserting spaces, so ``don't`` becomes ``dont``."""
    return regexp_replace(text, f"[{re.escape(PUNCTUATION)}]", "")


def normalize(text: Column | str) -> Column:
    """Strip punctuation and lowercase the text."""
    return lower(strip_punctuation(text))


def split_words(text: Column) -> Column:
    """Split on single spaces and drop trailing empty tokens.

    Leading and consecutive spaces produce empty tokens, which are counted like any other word. An
    empty string produces one empty token, while a string of only spaces produces none.
    """
    trimmed = rtrim(text)
    return when((trimmed == "") & (text != ""), array()).otherwise(split(trimmed, " "))


def search_terms(text: Column | str) -> Column:
    """Extract lowercase search terms from a title or topic, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def canonical_topic(topic: Column | str) -> Column:
    """Deduplicate, sort and space-join a topic's terms, so topics that match the same titles compare equal."""
    return array_join(sort_array(array_distinct(search_terms(topic))), " ")


def adjacent_pairs(words: Column) -> Column:
    """Return bigrams as structs of ``first_word`` and ``second_word``."""
    num_pairs = greatest(size(words) - 1, lit(0))
    return arrays_zip(
        F.slice(words, 1, num_pairs).alias("first_word"),
        F.slice(words, 2, num_pairs).alias("second_word"),
    )


def digest(text: Column | str) -> Column:
    """Hash text to a 16-byte key (truncated SHA-256). Null maps to an empty binary value."""
    return coalesce(substring(unhex(sha2(text, 256)), 1, 16), lit(b""))


def bracketed(value: Column) -> Column:
    """Format a value as a string in square brackets; null becomes ``[null]``."""
    return concat(lit("["), coalesce(value.cast("string"), lit("null")), lit("]"))


def get_comma_field(line: Column | str, index: int) -> Column:
    """Split a line on every comma and return the field at the zero-based index, or null if out of range."""
    return get(split(line, ",", index + 2), index)
