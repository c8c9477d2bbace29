"""Detect and redact credentials using known patterns and entropy. All processing is row-wise and runs in the JVM."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    instr,
    least,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from threadtone.llm.columns import to_valid_text
from threadtone.llm.spans import (
    find_matches,
    let,
    replace_spans,
    sort_by_start,
    matches_to_spans,
)
from threadtone.operators.skew import unique_column_name

# Known secret formats: a value assigned to a credential keyword, a cloud access key id, and a long hex string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_MIN_ASSIGNED_CHARACTERS = 6
_MIN_KNOWN_RUN_LENGTH = 20
_WINDOWS_PER_CHUNK = 256

# High-entropy strings that are not secrets. A candidate is ignored if it fully matches one of these patterns.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_+-][A-Za-z]?)++",  # words, identifiers and paths made of words
    r"(?:(?:[A-Za-z][a-z]*+[0-9]{0,4}+|[0-9]++)?(?:[/_+-]++|$))++",  # slugs and paths with numbers
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",  # placeholders and sequential strings
)


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII ``alphabet`` whose runs are reported as ``kind`` if any window reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    min_entropy: float


@dataclass(frozen=True)
class EntropyScanConfig:
    """Entropy scan settings. The thresholds are tuned for the default ``window``: about 90% of random windows meet them."""

    window: int = 20
    classes: Sequence[CharacterClass] = (
        CharacterClass("entropy_hex", hexdigits, 3.0),
        CharacterClass("entropy_base36", ascii_uppercase + digits, 3.55),
        CharacterClass("entropy_base36_lower", ascii_lowercase + digits, 3.55),
        CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 3.8),
    )
    allow_list: Sequence[str] = ALLOW_LIST


def find_secrets(
    docs: DataFrame, scan: EntropyScanConfig = EntropyScanConfig(), text: str = "text"
) -> DataFrame:
    """Add ``spans``, all secrets found in each text, ordered by start and then by kind.

    Matches of ``SECRET_PATTERNS`` are always reported. The entropy scan adds each character-class run
    that contains a high-entropy window and is not on the allow list. Spans of different kinds may overlap.
    Null and empty texts have no spans. Rows are processed independently, and an existing ``spans`` column is overwritten.
    """
    return docs.withColumn("spans", _find_secret_spans(text, scan))


def redact_secrets(
    docs: DataFrame,
    scan: EntropyScanConfig = EntropyScanConfig(),
    mask: str = "[SECRET]",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace the spans found by :func:`find_secrets` with ``mask``, merging overlapping spans.

    The ``length`` column, if given, is recomputed for changed texts. Other texts, including nulls, and other columns are unchanged.
    """
    masked_column = unique_column_name(docs, "masked")
    masked_docs = docs.withColumn(
        masked_column,
        replace_spans(col(text), _find_secret_spans(text, scan), lambda _: lit(mask)),
    )
    if length:
        masked_docs = masked_docs.withColumn(
            length,
            when(col(masked_column) != col(text), F.length(masked_column)).otherwise(
                col(length)
            ),
        )
    return masked_docs.withColumn(text, col(masked_column)).drop(masked_column)


def max_window_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``window_size`` characters.

    A window's entropy is log2(window_size) - S / window_size, where S sums c * log2(c) over its character counts.
    Each step changes two counts, so S is updated incrementally from a lookup table instead of being recomputed.
    """
    entropy_terms = [
        count * math.log2(max(count, 1)) for count in range(window_size + 2)
    ]
    deltas = lit(
        [
            current - previous
            for previous, current in zip(entropy_terms, entropy_terms[1:])
        ]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = coalesce(get(deltas, get(counts, leaving) - 1), lit(0.0))
        total = state["total"] + get(deltas, get(counts, entering)) - decrement
        updated_counts = transform(
            counts,
            lambda n, index: when(index == entering, n + 1)
            .when(index == leaving, n - 1)
            .otherwise(n),
        )
        # Until a character leaves, the window is still filling, so use the latest total rather than the minimum.
        min_total = when(leaving.isNull(), total).otherwise(
            least(state["least"], total)
        )
        return when(entering == leaving, state).otherwise(
            make_state(updated_counts, total, min_total)
        )

    def scan_windows(symbols: Column) -> Column:
        steps = transform(
            symbols,
            lambda symbol, index: struct(
                symbol.alias("entering"),
                get(symbols, index - window_size).alias("leaving"),
            ),
        )
        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(0.0)
        )
        return aggregate(
            steps,
            initial_state,
            slide_window,
            lambda state: math.log2(window_size) - state["least"] / window_size,
        )

    return let(
        transform(
            split(candidate, ""), lambda character: instr(lit(alphabet), character) - 1
        ),
        scan_windows,
    )


def meets_entropy_threshold(
    candidate: Column, char_class: CharacterClass, window_size: int
) -> Column:
    """Return whether any window of ``window_size`` characters meets the character class's entropy threshold.

    The candidate is scanned in chunks that overlap by ``window_size - 1`` characters, so scanning
    a long run, such as an embedded image, uses little memory and short-circuits on the first match.
    """

    def meets_threshold(entropy: Column) -> Column:
        return F.round(entropy, 9) >= char_class.min_entropy

    def has_high_entropy_window(chunk: Column) -> Column:
        # No window can exceed the entropy of a uniform distribution over the chunk's distinct characters.
        upper_bound = log2(size(array_distinct(split(chunk, ""))))
        return meets_threshold(upper_bound) & meets_threshold(
            max_window_entropy(chunk, char_class.alphabet, window_size)
        )

    chunk_pattern = f"(?s)(?=(.{{{window_size},{_WINDOWS_PER_CHUNK + window_size - 1}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    return exists(
        regexp_extract_all(candidate, lit(chunk_pattern), 1), has_high_entropy_window
    )


def _find_secret_spans(column: str, scan: EntropyScanConfig) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match["value"], SECRET_PATTERNS["assign"], 2))
            >= _MIN_ASSIGNED_CHARACTERS
        )

    def find_spans(text: Column) -> Column:
        assignment_matches, *pattern_matches = (
            find_matches(text, pattern, kind)
            for kind, pattern in SECRET_PATTERNS.items()
        )
        run_matches = concat(
            *pattern_matches,
            *(
                _find_high_entropy_runs(text, char_class, scan)
                for char_class in scan.classes
            ),
        )
        # Most texts contain neither an assignment nor a long run, so cheap prechecks skip the other patterns.
        combined_alphabet = "".join(
            [
                ascii_letters,
                digits,
                *(char_class.alphabet for char_class in scan.classes),
            ]
        )
        has_assignment_operator = text.contains("=") | text.contains(":")
        has_long_run = text.rlike(
            _build_run_pattern(
                combined_alphabet, min(scan.window, _MIN_KNOWN_RUN_LENGTH)
            )
        )
        matches = concat(
            when(
                has_assignment_operator, F.filter(assignment_matches, meets_min_length)
            ).otherwise(array()),
            when(has_long_run, run_matches).otherwise(array()),
        )
        return sort_by_start(matches_to_spans(matches))

    return let(to_valid_text(column), find_spans)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, scan: EntropyScanConfig
) -> Column:
    allow_list_pattern = (
        "^(?:" + "|".join(f"(?:{pattern})" for pattern in scan.allow_list) + ")$"
    )

    def is_secret(match: Column) -> Column:
        return ~match["value"].rlike(allow_list_pattern) & meets_entropy_threshold(
            match["value"], char_class, scan.window
        )

    return F.filter(
        find_matches(
            text, _build_run_pattern(char_class.alphabet, scan.window), char_class.kind
        ),
        is_secret,
    )


def _build_run_pattern(alphabet: str, length: int) -> str:
    """Build a regex for maximal runs of at least ``length`` characters. The lookbehind ensures each run is tried once."""
    char_pattern = (
        "["
        + "".join(f"\\x{ord(character):02x}" for character in sorted(set(alphabet)))
        + "]"
    )
    return f"(?<!{char_pattern}){char_pattern}{{{length},}}"
