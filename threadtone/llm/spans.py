"""Find and replace text spans within each row using Spark's built-in functions.

A span is a struct with ``kind``, ``start`` and ``end``, as zero-based, end-exclusive code point offsets.
Runtime per text is near-linear, even with a very large number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``; Spark would re-evaluate it at every reference inside a lambda."""
    return transform(array(value), body)[0]


def span(
    kind: Column | str, start: Column, end: Column, **extra_fields: Column
) -> Column:
    fields = {"kind": lit(kind), "start": start, "end": end, **extra_fields}
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride in each pass. 0 must be the identity for ``combine``."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), length(F.bin(size(arr))) - 1), arr, scan_step
        ),
    )


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value``. Matches must be non-empty.

    Spark does not report match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def add_offsets(values: Column) -> Column:
        lengths = zip_with(
            split(text, pattern), values, lambda gap, value: length(gap) + length(value)
        )
        ends = prefix_scan(F.slice(lengths, 1, size(values)), lambda a, b: a + b)
        matches = zip_with(
            values,
            ends,
            lambda value, end: span(kind, end - length(value), end, value=value),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def matches_to_spans(matches: Column) -> Column:
    return transform(
        matches, lambda match: span(match["kind"], match["start"], match["end"])
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    keyed = transform(
        spans,
        lambda s, i: struct(s["start"].alias("start"), i.alias("at"), s.alias("span")),
    )
    return sort_array(keyed)["span"]


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that :func:`slice_fixed_width` can slice it without scanning from the start."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points ``start`` to ``end`` of :func:`encode_fixed_width` output; empty if ``end <= start``."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substring(encoded, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged and use the first's replacement."""

    def rewrite(context: Column) -> Column:
        encoded = context["wide"]
        max_ends = context["covered"]

        def build_segment(current_span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                current_span["start"] >= prev_end,
                concat(
                    slice_fixed_width(encoded, prev_end, current_span["start"]),
                    replacement(current_span),
                ),
            )

        suffix = slice_fixed_width(
            encoded, element_at(max_ends, -1), shiftright(length(encoded), 2)
        )
        return concat(
            array_join(transform(context["spans"], build_segment), ""), suffix
        )

    def rewrite_if_any(sorted_spans: Column) -> Column:
        encoded = encode_fixed_width(make_valid_utf8(text))
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        context = struct(
            sorted_spans.alias("spans"),
            encoded.alias("wide"),
            max_ends.alias("covered"),
        )
        return when(size(sorted_spans) > 0, let(context, rewrite)).otherwise(text)

    return let(sort_by_start(spans), rewrite_if_any)
