"""Find, format and mask text spans within a row using built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end``. Positions are zero-based code point offsets, and
``end`` is exclusive. None of these functions rescans the text for each span.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from shelfgrade.functions.arrays import bind_once

_BYTES_PER_CODE_POINT = 4


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes over the array."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda item, i: when(
                i >= stride, combine(get(acc, i - stride), item)
            ).otherwise(item),
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(steps, values, scan_step)

    return bind_once(items.cast("array<long>"), scan)


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, before, after)``, or null if none.

    ``before`` and ``after`` hold up to ``context`` characters, stopping at the adjacent match. The pattern
    must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context)).alias("before"),
                left(gaps[i + 1], lit(context)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda acc, x: acc + x), build_match
        )

    def split_and_locate(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), split_and_locate)


def merge_span_arrays(span_arrays: Sequence[Column]) -> Column:
    """Merge nullable span arrays, ordering spans by start and then by the index of their input array."""

    def add_sort_keys(spans: Column, array_index: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"], array_index.alias("place"), span.alias("span")
            ),
        )

    non_null_arrays = F.filter(array(*span_arrays), lambda spans: spans.isNotNull())
    return transform(
        sort_array(flatten(transform(non_null_arrays, add_sort_keys))),
        lambda entry: entry["span"],
    )


def make_span(kind: Column, match: Column) -> Column:
    """Build a span from any struct with ``start`` and ``end`` fields."""
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum of ``end`` before each of the sorted spans, followed by the overall maximum."""
    ends = transform(spans, lambda span: span["end"])
    return prefix_scan(concat(array(lit(0).cast("long")), ends), greatest)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with its kind, e.g. ``[EMAIL]``. Overlapping spans share one placeholder."""

    def replace_spans(sorted_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
            segment = substring(
                utf32,
                start * _BYTES_PER_CODE_POINT + 1,
                (end - start) * _BYTES_PER_CODE_POINT,
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def apply_masks(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing costs the same at any offset.
        encoded = encode(make_valid_utf8(text), "UTF-32")
        masked = bind_once(
            encoded,
            lambda utf32: bind_once(
                preceding_max_ends(sorted_spans),
                lambda max_ends: replace_spans(sorted_spans, utf32, max_ends),
            ),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return bind_once(spans, apply_masks)
