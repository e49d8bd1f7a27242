"""Find and replace text spans with built-in column functions.

A span is a struct of `kind`, `start` and `end`, with zero-based code point offsets and an exclusive end. All
functions operate within a single row, in near-linear time in the text length regardless of the number of spans.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from venuecast.functions.constants import string_array

_PAGE_CHARS = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(F.array(value), lambda x: func(x))[0]


def flat_map(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each element and concatenate the resulting arrays."""
    return flatten(transform(values, lambda value: func(value)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima by doubling the stride log n times. Appending n times would be quadratic."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: coalesce(combine(value, get(acc, i - stride)), value)
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), length(F.bin(size(array))) - 1)

    return let(values, lambda array: aggregate(build_steps(array), array, apply_step))


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping match. Matches must not be empty.

    With `context`, also return up to that many characters `before` and `after` each, stopping at adjacent matches.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            fields = {
                "start": end - length(matches[i]),
                "end": end,
                "value": matches[i],
            }
            if context:
                fields |= {
                    "before": right(gaps[i], lit(context)),
                    "after": left(gaps[i + 1], lit(context)),
                }
            return struct(*(value.alias(name) for name, value in fields.items()))

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_match)

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: add_offsets(matches, gaps),
        ),
    )


def as_spans(matches: Column, kind: str, offset: Column | int = 0) -> Column:
    """Convert matches to spans of one kind. `offset` is the start of the searched substring in the full text."""
    return transform(
        matches,
        lambda match: struct(
            lit(kind).alias("kind"),
            (match.start + offset).alias("start"),
            (match.end + offset).alias("end"),
        ),
    )


def sort_distinct_spans(
    spans: Column, kinds: Sequence[str], by: Sequence[str]
) -> Column:
    """Deduplicate spans and sort them by their three fields in `by` order. Kinds sort by position in `kinds`."""

    def add_sort_keys(span: Column) -> Column:
        keys = {
            "kind": array_position(string_array(kinds), span.kind),
            "start": span.start,
            "end": span.end,
        }
        return struct(*(keys[name].alias(name) for name in by), span.alias("span"))

    return let(
        sort_array(transform(spans, add_sort_keys)).span,
        lambda sorted_spans: F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        ),
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """Replace each span with `marker(kind)`. Overlapping spans are merged and take the first span's kind."""

    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        # `substring` scans from the start of the string, so pass it only the pages that cover the range.
        first_page, last_page = (
            floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return page_text.substr(start % _PAGE_CHARS + 1, end - start)

    def rebuild_text(sorted_spans: Column, max_ends: Column, pages: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            return when(
                span.start >= prev_end,
                concat(slice_text(pages, prev_end, span.start), marker(span.kind)),
            )

        suffix = slice_text(pages, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_spans(sorted_spans: Column) -> Column:
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        bindings = struct(
            prefix_scan(sorted_spans.end, greatest).alias("covered"),
            pages.alias("pages"),
        )
        redacted = let(
            bindings,
            lambda bound: rebuild_text(sorted_spans, bound.covered, bound.pages),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    sortable = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(sort_array(sortable), replace_spans)
