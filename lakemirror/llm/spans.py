"""Find, merge and replace text spans with native Spark expressions.

A span is a struct with a ``kind`` and the code point offsets ``start`` and ``end`` (exclusive).
Every expression runs in time roughly linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


class SpanKind(NamedTuple):
    """A span type: leftmost non-overlapping matches of a Java ``pattern`` that pass ``is_valid``.

    ``clue`` is an optional, cheaper prefilter regex. Texts that don't match it are skipped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    clue: str | None = None


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an array of non-negative integers by recursive doubling."""

    def scan_step(totals: Column, power: Column) -> Column:
        def combine_previous(total: Column, i: Column) -> Column:
            previous = get(totals, i - F.pow(2, power).cast("int"))
            return combine(total, coalesce(previous, lit(0)))

        return transform(totals, combine_previous)

    def run_scan(initial: Column) -> Column:
        powers = sequence(lit(0), floor(log2(size(initial) + 1)).cast("int"))
        return aggregate(powers, initial, scan_step)

    return let(values, run_scan)


def find_spans(text: Column, kinds: Sequence[SpanKind], first_rank: int = 0) -> Column:
    """Return the spans of all ``kinds`` with their matched ``value``, sorted by start and ``rank``.

    Ranks follow the order of ``kinds``, starting at ``first_rank``.
    """
    spans = (
        _find_spans_of_kind(text, kind, rank)
        for rank, kind in enumerate(kinds, first_rank)
    )
    return sort_array(concat(*spans))


def matches_any(text: Column, kinds: Sequence[SpanKind]) -> Column:
    """Check whether any pattern in ``kinds`` matches. This is cheaper than finding the spans."""

    def matches(kind: SpanKind) -> Column:
        has_match = text.rlike(kind.pattern)
        return text.rlike(kind.clue) & has_match if kind.clue else has_match

    return reduce(operator.or_, map(matches, kinds))


def drop_covered_spans(
    spans: Column, is_optional: Callable[[Column], Column]
) -> Column:
    """Drop optional spans that are contained in an earlier span. ``spans`` must be sorted."""

    def drop_covered(all_spans: Column) -> Column:
        return let(
            _running_max_end(all_spans),
            lambda max_ends: F.filter(
                all_spans,
                lambda span, i: ~is_optional(span) | (span["end"] > max_ends[i]),
            ),
        )

    return let(spans, drop_covered)


def to_code_points(text: Column) -> Column:
    """Split ``text`` into an array of code points, so :func:`excerpt` can slice without a scan."""
    return split(text, "")


def excerpt(code_points: Column, start: Column, end: Column) -> Column:
    """Return a substring from a :func:`to_code_points` array. Either offset may be out of range."""
    clamped_start = greatest(start, lit(0))
    return array_join(F.slice(code_points, clamped_start + 1, end - clamped_start), "")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted ``spans`` in ``text``. Overlapping spans are merged into the first one."""

    def rebuild(code_points: Column, max_ends: Column) -> Column:
        def build_fragment(span: Column, i: Column) -> Column:
            gap = excerpt(code_points, max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(gap, replacement(span)))

        suffix = excerpt(code_points, element_at(max_ends, -1), size(code_points))
        return concat(array_join(transform(spans, build_fragment), ""), suffix)

    replaced = let(
        to_code_points(text),
        lambda code_points: let(
            _running_max_end(spans), lambda ends: rebuild(code_points, ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def placeholder(span: Column) -> Column:
    """Return the span's kind in brackets, such as ``[email]``."""
    return concat(lit("["), span["kind"], lit("]"))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _find_spans_of_kind(text: Column, kind: SpanKind, rank: int) -> Column:
    """Return the valid spans of one ``kind``.

    Spark returns matches without offsets, so these are computed by summing match and gap lengths.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(kind.name).alias("kind"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, prefix_scan(lengths, operator.add), build_span)
        return when(
            size(values) > 0, F.filter(spans, lambda s: kind.is_valid(s["value"]))
        )

    matches = let(regexp_extract_all(text, lit(kind.pattern), 0), locate_matches)
    return coalesce(
        when(text.rlike(kind.clue), matches) if kind.clue else matches, array()
    )
