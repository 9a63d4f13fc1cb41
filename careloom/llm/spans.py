"""Find and replace text spans using Spark's built-in functions.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive) offsets in code points. All
functions are row-level, so they need no shuffle, and none is quadratic in the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
# The decoder strips one leading byte order mark. Prepending this one preserves any in the text.
UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their ``value``.

    ``before`` and ``after`` hold a limited amount of context, stopping at the adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running(lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def make_finding(
    match: Column, rank: Column | int, kind: Column, base: Column, score: Column
) -> Column:
    """Build a scanner finding from a match. Findings sort by start, then by their kind's ``rank``."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        base.alias("base"),
        score.alias("score"),
    )


def normalize_findings(findings: Column) -> Column:
    """Sort findings and drop non-``base`` findings that are contained in an earlier one."""

    def drop_nested(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    return F.transform(
        let(F.sort_array(findings), drop_nested), lambda span: span.dropFields("rank")
    )


def kind_in_brackets(span: Column) -> Column:
    """Return the standard placeholder for a finding, such as ``[EMAIL]``."""
    return F.format_string("[%s]", F.upper(span["kind"]))


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement_fn(span)``. Spans must be sorted; overlaps are merged."""

    def rebuild_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(UTF32_BOM), segment), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]), replacement_fn(span)
            )
            return F.when(span["start"] >= max_ends[i], segment)

        tail = slice_text(max_ends[F.size(spans)], F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    # UTF-32 is fixed-width, so a substring can be extracted without scanning from the start.
    replaced_text = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            _running_max_end(spans),
            lambda max_ends: rebuild_text(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans before each span, followed by the overall maximum."""
    return running(F.array_prepend(spans["end"], 0), F.greatest)
