"""Column expressions that split text on regex matches and track the match offsets."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def split_with_matches(text: Column, pattern: Column) -> Column:
    """Return each leftmost, non-overlapping ``match`` with the ``gap`` of text preceding it.

    The remaining text is returned as a final gap with a null match. The pattern must not match
    the empty string.
    """

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(array(text))
        return zip_with(
            gaps, matches, lambda gap, match: named_struct(gap=gap, match=match)
        )

    return let(regexp_extract_all(text, pattern, 0), with_gaps)


def find_all(text: Column, pattern: str) -> Column:
    """Return each ``match`` with its ``end`` offset, in code points from the start of the text."""

    def with_end_offsets(segments: Column) -> Column:
        ends = prefix_scan(
            transform(segments, lambda seg: length(concat(seg.gap, seg.match)))
        )
        return zip_with(
            segments, ends, lambda seg, end: named_struct(match=seg.match, end=end)
        )

    segments = split_with_matches(text, lit(pattern))
    return let(F.filter(segments, lambda seg: seg.match.isNotNull()), with_end_offsets)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, by default a cumulative sum.

    Doubling the stride takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals, lambda total, i: combine(total, zeroifnull(get(totals, i - stride)))
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(steps, initial, scan_step)

    return let(numbers, scan)


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
