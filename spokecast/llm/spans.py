"""Document spans: zero-based, half-open ranges of bytes or words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def collect_span_bounds() -> list[Column]:
    """Return aggregates that collect `start` and `end` into sorted arrays for `merged_spans`."""
    return [
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    ]


def merged_spans() -> Column:
    """Merge overlapping or adjacent spans from `collect_span_bounds` into a sorted array.

    Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    """
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(merged_starts, merged_ends, span)


def spans_or_empty(spans: str) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: str) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]
    )
