"""Column expressions for arrays of half-open spans (`start`, `end`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.arrays import bind

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct with bigint `start` and `end` fields."""
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs wherever a start is greater than the previous end.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    endpoints = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind(endpoints, merge_sorted)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
