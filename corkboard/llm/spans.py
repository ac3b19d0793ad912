"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corkboard.llm.corpus import let


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them sorted by start."""

    def sort_bounds(span_array: Column) -> Column:
        return F.struct(
            F.sort_array(span_array["start"]).alias("starts"),
            F.sort_array(span_array["end"]).alias("ends"),
        )

    def build_merged_spans(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(let(spans, sort_bounds), build_merged_spans)


def slices_outside_spans(value: Column, merged_spans: Column) -> Column:
    """Return the slices of a string or binary ``value`` before, between and after spans from :func:`merge_spans`."""
    starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
    ends = F.concat(merged_spans["start"], F.array(F.length(value)))
    return F.zip_with(
        starts, ends, lambda start, end: F.substr(value, start + 1, end - start)
    )
