"""Profile arrival delays in recorded streams to size the streaming jobs' state retention.

The streaming jobs bound their state with three time thresholds. This report shows the fraction of keys
that each candidate threshold would cover:

``posting_lag``
    Time from post creation to the arrival of its location record. Determines how long a post counts as live.
    A key whose records all arrive before their posting time is bucketed under -1 and is never covered.
``assembly_wait``
    Largest absolute time difference between a post record and its location and user records. Determines the join interval.
``resend_span``
    Time between the first and last arrival of a re-sent record. Determines how long deduplication state is retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.model import GEO, KEY, KINDS, PostTables, RecordKind
from corkboard.operators.relational import union_by_name
from corkboard.streaming.records import parse_keyed_records

SPAN_MINUTES = (1, 10, 30, 60, 120, 360, 1440)
TOO_EARLY_SPAN = -1

_MICROS_PER_MINUTE = 60_000_000


def _extract_arrivals(recording: DataFrame, kind: RecordKind) -> DataFrame:
    """Return each record's key, its arrival time in a column named after its kind and, for locations, its lag."""
    arrival_micros = F.unix_micros("arrived_at")
    if kind != GEO:
        return parse_keyed_records(recording, kind, [], ["arrived_at"]).select(
            KEY, arrival_micros.alias(kind.name)
        )
    records = parse_keyed_records(recording, kind, ["timestamp"], ["arrived_at"])
    return records.select(
        KEY,
        arrival_micros.alias(kind.name),
        (arrival_micros - F.unix_micros("timestamp")).alias("lag"),
    )


def compute_wait_profile(recordings: PostTables) -> DataFrame:
    """Return the key count and cumulative coverage per ``measure`` and delay bucket. Null is the overflow bucket."""
    pin_arrival, *other_arrivals = [F.min(kind.name) for kind in KINDS]
    is_complete = F.least(*[F.count(kind.name) for kind in KINDS]) > 0
    resend_spans = [
        F.when(F.count(kind.name) > 1, F.max(kind.name) - F.min(kind.name))
        for kind in KINDS
    ]
    measures = {
        "posting_lag": F.coalesce(
            F.min(F.when(F.col("lag") >= 0, F.col("lag"))), F.min("lag")
        ),
        "assembly_wait": F.when(
            is_complete,
            F.greatest(*[F.abs(arrival - pin_arrival) for arrival in other_arrivals]),
        ),
        "resend_span": F.greatest(*resend_spans),
    }
    arrivals = union_by_name(
        _extract_arrivals(recording, kind) for kind, recording in recordings.items()
    )
    per_key = arrivals.groupBy(KEY).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    delays = per_key.unpivot([], list(measures), "measure", "micros").dropna()

    bucket = F.coalesce(
        *[
            F.when(F.col("micros") <= minutes * _MICROS_PER_MINUTE, minutes)
            for minutes in SPAN_MINUTES
        ]
    )
    bucket = F.when(F.col("micros") < 0, TOO_EARLY_SPAN).otherwise(bucket)
    counts = delays.groupBy("measure", bucket.alias("within_minutes")).agg(
        F.count("*").alias("key_count")
    )
    measure_window = Window.partitionBy("measure")
    eligible_count = F.when(F.col("within_minutes") == TOO_EARLY_SPAN, 0).otherwise(
        F.col("key_count")
    )
    cumulative_count = F.sum(eligible_count).over(
        measure_window.orderBy(F.asc_nulls_last("within_minutes"))
    )
    return counts.withColumn(
        "covered_share", cumulative_count / F.sum("key_count").over(measure_window)
    )
