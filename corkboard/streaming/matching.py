"""Match each post record with geo and user records that arrive within an hour of it.

A plain interval join would pair every duplicate of a post with every duplicate of its enrichment (geo
and user) records, which is quadratic for a frequently re-sent key. Instead, posts are grouped into cohorts
of one or two clock hours, and enrichment records are pre-aggregated per key and cohort to two candidates
of each kind: the last one up to the end of the cohort's first hour, and the first one after it. That
boundary is within an hour of every post in the cohort, so if any record matches, one of the two candidates
does. Each post record therefore joins exactly one summary row, and the result is still exact.

Summaries and post records are buffered in one aggregation and emitted in the same micro-batch, where
they are joined. Each stream is therefore read and parsed once, and there is no join state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import HOUR_MICROS
from corkboard.model import GEO, KEY, KINDS, PIN, USER, RecordKind
from corkboard.operators.cleaning import CLEAN_COLUMNS
from corkboard.operators.relational import union_by_name
from corkboard.operators.repeats import deduplicate_by_key
from corkboard.operators.skew import join_spread
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.streams import Streams
from corkboard.streaming.job import StreamJob
from corkboard.streaming.records import (
    WATERMARK_DELAY,
    parse_records_with_arrival,
    with_watermarks,
)
from corkboard.streaming.sinks import JobOutput, partition_append_job

ENRICHMENT_KINDS = (GEO, USER)

ASSEMBLED_COLUMNS = {
    PIN: ("poster_name", "category", "follower_count"),
    GEO: CLEAN_COLUMNS[GEO],
    USER: CLEAN_COLUMNS[USER],
}

Columns = Mapping[RecordKind, Sequence[str]]
CohortHours = Literal[1, 2]


def _read_arrivals(streams: Streams, kind: RecordKind, columns: Columns) -> DataFrame:
    """Read a stream and pack each record into a struct that is named after its kind and sorts by arrival time."""
    value_cols = columns.get(kind, ())
    record = F.struct(
        F.unix_micros("arrived_at").alias("micros"), "sequence_number", *value_cols
    )
    return parse_records_with_arrival(streams(kind), kind, value_cols).select(
        KEY, "arrived_at", record.alias(kind.name)
    )


def _assign_windows(arrivals: DataFrame, cohort_hours: CohortHours) -> DataFrame:
    """Assign each record to its sliding windows (``span``), with its zero-based ``hour`` offset in each.

    A window covers one cohort plus an hour on either side.
    """
    windowed = arrivals.withColumn(
        "span",
        F.window("arrived_at", f"{cohort_hours + 2} hours", f"{cohort_hours} hours"),
    )
    hour_offset = F.floor(
        (F.unix_micros("arrived_at") - F.unix_micros("span.start")) / HOUR_MICROS
    )
    return windowed.withColumn("hour", hour_offset).drop("arrived_at")


def _null_unless_within_hour(record_col: str) -> Column:
    return F.when(
        F.abs(F.col(f"{record_col}.micros") - F.col("pin.micros")) <= HOUR_MICROS,
        F.col(record_col),
    )


def _aggregate_cohorts(
    streams: Streams, columns: Columns, cohort_hours: CohortHours
) -> DataFrame:
    """Aggregate each key and ``span`` into one row per ``pin`` record in the cohort and one enrichment summary row.

    Rows are emitted and their state is evicted once the watermark passes the hour after the cohort.
    One-hour cohorts have lower latency; two-hour cohorts need a third fewer summaries.
    """
    posts, *enrichments = (
        _assign_windows(_read_arrivals(streams, kind, columns), cohort_hours)
        for kind in KINDS
    )
    agg_exprs = []
    for kind in ENRICHMENT_KINDS:
        agg_exprs.append(
            F.max(F.when(F.col("hour") <= 1, F.col(kind.name))).alias(
                f"last_{kind.name}"
            )
        )
        agg_exprs.append(
            F.min(F.when(F.col("hour") > 1, F.col(kind.name))).alias(
                f"next_{kind.name}"
            )
        )
    records = union_by_name(
        [*enrichments, posts.filter(F.col("hour").between(1, cohort_hours))]
    )
    return records.groupBy(KEY, "span", PIN.name).agg(*agg_exprs)


def _match_cohort_records(cohorts: DataFrame) -> DataFrame:
    """Join each ``pin`` record in finalised cohorts to a ``geo`` and a ``user`` record within an hour, or null."""
    agg_exprs = [
        F.max(name).alias(name)
        for name in cohorts.columns
        if name.startswith(("last_", "next_"))
    ]
    summaries = (
        cohorts.groupBy(KEY, "span")
        .agg(F.count(PIN.name).alias("posts"), *agg_exprs)
        .filter(F.col("posts") > 0)
    )
    posts = cohorts.select(KEY, "span", PIN.name).dropna()
    match_cols = [
        F.coalesce(
            _null_unless_within_hour(f"last_{kind.name}"),
            _null_unless_within_hour(f"next_{kind.name}"),
        ).alias(kind.name)
        for kind in ENRICHMENT_KINDS
    ]
    joined = join_spread(
        posts, summaries, [KEY, "span"], F.col("posts"), "pin.sequence_number"
    )
    return joined.select(KEY, PIN.name, *match_cols)


def _match_within_minute(streams: Streams, columns: Columns) -> DataFrame:
    """Return the earliest record of each kind per key and one-minute tumbling window.

    Matches need no further time range check and are emitted once the watermark passes the window.
    """
    arrivals = union_by_name(_read_arrivals(streams, kind, columns) for kind in KINDS)
    agg_exprs = [F.min(kind.name).alias(kind.name) for kind in KINDS]
    return (
        arrivals.groupBy(KEY, F.window("arrived_at", "1 minute"))
        .agg(*agg_exprs)
        .drop("window")
    )


def assembly_job(
    streams: Streams,
    output: JobOutput,
    prompt: bool = True,
    disorder: str = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that appends each post once if its geo and user records arrive within an hour of a post record.

    Most posts' records arrive within seconds. With ``prompt``, these are emitted before their cohort
    closes, at the cost of reading the streams a second time. The final table is the same either way.
    """
    streams = with_watermarks(streams, disorder)
    aggregated = _aggregate_cohorts(streams, ASSEMBLED_COLUMNS, cohort_hours=2)
    if prompt:
        aggregated = union_by_name(
            [aggregated, _match_within_minute(streams, ASSEMBLED_COLUMNS)]
        )
    value_cols = [
        f"{kind.name}.{name}"
        for kind, names in ASSEMBLED_COLUMNS.items()
        for name in names
    ]

    def process_batch(
        table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        matched = _match_cohort_records(batch_df)
        if prompt:
            matched = matched.union(batch_df.select(matched.columns))
        table.add(
            batch_id,
            table.without_stored_keys(
                deduplicate_by_key(matched.dropna().select(KEY, *value_cols))
            ),
        )

    return partition_append_job(
        "assembled_posts", aggregated, output, process_batch, keyed=True
    )


def incomplete_posts_job(
    streams: Streams, output: JobOutput, disorder: str = WATERMARK_DELAY
) -> StreamJob:
    """Build a job that appends an alert for each post record missing a geo or user record within an hour of it."""

    def process_batch(
        table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        match_status = _match_cohort_records(batch_df).select(
            "pin.sequence_number",
            KEY,
            F.timestamp_micros("pin.micros").alias("arrived_at"),
            *[
                F.col(kind.name).isNull().alias(f"missing_{kind.name}")
                for kind in ENRICHMENT_KINDS
            ],
        )
        table.add(
            batch_id, match_status.filter(F.col("missing_geo") | F.col("missing_user"))
        )

    aggregated = _aggregate_cohorts(
        with_watermarks(streams, disorder), {}, cohort_hours=1
    )
    return partition_append_job(
        "incomplete_posts", aggregated, output, process_batch, keyed=False
    )
