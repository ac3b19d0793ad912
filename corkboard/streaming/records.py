"""Parse streams into the cleaned, keyed records used by the streaming analytics jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.model import KEY, RecordKind
from corkboard.operators.cleaning import clean_values, get_source_fields
from corkboard.operators.decoding import decode_payloads
from corkboard.operators.relational import union_by_name
from corkboard.operators.repeats import deduplicate_by_key
from corkboard.sources.streams import Streams

# Default watermark delay (a job's ``disorder``): how far out of arrival order a stream's shards may be read.
# A source that is catching up on a backlog may need a much longer delay.
WATERMARK_DELAY = "10 minutes"


def parse_keyed_records(
    stream: DataFrame,
    kind: RecordKind,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse and clean records, dropping null keys but keeping duplicates.

    Only the key and the source fields needed for ``columns`` are parsed.
    """
    decoded = decode_payloads(
        stream, kind, [kind.key, *get_source_fields(columns)], passthrough_cols
    )
    return clean_values(decoded, kind, columns, passthrough_cols).filter(
        F.col(KEY).isNotNull()
    )


def with_watermarks(streams: Streams, delay: str) -> Streams:
    """Watermark each stream on ``arrived_at``. This precedes decoding, so malformed records also advance it."""
    return lambda kind: streams(kind).withWatermark("arrived_at", delay)


def parse_records_with_arrival(
    stream: DataFrame, kind: RecordKind, columns: Sequence[str]
) -> DataFrame:
    """Parse keyed records, retaining ``sequence_number`` and ``arrived_at``."""
    return parse_keyed_records(stream, kind, columns, ["sequence_number", "arrived_at"])


def first_record_per_key(
    stream: DataFrame, kind: RecordKind, columns: Sequence[str]
) -> DataFrame:
    """Return the first record for each key, dropping duplicates no matter how late they arrive."""
    return deduplicate_by_key(parse_keyed_records(stream, kind, columns))


def with_batch_time(records: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column required by :func:`first_seen_in_batch`.

    In a streaming query, ``current_timestamp`` returns the micro-batch timestamp.
    """
    return records.withColumn("batch_time", F.current_timestamp())


def first_seen_in_batch(condition: Column) -> Column:
    """Return an aggregate that checks whether all of a group's records matching ``condition`` are in this micro-batch.

    Spark logs each micro-batch's timestamp and reuses it on retry, so this is true in exactly one batch.
    """
    batch_time = F.when(condition, F.col("batch_time"))
    return (F.min(batch_time) == F.current_timestamp()) & (
        F.max(batch_time) == F.current_timestamp()
    )


def completed_posts(
    streams: Streams, columns_by_kind: Mapping[RecordKind, Sequence[str]]
) -> DataFrame:
    """Emit each post once, as soon as it has a record of every kind in ``columns_by_kind``, with no time limit.

    This is a join written as an aggregation, so it must run in update mode. Unlike a stream-stream
    join, it pre-aggregates duplicates before its only shuffle and keeps a single state row per key.
    """
    records = union_by_name(
        parse_keyed_records(streams(kind), kind, columns).select(
            KEY, F.struct(*columns).alias(kind.name)
        )
        for kind, columns in columns_by_kind.items()
    )
    kind_names = [kind.name for kind in columns_by_kind]
    has_new_kind = reduce(
        or_, [first_seen_in_batch(F.col(name).isNotNull()) for name in kind_names]
    ).alias("has_news")
    merged = (
        with_batch_time(records)
        .groupBy(KEY)
        .agg(has_new_kind, *[F.min(name).alias(name) for name in kind_names])
    )
    return (
        merged.dropna()
        .filter("has_news")
        .select(KEY, *[f"{name}.*" for name in kind_names])
    )
