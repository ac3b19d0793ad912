"""Posting sessions: a poster's records grouped by a 30-minute inactivity gap."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.times import period_number
from corkboard.model import KEY, PIN
from corkboard.operators.relational import collect_scalar, union_by_name
from corkboard.operators.skew import join_spread
from corkboard.plans.dimensions import has_poster
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.streams import Streams
from corkboard.streaming.job import StreamJob
from corkboard.streaming.records import (
    WATERMARK_DELAY,
    parse_records_with_arrival,
    with_watermarks,
)
from corkboard.streaming.sinks import JobOutput, partition_append_job, overwrite_batch

SESSION_GAP_SECONDS = 30 * 60

_SESSION_COLUMNS = ["poster_name", "session_start", "session_end", "records"]


def _session_bounds(window: Column) -> list[Column]:
    """Return a session's first and last arrival times. Spark's session window ends one gap after the last arrival."""
    last_arrival = F.timestamp_micros(
        F.unix_micros(window["end"]) - SESSION_GAP_SECONDS * 1_000_000
    )
    return [window["start"].alias("session_start"), last_arrival.alias("session_end")]


def _time_bucket(timestamp: Column) -> Column:
    return period_number(timestamp, SESSION_GAP_SECONDS)


def _with_post_counts(sessions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add each closed session's distinct key count, computed from the arrival log.

    Time buckets are as wide as the session gap, so all of a poster's records in one bucket belong to
    the same session. This lets records be matched to sessions with an equi-join. Single-record
    sessions always have one post and skip the join.
    """
    is_single_record = F.col("records") == 1
    first_bucket = _time_bucket(F.col("session_start"))
    last_bucket = _time_bucket(F.col("session_end"))
    session_buckets = sessions.filter(~is_single_record).withColumn(
        "slot", F.explode(F.sequence(first_bucket, last_bucket))
    )
    arrival_buckets = arrivals.select(
        "poster_name", KEY, _time_bucket(F.timestamp_micros("micros")).alias("slot")
    )
    joined = join_spread(
        arrival_buckets,
        session_buckets,
        ["poster_name", "slot"],
        F.col("records") / (last_bucket - first_bucket + 1),
        KEY,
    )
    # A key is logged at most once per bucket, so count_distinct's partial aggregation would bloat the join tasks for little gain.
    row_num = F.row_number().over(
        Window.partitionBy("poster_name", "session_start", KEY).orderBy("slot")
    )
    post_counts = (
        joined.withColumn("is_first", row_num == 1)
        .groupBy(*_SESSION_COLUMNS)
        .agg(F.count_if("is_first").alias("posts"))
    )
    return post_counts.unionByName(
        sessions.filter(is_single_record).withColumn("posts", F.col("records"))
    )


def _filter_open_session_arrivals(
    arrivals: DataFrame, closed_sessions: DataFrame
) -> DataFrame:
    """Return the arrivals later than their poster's last closed session, if there is one."""
    by_poster = union_by_name([arrivals, closed_sessions]).groupBy("poster_name")
    poster_stats = by_poster.agg(
        F.max("session_end").alias("end"), F.count("*").alias("load")
    )
    joined = join_spread(
        arrivals, poster_stats, ["poster_name"], F.col("load"), "micros"
    )
    return joined.filter(
        F.col("end").isNull() | (F.col("micros") > F.unix_micros("end"))
    ).select(arrivals.columns)


def sessions_job(
    streams: Streams, output: JobOutput, disorder: str = WATERMARK_DELAY
) -> StreamJob:
    """Build a job that appends each session once it closes, with its record and distinct post counts.

    A busy poster's session may never close, so its keys cannot be stored in a single state row. Instead, each
    record also counts towards a per-key session, which closes no later than the poster's session.
    Those keys are buffered in the narrow table ``<folder>/arrivals``. The stream is read once for both levels.

    The sessions closed by a micro-batch are written to ``<folder>/ended`` and joined from there. When a plan
    references a cached micro-batch more than once, Spark misses the cache and repeats the state update each time.
    """
    records = parse_records_with_arrival(
        with_watermarks(streams, disorder)(PIN), PIN, ["poster_name"]
    ).filter(has_poster())
    exploded = records.withColumn(KEY, F.explode(F.array(F.col(KEY), F.lit(None))))
    session_window = F.session_window("arrived_at", f"{SESSION_GAP_SECONDS} seconds")
    record_counts = exploded.groupBy("poster_name", KEY, session_window).agg(
        F.count("*").alias("records")
    )
    sessions = record_counts.select(
        "poster_name", KEY, *_session_bounds(F.col("session_window")), "records"
    )
    arrival_log = output.working_table("arrivals")
    # Always use Parquet, as a text format may truncate the session bounds to milliseconds.
    staging_table = replace(output, table_format="parquet").working_table("ended")

    def process_batch(
        table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        overwrite_batch(staging_table, batch_id, lambda: batch_df)
        closed_sessions = staging_table.read()
        poster_sessions = closed_sessions.filter(F.col(KEY).isNull()).select(
            *_SESSION_COLUMNS
        )
        new_arrivals = closed_sessions.dropna(subset=[KEY]).select(
            "poster_name", KEY, F.unix_micros("session_start").alias("micros")
        )
        arrivals = (
            new_arrivals.unionByName(arrival_log.read())
            if arrival_log.exists()
            else new_arrivals
        )
        table.add(batch_id, _with_post_counts(poster_sessions, arrivals))
        overwrite_batch(
            arrival_log,
            batch_id,
            lambda: _filter_open_session_arrivals(arrivals, poster_sessions),
        )

    return partition_append_job(
        "posting_sessions", sessions, output, process_batch, keyed=False
    )


def open_sessions(output: JobOutput, as_of: datetime | None = None) -> DataFrame:
    """Return the sessions whose last record arrived at most 30 minutes before ``as_of``.

    Sessions are read from the session job's state store, which lags by the watermark delay and so includes some
    expired sessions. ``as_of`` defaults to the latest arrival in the state store and should not be earlier than that.
    """
    state = (
        output.spark.read.load(output.checkpoint, "statestore")
        .select("value.*")
        .filter(F.col(KEY).isNull())
    )
    sessions = state.select(
        "poster_name",
        *_session_bounds(F.col("session_window")),
        F.col("count").alias("records"),
    )
    as_of_micros = (
        F.unix_micros(F.lit(as_of))
        if as_of
        else F.lit(collect_scalar(sessions, F.unix_micros(F.max("session_end"))))
    )
    return sessions.filter(
        as_of_micros - F.unix_micros("session_end") <= SESSION_GAP_SECONDS * 1_000_000
    )
