"""Monitor the three streams for volume, malformed payloads and late-arriving posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import HOUR_MICROS, parse_time, utc_hour
from corkboard.model import GEO, KINDS, RecordKind
from corkboard.operators.decoding import parse_payloads
from corkboard.operators.relational import union_by_name
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.streams import Streams
from corkboard.streaming.answers import merge_by_sum
from corkboard.streaming.job import StreamJob
from corkboard.streaming.sinks import JobOutput, upsert_batch, foreach_batch_job

ERROR_TYPES = ("not_json", "no_key")


def _validate_records(stream: DataFrame, kind: RecordKind) -> DataFrame:
    """Return one validation result per record, retaining the payload only for invalid records."""
    record = F.col("record")
    error_type = F.when(record.isNull(), "not_json").when(
        record[kind.key].isNull(), "no_key"
    )
    fields, is_late = [kind.key], F.lit(False)
    if kind == GEO:
        fields.append(GEO.time_field)
        is_late = (
            F.unix_micros("arrived_at")
            - F.unix_micros(parse_time(record[GEO.time_field]))
            > HOUR_MICROS
        )
    return parse_payloads(stream, kind, fields).select(
        F.lit(kind.name).alias("stream_name"),
        "sequence_number",
        "arrived_at",
        error_type.alias("fault"),
        F.when(error_type.isNotNull(), F.col("data")).alias("data"),
        F.coalesce(F.octet_length("data"), F.lit(0)).alias("payload_bytes"),
        (error_type.isNull() & is_late).alias("late"),
    )


def get_quarantine_table(output: JobOutput) -> AppendOnlyTable:
    """Return the table of invalid records, with their original payloads and the error type in ``fault``."""
    return output.batch_log("quarantine")


def feed_health_job(streams: Streams, output: JobOutput) -> StreamJob:
    """Maintain record, byte, error and late-post counts per stream and arrival hour; quarantine invalid records."""
    records = union_by_name(_validate_records(streams(kind), kind) for kind in KINDS)
    metrics_table = output.result_table()
    quarantine_table = get_quarantine_table(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.select(
            "stream_name",
            utc_hour(F.col("arrived_at")).alias("hour_start"),
            F.lit(1).alias("records"),
            "payload_bytes",
            *[
                F.col("fault").eqNullSafe(error_type).cast("int").alias(error_type)
                for error_type in ERROR_TYPES
            ],
            F.col("late").eqNullSafe(True).cast("int").alias("late_records"),
        )
        upsert_batch(
            metrics_table, batch_id, counts, merge_by_sum(["stream_name", "hour_start"])
        )
        quarantine_table.add(
            batch_id,
            batch_df.filter(F.col("fault").isNotNull()).drop("payload_bytes", "late"),
        )

    return foreach_batch_job(
        "feed_health", records, output, process_batch, metrics_table.read
    )
