"""JSON request envelopes for the topic and stream gateways."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.json_text import to_json_line
from corkboard.model import DEFAULT_ACCOUNT, KEY, PostTables, RecordKind
from corkboard.operators.decoding import to_raw_records
from corkboard.operators.relational import union_by_name
from corkboard.sources.stored import StoredTable

PARTITION_KEY = "partition-1"


def topic_envelope(record: Column) -> Column:
    """Serialize a record as ``{"records": [{"value": RECORD}]}``."""
    return to_json_line(
        F.struct(F.array(F.struct(record.alias("value"))).alias("records"))
    )


def stream_envelope(record: Column, stream_name: Column) -> Column:
    """Serialize a record as ``{"StreamName": NAME, "Data": RECORD, "PartitionKey": "partition-1"}``."""
    partition_key = F.lit(PARTITION_KEY).alias("PartitionKey")
    return to_json_line(
        F.struct(stream_name.alias("StreamName"), record.alias("Data"), partition_key)
    )


def _publish(
    rows: PostTables,
    outbox: StoredTable,
    destination_col: str,
    get_destination: Callable[[RecordKind], str],
    payload: Column,
) -> DataFrame:
    record_tables = (
        to_raw_records(table, kind).select(
            F.lit(get_destination(kind)).alias(destination_col),
            F.col(kind.key).alias(KEY),
            F.struct("*").alias("record"),
            (
                F.col(kind.time_field)
                if kind.time_field
                else F.lit(None).cast("string")
            ).alias("time_text"),
        )
        for kind, table in rows.items()
    )
    messages = union_by_name(
        table.select(destination_col, KEY, payload.alias("payload"), "time_text")
        for table in record_tables
    )
    return outbox.replace(messages, partition_by=[destination_col])


def publish_topic_envelopes(
    rows: PostTables, outbox: StoredTable, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Wrap database rows for the topic gateway and write them to ``outbox``, partitioned by ``topic``."""
    return _publish(
        rows,
        outbox,
        "topic",
        lambda kind: kind.topic(account),
        topic_envelope(F.col("record")),
    )


def publish_stream_envelopes(
    rows: PostTables, outbox: StoredTable, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Wrap database rows for the stream gateway and write them to ``outbox``, partitioned by ``stream_name``."""
    payload = stream_envelope(F.col("record"), F.col("stream_name"))
    return _publish(
        rows, outbox, "stream_name", lambda kind: kind.stream_name(account), payload
    )
