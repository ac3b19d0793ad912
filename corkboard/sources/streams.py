"""Streaming sources for the three record kinds, read from the earliest record.

Streaming jobs take a ``Streams``: a callable that maps a record kind to a streaming DataFrame with
``sequence_number`` (unique within the stream), ``arrived_at`` and the binary payload in ``data``.
Kafka and Kinesis require their Spark connectors on the classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.json_text import to_json_line
from corkboard.model import DEFAULT_ACCOUNT, STREAM_RECORD_SCHEMA, RecordKind
from corkboard.operators.decoding import to_raw_records

Streams = Callable[[RecordKind], DataFrame]

_KAFKA_PARTITION_BITS = 16


def to_messages(df: DataFrame, kind: RecordKind) -> DataFrame:
    """Serialize database rows to a binary ``key`` and JSON ``value``. The post key distributes them across shards."""
    return to_raw_records(df, kind).select(
        F.col(kind.key).cast("string").cast("binary").alias("key"),
        to_json_line(F.struct("*")).cast("binary").alias("value"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka columns to the stream record schema. Offsets are only unique within a partition."""
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "sequence_number"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("data"),
    )


def from_kinesis(records: DataFrame) -> DataFrame:
    """Map Kinesis columns to the stream record schema. Sequence numbers exceed 64 bits, so they are hashed."""
    return records.select(
        F.xxhash64("shardId", "sequenceNumber").alias("sequence_number"),
        F.col("approximateArrivalTimestamp").alias("arrived_at"),
        "data",
    )


@dataclass(frozen=True)
class FolderStreams:
    """Streams backed by Parquet files, read recursively from ``<root>/<stream name>/``."""

    spark: SparkSession
    root: str
    account: str = DEFAULT_ACCOUNT
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self, kind: RecordKind) -> str:
        return f"{self.root}/{kind.stream_name(self.account)}"

    def __call__(self, kind: RecordKind) -> DataFrame:
        reader = self.spark.readStream.schema(STREAM_RECORD_SCHEMA).options(
            recursiveFileLookup="true", **self.options
        )
        return reader.parquet(self.folder(kind))

    def publish(self, kind: RecordKind, df: DataFrame) -> None:
        """Publish database rows to a stream, using the current timestamp as their arrival time."""
        records = to_messages(df, kind).select(
            F.xxhash64(F.lit(uuid.uuid4().hex), F.monotonically_increasing_id()).alias(
                "sequence_number"
            ),
            F.current_timestamp().alias("arrived_at"),
            F.col("value").alias("data"),
        )
        records.write.parquet(self.folder(kind), "append")


@dataclass(frozen=True)
class KafkaStreams:
    """Streams backed by Kafka topics of the same name."""

    spark: SparkSession
    servers: str
    account: str = DEFAULT_ACCOUNT
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, kind: RecordKind) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.options(
            subscribe=kind.stream_name(self.account), startingOffsets="earliest"
        )
        return from_kafka(reader.load(**self.options))

    def publish(self, kind: RecordKind, df: DataFrame) -> None:
        """Publish database rows to a stream. Task retries may produce duplicates, which consumers tolerate."""
        writer = (
            to_messages(df, kind)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )
        writer.save(topic=kind.stream_name(self.account), **self.options)


@dataclass(frozen=True)
class KinesisStreams:
    """Kinesis data streams. Credentials come from the cluster's role, or from ``options``."""

    spark: SparkSession
    region: str
    account: str = DEFAULT_ACCOUNT
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, kind: RecordKind) -> DataFrame:
        reader = self.spark.readStream.format("kinesis")
        reader = reader.options(
            streamName=kind.stream_name(self.account), initialPosition="earliest"
        )
        return from_kinesis(reader.load(region=self.region, **self.options))


CONNECTORS = {"folder": FolderStreams, "kafka": KafkaStreams, "kinesis": KinesisStreams}
