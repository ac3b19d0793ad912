"""Reconcile the file and stream channels with the source database: find missing keys and value drift, and resend."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.feed.envelopes import publish_stream_envelopes, publish_topic_envelopes
from corkboard.model import DEFAULT_ACCOUNT, KEY, KINDS, PostTables, RecordKind
from corkboard.operators.cleaning import CLEAN_COLUMNS, clean_values
from corkboard.operators.decoding import cast_numeric_fields
from corkboard.operators.relational import flag_key_presence, union_by_name
from corkboard.session import run_in_parallel, materialize
from corkboard.sources.stored import StoredTable


def _union_keys(tables: PostTables) -> DataFrame:
    return union_by_name(
        table.withColumnRenamed(kind.key, KEY).select(
            F.lit(kind.name).alias("topic"), KEY
        )
        for kind, table in tables.items()
    )


def audit_deliveries(
    database: PostTables,
    files: PostTables,
    streams: PostTables,
    gaps_table: StoredTable,
) -> DataFrame:
    """Count each topic's keys by their presence in the database, the topic files and the streams.

    The inputs may be raw or cleaned. Database keys missing from a delivery channel (the ``road``
    column) are written to ``gaps_table`` for :func:`resend_missing`.
    """
    keys_by_flag = {
        "in_source": _union_keys(database),
        "in_files": _union_keys(files),
        "in_stream": _union_keys(streams),
    }
    presence_df = materialize(flag_key_presence(keys_by_flag, ["topic", KEY]))
    missing_channels = F.array(
        F.when(~F.col("in_files"), "files"), F.when(~F.col("in_stream"), "stream")
    )
    missing_df = presence_df.filter("in_source").select(
        F.explode(missing_channels).alias("road"), "topic", KEY
    )
    gaps_table.replace(
        missing_df.filter(F.col("road").isNotNull()), partition_by=["road", "topic"]
    )
    return presence_df.groupBy("topic", *keys_by_flag).agg(
        F.count("*").alias("key_count"),
        F.min(KEY).alias("min_ind"),
        F.max(KEY).alias("max_ind"),
    )


def resend_missing(
    database: PostTables,
    gaps_df: DataFrame,
    outbox_root: str,
    account: str = DEFAULT_ACCOUNT,
) -> DataFrame:
    """Write the database rows missing from each channel to ``<outbox_root>/<channel>`` as gateway envelopes."""
    publishers = {"files": publish_topic_envelopes, "stream": publish_stream_envelopes}

    def get_missing_rows(channel: str, kind: RecordKind) -> DataFrame:
        missing_keys_df = gaps_df.filter(
            (F.col("road") == channel) & (F.col("topic") == kind.name)
        )
        return database.of(kind).join(
            missing_keys_df.select(F.col(KEY).alias(kind.key)), kind.key, "left_semi"
        )

    def resend(channel: str) -> DataFrame:
        missing_rows = PostTables.build(lambda kind: get_missing_rows(channel, kind))
        sent_df = publishers[channel](
            missing_rows,
            StoredTable(gaps_df.sparkSession, f"{outbox_root}/{channel}"),
            account,
        )
        renamed_df = sent_df.withColumnsRenamed(
            {"topic": "destination", "stream_name": "destination"}
        )
        return renamed_df.select(
            F.lit(channel).alias("road"), "destination", KEY, "payload"
        )

    return union_by_name(run_in_parallel(gaps_df.sparkSession, resend, publishers))


def _hash_column(name: str) -> Column:
    # xxhash64 skips nulls, so hash each coordinate first to preserve the position of a null element.
    value = (
        F.transform(name, lambda coordinate: F.xxhash64(coordinate))
        if name == "coordinates"
        else F.col(name)
    )
    return F.xxhash64(value).alias(name)


def _hash_cleaned_columns(raw_df: DataFrame, kind: RecordKind) -> DataFrame:
    """Return each record's key and a 64-bit hash of each cleaned column, to avoid shuffling strings."""
    cleaned_df = clean_values(cast_numeric_fields(raw_df, kind), kind).dropna(
        subset=[KEY]
    )
    return cleaned_df.select(KEY, *map(_hash_column, CLEAN_COLUMNS[kind]))


def _topic_value_drift(
    kind: RecordKind, source_df: DataFrame, channels: Mapping[str, PostTables]
) -> DataFrame:
    columns = CLEAN_COLUMNS[kind]
    delivered_hashes_df = union_by_name(
        _hash_cleaned_columns(tables.of(kind), kind).withColumn("road", F.lit(channel))
        for channel, tables in channels.items()
    )
    source_hashes_df = _hash_cleaned_columns(source_df, kind).select(
        KEY, F.struct(*columns).alias("original")
    )
    # A key may be delivered many times. If any copy differs from the source, so does the min or max hash.
    hash_bounds_df = delivered_hashes_df.groupBy(KEY, "road").agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in columns]
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) != F.array_repeat(F.col("original")[name], 2)).alias(
                "differs"
            ),
        )
        for name in columns
    ]
    return (
        hash_bounds_df.join(source_hashes_df, KEY)
        .select(KEY, "road", F.inline(F.array(*comparisons)))
        .groupBy("road", F.lit(kind.name).alias("topic"), "column_name")
        .agg(
            F.count("*").alias("compared_keys"),
            F.count_if("differs").alias("differing_keys"),
            F.min(F.when(F.col("differs"), F.col(KEY))).alias("example_ind"),
        )
    )


def compute_value_drift(
    database: PostTables, channels: Mapping[str, PostTables]
) -> DataFrame:
    """Count the keys ever delivered with a value that differs from the database, per channel and cleaned column."""
    return union_by_name(
        _topic_value_drift(kind, database.of(kind), channels) for kind in KINDS
    )
