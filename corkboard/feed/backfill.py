"""Backfill the topics from the source database and verify completeness."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from corkboard.jobs.batch import clean_topics, read_cleaned
from corkboard.model import KEY, KINDS, ReconciliationError, PostTables, RecordKind
from corkboard.operators.decoding import decode_lines
from corkboard.session import run_in_parallel
from corkboard.sources.topics import TopicFolders


def publish_missing(database: PostTables, topics: TopicFolders) -> None:
    """Idempotently publish database rows whose keys are missing from the topics, leaving landed files intact."""

    def publish(kind: RecordKind) -> None:
        df = database.of(kind)
        if topics.exists(kind):
            landed_keys = decode_lines(topics.lines(kind), kind, [kind.key]).distinct()
            df = df.join(landed_keys, kind.key, "left_anti")
        topics.publish(kind, df)

    run_in_parallel(topics.spark, publish, KINDS)


def backfill(
    database: PostTables,
    topics: TopicFolders,
    output: str,
    table_format: str = "parquet",
) -> PostTables:
    """Publish all missing rows, clean the topics into ``output``, and reconcile row counts with the database."""
    publish_missing(database, topics)
    clean_topics(replace(topics, non_finite=True), output, table_format)
    cleaned = read_cleaned(topics.spark, output, table_format)

    def reconcile_counts(kind: RecordKind) -> None:
        source_keys = database.of(kind).select(F.col(kind.key).alias("sent"))
        joined = source_keys.join(
            cleaned.of(kind).select(KEY), F.col("sent") == F.col(KEY), "left"
        )
        source_count, matched_count = joined.agg(F.count("*"), F.count(KEY)).first()
        if matched_count != source_count:
            raise ReconciliationError(
                f"The database has {source_count} {kind.name} rows, but {matched_count} reached the cleaned table."
            )

    run_in_parallel(topics.spark, reconcile_counts, KINDS)
    return cleaned
