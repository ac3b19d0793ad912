"""Queries that run the feed jobs on the database snapshot in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.feed import backfill, envelopes, reconcile, sampling
from corkboard.feed.extract import HIGH_WATER_MARK, IncrementalExtract
from corkboard.jobs.batch import union_topics
from corkboard.model import KEY, PIN, PostTables
from corkboard.operators.joining import join_records
from corkboard.session import new_run_folder
from corkboard.sources.dataset import Dataset
from corkboard.sources.stored import StoredTable
from corkboard.sources.streams import FolderStreams
from corkboard.sources.topics import TopicFolders
from corkboard.streaming.ingest import read_ingested_tables, start_ingest
from corkboard.streaming.job import estimate_state_partitions, stream_session
from corkboard.streaming.sinks import CatalogTables


def source_page_at_offset(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return a page of posts starting at the midpoint of the source table."""
    read_source = Dataset(spark, data_dir).source
    page = sampling.read_page(
        read_source, PIN, read_source(PIN).count() // 2, limit
    ).withColumnRenamed(PIN.key, KEY)
    return page.select(
        "row_offset",
        KEY,
        "unique_id",
        "title",
        "follower_count",
        "poster_name",
        "category",
    )


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many posts as the database has, replay them into topics, and return the sample."""
    database = Dataset(spark, data_dir).database()
    sample = sampling.replay_sample(
        database, [TopicFolders(spark, new_run_folder(spark, "sample"))]
    )
    enriched = join_records(
        [
            sample,
            database.pin.withColumnRenamed(PIN.key, KEY),
            database.geo,
            database.user,
        ],
        "left",
    )
    return enriched.select(
        "draw_no", "row_offset", KEY, "poster_name", "category", "country", "age"
    )


def sample_stream_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a random sample of the database to the three streams, and return the ingested records."""
    data = Dataset(spark, data_dir)
    folder = new_run_folder(spark, "stream-sample")
    session = stream_session(
        spark, estimate_state_partitions(spark, data.size("source_pin"))
    )
    streams = FolderStreams(session, f"{folder}/streams")
    sampling.replay_sample(data.database(), [streams])
    with CatalogTables.private(spark, folder) as tables:
        start_ingest(streams, tables, until_consumed=True).await_termination()
        return union_topics(read_ingested_tables(tables))


def publish_batch_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a topic gateway request for every database row."""
    outbox = StoredTable(spark, new_run_folder(spark, "topic-outbox"))
    return envelopes.publish_topic_envelopes(
        Dataset(spark, data_dir).database(), outbox
    )


def publish_stream_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stream gateway request for every database row."""
    outbox = StoredTable(spark, new_run_folder(spark, "stream-outbox"))
    return envelopes.publish_stream_envelopes(
        Dataset(spark, data_dir).database(), outbox
    )


def backfill_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole database into topic files, clean them, and return the records joined by key."""
    folder = new_run_folder(spark, "backfill")
    database = Dataset(spark, data_dir).database()
    topics = TopicFolders(spark, folder)
    pin, geo, user = backfill.backfill(database, topics, f"{folder}/cleaned")
    return pin.join(geo.join(user, KEY, "full"), KEY, "full")


def source_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posts whose keys exceed the maximum key in the topic history."""
    data = Dataset(spark, data_dir)
    extract = IncrementalExtract(spark, new_run_folder(spark, "extract"))
    extract.start_after(data.archive(PIN))
    posts = extract.run(data.database())
    return posts.select(
        KEY,
        HIGH_WATER_MARK,
        "poster_name",
        "category",
        "country",
        "timestamp",
        "age",
        "date_joined",
    )


def _audit_deliveries(data: Dataset, gaps: StoredTable) -> DataFrame:
    topic_keys = PostTables.build(lambda kind: data.landed(kind, [kind.key]))
    stream_keys = PostTables.build(lambda kind: data.streamed(kind, [kind.key]))
    return reconcile.audit_deliveries(data.database(), topic_keys, stream_keys, gaps)


def source_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which database records reached the topic files, the streams, both or neither."""
    return _audit_deliveries(
        Dataset(spark, data_dir),
        StoredTable(spark, new_run_folder(spark, "delivery-gaps")),
    )


def resend_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gateway request for every database record missing from the topic files or the streams."""
    data = Dataset(spark, data_dir)
    folder = new_run_folder(spark, "resend")
    gaps = StoredTable(spark, f"{folder}/gaps")
    _audit_deliveries(data, gaps)
    return reconcile.resend_missing(data.database(), gaps.read(), f"{folder}/outbox")


def source_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the keys whose values in the topic files or the streams differ from the database."""
    data = Dataset(spark, data_dir)
    tables_by_channel = {
        "files": PostTables.build(data.landed),
        "stream": PostTables.build(data.streamed),
    }
    return reconcile.compute_value_drift(data.database(), tables_by_channel)
