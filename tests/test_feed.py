"""Tests for the jobs that read from the source database."""

import json
import math
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corkboard.feed import backfill, envelopes, queries, sampling, sql
from corkboard.feed.extract import IncrementalExtract
from corkboard.model import KINDS, PIN, ReconciliationError, PostTables
from corkboard.operators.cleaning import clean_all
from corkboard.sources.stored import StoredTable
from corkboard.sources.topics import TopicFolders
from tests.support import assert_matches_sql, column, rows

NON_FINITE_JSON_VALUES = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}


def expected_json_rows(data_dir, kind):
    """Return the expected parsed JSON for each row of a source table, indexed by key."""

    def to_json_value(value):
        if isinstance(value, float):
            return NON_FINITE_JSON_VALUES.get(str(value), value)
        return value.isoformat() if isinstance(value, datetime) else value

    records = pq.read_table(f"{data_dir}/source_{kind.name}.parquet").to_pylist()
    return {
        row[kind.key]: {name: to_json_value(value) for name, value in row.items()}
        for row in records
    }


def expected_requests(data_dir):
    """Return the expected payload and event time by (destination, key) for the batch and stream gateways."""
    requests = {}
    for kind in KINDS:
        stream = f"streaming-acct01-{kind.name}"
        for key, row in expected_json_rows(data_dir, kind).items():
            event_time = row.get(kind.time_field)
            requests[f"acct01.{kind.name}", key] = {
                "records": [{"value": row}]
            }, event_time
            requests[stream, key] = {
                "StreamName": stream,
                "Data": row,
                "PartitionKey": "partition-1",
            }, event_time
    return requests


def test_every_row_has_batch_and_stream_envelopes(spark, data_dir):
    sent_df = queries.publish_batch_envelopes(spark, data_dir).union(
        queries.publish_stream_envelopes(spark, data_dir)
    )
    requests = {
        (dest, key): (json.loads(payload), event_time)
        for dest, key, payload, event_time in rows(sent_df)
    }
    assert requests == expected_requests(data_dir)
    assert sent_df.count() == len(requests)


def test_envelopes_are_partitioned_by_account_topic(spark, odd, tmp_path):
    envelopes.publish_topic_envelopes(
        odd.database(), StoredTable(spark, str(tmp_path)), "shop"
    )
    assert {path.name for path in tmp_path.glob("*/topic=*")} == {
        f"topic=shop.{kind.name}" for kind in KINDS
    }


def test_resends_only_undelivered_records(spark, data_dir):
    resent_df = queries.resend_missing_records(spark, data_dir)
    requests = expected_requests(data_dir)
    assert_matches_sql(resent_df.drop("payload"), data_dir, sql.UNDELIVERED_KEYS)
    assert all(
        json.loads(payload) == requests[dest, key][0]
        for _, dest, key, payload in rows(resent_df)
    )


def test_samples_are_uniform_and_match_source_rows_by_offset(spark, data_dir):
    pin, geo, user = (expected_json_rows(data_dir, kind) for kind in KINDS)
    keys, row_count = sorted(pin), len(pin)
    samples = sorted(rows(queries.sample_posts(spark, data_dir)).elements())
    assert [sample[0] for sample in samples] == list(range(row_count))
    for _, offset, key, *values in samples:
        assert key == keys[offset]
        joined_values = [geo.get(key, {}).get("country"), user.get(key, {}).get("age")]
        assert values == [pin[key]["poster_name"], pin[key]["category"], *joined_values]

    offsets = [sample[1] for sample in samples]
    tolerance = 2 * math.sqrt(row_count)
    assert len(set(offsets)) == pytest.approx(0.632 * row_count, abs=tolerance)
    decile_counts = Counter(10 * offset // row_count for offset in offsets)
    assert [decile_counts[decile] for decile in range(10)] == pytest.approx(
        [row_count / 10] * 10, abs=tolerance
    )


def test_sampling_depends_on_seed_not_partitioning_or_row_order(odd):
    df = odd.source(PIN)
    samples = rows(sampling.sample_post_keys(df, 40, seed=5))
    assert (
        rows(
            sampling.sample_post_keys(
                df.repartition(7).sortWithinPartitions(F.desc("title")), 40, seed=5
            )
        )
        == samples
    )
    assert rows(sampling.sample_post_keys(df, 40, seed=6)) != samples


def test_replay_publishes_each_sample_to_all_topics(spark, odd, odd_dir, tmp_path):
    topics = TopicFolders(spark, str(tmp_path))
    sampled_keys = column(
        sampling.replay_sample(odd.database(), [topics], count=300), "ind"
    )
    for kind in KINDS:
        expected = expected_json_rows(odd_dir, kind)
        published = [json.loads(line) for line in column(topics.lines(kind), "line")]
        assert Counter(row[kind.key] for row in published) == Counter(
            key for key in sampled_keys if key in expected
        )
        assert all(row == expected[row[kind.key]] for row in published)


def test_sample_stream_round_trip_matches_cleaned_source_rows(spark, odd, odd_dir):
    ingested_df = queries.sample_stream_round_trip(spark, odd_dir)
    expected = clean_all(
        sampling.select_rows_by_keys(
            odd.database(), sampling.sample_post_keys(odd.source(PIN))
        )
    )
    for kind, expected_df in expected.items():
        cast_columns = [
            F.col(name).cast(data_type) for name, data_type in expected_df.dtypes
        ]
        assert rows(
            ingested_df.filter(F.col("topic") == kind.name).select(cast_columns)
        ) == rows(expected_df)


def test_second_backfill_publishes_only_new_rows(spark, odd, tmp_path):
    topics = TopicFolders(spark, str(tmp_path))
    database = odd.database()
    backfill.publish_missing(
        PostTables.build(
            lambda kind: database.of(kind).filter(F.col(kind.key) < 2**40)
        ),
        topics,
    )
    backfill.backfill(database, topics, f"{tmp_path}/cleaned")
    assert [topics.lines(kind).count() for kind in KINDS] == [
        df.count() for df in database
    ]


def test_backfill_fails_reconciliation_on_missing_rows(
    spark, odd, tmp_path, monkeypatch
):
    original_publish = TopicFolders.publish
    monkeypatch.setattr(
        TopicFolders,
        "publish",
        lambda topics, kind, df: original_publish(topics, kind, df.offset(1)),
    )
    with pytest.raises(ReconciliationError):
        backfill.backfill(
            odd.database(), TopicFolders(spark, str(tmp_path)), f"{tmp_path}/cleaned"
        )


def test_incremental_extract_rerun_returns_no_rows(spark, odd, tmp_path):
    assert (
        IncrementalExtract(spark, str(tmp_path)).run(odd.database()).count()
        == odd.source(PIN).count()
    )
    second_extract = IncrementalExtract(spark, str(tmp_path))
    assert second_extract.run(odd.database()).isEmpty()
    assert second_extract.mark() == max(column(odd.source(PIN), "index"))


def test_watermark_does_not_advance_on_write_failure(spark, odd, tmp_path):
    extract = IncrementalExtract(spark, str(tmp_path))
    database = odd.database()
    extract.start_after(odd.archive(PIN))
    watermark = extract.mark()
    failing_title = F.when(
        F.col("index") > watermark, F.raise_error("connection lost")
    ).otherwise(F.col("title"))
    with pytest.raises(Exception, match="connection lost"):
        extract.run(
            database._replace(pin=database.pin.withColumn("title", failing_title))
        )
    assert extract.mark() == watermark
    assert (
        extract.run(database).count()
        == database.pin.filter(F.col("index") > watermark).count()
    )
