"""Tests for stored tables, topic folders, connectors and the shared folder. Addresses and credentials are fake."""

import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from corkboard import session
from corkboard.model import (
    GEO,
    KINDS,
    LINE_SCHEMA,
    STREAM_RECORD_SCHEMA,
    USER,
    ReconciliationError,
)
from corkboard.operators.cleaning import clean_geo
from corkboard.sources import streams
from corkboard.sources.database import read_jdbc_table
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.stored import StoredTable, read_settings, read_table
from corkboard.sources.topics import TopicFolders, read_landed_lines
from tests.support import (
    column,
    list_files,
    write_topic_file,
    get_plan_metric,
    collect_as_dicts,
    rows,
    create_df,
)

NOON = datetime(2023, 11, 9, 12)


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_table_round_trips_by_format_and_path(spark, odd, tmp_path, table_format):
    geo_df = odd.cleaned(GEO)
    StoredTable(spark, f"{tmp_path}/geo [1]", table_format).replace(geo_df)
    loaded_df = read_table(spark, f"{tmp_path}/geo [1]", table_format)
    assert loaded_df.dtypes == geo_df.dtypes
    assert rows(loaded_df) == rows(geo_df)


def test_reads_externally_written_table(spark, tmp_path):
    spark.range(3).write.orc(f"{tmp_path}/plain")
    assert read_table(spark, f"{tmp_path}/plain", "orc").count() == 3


def test_replace_preserves_previous_version_files(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    previous_folders = list(map(str, tmp_path.iterdir()))
    previous_files = list_files(tmp_path)
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    table.discard_own_folders(unused_since=table.version())
    assert table.read().count() == 5
    assert previous_files <= list_files(tmp_path)
    assert table.superseded() == previous_folders


@pytest.mark.parametrize("table_format", ["parquet", "json"])
def test_native_spark_reads_latest_version_by_path_and_table_name(
    spark, tmp_path, table_format
):
    for num_rows in (3, 0, 5):
        table = StoredTable(
            spark, f"{tmp_path}/ids [1]", table_format, name="latest_ids"
        )
        table.replace(
            spark.range(num_rows).withColumn("odd", F.col("id") % 2),
            partition_by=["odd"],
        )
        assert spark.read.load(table.location(), table_format).count() == num_rows
        assert rows(spark.newSession().table("latest_ids")) == {
            (i, i % 2): 1 for i in range(num_rows)
        }


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), name="parted_ids")
    for version, ids_df in enumerate(
        [spark.range(0), spark.range(6), spark.range(9, 11)], start=1
    ):
        table.replace_parts(ids_df, F.col("id") % 3, version)
        table.discard_own_folders(unused_since=version)
    for loaded_df in (
        table.read(),
        spark.read.parquet(table.location()),
        spark.table("parted_ids"),
    ):
        assert rows(loaded_df) == {(2,): 1, (5,): 1, (9,): 1, (10,): 1}
    assert column(table.read(parts=[1, 7]), "id") == [10]
    assert sorted(
        len(list(folder.glob("part=*"))) for folder in tmp_path.iterdir()
    ) == [2, 3]


def test_append_only_table_writes_each_partition_once(spark, tmp_path):
    for batch_id, key_range in [(0, (0, 3)), (1, (0, 0)), (1, (7, 8)), (2, (2, 5))]:
        table = AppendOnlyTable(spark, f"{tmp_path}/keys [1]", "batch int", keyed=True)
        table.add(
            batch_id, table.without_stored_keys(spark.range(*key_range).toDF("ind"))
        )
    assert table.values() == ["0", "1", "2"]
    assert set(rows(spark.read.parquet(table.location()))) == {
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 2),
        (4, 2),
    }


def test_failed_audit_preserves_previous_version(spark, tmp_path):
    def failing_audit(_):
        raise ReconciliationError

    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(ReconciliationError):
        table.replace(spark.range(5), audit=failing_audit)
    assert table.read().count() == 3


def test_reads_settings_from_single_row_table(spark, tmp_path):
    create_df(
        spark, "user string, fetchsize int, unset string", [("reader", 5, None)]
    ).write.parquet(f"{tmp_path}/s")
    assert read_settings(spark, f"{tmp_path}/s") == {"user": "reader", "fetchsize": "5"}


def test_reads_only_json_files_from_account_partition_zero(spark, tmp_path):
    write_topic_file(
        tmp_path / "topics/shop.user/partition=0", {"ind": 1, "nickname": "Jo"}
    )
    write_topic_file(
        tmp_path / "topics/shop.user/partition=0", {"ind": 2}, name="upload.partial"
    )
    write_topic_file(tmp_path / "topics/shop.user/partition=1", {"ind": 3})
    write_topic_file(tmp_path / "topics/other.user/partition=0", {"ind": 4})
    topics = TopicFolders(spark, str(tmp_path), "shop")
    assert topics.read(USER).schema == USER.schema
    assert column(topics.read(USER), "ind") == [1]
    assert collect_as_dicts(topics.read_inferred(USER)) == [
        {"ind": 1, "nickname": "Jo"}
    ]
    assert topics.read(GEO).isEmpty()

    all_lines_df = read_landed_lines(spark, str(tmp_path))
    assert all_lines_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LINE_SCHEMA
    ]
    assert set(rows(all_lines_df["topic", "partition_no"])) == {
        ("shop.user", 0),
        ("shop.user", 1),
        ("other.user", 0),
    }


@pytest.mark.parametrize("root, account", [("nowhere", "shop"), ("lake", "shpo")])
def test_unknown_root_or_account_raises(spark, tmp_path, root, account):
    write_topic_file(tmp_path / "lake/topics/shop.geo/partition=0", {"ind": 1})
    with pytest.raises(FileNotFoundError):
        TopicFolders(spark, f"{tmp_path}/{root}", account).read(GEO)


def test_landing_date_falls_back_to_file_modification_time(spark, tmp_path):
    topics = TopicFolders(spark, str(tmp_path), landed_by=date(2023, 11, 9))
    for key, mtime in enumerate(
        [datetime(2023, 11, 9, 23, 59, tzinfo=UTC), datetime(2023, 11, 10, tzinfo=UTC)]
    ):
        os.utime(
            write_topic_file(topics.folder(GEO), {"ind": key}, name=f"{key}.json"),
            (mtime.timestamp(),) * 2,
        )
    assert column(topics.read(GEO), "ind") == [0]


def test_partitioned_and_unpartitioned_files_are_read_together_and_pruned(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    topics = TopicFolders(spark, str(tmp_path))
    for key, subfolder in enumerate(
        ["landed_on=2023-11-06", "landed_on=2023-11-07", ""]
    ):
        write_topic_file(f"{topics.folder(GEO)}/{subfolder}", {"ind": key})
    assert sorted(column(topics.read(GEO), "ind")) == [0, 1, 2]
    assert min(
        column(read_landed_lines(spark, str(tmp_path)), "landed_at")
    ) == datetime(2023, 11, 6)

    first_day_df = replace(topics, landed_by=date(2023, 11, 6)).read(GEO)
    assert [row.ind for row in first_day_df.collect()] == [0]
    assert get_plan_metric(first_day_df, "Scan", "numFiles") == 1


def test_cleaning_accepts_inferred_schema(spark, tmp_path):
    topics = TopicFolders(spark, str(tmp_path))
    write_topic_file(
        topics.folder(GEO),
        {
            "ind": 1,
            "country": "A",
            "latitude": 1,
            "longitude": 2.5,
            "timestamp": "2023-11-09T12",
        },
    )
    assert rows(clean_geo(topics.read_inferred(GEO))) == {(1, "A", (1.0, 2.5), NOON): 1}


def test_restored_folders_contain_landed_records(spark, odd, tmp_path):
    topics = TopicFolders(spark, str(tmp_path)).restore(odd.lines())
    for kind in KINDS:
        assert rows(topics.read(kind)) == rows(odd.landed(kind))
    with pytest.raises(FileExistsError):
        topics.restore(odd.lines())


def test_connector_columns_map_to_stream_record_schema(spark):
    kafka_df = create_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(n, 5, NOON, b"{}") for n in (0, 1)],
    )
    kinesis_df = create_df(
        spark,
        "shardId string, sequenceNumber string, approximateArrivalTimestamp timestamp, data binary",
        [(shard, "4" * 56, NOON, b"{}") for shard in "ab"],
    )
    for stream_df in (streams.from_kafka(kafka_df), streams.from_kinesis(kinesis_df)):
        assert stream_df.schema.simpleString() == STREAM_RECORD_SCHEMA.simpleString()
        assert len(set(column(stream_df, "sequence_number"))) == 2


KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "place",
    "subscribe": "streaming-shop-geo",
    "startingOffsets": "earliest",
}
KINESIS_OPTIONS = {
    "region": "place",
    "streamName": "streaming-shop-geo",
    "initialPosition": "earliest",
}


@pytest.mark.parametrize(
    "connector, expected", [("kafka", KAFKA_OPTIONS), ("kinesis", KINESIS_OPTIONS)]
)
def test_connector_subscribes_to_named_stream_from_earliest_offset(
    spark, connector, expected
):
    captured_options = {}
    columns = "partition int, offset bigint, timestamp timestamp, value binary, shardId string, sequenceNumber string"
    source_df = create_df(
        spark, f"{columns}, approximateArrivalTimestamp timestamp, data binary", []
    )

    class FakeJavaReader:
        def format(self, name):
            return self.option("format", name)

        def option(self, name, value):
            captured_options[name] = value
            return self

        def load(self):
            return source_df._jdf

    reader = DataStreamReader(spark)
    reader._jreader = FakeJavaReader()
    stream_df = streams.CONNECTORS[connector](
        SimpleNamespace(readStream=reader), "place", "shop", {"role": "reader"}
    )(GEO)
    assert captured_options == expected | {"format": connector, "role": "reader"}
    assert stream_df.columns == STREAM_RECORD_SCHEMA.names


def test_messages_are_keyed_by_post_id(spark):
    ((key, value),) = rows(
        streams.to_messages(
            create_df(spark, USER.database_schema, [(7, "Jo", None, 3, NOON)]), USER
        )
    )
    assert key == b"7"
    assert json.loads(value) == dict(
        zip(USER.schema.names, [7, "Jo", None, 3, "2023-11-09T12:00:00"])
    )


def test_jdbc_read_is_partitioned_by_key_range(spark):
    load_calls = []

    def fake_load(**options):
        load_calls.append(options)
        if options["dbtable"] != "people":
            return create_df(spark, "lowest int, highest int", [(3, 90)])
        schema = "IND int, FIRST_NAME string, LAST_NAME string, AGE smallint, DATE_JOINED timestamp_ntz"
        return create_df(spark, schema, [(3, "Jo", "Li", 30, NOON)])

    fake_spark = SimpleNamespace(read=SimpleNamespace(load=fake_load))
    user_df = read_jdbc_table(
        fake_spark,
        "jdbc:mysql://db.example/posts",
        "people",
        USER,
        connections=4,
        user="reader",
    )
    expected = {
        "partitionColumn": "ind",
        "lowerBound": "3",
        "upperBound": "90",
        "numPartitions": "4",
        "user": "reader",
    }
    assert load_calls[-1].items() >= expected.items()
    assert user_df.schema == USER.database_schema
    assert rows(user_df) == {(3, "Jo", "Li", 30, NOON): 1}


def test_run_folders_and_checkpoints_use_shared_folder(spark):
    shared_folder = spark.conf.get(session.SHARED_FOLDER_SETTING)
    assert session.new_run_folder(spark, "a").startswith(shared_folder)
    assert session.new_run_folder(spark, "a") != session.new_run_folder(spark, "a")
    assert session.materialize(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_shared_folder_has_no_local_fallback_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
