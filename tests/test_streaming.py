"""Tests for streaming job startup, failure, recovery and state eviction. Results are compared with SQL elsewhere."""

import itertools
import json
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from corkboard.model import (
    CLICK_SCHEMA,
    GEO,
    KINDS,
    PIN,
    STREAM_RECORD_SCHEMA,
    USER,
    PostTables,
)
from corkboard.sources.files import HadoopFiles
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.stored import StoredTable, read_table
from corkboard.sources.streams import FolderStreams
from corkboard.sources.topics import TopicFolders
from corkboard.streaming import (
    answers,
    clicks,
    health,
    ingest,
    landing,
    matching,
    popularity,
    queries,
    sessions,
    sinks,
    sql,
    waits,
)
from corkboard.streaming.job import (
    STATE_STORE,
    STREAM_SETTINGS,
    LateRecordsError,
    RunningJobs,
    stream_session,
)
from corkboard.streaming.replay import Replay
from tests.support import (
    assert_matches_sql,
    column,
    list_files,
    collect_as_dicts,
    rows,
    run_sql,
    create_df,
)

NOON = datetime(2023, 11, 9, 12)
TWO_DAYS_IN_MINUTES = 2 * 24 * 60
SEQUENCE_COUNTER = itertools.count()
ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def streams(spark, tmp_path):
    folder_streams = FolderStreams(
        stream_session(spark, state_partitions=2), f"{tmp_path}/streams"
    )
    for kind in KINDS:
        Path(folder_streams.folder(kind)).mkdir(parents=True)
    return folder_streams


@pytest.fixture
def output(spark, tmp_path):
    return sinks.JobOutput(spark, f"{tmp_path}/job")


def send_records(streams, kind, minutes, *payloads):
    """Write records that arrive ``minutes`` after noon. Each payload is a key, a dictionary of fields, or bytes."""
    messages = [
        {kind.key: payload} if isinstance(payload, int) else payload
        for payload in payloads
    ]
    encoded = [
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
        for payload in messages
    ]
    records = [
        {
            "sequence_number": next(SEQUENCE_COUNTER),
            "arrived_at": minutes_after_noon(minutes),
            "data": payload,
        }
        for payload in encoded
    ]
    staging_path = Path(streams.folder(kind), "_unfinished")
    pq.write_table(pa.Table.from_pylist(records), staging_path)
    staging_path.rename(staging_path.with_name(f"{next(SEQUENCE_COUNTER)}.parquet"))
    # Files are processed in modification time order, so their timestamps must differ.
    time.sleep(0.01)


def send_posts(streams, minutes, keys):
    send_records(
        streams,
        PIN,
        minutes,
        *[{"index": key, "poster_name": f"p{key}", "category": "art"} for key in keys],
    )
    send_records(
        streams,
        GEO,
        minutes,
        *[
            {
                "ind": key,
                "country": "A",
                "timestamp": minutes_after_noon(minutes).isoformat(),
            }
            for key in keys
        ],
    )
    send_records(streams, USER, minutes, *keys)


def consume(job):
    """Run a job from its checkpoint until the input is consumed, and return its micro-batch progress reports."""
    running = RunningJobs([job], until_consumed=True)
    running.await_termination()
    return running.queries[0].recentProgress


def count_state_rows(progress):
    return sum(operator.numRowsTotal for operator in progress[-1].stateOperators)


def test_cleaning_streams_run_concurrently_until_stopped(spark, streams, tables):
    running = ingest.start_ingest(streams, tables)
    expected_names = {f"query_acct01_{kind.name}_table" for kind in KINDS}
    try:
        assert {query.name for query in streams.spark.streams.active} == expected_names
        for keys in ([1, 2], [2, 3]):
            send_posts(streams, 0, keys)
            for query in running.queries:
                query.processAllAvailable()
    finally:
        running.stop()
    assert not streams.spark.streams.active
    assert [
        sorted(column(df, "ind")) for df in ingest.read_ingested_tables(tables)
    ] == [[1, 2, 3]] * 3
    assert all(spark.conf.get(name, None) is None for name in STREAM_SETTINGS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_join_uses_configured_state_store_provider(spark, streams, output):
    session = spark.newSession()
    session.conf.set(
        STATE_STORE,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    send_posts(streams, 0, [1])
    job = popularity.hourly_popularity_job(
        replace(streams, spark=stream_session(session)), output
    )
    assert "loadedMapCacheHitCount" in consume(job)[0].stateOperators[0].customMetrics
    assert rows(job.result()) == {(NOON, "p1", 1, None): 1}


def test_query_failure_stops_other_streams_and_propagates(streams, tables, output):
    send_records(streams, GEO, 0, 1)
    failing_df = streams(GEO).select(
        F.raise_error("disk full").cast("string").alias("value")
    )
    jobs = [
        ingest.cleaning_job(streams, USER, tables),
        sinks.append_job("doomed", failing_df, output),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        RunningJobs(jobs).await_termination()
    assert not streams.spark.streams.active


def test_restart_reads_only_new_records_and_restores_dedup_state(streams, tables):
    job = ingest.cleaning_job(streams, GEO, tables)
    # The malformed payloads are synthetic.
    send_records(streams, GEO, 0, 1, 2, b"{cut")
    consume(job)
    send_records(streams, GEO, TWO_DAYS_IN_MINUTES, 2, 3, b"noise", None)
    assert sum(batch.numInputRows for batch in consume(job)) == 4
    assert sum(batch.numInputRows for batch in consume(job)) == 0
    assert Counter(column(job.result(), "ind")) == {1: 1, 2: 1, 3: 1, None: 1}


def test_reset_reloads_only_the_target_table(streams, tables, tmp_path):
    send_posts(streams, 0, [1, 2])
    for kind in (GEO, USER):
        consume(ingest.cleaning_job(streams, kind, tables, load_no=1))
    files_before = list_files(tmp_path)
    tables.reset("acct01_user_table")
    assert files_before <= list_files(tmp_path)
    for kind in (GEO, USER):
        consume(ingest.cleaning_job(streams, kind, tables, load_no=2))
    assert rows(tables.read("acct01_user_table")["ind", "load_no"]) == {
        (1, 2): 1,
        (2, 2): 1,
    }
    assert rows(tables.read("acct01_geo_table")["ind", "load_no"]) == {
        (1, 1): 1,
        (2, 1): 1,
    }


def test_reset_rejects_active_stream_and_managed_table(spark, streams, tables):
    running = RunningJobs([ingest.cleaning_job(streams, GEO, tables)])
    try:
        with pytest.raises(RuntimeError):
            tables.reset("acct01_geo_table")
    finally:
        running.stop()
    spark.range(3).write.saveAsTable(tables.identifier("ledger"))
    with pytest.raises(ValueError):
        tables.reset("ledger")
    assert tables.read("ledger").count() == 3


@pytest.mark.parametrize(
    "make_job",
    [
        lambda streams, output: ingest.bounded_cleaning_job(streams, GEO, output),
        matching.assembly_job,
        matching.incomplete_posts_job,
        popularity.hourly_popularity_job,
        answers.trending_categories_job,
        sessions.sessions_job,
    ],
    ids=[
        "bounded_cleaning",
        "assembly",
        "incomplete_posts",
        "hourly_popularity",
        "trending_categories",
        "sessions",
    ],
)
def test_state_expires(streams, output, make_job):
    job = make_job(streams, output)
    send_posts(streams, 0, range(100))
    initial_state_rows = count_state_rows(consume(job))
    send_posts(streams, TWO_DAYS_IN_MINUTES, [500])
    assert count_state_rows(consume(job)) <= initial_state_rows / 50


@pytest.mark.parametrize(
    "make_job, streams_read",
    [(matching.incomplete_posts_job, 3), (sessions.sessions_job, 1)],
)
def test_each_stream_is_read_once(streams, output, make_job, streams_read):
    send_posts(streams, 0, range(10))
    assert (
        sum(batch.numInputRows for batch in consume(make_job(streams, output)))
        == 10 * streams_read
    )


def test_session_log_evicts_only_closed_sessions(spark, streams, output):
    def send_pins(minutes, **keys_by_poster):
        posts = [
            {"index": key, "poster_name": name}
            for name, keys in keys_by_poster.items()
            for key in keys
        ]
        send_records(streams, PIN, minutes, *posts)

    send_pins(0, brief=range(50), steady=[100, 101])
    for minutes in (25, 50, 75):
        send_pins(minutes, steady=[101, minutes + 100])
    job = sessions.sessions_job(replace(streams, options=ONE_FILE_PER_TRIGGER), output)
    consume(job)
    assert set(
        column(read_table(spark, f"{output.folder}/arrivals"), "poster_name")
    ) == {"steady"}
    send_pins(TWO_DAYS_IN_MINUTES, late=[1])
    consume(job)
    assert rows(job.result()) == {
        ("brief", minutes_after_noon(0), minutes_after_noon(0), 50, 50): 1,
        ("steady", minutes_after_noon(0), minutes_after_noon(75), 8, 5): 1,
    }


def test_session_state_is_updated_once_per_micro_batch(streams, output):
    send_posts(streams, 0, range(10))
    operators = [
        operator
        for batch in consume(sessions.sessions_job(streams, output))
        for operator in batch.stateOperators
    ]
    # Each record opens two sessions: one for its poster and one for its key.
    assert sum(operator.numRowsUpdated for operator in operators) == 20


def test_single_record_session_is_counted_without_log_entry(spark):
    session_schema = "poster_name string, session_start timestamp, session_end timestamp, records bigint"
    closed_sessions_df = create_df(
        spark,
        session_schema,
        [
            ("once", minutes_after_noon(0), minutes_after_noon(0), 1),
            ("resent", minutes_after_noon(0), minutes_after_noon(5), 2),
        ],
    )
    noon_micros = int(NOON.replace(tzinfo=UTC).timestamp()) * 1_000_000
    log_df = create_df(
        spark,
        "poster_name string, ind bigint, micros bigint",
        [("resent", 7, noon_micros)],
    )
    result_df = sessions._with_post_counts(closed_sessions_df, log_df)
    assert rows(result_df) == {
        ("once", minutes_after_noon(0), minutes_after_noon(0), 1, 1): 1,
        ("resent", minutes_after_noon(0), minutes_after_noon(5), 2, 1): 1,
    }


def test_sessions_count_duplicates_and_skip_invalid_records_after_crash(
    streams, output, monkeypatch
):
    def make_post(key, name):
        return {"index": key, "poster_name": name}

    def failing_add(table, batch_id, batch_df, original_add=AppendOnlyTable.add):
        if batch_df.count():
            raise OSError("power cut")
        original_add(table, batch_id, batch_df)

    # The malformed payloads are synthetic.
    send_records(
        streams,
        PIN,
        0,
        None,
        b"",
        b'{"index": 1,',
        1,
        make_post(None, "a"),
        make_post(1, None),
        make_post(1, "User Info Error"),
    )
    send_records(
        streams,
        PIN,
        0,
        make_post(1, "a"),
        make_post(1, "a"),
        make_post(1, ""),
        make_post(2, "b"),
        make_post(3, "c"),
        make_post(4, "c"),
    )
    for minutes, key in [(30, 5), (60, 2), (91, 2)]:
        send_records(streams, PIN, minutes, make_post(key, "b"))
    job = sessions.sessions_job(streams, output)
    consume(job)
    send_records(streams, PIN, TWO_DAYS_IN_MINUTES, b"")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendOnlyTable, "add", failing_add)
        consume(job)
    consume(job)
    expected = [
        ("a", 0, 0, 2, 1),
        ("", 0, 0, 1, 1),
        ("b", 0, 60, 3, 2),
        ("b", 91, 91, 1, 1),
        ("c", 0, 0, 2, 2),
    ]
    assert rows(job.result()) == Counter(
        (name, minutes_after_noon(start), minutes_after_noon(end), *counts)
        for name, start, end, *counts in expected
    )


def test_bounded_dedup_drops_duplicates_only_within_watermark(streams, output):
    job = ingest.bounded_cleaning_job(streams, GEO, output)
    for minutes, keys in {0: [1, 2], 60: [1], 600: [3], 601: [2]}.items():
        send_records(streams, GEO, minutes, *keys)
        consume(job)
    assert Counter(column(job.result(), "ind")) == {1: 1, 2: 2, 3: 1}


def test_bounded_dedup_preserves_all_keys(spark, data_dir):
    expected = {
        row["ind"]: row for row in run_sql(data_dir, sql.LOCATIONS_WITH_MAX_COPIES)
    }
    actual = {
        row["ind"]: row
        for row in collect_as_dicts(
            queries.stream_dedup_bounded_state(spark, data_dir, deliveries=3)
        )
    }
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert 1 <= row.pop("copies") <= expected[key].pop("copies")
        assert row == expected[key]


def test_simultaneous_records_are_assembled_without_one_hour_wait(streams, output):
    job = matching.assembly_job(streams, output)
    send_posts(streams, 0, [1])
    send_posts(streams, 15, [2])
    consume(job)
    assert column(job.result(), "ind") == [1]


def test_low_latency_assembly_matches_sql(odd, odd_dir):
    replay = Replay(odd, KINDS, deliveries=2)
    assembled_df = replay.play(
        matching.assembly_job(replay.closing_streams, replay.output)
    )
    assert_matches_sql(assembled_df, odd_dir, sql.STREAM_ASSEMBLE_POSTS)


def test_malformed_records_are_quarantined_byte_for_byte(streams, output):
    # The malformed payloads are synthetic.
    fault_by_payload = {
        b"\xff\x00{": "not_json",
        b"": "not_json",
        None: "not_json",
        b'{"ind": "7"}': "no_key",
    }
    send_records(streams, GEO, 0, 1, *fault_by_payload)
    job = health.feed_health_job(streams, output)
    consume(job)
    consume(job)
    quarantined_df = health.get_quarantine_table(output).read()
    assert rows(quarantined_df.select("data", "fault")) == Counter(
        fault_by_payload.items()
    )


@pytest.mark.parametrize(
    "make_job, measure",
    [
        (answers.top_category_job, "category_count"),
        (popularity.profile_upsert_job, "posts"),
        (popularity.hourly_popularity_job, "posts"),
    ],
)
@pytest.mark.parametrize("crash_after_storing", [False, True])
def test_posts_are_counted_exactly_once_after_mid_batch_crash(
    streams, output, monkeypatch, make_job, measure, crash_after_storing
):
    job = make_job(streams, output)
    original_commit = StoredTable._commit

    def failing_commit(*args):
        if crash_after_storing:
            original_commit(*args)
        raise OSError("power cut")

    send_posts(streams, 0, [1, 2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "_commit", failing_commit)
        consume(job)
    send_posts(streams, 0, [2, 3])
    consume(job)
    assert (
        sum(
            column(output.spark.read.parquet(output.result_table().location()), measure)
        )
        == 3
    )


def test_post_split_across_micro_batches_is_counted_once(streams, output):
    for kind, keys in [
        (PIN, [1, 2]),
        (GEO, [3]),
        (PIN, [1, 3]),
        (GEO, [1]),
        (PIN, [4]),
        (GEO, [1, 2, 3]),
    ]:
        send_records(streams, kind, 0, *keys)
    job = answers.top_category_job(
        replace(streams, options=ONE_FILE_PER_TRIGGER), output
    )
    assert len(consume(job)) == 3
    assert rows(job.result()) == {(None, None, 3): 1}


LIVE_TABLES = {
    "profiles": (
        lambda streams, _, output: popularity.profile_upsert_job(streams, output, 4),
        sql.STREAM_PROFILE_UPSERT,
    ),
    "leaders": (
        lambda streams, _, output: popularity.leaderboard_job(streams, output),
        sql.STREAM_TOP_PROFILES_BY_CATEGORY,
    ),
    "hours": (
        lambda streams, _, output: popularity.hourly_popularity_job(streams, output),
        sql.STREAM_POSTER_POPULARITY,
    ),
    "totals": (answers.category_totals_job, sql.COMBINED_CATEGORY_TOTALS),
}


@pytest.mark.parametrize(
    "name, table_format", list(zip(LIVE_TABLES, ["parquet", "orc", "parquet", "orc"]))
)
def test_plain_spark_reads_only_result_rows_by_path_and_table_name(
    spark, odd, tmp_path, name, table_format
):
    make_job, reference_sql = LIVE_TABLES[name]
    replay = Replay(odd, [PIN, GEO], deliveries=3)
    output = sinks.JobOutput(spark, str(tmp_path), table_format, name)
    replay.play(make_job(replay.streams, odd.cleaned(PIN), output))
    for df in (
        spark.read.load(output.result_table().location(), table_format),
        spark.table(name),
    ):
        assert_matches_sql(df.drop("counted_ind"), odd.folder, reference_sql)


def test_profile_upsert_rewrites_only_affected_partitions(streams, output):
    job = popularity.profile_upsert_job(streams, output, parts=8)
    for keys in (range(100), [100]):
        send_posts(streams, 0, keys)
        consume(job)
    assert [
        len(list(version_dir.glob("part=*")))
        for version_dir in sorted(Path(output.folder, "table").iterdir())
    ] == [8, 1]
    assert job.result().count() == 101


@pytest.mark.parametrize(
    "options", [{}, ONE_FILE_PER_TRIGGER], ids=["one batch", "three batches"]
)
def test_duplicate_key_with_later_timestamp_is_counted_once(streams, output, options):
    for minutes, keys in {0: [1], 400: [2], 700: [1]}.items():
        send_posts(streams, minutes, keys)
    job = popularity.hourly_popularity_job(replace(streams, options=options), output)
    consume(job)
    assert rows(job.result()["poster_name", "posts"]) == {("p1", 1): 1, ("p2", 1): 1}


def test_conflicting_duplicates_resolve_to_one_intact_record(streams, tables, output):
    duplicates = [
        {"index": 1, "poster_name": name, "follower_count": str(len(name))}
        for name in ("a", "bb", "ccc")
    ]
    send_records(streams, PIN, 0, *duplicates[:2])
    send_records(streams, PIN, 5, duplicates[2])
    rate_limited_streams = replace(streams, options=ONE_FILE_PER_TRIGGER)
    for job in (
        ingest.cleaning_job(rate_limited_streams, PIN, tables),
        popularity.profile_upsert_job(rate_limited_streams, output),
    ):
        consume(job)
        assert rows(job.result()["poster_name", "follower_count"]) in (
            {("a", 1): 1},
            {("bb", 2): 1},
        )


def test_category_totals_exclude_history_from_state_store(spark, streams, output):
    job = answers.category_totals_job(
        streams, spark.range(5000).selectExpr("id AS ind", "'old' AS category"), output
    )
    send_posts(streams, 0, [7, 5000, 5000])
    assert count_state_rows(consume(job)) == 2
    assert rows(job.result()) == {("old", 5000, 0, 5000): 1, ("art", 0, 1, 1): 1}


def test_late_records_are_reported_and_longer_watermark_delay_keeps_them(
    streams, output
):
    def run_job(label, allow_late=False, **job_kwargs):
        job_output = replace(output, folder=f"{output.folder}/{label}")
        job = ingest.bounded_cleaning_job(
            replace(streams, options=ONE_FILE_PER_TRIGGER),
            GEO,
            job_output,
            **job_kwargs,
        )
        running = RunningJobs([job], until_consumed=True, allow_late=allow_late)
        running.await_termination()
        return sorted(column(job.result(), "ind")), running.late_rows

    for key, minutes in enumerate([100, 101, 0]):
        send_records(streams, GEO, minutes, key)
    with pytest.raises(LateRecordsError):
        run_job("strict")
    assert run_job("lenient", allow_late=True) == ([0, 1], {"bounded_cleaning_geo": 1})
    assert run_job("patient", disorder="2 hours") == ([0, 1, 2], {})


def test_session_stays_open_for_thirty_minutes_of_inactivity(streams, output):
    for minutes, name in [(0, "gone"), (3, "back"), (5, "idle"), (35, "back")]:
        send_records(streams, PIN, minutes, {"index": minutes, "poster_name": name})
    consume(sessions.sessions_job(streams, output))
    assert rows(sessions.open_sessions(output)) == {
        ("idle", minutes_after_noon(5), minutes_after_noon(5), 1): 1,
        ("back", minutes_after_noon(35), minutes_after_noon(35), 1): 1,
    }
    assert column(
        sessions.open_sessions(
            output, as_of=minutes_after_noon(36).replace(tzinfo=UTC)
        ),
        "poster_name",
    ) == ["back"]


def test_wait_profile_matches_job_wait_semantics(spark, streams):
    send_records(
        streams,
        GEO,
        -50,
        {"ind": 1, "timestamp": minutes_after_noon(-55).isoformat()},
        {"ind": 2, "timestamp": minutes_after_noon(0).isoformat()},
    )
    send_records(streams, PIN, 0, 1)
    send_records(streams, USER, 50, 1)
    stream_records = PostTables.build(
        lambda kind: spark.read.schema(STREAM_RECORD_SCHEMA).parquet(
            streams.folder(kind)
        )
    )
    expected = [
        ("posting_lag", -1, 1, 0),
        ("posting_lag", 10, 1, 0.5),
        ("assembly_wait", 60, 1, 1),
    ]
    assert rows(waits.compute_wait_profile(stream_records)) == Counter(expected)


def test_replay_query_does_not_leak_databases(spark, odd_dir):
    databases_before = spark.catalog.listDatabases()
    assert not queries.stream_clean_user(spark, odd_dir, deliveries=1).isEmpty()
    assert spark.catalog.listDatabases() == databases_before


def test_unmatched_click_is_joined_after_restart_and_scores_decay(
    spark, streams, output, tmp_path
):
    click_rows = [
        (1, "v", 1, minutes_after_noon(0)),
        (1, "v", 1, minutes_after_noon(0)),
        (2, "v", 1, minutes_after_noon(60)),
        (3, None, 2, minutes_after_noon(180)),
        (4, "v", 2, None),
    ]
    create_df(spark, CLICK_SCHEMA, click_rows).write.parquet(f"{tmp_path}/clicks")
    clicks_df = streams.spark.readStream.schema(CLICK_SCHEMA).parquet(
        f"{tmp_path}/clicks"
    )
    history_df = create_df(spark, "ind bigint, poster_name string", [(1, "old")])
    job = clicks.click_popularity_job(
        clicks_df,
        streams,
        history_df,
        replace(output, name="fading"),
        half_life_hours=1,
    )
    consume(job)
    assert rows(spark.table("fading")) == {
        ("old", 2, minutes_after_noon(60), minutes_after_noon(60), 1.5): 1
    }
    send_posts(streams, 200, [1, 2])
    consume(job)
    assert rows(spark.table("fading")) == {
        ("old", 2, minutes_after_noon(60), minutes_after_noon(180), 0.375): 1,
        ("p2", 1, minutes_after_noon(180), minutes_after_noon(180), 1): 1,
    }


def test_records_land_exactly_once_after_crash_during_file_move(
    spark, streams, tmp_path, monkeypatch
):
    topics = TopicFolders(spark, str(tmp_path))
    original_move = HadoopFiles.move

    def failing_move(fs, source, target):
        if target.startswith(topics.folder(PIN)):
            raise OSError("power cut")
        original_move(fs, source, target)

    # The malformed payload is synthetic.
    send_records(streams, GEO, 0, b'{"ind":\r\n1}', b"\xff\n\xc3", b"", None)
    send_records(streams, PIN, TWO_DAYS_IN_MINUTES, 1, 1)
    job = landing.landing_job(streams, topics, f"{tmp_path}/job")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopFiles, "move", failing_move)
        consume(job)
    consume(job)
    landed_lines = [
        line
        for path in tmp_path.glob("topics/*/*/*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert Counter(landed_lines) == {
        b'{"ind":  1}': 1,
        b"\xff \xc3": 1,
        b'{"index": 1}': 2,
    }
    assert column(topics.read(PIN), "index") == [1, 1]


@pytest.mark.parametrize(
    "query", [queries.stream_poster_popularity, queries.stream_posting_sessions]
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir, deliveries=1).isEmpty()


def test_stream_session_inherits_parent_settings(spark, tables):
    parent = spark.newSession()
    parent.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    parent.catalog.setCurrentDatabase(tables.database)
    child = stream_session(parent, state_partitions=7)
    assert rows(child.sql("SELECT current_timezone(), current_database()")) == {
        ("Asia/Kolkata", tables.database): 1
    }
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (parent, child)
    ] == ["3", "7"]
