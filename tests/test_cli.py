"""End-to-end CLI tests, from the source database through the batch and streaming pipelines."""

from datetime import UTC, datetime, timedelta

import pytest

from corkboard.catalog import all_queries
from corkboard.cli import main
from corkboard.model import KINDS, PIN
from corkboard.plans import sql
from corkboard.sources.stored import read_table
from corkboard.streaming.ingest import read_ingested_tables
from tests.support import assert_matches_sql, column


def run(command):
    main(command.split())


def test_list_prints_all_queries_with_descriptions(capsys):
    run("list")
    assert list(
        dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    ) == list(all_queries())


def test_rejects_unknown_query(odd_dir):
    with pytest.raises(SystemExit):
        run(f"query nonsense --data {odd_dir}")


def test_saves_query_result(spark, odd_dir, tmp_path):
    run(f"query join_coverage --data {odd_dir} --save {tmp_path}")
    assert_matches_sql(read_table(spark, str(tmp_path)), odd_dir, sql.JOIN_COVERAGE)


def test_batch_pipeline_end_to_end(spark, odd, odd_dir, tmp_path, capsys):
    topic_args = f"--topics {tmp_path} --account shop"
    tomorrow = datetime.now(UTC).date() + timedelta(days=1)
    run(f"sample-topics --source {odd_dir} {topic_args} --count 10")
    run(f"clean {topic_args} --output {tmp_path}/first")
    run(f"backfill --source {odd_dir} {topic_args} --output {tmp_path}/whole")
    run(
        f"daily {topic_args} --output {tmp_path}/daily --run-date {tomorrow} --retries 0"
    )
    run(
        f"merge {topic_args} --output {tmp_path}/merged --history {tmp_path}/first/pin --through {tomorrow}"
    )
    run(f"extract --source {odd_dir} --output {tmp_path}/extract")
    run(f"analyse {topic_args} --output {tmp_path}/answers")
    run(f"widen --cleaned {tmp_path}/whole --output {tmp_path}/wide")
    assert 1 <= read_table(spark, f"{tmp_path}/first/pin").count() <= 10
    for table in (
        "whole/pin",
        f"daily/{tomorrow}/pin",
        "merged",
        "extract/after_start",
        "answers/cleaned/pin",
        "wide",
    ):
        assert (
            read_table(spark, f"{tmp_path}/{table}").count() == odd.source(PIN).count()
        ), table

    run(f"schemas {topic_args}")
    run(f"quarantine {topic_args} --output {tmp_path}/judged")
    run(f"compact --topics {tmp_path} --output {tmp_path}/compacted")
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("follower_count", "bad_number", "shop.geo"))


def test_streaming_pipeline_end_to_end(spark, odd_dir, tables, tmp_path, capsys):
    stream_args = f"--streams {tmp_path}/streams --account shop"
    catalog_args = f"--tables {tables.table_root} --checkpoints {tables.checkpoint_root} --database {tables.database}"
    run(f"sample-streams --source {odd_dir} {stream_args} --count 50")
    run(f"ingest {stream_args} {catalog_args} --until-consumed")
    assert all(25 <= df.count() <= 50 for df in read_ingested_tables(tables, "shop"))

    run(f"live top-category {stream_args} --output {tmp_path}/live --until-consumed")
    run(f"show-live --output {tmp_path}/live")
    assert "Aland" in capsys.readouterr().out

    history_path = f"{tables.table_root}/shop_pin_table/generation-1"
    run(
        f"recommend {stream_args} --history {history_path} --output {tmp_path}/picks --until-consumed"
    )
    assert not read_table(spark, f"{tmp_path}/picks/table").isEmpty()
    run(
        f"totals {stream_args} --history {history_path} --output {tmp_path}/totals --table-name shop_totals --until-consumed"
    )
    assert (
        sum(column(spark.table("shop_totals"), "history_posts"))
        == tables.read("shop_pin_table").count()
    )

    run(
        f"sample-topics --source {odd_dir} --topics {tmp_path} --account shop --count 5"
    )
    run(
        f"repair --source {odd_dir} --topics {tmp_path} --account shop {catalog_args} --outbox {tmp_path}/outbox"
    )
    run(
        f"envelopes streams --source {odd_dir} --account shop --output {tmp_path}/everything"
    )
    resent_count, total_count = (
        read_table(spark, f"{tmp_path}/{name}").count()
        for name in ("outbox/stream", "everything")
    )
    assert (
        resent_count + sum(df.count() for df in read_ingested_tables(tables, "shop"))
        == total_count
    )

    run(f"reset shop_geo_table {catalog_args}")
    assert [
        spark.catalog.tableExists(tables.identifier(k.table_name("shop")))
        for k in KINDS
    ] == [True, False, True]
