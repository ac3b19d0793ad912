"""Tests for batch job output, failure handling and reruns. Malformed lines are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from corkboard.jobs import batch, compaction, daily, queries, sql, validation
from corkboard.jobs.merge import MergedPosts
from corkboard.model import GEO, PIN, USER, ReconciliationError, PostTables
from corkboard.operators.cleaning import clean_pin
from corkboard.plans import questions
from corkboard.plans import sql as answers
from corkboard.session import staged
from corkboard.sources.stored import StoredTable, read_table
from corkboard.sources.topics import TopicFolders
from tests.support import (
    assert_matches_sql,
    column,
    list_files,
    write_topic_file,
    physical_plan,
    collect_as_dicts,
    rows,
    create_df,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 11, day) for day in (6, 7, 8))


@pytest.fixture
def topics(spark, tmp_path):
    """Write three days of posts, each with a new key and the previous day's key under a different title."""
    folders = TopicFolders(spark, str(tmp_path))
    for key, day in enumerate([MONDAY, TUESDAY, WEDNESDAY], start=1):
        posts = [{"index": key, "title": "first"}, {"index": key - 1, "title": "again"}]
        write_topic_file(f"{folders.folder(PIN)}/landed_on={day}", *posts, "{cut short")
    return folders


def test_each_answer_is_written_with_its_own_schema(spark, odd, tmp_path):
    batch.analyse_topics(
        TopicFolders(spark, str(tmp_path)).restore(odd.lines()),
        f"{tmp_path}/out",
        "orc",
    )
    assert read_table(spark, f"{tmp_path}/out/question_3", "orc").columns == [
        "country",
        "follower_count",
    ]
    assert read_table(spark, f"{tmp_path}/out/question_6", "orc").columns == [
        "post_year",
        "number_users_joined",
    ]


def test_rerun_output_has_no_duplicates_by_path_or_table_name(spark, topics, tmp_path):
    for _ in range(2):
        paths = batch.clean_topics(topics, f"{tmp_path}/out", "orc", name="cleaned")
    for pin_df in (spark.read.orc(paths["pin"]), spark.table("cleaned_pin")):
        assert Counter(column(pin_df, "ind")) == Counter([None, 0, 1, 2, 3])
    assert (
        spark.read.orc(paths["geo"]).isEmpty() and spark.table("cleaned_geo").isEmpty()
    )


def test_answers_share_one_staged_join_and_prune_columns(odd, monkeypatch):
    staged_labels = []
    monkeypatch.setattr(
        questions,
        "staged",
        lambda df, label: staged_labels.append(label) or staged(df, label),
    )
    plan = physical_plan(questions.answer_all(PostTables.build(odd.cleaned))[1])
    assert len(staged_labels) == 1 and not re.search("Join|RDD", plan)
    assert "ReadSchema: struct<category:string,country:string,has_geo:boolean>" in plan


def test_schema_inference_preserves_strings_and_quoted_keys(spark, tmp_path):
    topics = TopicFolders(spark, str(tmp_path))
    write_topic_file(
        topics.folder(PIN),
        {"index": "1", "downloaded": "pending"},
        {"index": 2, "downloaded": 1, "title": 7},
    )
    write_topic_file(
        topics.folder(GEO),
        {"ind": 1, "latitude": 3, "longitude": 0.5, "extra": 1},
        {"ind": 1.5},
        "{cut short",
    )
    write_topic_file(topics.folder(USER), {"ind": 1, "age": 30})
    batch.clean_topics(topics, f"{tmp_path}/out", infer=True)
    pin_df, geo_df, user_df = batch.read_cleaned(spark, f"{tmp_path}/out")
    assert rows(pin_df["ind", "downloaded", "title"]) == Counter(
        [(1, "pending", None), (2, "1", "7")]
    )
    assert rows(geo_df["ind", "coordinates"]) == Counter(
        [(1, (3.0, 0.5)), (None, (None, None))]
    )
    assert ("age", "bigint") in user_df.dtypes and (
        "coordinates",
        "array<double>",
    ) in geo_df.dtypes


def test_schema_inference_only_affects_numeric_fields(spark, typical_dir):
    inferred_df = queries.batch_clean_inferred(spark, typical_dir)
    declared_df = queries.batch_clean_topics(spark, typical_dir)
    assert inferred_df.columns == [*declared_df.columns, "stored_type"]
    unaffected_df = declared_df.drop("downloaded", "coordinates", "age").filter(
        "ind IS NOT NULL"
    )
    assert rows(unaffected_df) <= rows(inferred_df.select(unaffected_df.columns))


def test_daily_run_does_not_retry_unknown_account(topics, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "sleep", pytest.fail)
    with pytest.raises(FileNotFoundError):
        daily.run_daily(replace(topics, account="acct10"), f"{tmp_path}/daily", MONDAY)


def test_daily_rerun_overwrites_only_its_run_date(spark, topics, tmp_path):
    output_path = f"{tmp_path}/daily"
    for run_date in (TUESDAY, MONDAY):
        daily.run_daily(topics, output_path, run_date)
    monday_files = list_files(f"{output_path}/{MONDAY}")
    write_topic_file(
        f"{topics.folder(PIN)}/landed_on={TUESDAY}", {"index": 9}, name="late.json"
    )
    daily.run_daily(topics, output_path, TUESDAY)
    assert list_files(f"{output_path}/{MONDAY}") == monday_files
    assert rows(daily.summarise_run(spark, output_path, MONDAY)) == {
        (MONDAY, "pin", 3, 1, 1): 1
    }
    assert rows(daily.summarise_run(spark, output_path, TUESDAY)) == {
        (TUESDAY, "pin", 5, 1, 9): 1
    }


@pytest.mark.parametrize("failures", [3, 4])
def test_daily_run_retries_three_times_at_30_minute_intervals(
    topics, monkeypatch, failures
):
    retry_delays = []

    def flaky_clean_topics(*_):
        if len(retry_delays) < failures:
            raise OSError("storage is away")
        return "cleaned"

    monkeypatch.setattr(daily, "clean_topics", flaky_clean_topics)
    monkeypatch.setattr(daily, "sleep", retry_delays.append)
    if failures > daily.RETRIES:
        with pytest.raises(OSError):
            daily.run_daily(topics, "unused", MONDAY)
    else:
        assert daily.run_daily(topics, "unused", MONDAY) == "cleaned"
    assert retry_delays == [timedelta(minutes=30).total_seconds()] * 3


@pytest.mark.parametrize(
    "merges", [[WEDNESDAY], [MONDAY, MONDAY, TUESDAY, WEDNESDAY, TUESDAY]]
)
def test_incremental_merge_with_restarts_matches_single_merge(
    spark, topics, tmp_path, merges
):
    history_df = clean_pin(
        create_df(spark, PIN.schema, [{"index": 0, "title": "old"}, {}])
    )
    for end_date in merges:
        posts = MergedPosts(spark, f"{tmp_path}/posts")
        posts.start(history_df)
        posts.merge(topics, end_date)
    expected = [
        (0, "old", None),
        (1, "first", MONDAY),
        (2, "first", TUESDAY),
        (3, "first", WEDNESDAY),
    ]
    assert rows(posts.read().select("ind", "title", "loaded_on")) == Counter(expected)
    assert posts.merged_dates() == {MONDAY, TUESDAY, WEDNESDAY}


def test_merge_skips_already_merged_dates(spark, topics, tmp_path):
    posts = MergedPosts(spark, f"{tmp_path}/posts")
    posts.start(clean_pin(create_df(spark, PIN.schema, [])))
    posts.merge(topics, MONDAY)
    write_topic_file(f"{topics.folder(PIN)}/landed_on={MONDAY}", {"index": 99})
    posts.merge(topics, TUESDAY)
    assert sorted(column(posts.read(), "ind")) == [0, 1, 2]


def test_merge_includes_late_arriving_partition(spark, configure, tmp_path):
    topics = TopicFolders(spark, str(tmp_path))
    posts = MergedPosts(spark, f"{tmp_path}/posts")
    posts.start(clean_pin(create_df(spark, PIN.schema, [{"index": 0}])))
    for key, day in [(1, MONDAY), (1, WEDNESDAY)]:
        write_topic_file(f"{topics.folder(PIN)}/landed_on={day}", {"index": key})
    assert posts.merge(topics, WEDNESDAY) == [MONDAY, WEDNESDAY]
    late_file = write_topic_file(
        f"{topics.folder(PIN)}/landed_on={TUESDAY}", {"index": 2}
    )

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = physical_plan(posts.new_posts(topics, TUESDAY))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert topics.lines_of_day(PIN, TUESDAY).inputFiles() == [f"file://{late_file}"]

    assert posts.merge(topics, WEDNESDAY) == [TUESDAY]
    merged_df = spark.read.parquet(f"{tmp_path}/posts")
    assert rows(merged_df["ind", "loaded_on"]) == Counter(
        [(0, None), (1, MONDAY), (2, TUESDAY)]
    )


def test_crafted_malformed_json_cannot_bypass_validation(spark):
    lines = [
        ("acct01.user", 0, '{"ind":1,"age":3},null] junk'),
        ("acct01.user", 0, '{"ind":1,"first_name":"\\q}'),
    ]
    validated_df = validation.validate_lines(
        create_df(spark, "topic string, partition_no int, line string", lines)
    )
    assert column(validated_df, "reason") == ["not_json"] * 2


def test_accepted_and_quarantined_lines_reconcile_with_input(spark, odd, tmp_path):
    output_table = StoredTable(spark, str(tmp_path))
    rejected_df = validation.quarantine_lines(odd.lines(), output_table)
    accepted_df = output_table.read().filter("verdict = 'accepted'")
    columns = ["line_id", "topic", "line"]
    assert rows(accepted_df.select(columns)) + rows(
        rejected_df.select(columns)
    ) == rows(odd.lines().select(columns))
    assert set(column(rejected_df, "reason")) == {
        "unread_folder",
        "blank",
        "not_json",
        "no_key",
        "bad_number",
    }
    assert len(list(tmp_path.glob("*/verdict=accepted/topic=*"))) == 3


def test_compaction_writes_one_file_for_small_partition(spark, data_dir):
    report_df = queries.compact_topic_files(spark, data_dir)
    assert_matches_sql(
        report_df.drop("files_out"), data_dir, sql.COMPACTED_FOLDER_CONTENTS
    )
    assert set(column(report_df, "files_out")) == {1}


def test_compaction_splits_large_partition_without_data_loss(odd, tmp_path):
    report = collect_as_dicts(
        compaction.compact_lines(odd.lines(), str(tmp_path), file_bytes=5000).report
    )
    assert all(
        1 <= folder["files_out"] <= 1 + folder["line_bytes"] / 5000 for folder in report
    )
    assert max(folder["files_out"] for folder in report) > 1
    files = tmp_path.glob("*/topics/*/partition=*/landed_on=*/part-*")
    output_lines = [
        line for path in files for line in path.read_text().split("\n")[:-1]
    ]
    assert Counter(output_lines) == Counter(
        line for line in column(odd.lines(), "line") if line and line.strip(" ")
    )


def test_records_round_trip_through_compaction(spark, odd, tmp_path):
    carriage_return_df = odd.lines().withColumn(
        "line", F.replace("line", F.lit(",\t"), F.lit(",\r"))
    )
    for _ in range(2):
        root, _ = compaction.compact_lines(carriage_return_df, str(tmp_path))
    assert root == compaction.get_latest_compacted_root(spark, str(tmp_path))
    assert rows(TopicFolders(spark, root).read(PIN)) == rows(odd.landed(PIN))
    batch.clean_topics(TopicFolders(spark, root), f"{tmp_path}/cleaned")
    cleaned_df = batch.union_topics(batch.read_cleaned(spark, f"{tmp_path}/cleaned"))
    assert_matches_sql(cleaned_df, odd.folder, sql.BATCH_CLEAN_TOPICS)


def test_compaction_does_not_publish_when_reconciliation_fails(spark, odd, tmp_path):
    with pytest.raises(ReconciliationError):
        compaction.compact_lines(
            odd.lines().withColumn("line", F.lit("two\nlines")), str(tmp_path)
        )
    assert compaction.get_latest_compacted_root(spark, str(tmp_path)) is None


def test_compaction_handles_empty_input(spark, empty_dir):
    assert queries.compact_topic_files(spark, empty_dir).isEmpty()


def test_wide_table_supports_year_partition_pruning_and_analysis_queries(
    spark, odd, odd_dir, tmp_path
):
    for _ in range(2):
        batch.build_wide_table(
            PostTables.build(odd.cleaned), StoredTable(spark, str(tmp_path))
        )
    wide_df = read_table(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(post_year" in physical_plan(
        wide_df.filter("post_year = 2020")
    )
    top_categories_df = questions.top_category_by_country(wide_df.filter("has_geo"))
    assert_matches_sql(top_categories_df, odd_dir, answers.TOP_CATEGORY_BY_COUNTRY)
