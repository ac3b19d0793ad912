"""Entry points that run the batch jobs on a dataset folder. Each run writes to a new path in the shared folder."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date
from corkboard.jobs import batch, compaction, daily, parity, validation
from corkboard.jobs.merge import MergedPosts
from corkboard.model import GEO, PIN, USER, PostTables, RecordKind
from corkboard.operators import cleaning
from corkboard.operators.relational import collect_scalar, union_by_name
from corkboard.session import new_run_folder
from corkboard.sources.dataset import Dataset
from corkboard.sources.stored import StoredTable
from corkboard.sources.topics import TopicFolders, topic_lines


def _last_landing_date(lines_df: DataFrame) -> date:
    return (
        collect_scalar(lines_df, utc_date(F.max("landed_at")))
        or datetime.now(UTC).date()
    )


def clean_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived posts."""
    return cleaning.clean_pin(Dataset(spark, data_dir).archive(PIN))


def clean_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived post locations."""
    return cleaning.clean_geo(Dataset(spark, data_dir).archive(GEO))


def clean_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived uploader records."""
    return cleaning.clean_user(Dataset(spark, data_dir).archive(USER))


def batch_clean_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landed lines as topic folders, clean them into three tables and return their union."""
    folder = new_run_folder(spark, "batch")
    topics = TopicFolders(spark, folder).restore(
        Dataset(spark, data_dir).lines(), dated=False
    )
    paths = batch.clean_topics(topics, f"{folder}/cleaned")
    return batch.union_topics(
        PostTables.build(lambda kind: spark.read.load(paths[kind.name], "parquet"))
    )


def batch_clean_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the topic folders with inferred types, returning inferred numeric columns as strings with their stored type."""
    folder = new_run_folder(spark, "inferred")
    topics = TopicFolders(spark, folder).restore(
        Dataset(spark, data_dir).lines(), dated=False
    )
    paths = batch.clean_topics(topics, f"{folder}/cleaned", infer=True)

    def read_with_numbers_as_strings(kind: RecordKind) -> DataFrame:
        df = spark.read.load(paths[kind.name], "parquet")
        column = {PIN: "downloaded", GEO: "coordinates", USER: "age"}[kind]
        stored_type = df.schema[column].dataType
        stored_type, output_type = (
            (stored_type.elementType, "array<string>")
            if kind == GEO
            else (stored_type, "string")
        )
        return df.withColumns(
            {
                column: F.col(column).cast(output_type),
                "stored_type": F.lit(stored_type.simpleString()),
            }
        )

    combined_df = batch.union_topics(PostTables.build(read_with_numbers_as_strings))
    return combined_df.select(*combined_df.drop("stored_type").columns, "stored_type")


def batch_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all eight questions from the landed topic files, in one report."""
    folder = new_run_folder(spark, "analysis")
    topics = TopicFolders(spark, folder).restore(
        Dataset(spark, data_dir).lines(), dated=False
    )
    return batch.union_answers(batch.analyse_topics(topics, f"{folder}/analysis"))


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily rebuild for the latest landing date and the day before, rerun the latest, and summarise both."""
    lines_df = Dataset(spark, data_dir).lines()
    folder = new_run_folder(spark, "daily")
    topics = TopicFolders(spark, folder).restore(lines_df)
    output = f"{folder}/cleaned"
    latest_date = _last_landing_date(lines_df)
    run_dates = [latest_date - timedelta(days=1), latest_date]
    for run_date in [*run_dates, latest_date]:
        daily.run_daily(topics, output, run_date, retry_delay=timedelta(seconds=1))
    return union_by_name(
        daily.summarise_run(spark, output, run_date) for run_date in run_dates
    )


def merge_new_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a post table from historical data and merge in the landed files for every date."""
    dataset = Dataset(spark, data_dir)
    folder = new_run_folder(spark, "merge")
    lines_df = topic_lines(dataset.lines(), PIN)
    posts = MergedPosts(spark, f"{folder}/posts")
    posts.start(dataset.cleaned(PIN))
    posts.merge(
        TopicFolders(spark, folder).restore(lines_df),
        through=_last_landing_date(lines_df),
    )
    return posts.read().select(
        "ind", "title", "follower_count", "poster_name", "category", "loaded_on"
    )


def post_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per post with its location and uploader, partitioned by year, and read the table back."""
    cleaned_tables = PostTables.build(Dataset(spark, data_dir).cleaned)
    return batch.build_wide_table(
        cleaned_tables, StoredTable(spark, new_run_folder(spark, "wide-posts"))
    )


def infer_topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schemas inferred from the landed files with the declared schemas."""
    topics = TopicFolders(spark, new_run_folder(spark, "schemas")).restore(
        Dataset(spark, data_dir).lines(), dated=False
    )
    return validation.detect_schema_drift(topics)


def quarantine_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed lines that the batch job would skip or corrupt, recording the reason for each."""
    output_table = StoredTable(spark, new_run_folder(spark, "judged-lines"))
    return validation.quarantine_lines(
        Dataset(spark, data_dir).lines(for_parsing=True), output_table
    )


def compact_topic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small landed files into large daily files and return per-partition statistics."""
    return compaction.compact_lines(
        Dataset(spark, data_dir).lines(), new_run_folder(spark, "compacted")
    ).report


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same cleaning to the landed files and the recorded streams, and compare them by key."""
    dataset = Dataset(spark, data_dir)
    batch_tables = PostTables.build(dataset.landed)
    stream_tables = PostTables.build(dataset.streamed)
    return parity.compare_batch_and_stream(
        cleaning.clean_all(batch_tables), cleaning.clean_all(stream_tables)
    )
