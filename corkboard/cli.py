"""Run a job from the command line. Every path may be any URI that Spark can reach."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from corkboard.catalog import all_queries
from corkboard.feed import backfill, envelopes, reconcile, sampling
from corkboard.feed.extract import IncrementalExtract
from corkboard.jobs import batch, compaction, daily, validation
from corkboard.jobs.merge import MergedPosts
from corkboard.model import DEFAULT_ACCOUNT, KINDS, PostTables
from corkboard.session import materialize
from corkboard.sources.database import read_jdbc_database
from corkboard.sources.dataset import Dataset
from corkboard.sources.stored import StoredTable, read_settings, read_table
from corkboard.sources.streams import CONNECTORS, Streams
from corkboard.sources.topics import TopicFolders, read_landed_lines
from corkboard.streaming import (
    answers,
    health,
    ingest,
    landing,
    matching,
    popularity,
    sessions,
)
from corkboard.streaming.job import RunningJobs, StreamJob, stream_session
from corkboard.streaming.records import WATERMARK_DELAY
from corkboard.streaming.sinks import CatalogTables, JobOutput

Arguments = argparse.Namespace

LIVE_JOBS = {
    "assemble": matching.assembly_job,
    "incomplete": matching.incomplete_posts_job,
    "health": health.feed_health_job,
    "popularity": popularity.hourly_popularity_job,
    "profiles": popularity.profile_upsert_job,
    "leaderboard": popularity.leaderboard_job,
    "top-category": answers.top_category_job,
    "median-followers": answers.median_followers_job,
    "trending": answers.trending_categories_job,
    "sessions": sessions.sessions_job,
}

GATEWAYS = {
    "topics": envelopes.publish_topic_envelopes,
    "streams": envelopes.publish_stream_envelopes,
}

OPTIONS = {
    "name": {"help": "a query that the list command shows"},
    "job": {"choices": LIVE_JOBS},
    "gateway": {"choices": GATEWAYS},
    "table": {"help": "the name of a stream table, such as acct01_geo_table"},
    "--data": {"required": True, "help": "a dataset folder"},
    "--topics": {"required": True, "help": "the folder that holds topics/"},
    "--output": {"required": True, "help": "the folder for what the job stores"},
    "--save": {
        "help": "store the result in this folder instead of showing its first rows"
    },
    "--account": {
        "default": DEFAULT_ACCOUNT,
        "help": "the account that names the topics, streams and tables",
    },
    "--format": {"default": "parquet", "help": "the format of stored tables"},
    "--table-name": {
        "help": "also publish the result in the catalog, by this name or prefix"
    },
    "--infer": {
        "action": "store_true",
        "help": "store numbers in the types that the files imply",
    },
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last landing date to take, in UTC",
    },
    "--retries": {"type": int, "default": daily.RETRIES},
    "--retry-minutes": {
        "type": float,
        "default": daily.RETRY_DELAY / timedelta(minutes=1),
    },
    "--cleaned": {"required": True, "help": "the output of the clean command"},
    "--history": {"required": True, "help": "a stored table of cleaned posts"},
    "--through": {
        "type": date.fromisoformat,
        "help": "the last landing date to merge; yesterday by default",
    },
    "--connector": {"choices": CONNECTORS, "default": "folder"},
    "--streams": {
        "required": True,
        "help": "the streams' root folder, Kafka servers or Kinesis region",
    },
    "--stream-settings": {
        "help": "a stored table of one row whose columns are connector options"
    },
    "--tables": {
        "required": True,
        "help": "the folder that holds the data of the stream tables",
    },
    "--checkpoints": {
        "required": True,
        "help": "the folder that holds a checkpoint for each table",
    },
    "--database": {"help": "the catalog database of the stream tables"},
    "--until-consumed": {
        "action": "store_true",
        "help": "stop when all records that are there have been taken",
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed at the first start; spark.sql.shuffle.partitions by default",
    },
    "--disorder": {
        "default": WATERMARK_DELAY,
        "help": "how far out of arrival order records may be read",
    },
    "--allow-late": {
        "action": "store_true",
        "help": "log records that come later than that instead of failing",
    },
    "--source": {
        "required": True,
        "help": "the database: a JDBC URL, or a dataset folder with a snapshot of it",
    },
    "--source-tables": {
        "nargs": 3,
        "default": [f"source_{kind.name}" for kind in KINDS],
        "metavar": "TABLE",
    },
    "--source-settings": {
        "help": "a stored table of one row whose columns are JDBC options"
    },
    "--outbox": {
        "required": True,
        "help": "the folder for the requests to the gateways",
    },
    "--count": {
        "type": int,
        "help": "the number of draws; as many as there are posts by default",
    },
    "--seed": {"type": int, "default": sampling.DEFAULT_SEED},
}

_TOPIC_OPTIONS = ("--topics", "--account")
_STREAM_OPTIONS = ("--connector", "--streams", "--stream-settings", "--account")
_SOURCE_OPTIONS = ("--source", "--source-tables", "--source-settings")
_RUN_OPTIONS = ("--until-consumed", "--state-partitions")
_OUTPUT_OPTIONS = ("--output", "--format")
_LIVE_OPTIONS = (
    *_STREAM_OPTIONS,
    *_OUTPUT_OPTIONS,
    "--table-name",
    *_RUN_OPTIONS,
    "--allow-late",
)
_CATALOG_OPTIONS = ("--tables", "--format", "--checkpoints", "--database")


def _topics(spark: SparkSession, args: Arguments) -> TopicFolders:
    return TopicFolders(spark, args.topics, args.account)


def _connector(spark: SparkSession, args: Arguments) -> Streams:
    options = read_settings(spark, args.stream_settings) if args.stream_settings else {}
    return CONNECTORS[args.connector](spark, args.streams, args.account, options)


def _streams(spark: SparkSession, args: Arguments) -> Streams:
    return _connector(stream_session(spark, args.state_partitions), args)


def _output(spark: SparkSession, args: Arguments) -> JobOutput:
    return JobOutput(spark, args.output, args.format, args.table_name)


def _run(job: StreamJob, args: Arguments) -> None:
    RunningJobs([job], args.until_consumed, args.allow_late).await_termination()


def _source(spark: SparkSession, args: Arguments) -> PostTables:
    if not args.source.startswith("jdbc:"):
        return Dataset(spark, args.source).database()
    options = read_settings(spark, args.source_settings) if args.source_settings else {}
    tables = {kind.name: table for kind, table in zip(KINDS, args.source_tables)}
    return read_jdbc_database(spark, args.source, tables, **options)


def _snapshot(spark: SparkSession, args: Arguments) -> PostTables:
    """Snapshot the source for multi-pass jobs. JDBC tables are materialized so every pass sees the same rows."""
    source = _source(spark, args)
    return (
        PostTables(*map(materialize, source))
        if args.source.startswith("jdbc:")
        else source
    )


def _catalog(spark: SparkSession, args: Arguments) -> CatalogTables:
    return CatalogTables(
        spark, args.tables, args.checkpoints, args.format, args.database
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a built-in query on a dataset folder."""
    result = all_queries()[args.name](spark, args.data)
    if not args.save:
        return result
    StoredTable(spark, args.save, args.format).replace(result)
    return None


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean the three topics into three stored tables, and print their paths."""
    paths = batch.clean_topics(
        _topics(spark, args), args.output, args.format, args.table_name, args.infer
    )
    print(*paths.values(), sep="\n")


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Clean the topics and store the results of the eight analytical queries."""
    batch.analyse_topics(_topics(spark, args), args.output, args.format)


def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the cleaned tables for one date, with retries."""
    retry_delay = timedelta(minutes=args.retry_minutes)
    daily.run_daily(
        _topics(spark, args),
        args.output,
        args.run_date,
        args.format,
        args.retries,
        retry_delay,
    )
    return daily.summarise_run(spark, args.output, args.run_date, args.format)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge newly landed posts into a stored table seeded from the history table."""
    posts = MergedPosts(spark, args.output, args.format)
    posts.start(read_table(spark, args.history, args.format))
    posts.merge(_topics(spark, args), args.through)


def _build_wide_table(spark: SparkSession, args: Arguments) -> None:
    """Join the three cleaned tables into one row per post, partitioned by year, and print the output path."""
    table = StoredTable(spark, args.output, args.format, args.table_name)
    batch.build_wide_table(batch.read_cleaned(spark, args.cleaned, args.format), table)
    print(table.location())


def _schemas(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the schemas found in the topic files with the declared schemas."""
    return validation.detect_schema_drift(_topics(spark, args)).orderBy(
        "topic", "field_name"
    )


def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the landed lines and mark each as accepted or quarantined."""
    output_table = StoredTable(spark, args.output, args.format)
    return (
        validation.quarantine_lines(
            read_landed_lines(spark, args.topics), output_table, args.account
        )
        .groupBy("reason")
        .count()
    )


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the landed files into a few large files per day, and print the new topics root."""
    root, report = compaction.compact_lines(
        read_landed_lines(spark, args.topics), args.output
    )
    print(root)
    return report


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Clean and ingest the three streams into three catalog tables."""
    streams = _streams(spark, args)
    tables = _catalog(spark, args)
    ingest.start_ingest(
        streams, tables, args.account, args.until_consumed
    ).await_termination()


def _land(spark: SparkSession, args: Arguments) -> None:
    """Write every raw stream record to the topic folders."""
    job = landing.landing_job(_streams(spark, args), _topics(spark, args), args.output)
    RunningJobs([job], args.until_consumed).await_termination()


def _reset(spark: SparkSession, args: Arguments) -> None:
    """Reset one stream table, and print the folders that it no longer uses."""
    print(*_catalog(spark, args).reset(args.table), sep="\n")


def _live(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming analysis job."""
    make_job = LIVE_JOBS[args.job]
    watermark_kwargs = (
        {"disorder": args.disorder}
        if "disorder" in inspect.signature(make_job).parameters
        else {}
    )
    _run(
        make_job(_streams(spark, args), _output(spark, args), **watermark_kwargs), args
    )


def _show_live(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the current output of a streaming analysis job."""
    return read_table(spark, f"{args.output}/table", args.format)


def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Recommend popular profiles from the history table for each incoming post."""
    history = read_table(spark, args.history, args.format)
    _run(
        popularity.recommendation_job(
            _streams(spark, args), history, _output(spark, args)
        ),
        args,
    )


def _totals(spark: SparkSession, args: Arguments) -> None:
    """Maintain running post totals per category across the history table and the stream."""
    history = read_table(spark, args.history, args.format)
    _run(
        answers.category_totals_job(
            _streams(spark, args), history, _output(spark, args)
        ),
        args,
    )


def _sample_topics(spark: SparkSession, args: Arguments) -> None:
    """Publish a random sample of database posts to the topics."""
    sampling.replay_sample(
        _snapshot(spark, args), [_topics(spark, args)], args.count, args.seed
    )


def _sample_streams(spark: SparkSession, args: Arguments) -> None:
    """Publish a random sample of database posts to folder or Kafka streams."""
    streams = _connector(spark, args)
    if not isinstance(streams, sampling.Destination):
        raise SystemExit(
            f"The {args.connector} connector cannot publish; use the envelopes command and its gateway."
        )
    sampling.replay_sample(_snapshot(spark, args), [streams], args.count, args.seed)


def _envelopes(spark: SparkSession, args: Arguments) -> None:
    """Store every database row as a request payload for the topic or stream gateway."""
    GATEWAYS[args.gateway](
        _source(spark, args), StoredTable(spark, args.output, args.format), args.account
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the topics with missing database rows, clean the topics, and verify completeness."""
    backfill.backfill(
        _snapshot(spark, args), _topics(spark, args), args.output, args.format
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the database posts above the high-water mark, and advance the mark."""
    IncrementalExtract(spark, args.output, args.format).run(_source(spark, args))


def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find database rows missing from the topics or stream tables, and store requests to resend them."""
    database = _snapshot(spark, args)
    gaps = StoredTable(spark, f"{args.outbox}/gaps")
    topic_tables = PostTables.build(_topics(spark, args).read)
    stream_tables = ingest.read_ingested_tables(_catalog(spark, args), args.account)
    report = reconcile.audit_deliveries(database, topic_tables, stream_tables, gaps)
    reconcile.resend_missing(database, gaps.read(), args.outbox, args.account)
    return report


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], DataFrame | None], Sequence[str]]
] = {
    "query": (_query, ("name", "--data", "--save", "--format")),
    "clean": (_clean, (*_TOPIC_OPTIONS, *_OUTPUT_OPTIONS, "--table-name", "--infer")),
    "analyse": (_analyse, (*_TOPIC_OPTIONS, *_OUTPUT_OPTIONS)),
    "daily": (
        _daily,
        (
            *_TOPIC_OPTIONS,
            *_OUTPUT_OPTIONS,
            "--run-date",
            "--retries",
            "--retry-minutes",
        ),
    ),
    "merge": (_merge, (*_TOPIC_OPTIONS, *_OUTPUT_OPTIONS, "--history", "--through")),
    "widen": (_build_wide_table, ("--cleaned", *_OUTPUT_OPTIONS, "--table-name")),
    "schemas": (_schemas, _TOPIC_OPTIONS),
    "quarantine": (_quarantine, (*_TOPIC_OPTIONS, *_OUTPUT_OPTIONS)),
    "compact": (_compact, ("--topics", "--output")),
    "ingest": (_ingest, (*_STREAM_OPTIONS, *_CATALOG_OPTIONS, *_RUN_OPTIONS)),
    "land": (_land, (*_STREAM_OPTIONS, "--topics", "--output", *_RUN_OPTIONS)),
    "reset": (_reset, ("table", *_CATALOG_OPTIONS)),
    "live": (_live, ("job", *_LIVE_OPTIONS, "--disorder")),
    "show-live": (_show_live, _OUTPUT_OPTIONS),
    "recommend": (_recommend, (*_LIVE_OPTIONS, "--history")),
    "totals": (_totals, (*_LIVE_OPTIONS, "--history")),
    "sample-topics": (
        _sample_topics,
        (*_SOURCE_OPTIONS, *_TOPIC_OPTIONS, "--count", "--seed"),
    ),
    "sample-streams": (
        _sample_streams,
        (*_SOURCE_OPTIONS, *_STREAM_OPTIONS, "--count", "--seed"),
    ),
    "envelopes": (
        _envelopes,
        ("gateway", *_SOURCE_OPTIONS, *_OUTPUT_OPTIONS, "--account"),
    ),
    "backfill": (_backfill, (*_SOURCE_OPTIONS, *_TOPIC_OPTIONS, *_OUTPUT_OPTIONS)),
    "extract": (_extract, (*_SOURCE_OPTIONS, *_OUTPUT_OPTIONS)),
    "repair": (
        _repair,
        (*_SOURCE_OPTIONS, *_TOPIC_OPTIONS, *_CATALOG_OPTIONS, "--outbox"),
    ),
}


def _parse(argv: Sequence[str] | None) -> Arguments:
    parser = argparse.ArgumentParser(prog="corkboard", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command == "query" and args.name not in all_queries():
        parser.error(
            f"there is no query named {args.name}; the list command shows them all"
        )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session configured by ``spark-submit``, falling back to a local session."""
    args = _parse(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:38} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig()
    spark = (
        SparkSession.builder.appName(f"corkboard {args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    handler, _ = COMMANDS[args.command]
    result = handler(spark, args)
    if result is not None:
        result.show(args.rows)
