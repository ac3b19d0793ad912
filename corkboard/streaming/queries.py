"""Run the streaming jobs against a dataset's recorded streams until all input is consumed.

``deliveries`` is the number of chunks the input is replayed in. The job restarts from its checkpoint
before each one. The number does not affect results unless noted otherwise.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.jobs.batch import union_answers
from corkboard.model import (
    DEFAULT_ACCOUNT,
    GEO,
    KEY,
    KINDS,
    PIN,
    USER,
    PostTables,
    RecordKind,
)
from corkboard.operators.cleaning import CLEAN_COLUMNS, clean_values
from corkboard.operators.relational import collect_scalar, union_by_name
from corkboard.plans.questions import answer_all
from corkboard.sources.dataset import Dataset
from corkboard.sources.topics import TopicFolders
from corkboard.streaming import (
    answers,
    clicks,
    health,
    ingest,
    landing,
    matching,
    popularity,
    sessions,
    waits,
)
from corkboard.streaming.job import RunningJobs
from corkboard.streaming.replay import DELIVERIES, Replay
from corkboard.streaming.sinks import CatalogTables

# Default arrival time at which the recovery simulations stop their stream.
SIMULATED_STOP_TIME = datetime(2023, 11, 10, tzinfo=UTC)


def _run_cleaning_stream(
    spark: SparkSession, data_dir: str, kind: RecordKind, deliveries: int
) -> DataFrame:
    replay = Replay(Dataset(spark, data_dir), [kind], deliveries)
    with CatalogTables.private(spark, replay.folder) as tables:
        return replay.play(ingest.cleaning_job(replay.streams, kind, tables))


def stream_clean_pin(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Run the cleaning stream for post records and return its output table."""
    return _run_cleaning_stream(spark, data_dir, PIN, deliveries)


def stream_clean_geo(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Run the cleaning stream for geo records and return its output table."""
    return _run_cleaning_stream(spark, data_dir, GEO, deliveries)


def stream_clean_user(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Run the cleaning stream for user records and return its output table."""
    return _run_cleaning_stream(spark, data_dir, USER, deliveries)


def _ingest_all(
    spark: SparkSession, data_dir: str, deliveries: int
) -> tuple[PostTables, RunningJobs]:
    replay = Replay(Dataset(spark, data_dir), KINDS, deliveries)
    with CatalogTables.private(spark, replay.folder) as tables:
        for _ in replay.deliveries():
            jobs = ingest.start_ingest(replay.streams, tables, until_consumed=True)
            jobs.await_termination()
        return ingest.read_ingested_tables(tables), jobs


def stream_ingest_all(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Run the three cleaning streams concurrently and return row counts and the key range for each table."""
    tables, jobs = _ingest_all(spark, data_dir, deliveries)

    def compute_table_stats(kind: RecordKind, query_name: str) -> DataFrame:
        converted_col = F.col(kind.time_field or "follower_count")
        return tables.of(kind).select(
            F.lit(kind.table_name(DEFAULT_ACCOUNT)).alias("table_name"),
            F.lit(query_name).alias("query_name"),
            F.count("*").alias("stored_rows"),
            F.count_if(F.col(KEY).isNull()).alias("keyless_rows"),
            F.min(KEY).alias("min_ind"),
            F.max(KEY).alias("max_ind"),
            F.count_if(F.col(KEY).isNotNull() & converted_col.isNotNull()).alias(
                "converted_rows"
            ),
        )

    return union_by_name(
        compute_table_stats(kind, query.name)
        for kind, query in zip(KINDS, jobs.queries)
    )


def stream_analysis_report(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return one report answering all eight questions from the cleaning streams' output tables."""
    tables, _ = _ingest_all(spark, data_dir, deliveries)
    return union_answers(answer_all(tables))


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = SIMULATED_STOP_TIME
) -> DataFrame:
    """Simulate a restart of the geo stream. ``run_no`` shows which of the two runs appended each row."""
    replay = Replay(Dataset(spark, data_dir), [GEO], [stop_at])
    with CatalogTables.private(spark, replay.folder) as tables:
        for run_no in replay.deliveries():
            replay.consume(
                ingest.cleaning_job(replay.streams, GEO, tables, run_no=run_no)
            )
        return tables.read(GEO.table_name(DEFAULT_ACCOUNT))


def stream_reset_and_replay(
    spark: SparkSession, data_dir: str, stop_at: datetime = SIMULATED_STOP_TIME
) -> DataFrame:
    """Simulate a reset and full reload of the user stream. ``load_no`` shows that no first-load rows remain."""
    replay = Replay(Dataset(spark, data_dir), [USER], [stop_at])
    table_name = USER.table_name(DEFAULT_ACCOUNT)
    with CatalogTables.private(spark, replay.folder) as tables:
        for load_no in replay.deliveries():
            if load_no > 1:
                tables.reset(table_name)
            replay.consume(
                ingest.cleaning_job(replay.streams, USER, tables, load_no=load_no)
            )
        return tables.read(table_name)


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Clean geo records with one hour of deduplication state and count the output rows per key as ``copies``.

    State is evicted between micro-batches, so this is the only result that can increase with more deliveries.
    """
    replay = Replay(Dataset(spark, data_dir), [GEO], deliveries)
    appended = replay.play(
        ingest.bounded_cleaning_job(replay.streams, GEO, replay.output)
    )
    agg_exprs = [F.first(name).alias(name) for name in CLEAN_COLUMNS[GEO]]
    return appended.groupBy(KEY).agg(*agg_exprs, F.count("*").alias("copies"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return hourly metrics on volume, malformed payloads and late posts for each stream."""
    replay = Replay(Dataset(spark, data_dir), KINDS, deliveries)
    return replay.play(health.feed_health_job(replay.streams, replay.output))


def stream_assemble_posts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the posts whose three records arrive within an hour.

    Early emission (``prompt``) is disabled because latency does not matter in a replay.
    """
    replay = Replay(Dataset(spark, data_dir), KINDS, deliveries)
    return replay.play(
        matching.assembly_job(replay.closing_streams, replay.output, prompt=False)
    )


def stream_incomplete_posts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return alerts for post records whose geo or user record does not arrive within an hour."""
    replay = Replay(Dataset(spark, data_dir), KINDS, deliveries)
    return replay.play(
        matching.incomplete_posts_job(replay.closing_streams, replay.output)
    )


def stream_poster_popularity(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return hourly live post and follower counts for each poster.

    The output is partitioned by day because each delivery spans several days.
    """
    replay = Replay(Dataset(spark, data_dir), [PIN, GEO], deliveries)
    return replay.play(
        popularity.hourly_popularity_job(
            replay.streams, replay.output, hours_per_part=24
        )
    )


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the poster popularity table upserted from the post stream. Each delivery touches every partition."""
    replay = Replay(Dataset(spark, data_dir), [PIN], deliveries)
    return replay.play(
        popularity.profile_upsert_job(replay.streams, replay.output, parts=16)
    ).drop("counted_ind")


def stream_top_profiles_by_category(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the ten most followed profiles in each category."""
    replay = Replay(Dataset(spark, data_dir), [PIN], deliveries)
    return replay.play(popularity.leaderboard_job(replay.streams, replay.output))


def stream_recommend_profiles(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Recommend three popular profiles from historical data for each incoming post."""
    dataset = Dataset(spark, data_dir)
    replay = Replay(dataset, [PIN], deliveries)
    # Duplicates cannot change a maximum, so skip deduplicating the history to avoid a shuffle.
    history = clean_values(
        dataset.archive(PIN), PIN, ["category", "poster_name", "follower_count"]
    ).dropna(subset=[KEY])
    return replay.play(
        popularity.recommendation_job(replay.streams, history, replay.output)
    )


def stream_top_category_by_country(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Compute the top category per country (question 1) from the streams."""
    replay = Replay(Dataset(spark, data_dir), [PIN, GEO], deliveries)
    return replay.play(answers.top_category_job(replay.streams, replay.output))


def stream_median_followers_by_age_group(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Compute the median follower count per age group (question 5) from the streams."""
    replay = Replay(Dataset(spark, data_dir), [PIN, USER], deliveries)
    return replay.play(answers.median_followers_job(replay.streams, replay.output))


def stream_trending_categories(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the three most active categories in each six-hour window."""
    replay = Replay(Dataset(spark, data_dir), [PIN], deliveries)
    return replay.play(answers.trending_categories_job(replay.streams, replay.output))


def combined_category_totals(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return category totals across the historical data and the post stream."""
    dataset = Dataset(spark, data_dir)
    replay = Replay(dataset, [PIN], deliveries)
    return replay.play(
        answers.category_totals_job(
            replay.streams, dataset.cleaned(PIN, ["category"]), replay.output
        )
    )


def stream_posting_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the posting sessions of each poster."""
    replay = Replay(Dataset(spark, data_dir), [PIN], deliveries)
    return replay.play(sessions.sessions_job(replay.closing_streams, replay.output))


def stream_open_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the sessions still open at the end of the input: those with a record in its last 30 minutes."""
    dataset = Dataset(spark, data_dir)
    replay = Replay(dataset, [PIN], deliveries)
    replay.play(sessions.sessions_job(replay.streams, replay.output))
    return sessions.open_sessions(
        replay.output, as_of=collect_scalar(dataset.recorded(PIN), F.max("arrived_at"))
    )


def stream_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lateness, arrival gaps and redelivery delays to help tune the streaming jobs' time limits."""
    return waits.compute_wait_profile(
        PostTables.build(Dataset(spark, data_dir).recorded)
    )


def stream_click_popularity(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Score each profile by the clicks on its posts, using exponential decay with a one-day half-life."""
    dataset = Dataset(spark, data_dir)
    replay = Replay(dataset, [PIN], deliveries)
    history = dataset.cleaned(PIN, ["poster_name"])
    return replay.play(
        clicks.click_popularity_job(
            replay.add_clicks(), replay.streams, history, replay.output
        )
    )


def stream_land_topic_files(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Write the raw stream records to the topic folders and count the landed lines by date and key."""
    replay = Replay(Dataset(spark, data_dir), KINDS, deliveries)
    return replay.play(
        landing.landing_job(
            replay.streams, TopicFolders(spark, replay.folder), replay.folder
        )
    )
