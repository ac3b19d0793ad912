"""Incremental streaming aggregations for category and follower metrics.

Streaming state ensures that each post is emitted once. Each micro-batch is then merged into the
stored totals, so its cost depends on the new data rather than the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import utc_hour
from corkboard.model import GEO, KEY, PIN, USER
from corkboard.operators.ordering import lower_median
from corkboard.operators.relational import (
    desc_with_tiebreak,
    union_by_name,
    top_n_per_group,
)
from corkboard.operators.repeats import deduplicate_within_batches
from corkboard.plans.dimensions import age_group
from corkboard.plans.questions import leading_categories
from corkboard.sources.streams import Streams
from corkboard.streaming.job import StreamJob
from corkboard.streaming.records import (
    WATERMARK_DELAY,
    completed_posts,
    first_record_per_key,
    parse_keyed_records,
)
from corkboard.streaming.sinks import (
    JobOutput,
    Transform,
    upsert_batch,
    foreach_batch_job,
    running_totals_job,
)

# Batch ID for historical data loaded before a job's first micro-batch.
HISTORY_BATCH = -1


def merge_by_sum(group_columns: Sequence[str]) -> Transform:
    """Return a merge function that groups by ``group_columns`` and sums all other columns."""
    return lambda df: df.groupBy(*group_columns).agg(
        *[F.sum(c).alias(c) for c in df.columns if c not in group_columns]
    )


def top_category_job(streams: Streams, output: JobOutput) -> StreamJob:
    """Maintain the top categories for each country (question 1)."""
    posts = completed_posts(streams, {PIN: ["category"], GEO: ["country"]})
    counts = posts.select("country", "category", F.lit(1).alias("category_count"))
    merge = merge_by_sum(["country", "category"])
    return running_totals_job(
        "top_category", counts, output, merge, leading_categories, "update"
    )


def median_followers_job(streams: Streams, output: JobOutput) -> StreamJob:
    """Maintain the exact median follower count per age group using a running histogram (question 5)."""
    posts = completed_posts(streams, {PIN: ["follower_count"], USER: ["age"]})
    counts = posts.select(age_group(posts), "follower_count", F.lit(1).alias("posts"))

    def compute_medians(histogram: DataFrame) -> DataFrame:
        medians = lower_median(histogram, ["age_group"], "follower_count", "posts")
        return medians.withColumnRenamed("median", "median_follower_count")

    merge = merge_by_sum(["age_group", "follower_count"])
    return running_totals_job(
        "median_followers", counts, output, merge, compute_medians, "update"
    )


def trending_categories_job(
    streams: Streams,
    output: JobOutput,
    count: int = 3,
    span: str = "6 hours",
    disorder: str = WATERMARK_DELAY,
) -> StreamJob:
    """Maintain the top categories by distinct posts in arrival-time windows of length ``span``, sliding hourly."""
    records = parse_keyed_records(
        streams(PIN), PIN, ["category"], ["arrived_at"]
    ).filter(F.col("category").isNotNull())
    hourly_df = records.select(
        KEY, "category", utc_hour(F.col("arrived_at")).alias("hour")
    )
    counts = (
        deduplicate_within_batches(hourly_df, hourly_df.columns)
        .withWatermark("hour", disorder)
        .select(KEY, "category", F.window("hour", span, "1 hour"))
        .dropDuplicates()
        .select(
            F.col("window.start").alias("window_start"),
            "category",
            F.lit(1).alias("posts"),
        )
    )

    def rank_categories(totals: DataFrame) -> DataFrame:
        ranked_df = top_n_per_group(
            totals,
            ["window_start"],
            desc_with_tiebreak("posts", "category"),
            count,
            rank_as="category_rank",
        )
        return ranked_df.select("window_start", "category_rank", "category", "posts")

    return running_totals_job(
        "trending_categories",
        counts,
        output,
        merge_by_sum(["window_start", "category"]),
        rank_categories,
    )


def category_totals_job(
    streams: Streams, history: DataFrame, output: JobOutput
) -> StreamJob:
    """Maintain post counts per category, deduplicated across historical data and the live stream.

    The cleaned posts in ``history`` are read once, when the job is first created, and stored bucketed by
    key. Each micro-batch is anti-joined against them without shuffling the history. State holds only live keys.
    """
    history_table = output.batch_log("history", keyed=True)
    result_table = output.result_table()
    history_table.add(
        HISTORY_BATCH, history.select(KEY, "category").dropna(subset=[KEY])
    )

    def to_counts(posts: DataFrame, is_live: int) -> DataFrame:
        return posts.selectExpr(
            "category",
            f"{1 - is_live} AS history_posts",
            f"{is_live} AS live_posts",
            "1 AS total_posts",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = [to_counts(history_table.without_stored_keys(batch_df), is_live=1)]
        if batch_id == 0:
            increments.append(to_counts(history_table.read(), is_live=0))
        upsert_batch(
            result_table,
            batch_id,
            union_by_name(increments),
            merge_by_sum(["category"]),
        )

    return foreach_batch_job(
        "category_totals",
        first_record_per_key(streams(PIN), PIN, ["category"]),
        output,
        process_batch,
        result_table.read,
    )
