"""Streaming jobs for profile popularity metrics and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import HOUR_SECONDS, period_number, utc_hour
from corkboard.model import GEO, KEY, PIN
from corkboard.operators.relational import desc_with_tiebreak, top_n_per_group
from corkboard.operators.repeats import deduplicate_by_key, deduplicate_within_batches
from corkboard.operators.skew import join_lookup, compute_salt
from corkboard.plans.dimensions import has_poster
from corkboard.sources.streams import Streams
from corkboard.streaming.job import StreamJob
from corkboard.streaming.records import (
    WATERMARK_DELAY,
    first_record_per_key,
    parse_keyed_records,
)
from corkboard.streaming.sinks import (
    JobOutput,
    append_job,
    upsert_batch,
    upsert_job,
    foreach_batch_job,
)

# A post is live if its records arrive within this interval after its event time. This excludes replayed old posts.
ACTIVE_DURATION = "2 hours"


def hourly_popularity_job(
    streams: Streams,
    output: JobOutput,
    hours_per_part: int = 1,
    disorder: str = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that maintains each poster's live post count and peak followers per event-time hour.

    Both inputs are deduplicated to prevent join fan-out. Geo records are made distinct, and only the
    first and last post record per key and hour are needed, as any matching two-hour range contains one.

    Join state is evicted for closed hours, but a key may be re-sent with a later timestamp. Counted
    posts are therefore logged in ``<folder>/counted``, and each micro-batch is deduplicated against them.
    It then rewrites only the affected result partitions, each covering ``hours_per_part`` hours.
    """
    is_live = F.col("arrived_at").between(
        F.col("timestamp"), F.col("timestamp") + F.expr(f"INTERVAL {ACTIVE_DURATION}")
    )
    locations = (
        parse_keyed_records(streams(GEO), GEO, ["timestamp"], ["arrived_at"])
        .filter(is_live)
        .drop("arrived_at")
    )
    locations = deduplicate_within_batches(locations, locations.columns).withWatermark(
        "timestamp", f"{ACTIVE_DURATION} {disorder}"
    )
    locations = locations.dropDuplicates().withColumnRenamed(KEY, "place_key")

    pins = parse_keyed_records(
        streams(PIN), PIN, ["poster_name", "follower_count"], ["arrived_at"]
    ).filter(has_poster())
    pins = deduplicate_within_batches(
        pins.withColumn("hour", utc_hour(F.col("arrived_at"))),
        [KEY, "hour"],
        ends_of="arrived_at",
    )
    pins = pins.withWatermark("arrived_at", disorder)

    joined = pins.join(locations, (F.col(KEY) == F.col("place_key")) & is_live)
    posts = joined.select(
        KEY,
        utc_hour(F.col("timestamp")).alias("window_start"),
        "poster_name",
        "follower_count",
    )
    counted = output.batch_log("counted", keyed=True)
    table = output.result_table()
    partition_key = period_number(F.col("window_start"), hours_per_part * HOUR_SECONDS)

    def merge(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("window_start", "poster_name")
        return grouped.agg(
            F.sum("posts").alias("posts"),
            F.max("follower_count").alias("follower_count"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counted.add(batch_id, counted.without_stored_keys(deduplicate_by_key(batch_df)))
        upsert_batch(
            table,
            batch_id,
            counted.read_partition(batch_id).withColumn("posts", F.lit(1)),
            merge,
            partition_key,
        )

    return foreach_batch_job(
        "hourly_popularity", posts, output, process_batch, table.read
    )


def profile_upsert_job(
    streams: Streams, output: JobOutput, parts: int = 1024
) -> StreamJob:
    """Build a job that upserts one row per poster: post count, latest key, and current and peak followers.

    The current follower count comes from the post with the highest key, tracked in ``counted_ind``. A
    replayed old post therefore never overwrites a newer value, and arrival order does not matter.

    Posters are hashed into ``parts`` partitions, a number that must not change for the table's lifetime.
    A micro-batch rewrites only the partitions that contain its posters.
    """
    followers = F.col("follower_count")
    posts = first_record_per_key(
        streams(PIN), PIN, ["poster_name", "follower_count"]
    ).filter(has_poster())
    updates = posts.select(
        "poster_name",
        F.lit(1).alias("posts"),
        F.col(KEY).alias("latest_ind"),
        followers,
        followers.alias("peak_followers"),
        F.when(followers.isNotNull(), F.col(KEY)).alias("counted_ind"),
    )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("poster_name").agg(
            F.sum("posts").alias("posts"),
            F.max("latest_ind").alias("latest_ind"),
            F.max_by(followers, "counted_ind").alias("follower_count"),
            F.max("peak_followers").alias("peak_followers"),
            F.max("counted_ind").alias("counted_ind"),
        )

    return upsert_job(
        "profile_upsert",
        updates,
        output,
        merge,
        compute_salt("poster_name", F.lit(parts)),
    )


def top_profiles_by_category(posts: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` posters by ``follower_count`` in each category, with their ``profile_rank``."""
    valid_posts = posts.dropna(subset=["category", "poster_name", "follower_count"])
    peaks = valid_posts.groupBy("category", "poster_name").agg(
        F.max("follower_count").alias("follower_count")
    )
    ranked = top_n_per_group(
        peaks,
        ["category"],
        desc_with_tiebreak("follower_count", "poster_name"),
        count,
        rank_as="profile_rank",
    )
    return ranked.select("category", "profile_rank", "poster_name", "follower_count")


def leaderboard_job(streams: Streams, output: JobOutput, count: int = 10) -> StreamJob:
    """Build a job that maintains the most followed profiles in each category.

    Peak follower counts never decrease, so a poster can only re-enter the leaderboard through a new post.
    Storing only the top ``count`` profiles therefore gives an exact result.
    """
    posts = first_record_per_key(
        streams(PIN), PIN, ["category", "poster_name", "follower_count"]
    )
    return upsert_job(
        "profile_leaderboard",
        posts,
        output,
        lambda df: top_profiles_by_category(df, count),
    )


def recommendation_job(
    streams: Streams, history: DataFrame, output: JobOutput, count: int = 3
) -> StreamJob:
    """Build a job that appends the most followed profiles in each new post's category, excluding its own poster.

    The cleaned posts in ``history`` are read once, when the job is built, into a lookup table with one row
    per category. Each row lists up to ``count + 1`` profiles, since the post's own poster may be among them.
    """
    profile = F.struct("profile_rank", "poster_name", "follower_count")
    top_by_category = top_profiles_by_category(history, count + 1).groupBy("category")
    candidate_lookup = output.working_table("shortlists").replace(
        top_by_category.agg(F.array_sort(F.collect_list(profile)).alias("profiles"))
    )
    posts = first_record_per_key(streams(PIN), PIN, ["category", "poster_name"])
    other_profiles = F.filter(
        "profiles",
        lambda candidate: ~candidate["poster_name"].eqNullSafe(F.col("poster_name")),
    )
    exploded_profiles = F.posexplode(F.slice(other_profiles, 1, count)).alias(
        "place", "pick"
    )
    selected_profiles = join_lookup(posts, candidate_lookup, ["category"], KEY).select(
        KEY, exploded_profiles
    )
    recommendations = selected_profiles.select(
        KEY,
        (F.col("place") + 1).alias("profile_rank"),
        F.col("pick.poster_name").alias("recommended_poster"),
        "pick.follower_count",
    )
    return append_job("profile_recommendations", recommendations, output)
