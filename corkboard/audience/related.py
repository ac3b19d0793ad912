"""Related posts based on co-clicks: clicks by the same viewer close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.audience.clicks import clean_profile_name
from corkboard.functions.times import period_number
from corkboard.model import KEY
from corkboard.operators.relational import top_n_per_group
from corkboard.operators.skew import (
    explode_salts,
    join_spread,
    compute_salt,
    salt_bucket_count,
)
from corkboard.session import staged

# Approximate number of one viewer's posts that a task compares on each side of the self-join.
POSTS_PER_BLOCK = 500

_SLOT_KEY = ["viewer_name", "slot"]


def _co_click_pairs(
    visits: DataFrame, gap_micros: int, posts_per_block: int
) -> DataFrame:
    """Return the pairs of posts that each viewer clicked within ``gap_micros``, lower key first.

    Time slots are as long as the gap, so a post can only pair with posts in the same or previous slot.
    The pair count is quadratic in slot size, so large slots are salted into blocks joined by many tasks.
    """
    current_slot = visits.withColumn("is_own", F.lit(True))
    slot_posts = current_slot.union(
        current_slot.withColumns({"slot": F.col("slot") + 1, "is_own": F.lit(False)})
    )
    slot_sizes = slot_posts.groupBy(*_SLOT_KEY).agg(
        F.count("*").alias("size"), F.max("is_own").alias("has_own")
    )
    eligible_slots = slot_sizes.filter(F.col("has_own") & (F.col("size") > 1))
    eligible_posts = staged(
        join_spread(slot_posts, eligible_slots, _SLOT_KEY, F.col("size"), KEY),
        "slot-posts",
    )

    num_blocks = salt_bucket_count(F.col("size"), posts_per_block)
    left = (
        eligible_posts.filter("is_own")
        .withColumn("row", compute_salt(KEY, num_blocks))
        .withColumn("column", explode_salts(num_blocks))
    )
    right = eligible_posts.withColumn(
        "column", compute_salt(KEY, num_blocks)
    ).withColumn("row", explode_salts(num_blocks))
    left_key = F.col(f"one.{KEY}")
    right_key = F.col(f"other.{KEY}")
    is_within_gap = (left_key != right_key) & (
        F.col("one.first") - F.col("other.last") <= gap_micros
    )
    candidate_pairs = left.alias("one").join(
        right.alias("other"), [*_SLOT_KEY, "row", "column"]
    )
    pairs = candidate_pairs.filter(
        F.when(F.col("other.is_own"), left_key < right_key).otherwise(is_within_gap)
    )
    return pairs.select(
        "viewer_name",
        F.least(left_key, right_key).alias("low"),
        F.greatest(left_key, right_key).alias("high"),
    )


def find_related_posts(
    raw_clicks: DataFrame,
    top_n: int = 10,
    gap_minutes: int = 30,
    posts_per_block: int = POSTS_PER_BLOCK,
) -> DataFrame:
    """For each post, return the ``top_n`` posts that the most named viewers clicked within ``gap_minutes`` of it.

    Ties go to the post with fewer total viewers, as the stronger signal, and then to the lower key.
    Only a viewer's first and last click on a post in each time slot are compared.
    """
    clicks = raw_clicks.select(
        clean_profile_name("viewer_name"), KEY, "clicked_at"
    ).dropna()
    grouped_clicks = clicks.groupBy(
        "viewer_name",
        period_number(F.col("clicked_at"), gap_minutes * 60).alias("slot"),
        KEY,
    )
    click_micros = F.unix_micros("clicked_at")
    visits = staged(
        grouped_clicks.agg(
            F.min(click_micros).alias("first"), F.max(click_micros).alias("last")
        ),
        "visits",
    )

    co_clicks = _co_click_pairs(visits, gap_minutes * 60_000_000, posts_per_block)
    pairs = staged(
        co_clicks.groupBy("low", "high").agg(
            F.count_distinct("viewer_name").alias("shared_viewers")
        ),
        "pairs",
    )
    symmetric_pairs = pairs.union(pairs.select("high", "low", "shared_viewers")).toDF(
        KEY, "related_ind", "shared_viewers"
    )
    viewer_counts = (
        visits.groupBy(KEY)
        .agg(F.count_distinct("viewer_name"))
        .toDF("related_ind", "related_viewers")
    )
    post_stats = viewer_counts.join(
        symmetric_pairs.groupBy("related_ind").count(), "related_ind"
    )
    enriched_pairs = join_spread(
        symmetric_pairs, post_stats, ["related_ind"], F.col("count"), KEY
    )

    order_by = [
        F.desc("shared_viewers"),
        F.col("related_viewers"),
        F.col("related_ind"),
    ]
    top_related = top_n_per_group(
        enriched_pairs, [KEY], order_by, top_n, rank_as="related_rank"
    )
    return top_related.select(
        KEY, "related_rank", "related_ind", "shared_viewers", "related_viewers"
    )
