"""Validation of clicks on post images, and daily audience metrics per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date
from corkboard.model import KEY
from corkboard.operators.cleaning import NO_DATA_MARKERS
from corkboard.operators.relational import union_by_name, top_n_per_group
from corkboard.operators.skew import join_spread
from corkboard.sources.stored import StoredTable

WEEK_DAYS = 7


def clean_profile_name(column: str) -> Column:
    """Replace the placeholder name of an unreadable profile with null."""
    return F.when(
        ~F.col(column).isin(*NO_DATA_MARKERS["poster_name"]), F.col(column)
    ).alias(column)


def combine_post_sources(*sources: DataFrame) -> DataFrame:
    """Union tables of cleaned posts and deduplicate by key, preferring the source listed first."""
    combined = union_by_name(
        posts.withColumn("source_no", F.lit(priority))
        for priority, posts in enumerate(sources)
    )
    return top_n_per_group(
        combined.dropna(subset=[KEY]), [KEY], [F.col("source_no")]
    ).drop("source_no")


def validate_clicks(raw_clicks: DataFrame, posts: DataFrame) -> DataFrame:
    """Deduplicate clicks, enrich them with post columns, and set a rejection ``reason`` on invalid ones.

    The reasons are ``no_time``, ``no_key`` and ``unknown_post``. Hot join keys are salted.
    """
    clicks = top_n_per_group(raw_clicks, ["click_id"], [F.col("click_id")])
    clicks = clicks.withColumn("viewer_name", clean_profile_name("viewer_name"))
    clicked_posts = (
        raw_clicks.groupBy(KEY)
        .count()
        .join(posts.withColumn("is_known", F.lit(True)), KEY, "left")
    )
    enriched = join_spread(clicks, clicked_posts, [KEY], F.col("count"), "click_id")
    reason = (
        F.when(F.col("clicked_at").isNull(), "no_time")
        .when(F.col(KEY).isNull(), "no_key")
        .when(F.col("is_known").isNull(), "unknown_post")
    )
    return (
        union_by_name([enriched, clicks.filter(F.col(KEY).isNull())])
        .withColumn("reason", reason)
        .drop("count", "is_known")
    )


def store_clicks(
    raw_clicks: DataFrame, posts: DataFrame, table: StoredTable
) -> DataFrame:
    """Overwrite ``table`` with the validated clicks and return the valid ones.

    The table is partitioned into ``verdict=kept`` and ``verdict=quarantined``.
    """
    status = F.when(F.col("reason").isNull(), "kept").otherwise("quarantined")
    stored = table.replace(
        validate_clicks(raw_clicks, posts).withColumn("verdict", status), ["verdict"]
    )
    return stored.filter(F.col("verdict") == "kept").drop("verdict", "reason")


def compute_daily_audience(clicks: DataFrame) -> DataFrame:
    """Compute clicks, posts, viewers, rolling 7-day viewers and click share per UTC date and category.

    Each visit is expanded to the days until the viewer's next visit, capped at a week. A viewer's date
    ranges therefore never overlap, and the rolling distinct count reduces to a plain sum.
    """
    dated_clicks = clicks.withColumn("click_date", utc_date(F.col("clicked_at")))
    group_cols = ["click_date", "category"]
    clicks_per_post = dated_clicks.groupBy(*group_cols, KEY).agg(
        F.count("*").alias("clicks")
    )

    visits = (
        dated_clicks.dropna(subset=["viewer_name"])
        .select(*group_cols, "viewer_name")
        .distinct()
    )
    next_visit = F.lead("click_date").over(
        Window.partitionBy("category", "viewer_name").orderBy("click_date")
    )
    visit_ranges = visits.withColumn(
        "days", F.least(F.date_diff(next_visit, "click_date"), F.lit(WEEK_DAYS))
    )
    day_offsets = visit_ranges.select(
        *group_cols,
        F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("days_since"),
    )
    viewer_days = day_offsets.withColumn(
        "click_date", F.date_add("click_date", "days_since")
    )

    metrics = [
        F.sum("clicks").alias("clicks"),
        F.count(KEY).alias("posts"),
        F.count_if(F.col("days_since") == 0).alias("viewers"),
        F.count("days_since").alias("week_viewers"),
    ]
    report = (
        union_by_name([clicks_per_post, viewer_days])
        .groupBy(*group_cols)
        .agg(*metrics)
        .filter(F.col("posts") > 0)
    )
    return report.withColumn(
        "click_share",
        F.col("clicks") / F.sum("clicks").over(Window.partitionBy("click_date")),
    )
