"""Last-click attribution of follows to posts by the followed profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.audience.clicks import clean_profile_name
from corkboard.functions.times import HOUR_MICROS, HOUR_SECONDS, period_number
from corkboard.model import KEY
from corkboard.operators.relational import union_by_name


def attribute_follows(
    follows: DataFrame, clicks: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Return each follow between named profiles with its qualifying click count and last qualifying click.

    A click qualifies if the follow comes at most ``lookback_hours`` later. ``clicks`` must be validated
    and include the post's ``poster_name`` and ``category``.

    To avoid a range join, follows and clicks are unioned into one timeline per viewer and poster. A click
    adds 1 when it occurs and subtracts 1 when it expires, and each follow takes the running total.
    To keep window partitions small, the timeline is split into buckets of ``lookback_hours``, and each
    click is replicated into the next bucket.
    """
    follow_events = follows.select(
        "follow_id",
        clean_profile_name("follower_name").alias("viewer_name"),
        clean_profile_name("poster_name"),
        period_number(F.col("followed_at"), lookback_hours * HOUR_SECONDS).alias(
            "span"
        ),
        F.unix_micros("followed_at").alias("micros"),
    )
    click_bucket = period_number(F.col("clicked_at"), lookback_hours * HOUR_SECONDS)
    click_events = clicks.select(
        "viewer_name",
        "poster_name",
        F.explode(F.array(click_bucket, click_bucket + 1)).alias("span"),
        F.unix_micros("clicked_at").alias("micros"),
        F.struct("click_id", "clicked_at", KEY, "category").alias("click"),
    )
    keys = ["viewer_name", "poster_name", "span"]
    deltas = F.when(F.col("click").isNull(), F.lit([0])).otherwise(F.lit([1, -1]))
    events = (
        union_by_name([follow_events, click_events])
        .dropna(subset=keys)
        .repartition(*keys)
        .withColumn("step", F.explode(deltas))
    )

    event_time = F.col("micros") + F.when(
        F.col("step") < 0, lookback_hours * HOUR_MICROS
    ).otherwise(0)
    ordered_window = Window.partitionBy(*keys).orderBy(
        event_time, F.desc("step"), "click.click_id"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_click = F.last(F.when(F.col("step") > 0, F.col("click")), ignorenulls=True)
    running_cols = {
        "leading_clicks": F.sum("step").over(running_window),
        "click": last_click.over(running_window),
    }
    attributed = events.withColumns(running_cols).filter(F.col("step") == 0)
    unexpired_click = F.when(F.col("leading_clicks") > 0, F.col("click"))
    return attributed.withColumn("click", unexpired_click).select(
        "follow_id", "poster_name", "leading_clicks", "click.*"
    )
