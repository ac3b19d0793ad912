"""Poster-level analyses. Posters are identified by an exact match on ``poster_name``.

One poster may account for a large share of all posts. To avoid skew, posts are always pre-aggregated
map-side on a finer-grained key before any shuffle by poster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.model import KEY
from corkboard.plans.dimensions import has_poster, joining_year, post_month, post_year

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error below 1%.
SKETCH_PRECISION = 14

# Aggregation levels of the active poster report, ordered by grouping ID.
GRAINS = ("country_year", "country", "year", "all")

FOLLOWER_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def poster_profiles(posts: DataFrame) -> DataFrame:
    """Summarize each poster's activity, country count, main category and latest timestamped follower count."""
    has_follower_snapshot = (
        F.col("timestamp").isNotNull() & F.col("follower_count").isNotNull()
    )
    partial_aggs = (
        posts.filter(has_poster())
        .groupBy("poster_name", "category", "country")
        .agg(
            F.count("*").alias("posts"),
            F.min("timestamp").alias("first_post"),
            F.max("timestamp").alias("last_post"),
            F.max(
                F.when(
                    has_follower_snapshot, F.struct("timestamp", KEY, "follower_count")
                )
            ).alias("latest"),
        )
    )
    category_posts = F.sum("posts").over(Window.partitionBy("poster_name", "category"))
    category_sort_key = F.when(
        F.col("category").isNotNull(),
        F.struct((-category_posts).alias("fewer"), "category"),
    )
    # Each poster now has one row per category and country, so one shuffle by poster covers the remaining steps.
    return (
        partial_aggs.repartition("poster_name")
        .withColumn("standing", category_sort_key)
        .groupBy("poster_name")
        .agg(
            F.sum("posts").alias("posts"),
            F.count_distinct("country").alias("countries"),
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.min("standing")["category"].alias("main_category"),
            F.max("latest")["follower_count"].alias("latest_followers"),
        )
    )


def follower_growth(posts: DataFrame) -> DataFrame:
    """Return each poster's latest follower count per month and the gain since their previous active month.

    ``monthly_gain`` divides the gain by the months elapsed, so growth is comparable regardless of
    posting frequency. Posts with a null timestamp or follower count are excluded.
    """
    valid_posts = posts.dropna(subset=["poster_name", "timestamp", "follower_count"])
    latest_count = F.max(F.struct("timestamp", KEY, "follower_count"))[
        "follower_count"
    ].alias("follower_count")
    monthly_df = valid_posts.groupBy("poster_name", post_month()).agg(
        F.count("*").alias("posts"), latest_count
    )
    window = Window.partitionBy("poster_name").orderBy("post_month")
    gain = F.col("follower_count").cast("bigint") - F.lag("follower_count").over(window)
    month_number = F.year("post_month") * 12 + F.month("post_month")
    return monthly_df.withColumns(
        {
            "gain": gain,
            "monthly_gain": gain / (month_number - F.lag(month_number).over(window)),
        }
    )


def joining_cohort_activity(posts: DataFrame) -> DataFrame:
    """Return the size and yearly activity of each cohort, grouping posters by their earliest joining year."""
    valid_posts = posts.dropna(subset=["poster_name", "timestamp", "date_joined"])
    poster_years = valid_posts.groupBy("poster_name", post_year()).agg(
        F.count("*").alias("posts"), F.min(joining_year()).alias("joining_year")
    )
    window = Window.partitionBy("poster_name")
    poster_cohorts = poster_years.withColumns(
        {
            "joining_year": F.min("joining_year").over(window),
            "first_year": F.min("post_year").over(window),
        }
    )
    activity = poster_cohorts.groupBy("joining_year", "post_year").agg(
        F.sum("posts").alias("posts"),
        F.count("*").alias("active_posters"),
        F.count_if(F.col("post_year") == F.col("first_year")).alias("newcomers"),
    )
    # Every poster is a newcomer in exactly one year, so summing newcomers gives the cohort size.
    cohort_stats = activity.withColumn(
        "cohort_posters", F.sum("newcomers").over(Window.partitionBy("joining_year"))
    )
    return cohort_stats.drop("newcomers").withColumn(
        "active_share", F.col("active_posters") / F.col("cohort_posters")
    )


def active_poster_sketches(posts: DataFrame) -> DataFrame:
    """Compute the post count and a HyperLogLog sketch of posters for each country and year.

    Names are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("poster_name"), SKETCH_PRECISION).alias(
        "sketch"
    )
    return (
        posts.filter(has_poster())
        .groupBy("country", post_year())
        .agg(F.count("*").alias("posts"), sketch)
    )


def active_posters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posters at every grain by merging sketches, which may come from multiple loads."""
    grain = F.get(F.array(*map(F.lit, GRAINS)), F.grouping_id().cast("int"))
    merged_df = sketches.cube("country", "post_year").agg(
        grain.alias("grain"),
        F.sum("posts").alias("posts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("posters"),
    )
    return merged_df.select("grain", "country", "post_year", "posts", "posters")


def follower_quantiles_by_category(
    posts: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate follower count quantiles per category, with a relative rank error of at most 1 / ``accuracy``."""
    category_stats = posts.groupBy("category").agg(
        F.count("follower_count").alias("value_count"),
        F.min("follower_count").alias("min_followers"),
        F.percentile_approx(
            "follower_count", list(FOLLOWER_QUANTILES.values()), accuracy
        ).alias("quantiles"),
        F.max("follower_count").alias("max_followers"),
    )
    quantiles = [
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(FOLLOWER_QUANTILES)
    ]
    return category_stats.select(
        "category", "value_count", "min_followers", *quantiles, "max_followers"
    )
