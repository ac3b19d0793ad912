"""Distribution of posts across categories, and its trends over time.

Each analysis first aggregates posts into counts. Windows and subtotals then run on the aggregated
rows, whose number depends on the number of categories and periods rather than on post volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.operators.relational import collect_scalar
from corkboard.plans.dimensions import age_group, post_month, post_year
from corkboard.session import materialize


def _previous_period_count(count_column: str, period_number: Column) -> Column:
    """Return the category's count in the immediately preceding period, or 0 if that period has no row."""
    previous_period = (
        Window.partitionBy("category").orderBy(period_number).rangeBetween(-1, -1)
    )
    return F.coalesce(F.sum(count_column).over(previous_period), F.lit(0))


def top_categories_this_year(posts: DataFrame) -> DataFrame:
    """Rank categories by post count in the latest year with posts, and include the previous year's counts."""
    dated_posts = posts.dropna(subset=["timestamp"])
    counts = materialize(
        dated_posts.groupBy(post_year(), "category").agg(
            F.count("*").alias("category_count")
        )
    )
    latest_year = collect_scalar(counts, F.max("post_year"))
    return (
        counts.filter(F.col("category").isNotNull())
        .withColumn(
            "previous_count",
            _previous_period_count("category_count", F.col("post_year")),
        )
        .filter(F.col("post_year") == latest_year)
        .withColumn(
            "category_rank",
            F.rank().over(
                Window.partitionBy("post_year").orderBy(F.desc("category_count"))
            ),
        )
    )


def category_monthly_trend(posts: DataFrame) -> DataFrame:
    """Compute each category's monthly post count, share, month-over-month change and running total."""
    counts = (
        posts.dropna(subset=["timestamp"])
        .groupBy("category", post_month())
        .agg(F.count("*").alias("posts"))
    )
    month_number = F.year("post_month") * 12 + F.month("post_month")
    return counts.withColumns(
        {
            "month_share": F.col("posts")
            / F.sum("posts").over(Window.partitionBy("post_month")),
            "posts_change": F.col("posts")
            - _previous_period_count("posts", month_number),
            "running_posts": F.sum("posts").over(
                Window.partitionBy("category").orderBy("post_month")
            ),
        }
    )


def post_count_cube(posts: DataFrame) -> DataFrame:
    """Count posts by country, category, year and age group, with all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions (8, 4, 2 and 1 respectively),
    which distinguishes a subtotal from a null in the data.
    """
    dimensions = ["country", "category", "post_year", "age_group"]
    counts = posts.groupBy("country", "category", post_year(), age_group(posts)).agg(
        F.count("*").alias("posts")
    )
    cube = counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), F.sum("posts").alias("posts")
    )
    return cube.select("rolled_up", *dimensions, "posts")
