"""The eight standard business questions about categories, followers and users.

Questions 1 to 3 cover posts that have a geo record, and the rest cover posts that have a user
record. Where a question's wording differs from its established answer, both versions are implemented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.model import KEY, PostTables
from corkboard.operators.joining import join_records
from corkboard.operators.ordering import lower_median
from corkboard.operators.relational import desc_with_tiebreak, top_n_per_group
from corkboard.plans.dimensions import age_group, has_poster, joining_year, post_year
from corkboard.session import staged

# Inclusive year ranges covered by the questions.
POST_YEARS = (2018, 2022)
JOINING_YEARS = (2015, 2020)

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000

Years = tuple[int, int]


def _median_followers(accuracy: int) -> Column:
    return F.percentile_approx("follower_count", 0.5, accuracy).alias(
        "median_follower_count"
    )


def leading_categories(counts: DataFrame) -> DataFrame:
    """Return each country's top categories, including ties, given ``category_count`` per country and category."""
    return top_n_per_group(
        counts, ["country"], [F.desc("category_count")], keep_ties=True
    )


def top_category_by_country(posts: DataFrame) -> DataFrame:
    """Question 1: return the category with the most posts in each country."""
    return leading_categories(
        posts.groupBy("country", "category").agg(F.count("*").alias("category_count"))
    )


def category_counts_by_year(posts: DataFrame, years: Years = POST_YEARS) -> DataFrame:
    """Question 2 as worded: count posts per category and year."""
    in_range = posts.filter(post_year().between(*years))
    return in_range.groupBy(post_year(), "category").agg(
        F.count("*").alias("category_count")
    )


def top_category_by_year(posts: DataFrame, years: Years = POST_YEARS) -> DataFrame:
    """Question 2: return the single category with the most posts in each year."""
    return top_n_per_group(
        category_counts_by_year(posts, years),
        ["post_year"],
        desc_with_tiebreak("category_count", "category"),
    )


def max_followers_by_country_poster(posts: DataFrame) -> DataFrame:
    """Question 3, step 1: return the maximum follower count per country and poster."""
    return posts.groupBy("country", "poster_name").agg(
        F.max("follower_count").alias("follower_count")
    )


def top_poster_by_country(posts: DataFrame) -> DataFrame:
    """Question 3 as worded: return the named posters with the most followers in each country, including ties."""
    max_followers = max_followers_by_country_poster(
        posts.filter(has_poster() & F.col("follower_count").isNotNull())
    )
    return top_n_per_group(
        max_followers, ["country"], [F.desc("follower_count")], keep_ties=True
    )


def country_of_most_followed(posts: DataFrame) -> DataFrame:
    """Question 3, step 2: return the single country with the most followed poster.

    Aggregating directly by country gives the same maximum, so the per-poster aggregation of step 1 is skipped.
    """
    max_followers = posts.groupBy("country").agg(
        F.max("follower_count").alias("follower_count")
    )
    return max_followers.orderBy(
        *desc_with_tiebreak("follower_count", "country")
    ).limit(1)


def top_category_by_age_group(posts: DataFrame) -> DataFrame:
    """Question 4: return the single top category in each age group. Posts with a null category are not counted."""
    counts = posts.groupBy(age_group(posts), "category").agg(
        F.count("category").alias("category_count")
    )
    return top_n_per_group(
        counts, ["age_group"], desc_with_tiebreak("category_count", "category")
    )


def median_followers_by_age_group(
    posts: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Question 5: compute the approximate median follower count over each age group's posts."""
    return (
        posts.groupBy(age_group(posts))
        .agg(_median_followers(accuracy))
        .orderBy("age_group")
    )


def users_joined_by_year(user: DataFrame, years: Years = JOINING_YEARS) -> DataFrame:
    """Question 6: count user records by joining year, which is named ``post_year`` for historical reasons.

    There is one user record per post, so a user is counted once for each of their posts.
    """
    in_range = user.filter(joining_year().between(*years))
    return in_range.groupBy(joining_year().alias("post_year")).agg(
        F.count(KEY).alias("number_users_joined")
    )


def median_followers_by_joining_year(
    posts: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Question 7: compute the approximate median follower count per joining year, including the null year."""
    return posts.groupBy(joining_year()).agg(_median_followers(accuracy))


def exact_median_followers(posts: DataFrame, years: Years = JOINING_YEARS) -> DataFrame:
    """Question 7 as worded: compute the exact median for each joining year (named ``post_year``) in ``years``."""
    in_range = posts.filter(joining_year().between(*years))
    histogram = in_range.groupBy(joining_year(), "follower_count").agg(
        F.count("*").alias("posts")
    )
    medians = lower_median(histogram, ["joining_year"], "follower_count", "posts")
    return medians.select(
        F.col("joining_year").alias("post_year"),
        F.col("median").alias("median_follower_count"),
    )


def median_followers_by_age_and_year(
    posts: DataFrame, years: Years = JOINING_YEARS, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Question 8: compute the approximate median follower count by age group and joining year."""
    in_range = posts.filter(joining_year().between(*years))
    medians = in_range.groupBy(age_group(posts), joining_year()).agg(
        _median_followers(accuracy)
    )
    return medians.orderBy("joining_year", "age_group")


def answer_all(cleaned: PostTables) -> dict[int, DataFrame]:
    """Return the established answers keyed by question number, each with its own schema.

    Seven of them need a join, so it runs once and the required columns are staged with flags for
    the records each post has. Each answer then aggregates only the columns it needs.
    """
    tables = [
        cleaned.pin.select(KEY, "category", "follower_count"),
        cleaned.geo.select(KEY, "country", "timestamp", F.lit(True).alias("has_geo")),
        cleaned.user.select(KEY, "age", "date_joined", F.lit(True).alias("has_user")),
    ]
    posts = staged(join_records(tables, "left").drop(KEY), "joined-posts")
    posts_with_geo = posts.filter("has_geo")
    posts_with_user = posts.filter("has_user")
    return {
        1: top_category_by_country(posts_with_geo),
        2: top_category_by_year(posts_with_geo),
        3: country_of_most_followed(posts_with_geo),
        4: top_category_by_age_group(posts_with_user),
        5: median_followers_by_age_group(posts_with_user),
        6: users_joined_by_year(cleaned.user),
        7: median_followers_by_joining_year(posts_with_user),
        8: median_followers_by_age_and_year(posts_with_user),
    }
