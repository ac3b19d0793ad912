"""Entry points that run each analysis on the topic history in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.model import GEO, PIN, USER, PostTables
from corkboard.operators.cleaning import clean_user
from corkboard.plans import content, posters, quality, questions, reposts, trends
from corkboard.session import new_run_folder
from corkboard.sources.dataset import Dataset
from corkboard.sources.stored import StoredTable


def top_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: return the most popular category in each country."""
    return questions.top_category_by_country(
        Dataset(spark, data_dir).posts("category", "country")
    )


def top_category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: return the most popular category in each year, 2018 to 2022."""
    return questions.top_category_by_year(
        Dataset(spark, data_dir).posts("category", "timestamp")
    )


def category_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 as worded: count posts per category and year, 2018 to 2022."""
    return questions.category_counts_by_year(
        Dataset(spark, data_dir).posts("category", "timestamp")
    )


def max_followers_by_country_poster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3, step 1: return the maximum follower count per country and poster."""
    posts = Dataset(spark, data_dir).posts("poster_name", "follower_count", "country")
    return questions.max_followers_by_country_poster(posts)


def top_poster_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3 as worded: return the most followed poster in each country."""
    return questions.top_poster_by_country(
        Dataset(spark, data_dir).posts("poster_name", "follower_count", "country")
    )


def country_of_most_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3, step 2: return the country of the most followed poster."""
    return questions.country_of_most_followed(
        Dataset(spark, data_dir).posts("follower_count", "country")
    )


def top_category_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: return the most popular category in each age group."""
    return questions.top_category_by_age_group(
        Dataset(spark, data_dir).posts("category", "age")
    )


def median_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: compute the median follower count per age group."""
    return questions.median_followers_by_age_group(
        Dataset(spark, data_dir).posts("follower_count", "age")
    )


def users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: count user records per joining year, 2015 to 2020."""
    return questions.users_joined_by_year(
        clean_user(Dataset(spark, data_dir).archive(USER))
    )


def median_followers_by_joining_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 7: compute the median follower count per joining year."""
    return questions.median_followers_by_joining_year(
        Dataset(spark, data_dir).posts("follower_count", "date_joined")
    )


def exact_median_followers_2015_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 7 as worded: compute the exact median follower count per joining year, 2015 to 2020."""
    return questions.exact_median_followers(
        Dataset(spark, data_dir).posts("follower_count", "date_joined")
    )


def median_followers_by_age_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 8: compute the median follower count per age group and joining year, 2015 to 2020."""
    posts = Dataset(spark, data_dir).posts("follower_count", "age", "date_joined")
    return questions.median_followers_by_age_and_year(posts)


def top_categories_this_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest year's categories by post count, and include the previous year's counts."""
    return trends.top_categories_this_year(
        Dataset(spark, data_dir).posts("category", "timestamp")
    )


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly post count, share and month-over-month change."""
    return trends.category_monthly_trend(
        Dataset(spark, data_dir).posts("category", "timestamp")
    )


def post_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by country, category, year and age group with all subtotals, for dashboards."""
    return trends.post_count_cube(
        Dataset(spark, data_dir).posts("category", "country", "timestamp", "age")
    )


def poster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each poster's activity, country count, main category and latest follower count."""
    posts = Dataset(spark, data_dir).posts(
        "poster_name", "category", "follower_count", "country", "timestamp"
    )
    return posters.poster_profiles(posts)


def poster_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poster's last follower count per active month and the gain since their previous active month."""
    return posters.follower_growth(
        Dataset(spark, data_dir).posts("poster_name", "follower_count", "timestamp")
    )


def joining_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active posters per year for each joining-year cohort."""
    return posters.joining_cohort_activity(
        Dataset(spark, data_dir).posts("poster_name", "timestamp", "date_joined")
    )


def approx_active_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posters per country and year, with totals, from stored sketches."""
    sketches = posters.active_poster_sketches(
        Dataset(spark, data_dir).posts("poster_name", "country", "timestamp")
    )
    return posters.active_posters(
        StoredTable(spark, new_run_folder(spark, "poster-sketches")).replace(sketches)
    )


def follower_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and upper percentiles of the follower counts in each category."""
    return posters.follower_quantiles_by_category(
        Dataset(spark, data_dir).posts("category", "follower_count")
    )


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used tags in each category."""
    return content.top_tags_by_category(
        Dataset(spark, data_dir).posts("category", "tag_list")
    )


def frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that appear on at least 0.5% of posts, with approximate counts."""
    return content.frequent_tags(Dataset(spark, data_dir).posts("tag_list"))


def media_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloaded and missing images per save location and media type."""
    posts = Dataset(spark, data_dir).posts(
        "save_location", "is_image_or_video", "image_src", "downloaded"
    )
    return content.media_download_report(posts)


def post_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and top category for each cell of a one-degree grid."""
    return content.post_density_grid(
        Dataset(spark, data_dir).posts("category", "coordinates")
    )


def reposted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return images posted more than once, with their reach and first poster."""
    dataset = Dataset(spark, data_dir)
    return reposts.reposted_images(
        dataset.posts("image_src", "poster_name"), dataset.cleaned(GEO, ["country"])
    )


def poster_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posters by PageRank over the repost graph."""
    return reposts.poster_influence_rank(
        Dataset(spark, data_dir).posts("image_src", "poster_name")
    )


def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posters into communities connected by shared images."""
    return reposts.repost_communities(
        Dataset(spark, data_dir).posts("image_src", "poster_name")
    )


def repeat_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each topic delivers duplicate records."""
    return quality.repeat_delivery_profile(
        PostTables.build(Dataset(spark, data_dir).archive)
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count join keys by which of their pin, geo and user records are present."""
    return quality.join_coverage(PostTables.build(Dataset(spark, data_dir).archive))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning sets to null, by column and cause."""
    return quality.cleaning_loss_report(
        PostTables.build(Dataset(spark, data_dir).archive)
    )


def follower_count_true_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true follower counts with the values produced by standard cleaning."""
    return quality.follower_count_true_value(Dataset(spark, data_dir).archive(PIN))


def implausible_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with implausible coordinates, ages or dates."""
    dataset = Dataset(spark, data_dir)
    return quality.implausible_posts(dataset.cleaned(GEO), dataset.cleaned(USER))
