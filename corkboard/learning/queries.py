"""Queries that train and apply the models on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corkboard.learning import categories, followers, recommendations, regions
from corkboard.model import PIN
from corkboard.operators.cleaning import clean_values
from corkboard.plans.reposts import with_reposted_profile
from corkboard.session import new_run_folder
from corkboard.sources.dataset import Dataset
from corkboard.sources.stored import StoredTable


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated post to the nearest of up to 20 k-means clusters."""
    centre_table = StoredTable(spark, new_run_folder(spark, "region-centres"))
    return regions.cluster_locations(
        Dataset(spark, data_dir).posts("coordinates"), centre_table
    )


def predict_post_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the post history and predict a category for each database post that is not in it."""
    dataset = Dataset(spark, data_dir)
    columns = ("category", *categories.TEXT_COLUMNS)
    model_path = new_run_folder(spark, "category-model")
    categories.train_category_model(dataset.posts(*columns), model_path)
    unseen_posts = dataset.source(PIN).join(
        dataset.archive(PIN).select(PIN.key).distinct(), PIN.key, "left_anti"
    )
    return categories.predict_categories(
        clean_values(unseen_posts, PIN, columns), model_path
    )


def category_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category model's precision and recall on held-out posts."""
    return categories.evaluate_predictions(predict_post_category(spark, data_dir))


def follower_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of age group and joining year on follower counts."""
    return followers.fit_follower_regression(
        Dataset(spark, data_dir).posts("follower_count", "age", "date_joined")
    )


def learned_profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten other profiles each poster is most likely to repost, with the interest that explains each."""
    pin = Dataset(spark, data_dir).posts(*recommendations.COLUMNS)
    interactions = recommendations.aggregate_interactions(with_reposted_profile(pin))
    model = StoredTable(spark, new_run_folder(spark, "profile-appeal")).replace(
        recommendations.train_recommender(interactions)
    )
    return recommendations.recommend_profiles(interactions, model)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on later reposts with a most-reposted baseline."""
    return recommendations.evaluate_hit_rate(
        Dataset(spark, data_dir).posts(*recommendations.COLUMNS)
    )
