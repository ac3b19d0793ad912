"""Tests for the ML models, using NumPy reference results and held-out posts."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corkboard.learning import categories, queries, recommendations, regions
from corkboard.operators.sql import GEOS, PINS, USERS
from corkboard.plans.reposts import with_reposted_profile
from corkboard.sources.stored import StoredTable
from tests.support import column, collect_as_dicts, rows, run_sql, create_df

TEXT_SCHEMA = (
    "ind bigint, category string, title string, description string, tag_list string"
)


def test_clustering_converges_to_low_cost_and_assigns_nearest_centroid(spark, data_dir):
    valid_geo_sql = f"SELECT * FROM {GEOS} WHERE abs(coordinates[1]) <= 90 AND abs(coordinates[2]) <= 180 ORDER BY ind"
    locations = run_sql(data_dir, valid_geo_sql)
    assignments = queries.location_clusters(spark, data_dir).orderBy("ind").toPandas()
    assert list(assignments.ind) == [row["ind"] for row in locations]
    assert assignments.cluster_id.between(0, 19).all()

    points = np.array([row["coordinates"] for row in locations])
    centroids = assignments[["centre_latitude", "centre_longitude"]].to_numpy()
    costs = ((points - centroids) ** 2).sum(axis=1)
    min_costs = (
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    clusters = [
        points[assignments.cluster_id == cluster_id]
        for cluster_id in set(assignments.cluster_id)
    ]
    assert costs == pytest.approx(min_costs, abs=1e-9)
    assert costs.sum() <= 0.1 * len(points) * points.var(axis=0).sum()
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        >= 0.99 * costs.sum()
    )


def test_clustering_stores_points_as_centroids_when_fewer_than_k(spark, tmp_path):
    geo_df = create_df(
        spark,
        "ind bigint, coordinates array<double>",
        [(1, [1, 2]), (2, [1, 2]), (3, [-5, 9])],
    )
    centroid_table = StoredTable(spark, str(tmp_path))
    assignments_df = regions.cluster_locations(geo_df, centroid_table)
    assert set(rows(assignments_df.drop("cluster_id"))) == {
        (1, 1, 2),
        (2, 1, 2),
        (3, -5, 9),
    }
    assert set(rows(assignments_df.drop("ind"))) == set(rows(centroid_table.read()))


def test_follower_regression_matches_numpy_least_squares(spark, data_dir):
    predicate = "follower_count >= 0 AND age >= 18 AND date_joined IS NOT NULL"
    posts = run_sql(
        data_dir, f"SELECT * FROM {PINS} JOIN {USERS} USING (ind) WHERE {predicate}"
    )
    uploaders = [(post["date_joined"].year, post["age"]) for post in posts]
    features = [
        [1, year - 2015, 25 <= age <= 35, 36 <= age <= 50, age > 50]
        for year, age in uploaders
    ]
    expected = np.linalg.lstsq(
        np.array(features, dtype=float),
        np.log1p([post["follower_count"] for post in posts]),
    )[0]
    coefficients_df = queries.follower_regression(spark, data_dir)
    assert column(coefficients_df, "term") == [
        "intercept",
        "joining_year",
        "25-35",
        "36-50",
        "50+",
    ]
    assert column(coefficients_df, "coefficient") == pytest.approx(expected, abs=1e-8)
    assert set(column(coefficients_df, "posts")) == {len(posts)}


def test_category_model_beats_majority_baseline_on_unseen_posts(spark, typical_dir):
    new_posts = run_sql(
        typical_dir,
        'SELECT "index" FROM source_pin ANTI JOIN topic_pin USING ("index")',
    )
    predictions = collect_as_dicts(queries.predict_post_category(spark, typical_dir))
    assert sorted(row["ind"] for row in predictions) == sorted(
        row["index"] for row in new_posts
    )
    assert all(
        row["predicted_category"] is not None and 0 <= row["confidence"] <= 1
        for row in predictions
    )

    labelled = [row for row in predictions if row["category"] is not None]
    num_correct = sum(row["category"] == row["predicted_category"] for row in labelled)
    assert num_correct >= max(
        Counter(row["category"] for row in labelled).values()
    ) + 0.25 * len(labelled)


def test_prediction_uses_full_text_and_no_other_features(spark, tmp_path):
    train_rows = [
        (1, "wood", "oak", None, "saw"),
        (2, "wood", "oak", "", None),
        (3, "", "thé", None, "pot"),
    ]
    categories.train_category_model(
        create_df(spark, TEXT_SCHEMA, train_rows), f"{tmp_path}/model"
    )
    long_text = "... " * 10_000 + "THÉ"
    test_rows = [
        (4, "wood", None, long_text, None),
        (5, None, None, long_text, None),
        (6, "other", None, None, None),
    ]
    predictions_df = categories.predict_categories(
        create_df(spark, TEXT_SCHEMA, test_rows), f"{tmp_path}/model"
    )
    assert column(predictions_df, "predicted_category") == ["", "", "wood"]


def test_training_requires_labelled_posts(spark, tmp_path):
    with pytest.raises(ValueError, match="category"):
        categories.train_category_model(
            create_df(spark, TEXT_SCHEMA, [(1, None, "oak", None, None)]),
            f"{tmp_path}/model",
        )


def test_precision_and_recall(spark):
    predictions = [
        ("a", "a"),
        ("a", "a"),
        ("a", "b"),
        ("a", "b"),
        ("c", "a"),
        (None, "a"),
    ]
    metrics_df = categories.evaluate_predictions(
        create_df(spark, "category string, predicted_category string", predictions)
    )
    assert set(rows(metrics_df)) == {
        ("a", 4, 3, 2, round(2 / 3, 10), 0.5),
        ("b", 0, 2, 0, 0.0, None),
        ("c", 1, 0, 0, None, 0.0),
    }


def test_quality_report_includes_every_labelled_prediction(spark, odd_dir):
    labels_sql = 'SELECT category FROM source_pin ANTI JOIN topic_pin USING ("index") WHERE category IS NOT NULL'
    expected = Counter(row["category"] for row in run_sql(odd_dir, labels_sql))
    metrics = collect_as_dicts(queries.category_prediction_quality(spark, odd_dir))
    assert Counter({row["category"]: row["posts"] for row in metrics}) == expected
    assert sum(row["predicted"] for row in metrics) == expected.total()


def test_shortlist_recommendations_match_brute_force_scoring(spark, odd, odd_dir):
    interactions_df = recommendations.aggregate_interactions(
        with_reposted_profile(odd.posts(*recommendations.COLUMNS))
    )
    affinities = defaultdict(dict)
    full_model_df = recommendations.train_recommender(
        interactions_df, count=900
    ).select("interest", F.inline("shortlist"))
    for interest, profile, affinity in full_model_df.collect():
        affinities[interest][profile] = affinity
    post_counts = {
        (row.profile, row.interest): row.posts
        for row in interactions_df.where("posts > 0").collect()
    }
    scores = defaultdict(dict)
    for (poster, interest), count in post_counts.items():
        for profile in affinities[interest].keys() - {poster}:
            score = (
                count
                * affinities[interest][profile]
                / post_counts[poster, recommendations.GLOBAL_INTEREST]
            )
            scores[poster][profile] = max(score, scores[poster].get(profile, 0))

    recommended = (
        queries.learned_profile_recommendations(spark, odd_dir)
        .orderBy("profile_rank")
        .collect()
    )
    assert {row.poster_name for row in recommended} == set(scores)
    for poster, candidate_scores in scores.items():
        actual_scores = {
            row.recommended_poster: row.score
            for row in recommended
            if row.poster_name == poster
        }
        assert list(actual_scores.values()) == pytest.approx(
            sorted(candidate_scores.values(), reverse=True)[:10]
        )
        assert actual_scores == pytest.approx(
            {profile: candidate_scores[profile] for profile in actual_scores}
        )


def test_recommender_hit_rate_beats_popularity_baseline(spark, large_dir):
    rates = {
        row["method"]: row["hit_rate"]
        for row in collect_as_dicts(queries.recommendation_hit_rate(spark, large_dir))
    }
    assert rates["learned"] > 1.1 * rates["most_reposted"] > 0
