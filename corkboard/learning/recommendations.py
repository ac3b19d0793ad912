"""Profile recommendations for each poster, based on categories, tags and reposts.

An interest is a category, a tag, or the global interest that covers all posts. The model estimates a profile's
``appeal``: the probability that a repost with a given interest is of that profile. It is a mixture of

* the profile's share of the interest's reposts,
* its share of the interest's posts, and
* its share of all reposts.

The reliability of each component depends on the interest's type and frequency, so mixture weights are
fitted per class of interest by maximizing the leave-one-out likelihood of the reposts (deleted
interpolation: Jelinek and Mercer, 1980).

A profile's score for a poster is the maximum, over interests, of its appeal times the share of the poster's
posts with that interest. A poster's top profiles are therefore always among the top profiles of some
interest, so the ranking is exact without an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import tags
from corkboard.model import KEY
from corkboard.operators.relational import (
    desc_with_tiebreak,
    collect_scalar,
    top_n_per_group,
)
from corkboard.operators.skew import join_spread
from corkboard.plans.reposts import with_reposted_profile
from corkboard.session import materialize

# Cleaned columns required to train the recommender.
COLUMNS = ("poster_name", "category", "tag_list", "image_src")

GLOBAL_INTEREST = "all"

# The grid search over mixture weights uses a step size of 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 5


def aggregate_interactions(posts: DataFrame) -> DataFrame:
    """Count, per ``interest`` and ``profile``, the profile's own ``posts`` and the ``reposts`` it received.

    The input must have the ``reposted`` column added by :func:`~corkboard.plans.reposts.with_reposted_profile`.
    """
    base_interests = F.array(
        F.lit(GLOBAL_INTEREST), F.concat(F.lit("category:"), F.col("category"))
    )
    tag_interests = F.transform(
        tags(F.coalesce("tag_list", F.lit(""))),
        lambda tag: F.concat(F.lit("tag:"), tag),
    )
    interests = posts.withColumn(
        "interest", F.explode(F.concat(base_interests, tag_interests))
    )
    roles = interests.select(
        "interest",
        F.posexplode(F.array("poster_name", "reposted")).alias("role", "profile"),
    )
    return materialize(
        roles.dropna()
        .groupBy("interest", "profile")
        .agg(
            F.count_if(F.col("role") == 0).alias("posts"),
            F.count_if(F.col("role") == 1).alias("reposts"),
        )
    )


def _with_totals(interactions: DataFrame) -> DataFrame:
    """Add the interest's totals and class, and the profile's total repost count (``fame``), to each row."""
    interest_totals = interactions.groupBy("interest").agg(
        F.sum("posts").alias("interest_posts"),
        F.sum("reposts").alias("interest_reposts"),
        F.count("*").alias("profiles"),
    )
    profile_totals = interactions.groupBy("profile").agg(
        F.max("reposts").alias("fame"), F.count("*").alias("interests")
    )
    joined = join_spread(
        interactions,
        materialize(profile_totals),
        ["profile"],
        F.col("interests"),
        "interest",
    )
    interest_class = F.struct(
        F.substring_index("interest", ":", 1), F.floor(F.log10("interest_posts"))
    )
    interaction_stats = join_spread(
        joined, materialize(interest_totals), ["interest"], F.col("profiles"), "profile"
    )
    return interaction_stats.withColumn("interest_class", interest_class)


def _mixture_score(total_reposts: int, left_out: int) -> Column:
    """Compute a profile's appeal using the row's ``weights``, holding out ``left_out`` of its reposts."""
    shares = [
        F.try_divide(F.col("reposts") - left_out, F.col("interest_reposts") - left_out),
        F.col("posts") / F.col("interest_posts"),
        F.try_divide(F.col("fame") - left_out, F.lit(total_reposts - left_out)),
    ]
    return sum(
        F.col("weights")[i] * F.coalesce(share, F.lit(0.0))
        for i, share in enumerate(shares)
    )


def _fit_mixture_weights(interaction_stats: DataFrame, total_reposts: int) -> DataFrame:
    """Grid-search the weights that maximize the leave-one-out log-likelihood of reposts per interest class."""
    steps = range(WEIGHT_STEPS + 1)
    grid = [
        [a, b, WEIGHT_STEPS - a - b]
        for a in steps
        for b in steps
        if a + b < WEIGHT_STEPS
    ]
    trials = interaction_stats.filter(F.col("reposts") > 0).withColumn(
        "weights",
        F.explode(F.lit([[step / WEIGHT_STEPS for step in point] for point in grid])),
    )
    epsilon = 0.1 / max(total_reposts, 1)
    log_likelihood = F.sum(
        F.col("reposts") * F.log(_mixture_score(total_reposts, left_out=1) + epsilon)
    )
    trial_scores = trials.groupBy("interest_class", "weights").agg(
        F.round(log_likelihood, 3).alias("fit")
    )
    return top_n_per_group(
        trial_scores, ["interest_class"], desc_with_tiebreak("fit", "weights")
    ).drop("fit")


def train_recommender(interactions: DataFrame, count: int = 10) -> DataFrame:
    """Build a ``shortlist`` of scored candidate profiles per interest, large enough for ``count`` recommendations."""
    total_reposts = (
        collect_scalar(
            interactions.filter(F.col("interest") == GLOBAL_INTEREST), F.sum("reposts")
        )
        or 0
    )
    stats = materialize(_with_totals(interactions))
    # Safe to broadcast: one row per interest type and order of magnitude. Classes without reposts get uniform weights.
    weighted = stats.join(
        F.broadcast(_fit_mixture_weights(stats, total_reposts)),
        "interest_class",
        "left",
    )
    weighted = weighted.withColumn("weights", F.coalesce("weights", F.lit([1 / 3] * 3)))
    scored = weighted.select(
        "interest",
        "profiles",
        "profile",
        _mixture_score(total_reposts, left_out=0).alias("appeal"),
    )
    top_profiles = top_n_per_group(
        scored, ["interest"], desc_with_tiebreak("appeal", "profile"), count + 1
    )
    return top_profiles.groupBy("interest", "profiles").agg(
        F.collect_list(F.struct("profile", "appeal")).alias("shortlist")
    )


def recommend_profiles(
    interactions: DataFrame, model: DataFrame, count: int = 10
) -> DataFrame:
    """Return each poster's top ``count`` other profiles, with ``score`` and top-scoring interest (``because_of``)."""
    poster_interests = interactions.filter(F.col("posts") > 0).select(
        F.col("profile").alias("poster_name"), "interest", "posts"
    )
    joined = join_spread(
        poster_interests, model, ["interest"], F.col("profiles"), "poster_name"
    )
    candidates = joined.select(*poster_interests.columns, F.inline("shortlist")).filter(
        F.col("profile") != F.col("poster_name")
    )
    interest_score = F.struct(
        (F.col("posts") * F.col("appeal")).alias("pull"), "interest"
    )
    scored = candidates.groupBy("poster_name", "profile").agg(
        F.max(interest_score).alias("best")
    )
    ranked = top_n_per_group(
        scored,
        ["poster_name"],
        desc_with_tiebreak("best.pull", "profile"),
        count,
        rank_as="profile_rank",
    )
    post_counts = poster_interests.filter(F.col("interest") == GLOBAL_INTEREST).select(
        "poster_name", "posts"
    )
    return ranked.join(post_counts, "poster_name").select(
        "poster_name",
        "profile_rank",
        F.col("profile").alias("recommended_poster"),
        (F.col("best.pull") / F.col("posts")).alias("score"),
        F.col("best.interest").alias("because_of"),
    )


def evaluate_hit_rate(
    pin: DataFrame, count: int = 10, train_fraction: float = 0.8
) -> DataFrame:
    """Train on earlier posts and measure how often later reposts are of a recommended profile.

    Keys increase over time, so splitting by key gives a temporal train/test split. Cold-start posters have no
    recommendations and are excluded. The baseline recommends the ``most_reposted`` profiles to everyone.
    """
    split_key = collect_scalar(pin, F.percentile_approx(KEY, train_fraction))
    posts = materialize(with_reposted_profile(pin))
    interactions = aggregate_interactions(posts.filter(F.col(KEY) <= split_key))
    profile_totals = interactions.filter(F.col("interest") == GLOBAL_INTEREST)
    known_posters = profile_totals.filter(F.col("posts") > 0).select(
        F.col("profile").alias("poster_name")
    )
    recommendations = recommend_profiles(
        interactions, train_recommender(interactions, count), count
    )
    recs_by_poster = recommendations.groupBy("poster_name").agg(
        F.collect_list("recommended_poster").alias("picks")
    )
    most_reposted = [
        row.profile
        for row in profile_totals.orderBy(
            *desc_with_tiebreak("reposts", "profile")
        ).take(count)
    ]

    test_reposts = posts.filter(
        (F.col(KEY) > split_key) & F.col("reposted").isNotNull()
    )
    test_pairs = (
        test_reposts.select("poster_name", "reposted")
        .distinct()
        .join(known_posters, "poster_name")
    )
    hits = test_pairs.join(recs_by_poster, "poster_name", "left").agg(
        F.count("*").alias("links"),
        F.count_if(F.array_contains("picks", F.col("reposted"))).alias("learned"),
        F.count_if(F.col("reposted").isin(most_reposted)).alias("most_reposted"),
    )
    hits_by_method = hits.unpivot(
        "links", ["learned", "most_reposted"], "method", "hits"
    )
    return hits_by_method.select(
        "method", "links", "hits", F.try_divide("hits", "links").alias("hit_rate")
    )
