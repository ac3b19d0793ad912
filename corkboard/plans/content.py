"""Analyses of post content and location: tags, media downloads and geographic density."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.numbers import is_valid_location
from corkboard.functions.text import tags
from corkboard.operators.relational import desc_with_tiebreak, top_n_per_group
from corkboard.plans.dimensions import has_image
from corkboard.session import materialize

TAG_SHARDS = 32

# A frequent-items sketch overcounts by at most this factor * (items processed / number of counters).
SKETCH_ERROR_FACTOR = 3.5


def top_tags_by_category(posts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` tags in each category by post count."""
    post_tags = posts.select(
        "category", F.explode(tags(F.col("tag_list"))).alias("tag")
    )
    counts = post_tags.groupBy("category", "tag").agg(F.count("*").alias("posts"))
    top_tags = top_n_per_group(
        counts, ["category"], desc_with_tiebreak("posts", "tag"), n, rank_as="tag_rank"
    )
    return top_tags.select("category", "tag_rank", "tag", "posts")


def frequent_tags(
    posts: DataFrame,
    min_support: float = 0.005,
    max_error: float = 0.001,
    counters: int = 4096,
    num_shards: int = TAG_SHARDS,
) -> DataFrame:
    """Find tags on at least ``min_support`` of all posts, overcounting by at most ``max_error`` * total posts.

    Each task keeps fixed-size frequent-items sketches, so the long tail of rare tags is never
    shuffled. Tags are hashed into ``num_shards`` shards for the merge. The same pass checks whether
    ``counters`` satisfies the error bound; if not, a second pass runs with the required number.
    """
    post_tags = posts.select(
        F.posexplode_outer(tags(F.col("tag_list"))).alias("place", "tag")
    )
    shards = materialize(
        post_tags.groupBy(F.pmod(F.hash("tag"), F.lit(num_shards))).agg(
            F.call_function(
                "approx_top_k", "tag", F.lit(counters), F.lit(counters)
            ).alias("heavy"),
            F.count("tag").alias("uses"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("posts"),
        )
    )
    total_posts, max_shard_size = shards.agg(F.sum("posts"), F.max("uses")).first()
    required_counters = (
        math.ceil(SKETCH_ERROR_FACTOR * max_shard_size / (max_error * total_posts))
        if total_posts
        else 0
    )
    if required_counters > counters:
        return frequent_tags(
            posts, min_support, max_error, required_counters, num_shards
        )
    total = F.lit(total_posts).cast("bigint")
    tag_counts = shards.select(F.inline("heavy")).toDF("tag", "posts")
    is_frequent = F.col("tag").isNotNull() & (F.col("posts") / total >= min_support)
    return tag_counts.filter(is_frequent).withColumn("total_posts", total)


def media_download_report(posts: DataFrame) -> DataFrame:
    """Summarize downloads and missing image URLs by storage location and media type."""
    downloaded_count = F.count_if(F.col("downloaded").try_cast("bigint") == 1)
    return posts.groupBy("save_location", "is_image_or_video").agg(
        F.count("*").alias("posts"),
        downloaded_count.alias("downloaded_posts"),
        F.count_if(~has_image()).alias("missing_images"),
        F.try_divide(downloaded_count, F.count("downloaded")).alias("download_rate"),
    )


def post_density_grid(posts: DataFrame) -> DataFrame:
    """Return the post count and top category for each one-degree latitude/longitude grid cell."""
    coordinates = F.col("coordinates")
    cell_cols = [
        F.floor(coordinates[axis]).cast("int").alias(name)
        for axis, name in enumerate(["lat_cell", "lon_cell"])
    ]
    counts = (
        posts.filter(is_valid_location(coordinates))
        .groupBy(*cell_cols, "category")
        .agg(F.count("*").alias("posts"))
    )
    top_category = F.min(
        F.when(
            F.col("category").isNotNull(),
            F.struct((-F.col("posts")).alias("fewer"), "category"),
        )
    )
    return counts.groupBy("lat_cell", "lon_cell").agg(
        F.sum("posts").alias("posts"),
        top_category["category"].alias("top_category"),
        F.coalesce(-top_category["fewer"], F.lit(0)).alias("category_count"),
    )
