"""Analyses of reposted images and the graph of posters who share them.

Each poster of an image is linked only to its first poster, so a viral image adds one edge
per poster rather than one per pair of posters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.model import KEY
from corkboard.operators.graph import connected_components, page_rank
from corkboard.operators.relational import union_by_name
from corkboard.operators.skew import join_spread
from corkboard.plans.dimensions import has_image, has_poster
from corkboard.session import materialize, staged


def reposted_images(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Return the post, poster and country counts and the first poster of each image posted more than once.

    Two distinct aggregates triple their input rows, and most images occur only once. To reduce that input,
    URL hashes are counted first, and only posts with a duplicate hash are grouped by the full URL.
    """
    image_posts = (
        pin.filter(has_image())
        .join(geo, KEY, "left")
        .select(KEY, "image_src", "poster_name", "country")
    )
    posts = staged(
        image_posts.withColumn("image_hash", F.xxhash64("image_src")), "image-posts"
    )
    duplicate_hashes = staged(
        posts.groupBy("image_hash").count().filter(F.col("count") > 1),
        "repeated-images",
    )
    # Both join sides are staged, so adaptive query execution can split the skewed partition of a viral image.
    image_stats = (
        posts.join(duplicate_hashes, "image_hash", "left_semi")
        .groupBy("image_src")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("poster_name").alias("posters"),
            F.count_distinct("country").alias("countries"),
            F.min(KEY).alias("first_ind"),
            F.min_by("poster_name", KEY).alias("first_poster"),
        )
    )
    return image_stats.filter(F.col("posts") > 1)


def with_reposted_profile(pin: DataFrame) -> DataFrame:
    """Return posts that have a poster, with ``reposted`` set to the image's owner for reposts and null otherwise.

    An image's owner is its first poster. A post of that image by anyone else is a repost.
    """
    posts = materialize(pin.filter(has_poster()))
    posts_by_image = posts.filter(has_image()).groupBy("image_src")
    owners = posts_by_image.agg(
        F.min_by("poster_name", KEY).alias("owner"), F.count("*").alias("uses")
    )
    shared_images = materialize(owners.filter(F.col("uses") > 1))
    with_owner = join_spread(
        posts.filter(has_image()),
        shared_images,
        ["image_src"],
        F.col("uses"),
        KEY,
        how="left",
    )
    reposted = F.when(F.col("owner") != F.col("poster_name"), F.col("owner")).alias(
        "reposted"
    )
    output_columns = [name for name in pin.columns if name != "image_src"]
    return union_by_name([with_owner, posts.filter(~has_image())]).select(
        *output_columns, reposted
    )


def _build_repost_graph(pin: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all posters as nodes, and edges from reposter to image owner weighted by repost count."""
    endpoints = [
        F.col("poster_name").alias("source"),
        F.col("reposted").alias("target"),
    ]
    pairs = materialize(
        with_reposted_profile(pin).groupBy(*endpoints).agg(F.count("*").alias("weight"))
    )
    return pairs.select(F.col("source").alias("node")).distinct(), pairs.filter(
        F.col("target").isNotNull()
    )


def poster_influence_rank(pin: DataFrame, iterations: int = 20) -> DataFrame:
    """Score posters by PageRank over the repost graph, so reposts by frequently reposted posters weigh more."""
    nodes, edges = _build_repost_graph(pin)
    reposts_received = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    ranked = page_rank(nodes, edges, iterations).join(reposts_received, "node", "left")
    return ranked.select(
        F.col("node").alias("poster_name"),
        F.coalesce("received", F.lit(0)).alias("reposts_received"),
        "score",
    )


def repost_communities(pin: DataFrame) -> DataFrame:
    """Group posters into connected components of the repost graph, each identified by its minimum poster name."""
    nodes, edges = _build_repost_graph(pin)
    members = connected_components(edges)
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members_with_size = join_spread(
        members, sizes, ["component"], F.col("size"), "node"
    )
    connected_nodes = members_with_size.unionByName(
        sizes.withColumn("node", F.col("component"))
    )
    return nodes.join(connected_nodes, "node", "left").select(
        F.col("node").alias("poster_name"),
        F.coalesce("component", "node").alias("community"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
    )
