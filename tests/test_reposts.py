"""Tests for the repost graph against reference implementations of PageRank and connected components."""

import random
from collections import Counter, defaultdict

import pytest

from corkboard.operators.graph import connected_components, page_rank
from corkboard.operators.sql import PINS
from corkboard.plans import queries
from tests.support import rows, run_sql, create_df


def reference_page_rank(nodes, edges, iterations):
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def merge_overlapping_groups(nodes, groups):
    components = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(components[node] for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def load_posters_and_images(data_dir):
    """Return the set of all posters and, for each image, its posters in post order."""
    posts = run_sql(
        data_dir,
        f"SELECT poster_name, image_src FROM {PINS} WHERE poster_name IS NOT NULL ORDER BY ind",
    )
    posters_by_image = defaultdict(list)
    for post in posts:
        posters_by_image[post["image_src"]].append(post["poster_name"])
    return {post["poster_name"] for post in posts}, [
        posters for image, posters in posters_by_image.items() if image
    ]


def test_influence_rank_matches_reference(spark, data_dir):
    posters, image_posters = load_posters_and_images(data_dir)
    reposts = [
        (poster, owner)
        for owner, *reposters in image_posters
        for poster in reposters
        if poster != owner
    ]
    ranks = queries.poster_influence_rank(spark, data_dir).collect()
    expected = reference_page_rank(posters, Counter(reposts), 20)
    assert len(ranks) == len(posters)
    assert {row.poster_name: row.score for row in ranks} == pytest.approx(
        expected, rel=1e-10
    )
    assert Counter({row.poster_name: row.reposts_received for row in ranks}) == Counter(
        owner for _, owner in reposts
    )


def test_communities_match_reference(spark, data_dir):
    communities = merge_overlapping_groups(*load_posters_and_images(data_dir))
    expected = Counter(
        (poster, min(community), len(community))
        for poster, community in communities.items()
    )
    assert rows(queries.repost_communities(spark, data_dir)) == expected


def test_page_rank_with_salted_hub_nodes(spark):
    edges = {(0, node): node for node in range(1, 30)} | {
        (node, 0): 1 for node in range(1, 30, 2)
    }
    edges |= {(31, node): 1 for node in range(20)}
    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    ranks_df = page_rank(
        spark.range(35).toDF("node"), edges_df, iterations=4, links_per_lane=4
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_rank(range(35), edges, 4), rel=1e-10
    )


def test_connected_components_with_long_chain_and_hub(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 560)],
        (700, 700),
    ]
    components_df = connected_components(
        create_df(spark, "source int, target int", edges), links_per_lane=8
    )
    expected = merge_overlapping_groups(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(components_df) == Counter(
        (node, min(group)) for node, group in expected.items() if node != min(group)
    )
