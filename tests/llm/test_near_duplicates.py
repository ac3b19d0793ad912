from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corkboard.llm import near_duplicates, queries
from corkboard.llm.arrays import flatten
from corkboard.llm.minhash import ChosenPath
from corkboard.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows


def brute_force_near_duplicates(documents, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in documents]
    components = {doc_id: doc_id for doc_id, _ in documents}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted(
                    [components[left_id], components[right_id]]
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return Counter(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_query_matches_brute_force_groups(spark, typical_dir):
    documents = [(row["doc_id"], row["text"]) for row in read_parquet_rows(typical_dir)]
    assert rows(
        queries.near_duplicates(spark, typical_dir)
    ) == brute_force_near_duplicates(documents, 2)


def test_handles_edge_cases_transitive_matches_and_oversized_nodes(spark):
    """With ``leaf_size=8``, large clusters split down to the maximum depth and are compared in multiple tiles."""
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    highly_similar = [
        replace_random_words(generate_text(2, 300), 1, seed) for seed in range(40)
    ]
    borderline = [
        replace_random_words(generate_text(3, 300), 3 + seed % 3, seed)
        for seed in range(60)
    ]
    at_threshold = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    case_variants = ["Mixed CASE in a text", "mixed case  IN\na text", "É", "é"]
    documents = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *chain[::-1],
                *highly_similar,
                *borderline,
                *at_threshold,
                *case_variants,
            ]
        )
    )
    documents += [
        (-(2**63), generate_text(6, 60_000)),
        (2**63 - 1, replace_random_words(generate_text(6, 60_000), 100, 0)),
    ]
    documents += [
        (None, highly_similar[0]),
        (None, highly_similar[0]),
        (900, generate_text(7, 50)),
        (900, generate_text(7, 50)),
    ]
    documents += [
        (901, generate_text(8, 50)),
        (902, generate_text(8, 50)),
        (902, generate_text(9, 50)),
        (903, generate_text(9, 51)),
    ]
    result_df = near_duplicate_groups(
        create_documents_df(spark, documents),
        ChosenPath(leaf_size=8, max_depth=10, recall=0.9999),
    )
    assert rows(result_df) == brute_force_near_duplicates(documents, 5)


def test_large_cluster_requires_linear_number_of_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(candidates_df, texts_df, join_config):
        comparison_counts.extend(
            len(candidates) for (candidates,) in rows(candidates_df.select("suspects"))
        )
        return original_confirmed(candidates_df, texts_df, join_config)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    documents = enumerate(
        replace_random_words(generate_text(0, 200), 1, seed) for seed in range(1500)
    )
    assert rows(
        near_duplicate_groups(create_documents_df(spark, documents)).select(
            "component_id"
        )
    ) == {(0,): 1500}
    assert sum(comparison_counts) < 3 * 1500


def test_collision_rate_at_threshold_matches_configured_recall():
    join_config = ChosenPath(recall=0.9)
    collisions = []
    for seed in range(300):
        signatures = flatten(
            join_config.sign(
                pa.array([generate_text(seed, 104), generate_text(seed, 84)])
            )[2],
            np.uint16,
        )[0].reshape(2, -1)
        members = np.repeat([0, 1], join_config.trees)
        nodes = np.tile(join_config.roots(), 2)
        for _ in range(join_config.passes):
            members, nodes = join_config.descend(signatures, members, nodes)
        collisions.append(bool(set(nodes[members == 0]) & set(nodes[members == 1])))
    assert np.mean(collisions) == pytest.approx(0.9, abs=0.07)


def test_unrelated_documents_share_no_nodes_after_first_pass():
    join_config = ChosenPath()
    signatures = flatten(
        join_config.sign(pa.array([generate_text(seed, 100) for seed in range(200)]))[
            2
        ],
        np.uint16,
    )[0]
    members = np.repeat(np.arange(200), join_config.trees)
    roots = np.tile(join_config.roots(), 200)
    _, nodes = join_config.descend(signatures.reshape(200, -1), members, roots)
    assert len(set(nodes)) == len(nodes)


@pytest.mark.parametrize(
    "settings", [{"min_percent": 0}, {"recall": 1}, {"leaf_size": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ChosenPath(**settings)
