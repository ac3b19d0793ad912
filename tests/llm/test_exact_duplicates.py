import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corkboard.llm import exact_duplicates, queries, sql
from corkboard.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)
from corkboard.session import staged
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_documents,
)
from tests.support import assert_matches_sql, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "a b",
    "a \t\n b",
    "a\x0bb",
    " a b",
    "A b",
    "a b",
    *[generate_text(0, 100_000)] * 2,
]
PAIRS = list(enumerate(TEXTS)) + [
    (1000 - i, "hot" if i % 3 else f"cold {i}") for i in range(300)
]
PAIRS += [(500, "twice"), (500, "twice"), (500, "another"), (None, "hot")]
PAIRS += [(None, "no id"), (None, "no id"), (701, "hot")]


def group_exact_duplicates(pairs):
    groups = defaultdict(list)
    for doc_id, text in sorted(pairs, key=lambda pair: (pair[0] is None, pair[0] or 0)):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append((doc_id, text))
    return groups.values()


def colliding(content):
    return (F.length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_deduplication_is_unaffected_by_salting_and_hash_collisions(spark, digest):
    docs = create_documents_df(spark, PAIRS).repartition(7)
    groups = group_exact_duplicates(PAIRS)
    expected = Counter(
        (doc_id, group[0][0], len(group), index == 0)
        for group in groups
        for index, (doc_id, _) in enumerate(group)
    )
    assert rows(exact_duplicate_groups(docs, 2, digest).drop("digest")) == expected
    assert rows(drop_exact_duplicates(docs, 2, digest)) == rows(
        create_documents_df(spark, [group[0] for group in groups])
    )


def test_only_hot_keys_are_salted_and_reach_final_stage(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        exact_duplicates,
        "staged",
        lambda *args: staged_dfs.append(staged(*args)) or staged_dfs[-1],
    )
    exact_duplicate_groups(
        create_documents_df(spark, PAIRS).repartition(7), copies_per_salt=20
    )
    assert rows(staged_dfs[-1].select("content").dropna()) == {("hot",): 7}


def test_query_matches_reference_sql(spark, typical_dir, tmp_path):
    for dataset_dir in (
        typical_dir,
        write_documents(tmp_path, [(*pair, None, None) for pair in PAIRS]),
    ):
        assert_matches_sql(
            queries.exact_duplicates(spark, dataset_dir),
            dataset_dir,
            sql.EXACT_DUPLICATES,
        )
