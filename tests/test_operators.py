"""Tests for the shared operators against pure Python reference results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corkboard.operators import ordering, skew
from corkboard.operators.relational import (
    desc_with_tiebreak,
    collect_scalar,
    top_n_per_group,
)
from corkboard.operators.repeats import deduplicate_within_batches
from tests.support import column, physical_plan, rows, create_df

SPARSE_KEYS = sorted(
    {
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *range(65_500, 65_600),
        *range(-(2**50), 2**50, 2**44 + 1),
    }
)


@pytest.fixture
def scattered(spark):
    shuffled_keys = random.Random(1).sample(SPARSE_KEYS, len(SPARSE_KEYS))
    return create_df(spark, "key bigint", [(key,) for key in shuffled_keys])


def test_number_rows_handles_sparse_and_negative_keys(scattered):
    assert sorted(rows(ordering.number_rows(scattered, "key"))) == list(
        enumerate(SPARSE_KEYS)
    )


@pytest.mark.parametrize(
    "offset, limit", [(0, 1), (60, 70), (225, 1000), (5, 0), (10_000, 5)]
)
def test_paginate_returns_slice_of_sorted_rows(scattered, offset, limit):
    expected = list(enumerate(SPARSE_KEYS))[offset : offset + limit]
    assert sorted(rows(ordering.paginate(scattered, "key", offset, limit))) == expected


def test_paginate_rejects_negative_offset(scattered):
    with pytest.raises(ValueError):
        ordering.paginate(scattered, "key", -1, 5)


def test_lower_median_of_weighted_values(spark):
    rng = random.Random(2)
    choices = [None, -(2**31), -70_000, -1, 0, 1, 65_535, 65_536, 2**31 - 1]
    groups = {
        group: rng.choices(choices, k=rng.randint(1, 12)) for group in range(200)
    } | {None: [None, None]}
    histogram = [
        (group, *value_count)
        for group, values in groups.items()
        for value_count in Counter(values).items()
    ]
    medians_df = ordering.lower_median(
        create_df(spark, "g int, v int, n bigint", histogram), ["g"], "v", "n"
    )
    non_null = {
        group: [value for value in values if value is not None] or [None]
        for group, values in groups.items()
    }
    assert set(rows(medians_df)) == {
        (group, len(groups[group]), statistics.median_low(non_null[group]))
        for group in groups
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_hot_keys", [1, 100])
def test_salted_join_matches_regular_join(spark, monkeypatch, how, most_hot_keys):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", most_hot_keys)
    skewed_df = create_df(
        spark,
        "id int, key string",
        enumerate(["hot"] * 90 + ["warm"] * 25 + ["cold", "stray", None]),
    )
    lookup_df = create_df(
        spark,
        "key string, size int",
        [("hot", 90), ("warm", 25), ("cold", 1), ("unused", 0)],
    )
    joined_df = skew.join_spread(
        skewed_df, lookup_df, ["key"], F.col("size"), "id", rows_per_lane=10, how=how
    )
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, configure, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    skewed_df = create_df(
        spark, "id int, key string", enumerate(["hot"] * 90 + ["cold", "stray", None])
    )
    lookup_df = create_df(spark, "key string, size int", [("hot", 90), ("cold", 1)])
    joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"], "id")
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key"))


def test_top_n_keeps_ties_or_breaks_them_by_name(spark):
    scores_df = create_df(
        spark,
        "g int, name string, n int",
        [(1, "b", 5), (1, None, 5), (1, "a", 5), (1, "c", None)],
    )
    assert column(
        top_n_per_group(scores_df, ["g"], desc_with_tiebreak("n", "name")), "name"
    ) == ["a"]
    assert set(
        column(top_n_per_group(scores_df, ["g"], [F.desc("n")], keep_ties=True), "name")
    ) == {"a", "b", None}


def test_collect_scalar_accepts_at_most_one_row(spark):
    assert collect_scalar(spark.range(7, 8), "id") == 7
    assert collect_scalar(spark.range(0), "id") is None
    with pytest.raises(ValueError):
        collect_scalar(spark.range(2), "id")


def test_partial_deduplication_limits_hot_key_rows_per_task(spark):
    skewed_df = spark.range(9000, numPartitions=3).select(
        F.when(F.col("id") % 2 == 0, 1).alias("key"), "id"
    )
    assert Counter(column(deduplicate_within_batches(skewed_df, ["key"]), "key")) == {
        1: 3,
        None: 3,
    }
    min_max_df = deduplicate_within_batches(skewed_df.dropna(), ["key"], ends_of="id")
    assert sorted(column(min_max_df, "id")) == [0, 2998, 3000, 5998, 6000, 8998]
