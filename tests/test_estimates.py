"""Check that approximate aggregations stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from corkboard.plans import content, posters, queries, questions, sql
from tests.support import column, collect_as_dicts, rows, run_sql


def test_approx_active_posters_within_error_bounds(spark, data_dir):
    def posters_by_group(records):
        return {
            (row["grain"], row["country"], row["post_year"], row["posts"]): row[
                "posters"
            ]
            for row in records
        }

    exact_counts = posters_by_group(run_sql(data_dir, sql.EXACT_ACTIVE_POSTERS))
    assert posters_by_group(
        collect_as_dicts(queries.approx_active_posters(spark, data_dir))
    ) == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_merged_sketches_do_not_double_count_posters(spark):
    def build_sketches(start, end):
        posts_df = spark.range(start, end).selectExpr(
            "string(id) poster_name", "'a' country", "timestamp(0) timestamp"
        )
        return posters.active_poster_sketches(posts_df)

    merged_df = posters.active_posters(
        build_sketches(0, 60_000).union(build_sketches(40_000, 100_000))
    )
    assert column(merged_df.filter("grain = 'all'"), "posters") == pytest.approx(
        [100_000], rel=0.05
    )


def test_follower_quantiles_within_error_bounds(spark, data_dir):
    followers_by_category = {
        row["category"]: row["followers"] or ()
        for row in run_sql(data_dir, sql.SORTED_FOLLOWERS_BY_CATEGORY)
    }
    quantile_rows = collect_as_dicts(
        queries.follower_quantiles_by_category(spark, data_dir)
    )
    assert {row["category"]: row["value_count"] for row in quantile_rows} == {
        name: len(v) for name, v in followers_by_category.items()
    }
    for row in quantile_rows:
        values = followers_by_category[row["category"]] or (None,)
        assert (row["min_followers"], row["max_followers"]) == (values[0], values[-1])
        for name, quantile in posters.FOLLOWER_QUANTILES.items():
            rank = math.ceil(quantile * len(values)) - 1
            tolerance = len(values) // 1000 + 1
            assert row[name] in values[max(rank - tolerance, 0) : rank + tolerance + 1]


def test_approx_median_of_large_input_within_error_bounds(spark):
    posts_df = spark.range(200_001, numPartitions=7).selectExpr(
        "int(id * 7919 % 200001) follower_count", "30L age"
    )
    (median,) = column(
        questions.median_followers_by_age_group(posts_df), "median_follower_count"
    )
    assert abs(median - 100_000) <= 200_001 / questions.MEDIAN_ACCURACY + 1


@pytest.mark.parametrize(
    "query",
    [
        queries.median_followers_by_age_group,
        queries.median_followers_by_joining_year,
        queries.median_followers_by_age_and_year,
    ],
)
def test_medians_of_large_groups_within_error_bounds(spark, large_dir, query):
    posts = run_sql(large_dir, sql.FOLLOWERS_OF_UPLOADERS)
    for group in collect_as_dicts(query(spark, large_dir)):
        median = group.pop("median_follower_count")
        values = [
            post["follower_count"] for post in posts if post.items() >= group.items()
        ]
        rank = (len(values) - 1) // 2
        tolerance = len(values) // questions.MEDIAN_ACCURACY + 1
        assert median in values[max(rank - tolerance, 0) : rank + tolerance + 1]


def test_frequent_tags_within_error_bounds(spark, data_dir):
    sql_rows = run_sql(data_dir, sql.EXACT_TAG_COUNTS)
    exact_counts = {row["tag"]: row["posts"] for row in sql_rows}
    expected_total = sql_rows[0]["total_posts"]
    estimates = rows(queries.frequent_tags(spark, data_dir))
    assert {tag for tag, _, _ in estimates} >= {
        tag for tag, count in exact_counts.items() if count >= 0.005 * expected_total
    }
    for tag, count, total_posts in estimates:
        assert total_posts == expected_total
        assert exact_counts[tag] >= 0.004 * expected_total
        assert abs(count - exact_counts[tag]) <= 0.001 * expected_total


def test_frequent_tags_adds_counters_for_long_tail(spark):
    common_tags = [
        F.when(F.col("id") % interval == 0, tag)
        for tag, interval in {"often": 2, "enough": 200, "rare": 300}.items()
    ]
    long_tail_tags = [F.concat(F.lit(prefix), "id") for prefix in "abcde"]
    posts_df = spark.range(60_000).select(
        F.concat_ws(",", *common_tags, *long_tail_tags).alias("tag_list")
    )
    estimates = {
        tag: count
        for tag, count, _ in rows(content.frequent_tags(posts_df, counters=8))
    }
    assert estimates == pytest.approx({"often": 30_000, "enough": 300}, abs=60)
