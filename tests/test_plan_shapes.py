"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from corkboard.catalog import all_queries
from corkboard.model import GEO, PIN
from corkboard.operators.cleaning import clean_pin
from corkboard.operators.skew import join_spread
from corkboard.plans import queries
from corkboard.streaming.records import parse_keyed_records
from tests.support import column, get_plan_metric, physical_plan, create_df

ITERATIVE_QUERIES = {"poster_influence_rank", "repost_communities"}
ANALYSIS_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
]


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.mark.parametrize("name", sorted(set(ANALYSIS_QUERIES) - ITERATIVE_QUERIES))
def test_analysis_avoids_python_udfs_cross_joins_and_broadcasts(spark, odd_dir, name):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast",
        physical_plan(all_queries()[name](spark, odd_dir)),
    )


def test_join_reuses_shuffle_and_sort_from_cleaning(spark, odd_dir):
    plan = physical_plan(queries.post_count_cube(spark, odd_dir))
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("Exchange hashpartitioning(ind") == 3
    assert plan.count("Sort [ind") == 6


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir):
    plan = physical_plan(queries.top_category_by_country(spark, odd_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["index:bigint,category:string", "ind:bigint,country:string"]
    assert "PushedFilters: [IsNotNull(index)]" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    top_tags_plan = physical_plan(queries.top_tags_by_category(spark, odd_dir))
    assert re.search(r"WindowGroupLimit \[category.*10, Partial", top_tags_plan)
    assert "TakeOrderedAndProject" in physical_plan(
        queries.country_of_most_followed(spark, odd_dir)
    )


def test_filtering_does_not_duplicate_json_parsing(odd):
    geo_df = parse_keyed_records(
        odd.recorded(GEO), GEO, ["country", "timestamp"]
    ).dropna()
    (parsing_step,) = [
        step for step in physical_plan(geo_df).splitlines() if "from_json" in step
    ]
    assert parsing_step.count("from_json(ArrayType") == 1


def test_hot_key_is_deduplicated_before_shuffle(spark):
    raw_df = create_df(
        spark, PIN.schema, [{"index": 0 if i % 3 == 0 else i} for i in range(3000)]
    )
    cleaned_df = clean_pin(raw_df)
    assert len(cleaned_df.collect()) == 2001
    assert (
        get_plan_metric(cleaned_df, "Exchange", "shuffleRecordsWritten")
        <= 2000 + spark.sparkContext.defaultParallelism
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn("key", F.least("id", F.lit(1)))
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = join_spread(
        skewed_df, key_counts_df, ["key"], F.col("count"), "id", rows_per_lane=100
    )
    assert (
        max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 4500
    )
