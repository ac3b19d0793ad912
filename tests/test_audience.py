"""Tests for click and follow processing, using small inputs and hand-computed results."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from corkboard.audience import sql
from corkboard.audience.attribution import attribute_follows
from corkboard.audience.clicks import compute_daily_audience, store_clicks
from corkboard.audience.related import find_related_posts
from corkboard.model import CLICK_SCHEMA, FOLLOW_SCHEMA
from corkboard.sources.stored import StoredTable
from tests.support import assert_matches_sql, rows, create_df

NOON = datetime(2023, 11, 1, 12)
DAY = timedelta(days=1)
MOMENT = timedelta(microseconds=1)

CLICKS = [
    (1, "jo", 1, NOON),
    (1, "jo", 1, NOON),
    (2, "jo", 2, NOON),
    (3, "li", 1, NOON + 6 * DAY),
    (4, "User Info Error", 1, NOON + 7 * DAY),
    (5, "jo", 1, None),
    (6, "jo", None, NOON),
    (7, "jo", 9, NOON),
]


@pytest.fixture(scope="module")
def clicks(spark, tmp_path_factory):
    table = StoredTable(spark, str(tmp_path_factory.mktemp("clicks")))
    posts_df = create_df(
        spark,
        "ind bigint, category string, poster_name string",
        [(1, "art", "p"), (2, None, "p")],
    )
    for _ in range(2):
        store_clicks(create_df(spark, CLICK_SCHEMA, CLICKS), posts_df, table)
    return spark.read.parquet(table.location())


def test_store_clicks_deduplicates_and_quarantines_invalid_rows(clicks):
    assert clicks.count() == 7
    quarantined_df = clicks.filter("verdict = 'quarantined'").select(
        "click_id", "reason"
    )
    assert rows(quarantined_df) == Counter(
        [(5, "no_time"), (6, "no_key"), (7, "unknown_post")]
    )


def test_daily_audience_counts_viewers_over_rolling_seven_days(clicks):
    day_1, day_7, day_8 = ((NOON + days * DAY).date() for days in (0, 6, 7))
    expected = [(day_1, "art", 1, 1, 0.5), (day_1, None, 1, 1, 0.5)]
    expected += [(day_7, "art", 1, 2, 1), (day_8, "art", 0, 1, 1)]
    assert rows(
        compute_daily_audience(clicks.filter("verdict = 'kept'")).drop(
            "clicks", "posts"
        )
    ) == Counter(expected)


def test_one_day_attribution_window_includes_both_bounds(spark, clicks):
    follows = [
        (follow_id, "jo", "p", NOON + delay)
        for follow_id, delay in enumerate([-MOMENT, 0 * DAY, DAY, DAY + MOMENT])
    ]
    follows += [(4, "jo", "q", NOON), (5, "User Info Error", "p", NOON + 7 * DAY)]
    attributed_df = attribute_follows(
        create_df(spark, FOLLOW_SCHEMA, follows), clicks.filter("verdict = 'kept'")
    )
    expected = [(0, 0, None), (1, 2, 2), (2, 2, 2), (3, 0, None), (4, 0, None)]
    assert rows(attributed_df["follow_id", "leading_clicks", "click_id"]) == Counter(
        expected
    )


def test_expired_click_does_not_override_later_click(spark):
    schema = "click_id int, clicked_at timestamp, viewer_name string, poster_name string, ind bigint, category string"
    clicks_df = create_df(
        spark, schema, [(1, NOON, "jo", "p"), (2, NOON + DAY / 2, "jo", "p")]
    )
    attributed_df = attribute_follows(
        create_df(spark, FOLLOW_SCHEMA, [(0, "jo", "p", NOON + DAY + MOMENT)]),
        clicks_df,
    )
    assert rows(attributed_df["leading_clicks", "click_id"]) == {(1, 2): 1}


def test_related_posts_are_independent_of_block_size(odd):
    assert_matches_sql(
        find_related_posts(odd.clicks(), posts_per_block=1),
        odd.folder,
        sql.RELATED_POSTS,
    )
