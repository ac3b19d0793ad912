"""Tests for the standard analysis questions against hand-computed results, covering ties, nulls and range bounds."""

from collections import Counter
from datetime import date, datetime

import pytest

from corkboard.model import PostTables
from corkboard.plans import posters, questions
from tests.support import rows, create_df

END_OF_YEAR = (12, 31, 23, 59, 59, 999_999)

# Posts present in all three tables: (ind, category, follower_count, country, timestamp, age, date_joined).
POSTS = [
    (1, "art", 10, "A", datetime(2017, *END_OF_YEAR), 17, datetime(2014, *END_OF_YEAR)),
    (2, "art", 20, "A", datetime(2018, 1, 1), 18, datetime(2015, 1, 1)),
    (3, "diy", 30, "A", datetime(2018, 6, 1), 24, datetime(2015, 6, 1)),
    (
        4,
        "diy",
        900,
        "A",
        datetime(2022, *END_OF_YEAR),
        25,
        datetime(2020, *END_OF_YEAR),
    ),
    (5, None, 900, "B", datetime(2022, 1, 1), 35, datetime(2021, 1, 1)),
    (6, None, None, "B", datetime(2022, 1, 1), 35, datetime(2020, 1, 1)),
    (7, "art", 70, "B", datetime(2023, 1, 1), 50, None),
    (8, "zoo", 900, None, None, 51, datetime(2015, 1, 1)),
]

EXPECTED_ANSWERS = {
    1: [("A", "art", 2), ("A", "diy", 2), ("B", None, 2), (None, "zoo", 1)],
    2: [(2018, "art", 1), (2022, None, 2)],
    3: [("A", 900)],
    4: [
        ("Unknown", "art", 1),
        ("18-24", "art", 1),
        ("25-35", "diy", 1),
        ("36-50", "art", 1),
        ("50+", "zoo", 1),
    ],
    5: [("Unknown", 10), ("18-24", 20), ("25-35", 900), ("36-50", 70), ("50+", 900)],
    6: [(2015, 4), (2020, 2)],
    7: [(2014, 10), (2015, 30), (2020, 900), (2021, 900), (None, 70)],
    8: [("18-24", 2015, 20), ("50+", 2015, 900), ("25-35", 2020, 900)],
}


@pytest.fixture(scope="module")
def answers(spark):
    """Answer all questions. Post 9 has no geo record, post 10 only a user record, and each table has one null key."""
    pin_rows = [post[:3] for post in POSTS] + [(9, "zoo", 5000), (None, "zoo", 7000)]
    geo_rows = [(post[0], *post[3:5]) for post in POSTS] + [
        (None, "C", datetime(2019, 1, 1))
    ]
    user_rows = [(post[0], *post[5:]) for post in POSTS] + [(9, None, None)]
    user_rows += [(key, 30, datetime(2015, 1, 1)) for key in (10, None)]
    tables = PostTables(
        create_df(spark, "ind bigint, category string, follower_count int", pin_rows),
        create_df(spark, "ind bigint, country string, timestamp timestamp", geo_rows),
        create_df(spark, "ind bigint, age bigint, date_joined timestamp", user_rows),
    )
    return questions.answer_all(tables)


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_answer_matches_expected_result(answers, question):
    assert rows(answers[question]) == Counter(EXPECTED_ANSWERS[question])


def test_follower_growth_uses_latest_monthly_count_and_averages_over_gaps(spark):
    posts = [
        (1, "a", datetime(2020, 11, 2), 500),
        (2, "a", datetime(2020, 11, 30), 900),
        (3, "a", datetime(2020, 11, 30), 100),
        (4, "a", datetime(2020, 12, 5), None),
        (5, "a", datetime(2021, 2, 1), 40),
        (6, "a", None, 7),
        (7, None, datetime(2021, 2, 1), 7),
    ]
    posts_df = create_df(
        spark,
        "ind bigint, poster_name string, timestamp timestamp, follower_count int",
        posts,
    )
    expected = [
        ("a", date(2020, 11, 1), 3, 100, None, None),
        ("a", date(2021, 2, 1), 1, 40, -60, -20),
    ]
    assert rows(posters.follower_growth(posts_df)) == Counter(expected)
