import pytest

from corkboard.llm import joins
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows, create_df


@pytest.mark.parametrize("sieve_words", [1, joins.SIEVE_WORDS])
def test_joins_match_plain_joins_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    members = create_df(
        spark, "key int, id int", [(i % 400 or None, i) for i in range(1000)]
    )
    groups = create_df(
        spark,
        "key bigint, members int",
        [(None, 1), (3, 50_000), *((2 * n, 2) for n in range(5, 600))],
    )
    assert rows(joins.salted_join(members, groups, "key", "members", "id")) == rows(
        members.join(groups, "key")
    )
    left_joined = joins.salted_left_join(members, groups, "key", "members", "id")
    assert rows(left_joined) == rows(members.join(groups, "key", "left"))
    wide_df = with_conflicting_columns(members)
    assert rows(joins.anti_join(wide_df, groups, "key")) == rows(
        wide_df.join(groups, "key", "left_anti")
    )


def test_approx_semi_join_has_few_false_positives(spark):
    assert (
        1000
        <= joins.approx_semi_join(
            spark.range(100_000), spark.range(0, 100_000, 100), "id"
        ).count()
        < 1020
    )
