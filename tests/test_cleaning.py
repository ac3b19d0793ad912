"""Tests for record decoding and the cleaning rules. The malformed records are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from corkboard.model import GEO, KINDS, PIN, USER
from corkboard.operators import cleaning
from corkboard.operators.decoding import decode_lines, decode_payloads
from tests.support import column, collect_as_dicts, rows, create_df


@pytest.mark.parametrize("field", cleaning.NO_DATA_MARKERS)
def test_no_data_markers_require_exact_match(spark, field):
    markers = cleaning.NO_DATA_MARKERS[field]
    near_matches = [markers[0].upper(), f" {markers[0]}", f"{markers[0]}!", ""]
    raw_df = create_df(
        spark,
        PIN.schema,
        [{"index": i, field: v} for i, v in enumerate([*markers, *near_matches])],
    )
    expected_near_matches = (
        [None] * len(near_matches) if field == "follower_count" else near_matches
    )
    assert (
        column(cleaning.clean_pin(raw_df).orderBy("ind"), field)
        == [None] * len(markers) + expected_near_matches
    )


def test_no_data_markers_are_column_specific(spark):
    raw_df = create_df(
        spark,
        PIN.schema,
        [{"index": 1, "title": "User Info Error", "category": "Image src error."}],
    )
    assert rows(cleaning.clean_pin(raw_df).select("title", "category")) == {
        ("User Info Error", "Image src error."): 1
    }


def test_removes_all_save_location_prefixes(spark):
    expected = {
        "Local save in /a": "/a",
        "Local save in Local save in /a": "/a",
        "local save in /a": "local save in /a",
    }
    raw_df = create_df(
        spark,
        PIN.schema,
        [
            {"index": i, "save_location": location}
            for i, location in enumerate(expected)
        ],
    )
    assert column(cleaning.clean_pin(raw_df).orderBy("ind"), "save_location") == list(
        expected.values()
    )


def test_coordinates_always_have_two_elements(spark):
    raw_df = create_df(spark, GEO.schema, [(1, "Aland", None, 200.0, "2020-01-01")])
    assert collect_as_dicts(cleaning.clean_geo(raw_df)) == [
        {
            "ind": 1,
            "country": "Aland",
            "coordinates": (None, 200.0),
            "timestamp": datetime(2020, 1, 1),
        }
    ]


def test_user_name_requires_first_and_last_name(spark):
    raw_df = create_df(
        spark,
        USER.schema,
        [(1, " Jo", "Li", 1, None), (2, "Jo", None, 1, None), (3, "", "", 1, None)],
    )
    assert column(cleaning.clean_user(raw_df).orderBy("ind"), "user_name") == [
        " Jo Li",
        None,
        " ",
    ]


def test_null_keys_are_deduplicated_unless_dropped(spark):
    raw_df = create_df(spark, USER.schema, [{"ind": 1}, {"ind": 1}, {}, {"age": 3}])
    assert Counter(column(cleaning.clean(raw_df, USER), "ind")) == {1: 1, None: 1}
    assert column(cleaning.clean(raw_df, USER, drop_null_keys=True), "ind") == [1]


def test_deduplication_keeps_one_conflicting_row_intact(spark):
    duplicates = [(1, "a", None, 1.0, None), (1, None, 2.0, None, "2020")] * 5
    (retained_row,) = rows(cleaning.clean_geo(create_df(spark, GEO.schema, duplicates)))
    assert retained_row in [
        (1, "a", (None, 1.0), None),
        (1, None, (2.0, None), datetime(2020, 1, 1)),
    ]


def test_decode_lines_skips_blanks_and_nulls_only_invalid_fields(spark):
    lines_df = create_df(
        spark,
        "line string",
        [(None,), (" \t",), ("{cut",), ('{"age": "old", "ind": 4, "x": 1}',)],
    )
    assert rows(decode_lines(lines_df, USER, ["ind", "age"])) == {
        (None, None): 1,
        (4, None): 1,
    }


def test_decode_payloads_preserves_number_formatting(spark):
    payloads = [
        b'{"ind": 1, "latitude": 0.00050, "longitude": "east"}',
        b'{"ind": "2", "latitude": 3}',
        b"\xff",
        None,
    ]
    payloads_df = create_df(spark, "data binary", [(payload,) for payload in payloads])
    decoded_df = decode_payloads(payloads_df, GEO, ["ind", "latitude", "longitude"])
    assert rows(decoded_df) == {
        (1, "0.00050", "east"): 1,
        (None, "3", None): 1,
        (None, None, None): 2,
    }


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_cleaned_columns_match_across_sources(odd, kind):
    for raw_df in (
        odd.archive(kind),
        odd.landed(kind),
        odd.streamed(kind),
        odd.source(kind),
    ):
        assert cleaning.clean(raw_df, kind).columns == [
            "ind",
            *cleaning.CLEAN_COLUMNS[kind],
        ]


def test_join_error_reports_unknown_column(odd):
    with pytest.raises(ValueError, match="colour"):
        odd.posts("category", "colour")
