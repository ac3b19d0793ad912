"""Tests for column expressions on hand-picked values. The malformed JSON is synthetic."""

import itertools
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.functions import json_text, numbers, text, times
from tests.support import column, create_df

# All strings up to length five over a set of characters that could plausibly appear in a follower count.
COUNT_TEXTS = [
    "".join(chars)
    for length in range(6)
    for chars in itertools.product("09.-kM e", repeat=length)
]


def apply_column_function(spark, function, values, data_type="string"):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        zip(
            values,
            column(input_df.select(function(F.col("value")).alias("result")), "result"),
        )
    )


def exact_product(number_text, multiplier, bits):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", number_text):
        return None
    value = int(Fraction(number_text) * multiplier)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_follower_count(spark, any_mode):
    valid_cases = {
        "136k": 136_000,
        "2M": 2_000_000,
        " 7 ": 7,
        "-1": -1,
        "1.5k": 1,
        "3.99999999": 3,
        "-.5": 0,
    }
    invalid_inputs = [
        "12K",
        "9000M",
        "2147483648",
        "1e3",
        "1,204",
        "4 k",
        ".",
        "",
        "٣",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, numbers.follower_count, expected) == expected


def test_follower_count_on_all_short_strings(spark):
    expected = {
        raw: exact_product(
            raw.replace("k", "000").replace("M", "000000").strip(), 1, 32
        )
        for raw in COUNT_TEXTS
    }
    assert apply_column_function(spark, numbers.follower_count, expected) == expected


def test_true_follower_count_on_all_short_strings(spark):
    def expected_count(raw):
        multiplier = {"k": 1000, "M": 1_000_000}.get(raw[-1:], 1)
        return exact_product(raw if multiplier == 1 else raw[:-1], multiplier, 64)

    long_inputs = [
        "4.1M",
        "1.23456789k",
        "9223372036854.775807M",
        "9223372036854.775808M",
        "0." + "9" * 50 + "k",
    ]
    expected = {raw: expected_count(raw.strip()) for raw in COUNT_TEXTS + long_inputs}
    assert (
        apply_column_function(spark, numbers.true_follower_count, expected) == expected
    )


def test_real_number_rejects_non_numeric_strings(spark, any_mode):
    expected = {"-4.125": -4.125, "5e-4": 0.0005, "7": 7.0} | dict.fromkeys(
        ["inf", "NaN", "1d", "north", "", None]
    )
    assert apply_column_function(spark, numbers.real_number, expected) == expected


def test_age_group_bounds_are_inclusive(spark):
    ages_by_group = {
        "Unknown": [None, -1, 17],
        "18-24": [18, 24],
        "25-35": [25, 35],
        "36-50": [36, 50],
        "50+": [51, 230],
    }
    expected = {age: group for group, ages in ages_by_group.items() for age in ages}
    assert (
        apply_column_function(spark, numbers.age_group, expected, "bigint") == expected
    )


def test_parse_time(spark, any_mode):
    valid_cases = {
        "2020-01-01T10:00:00": datetime(2020, 1, 1, 10),
        "2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30),
        "2020-01-01T10:00:00.1234567": datetime(2020, 1, 1, 10, 0, 0, 123456),
        "2020-01-01T10:00:00.5Z": datetime(2020, 1, 1, 10, 0, 0, 500000),
        "2020-01-01T03:00:00+05:30": datetime(2019, 12, 31, 21, 30),
        "2020-01-01T10:15-04:00": datetime(2020, 1, 1, 14, 15),
        "2020-01-01T10+05:30": datetime(2020, 1, 1, 4, 30),
        " 2020-01-01T10 ": datetime(2020, 1, 1, 10),
        "2020-02-29": datetime(2020, 2, 29),
        "2020-05": datetime(2020, 5, 1),
        "2020": datetime(2020, 1, 1),
    }
    invalid_inputs = [
        "2021-02-30T08:15:00",
        "0000-00-00 00:00:00",
        "2020-01-01T25:00:00",
        "10:00:00",
        "now",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, times.parse_time, expected) == expected


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    timestamps = [
        datetime(2016, 3, 13, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 120),
        datetime(2021, 1, 1, 0, 0, 0, 5),
    ]
    reference_functions = {
        times.time_text: datetime.isoformat,
        times.utc_date: datetime.date,
        times.utc_year: lambda ts: ts.year,
        times.utc_hour: lambda ts: ts.replace(minute=0, second=0, microsecond=0),
    }
    for function, reference in reference_functions.items():
        assert apply_column_function(spark, function, timestamps, "timestamp") == {
            ts: reference(ts) for ts in timestamps
        }


def test_timezone_naive_values_are_treated_as_utc(spark):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    assert apply_column_function(
        spark, times.utc_instant, [dst_gap_time], "timestamp_ntz"
    ) == {dst_gap_time: dst_gap_time}
    assert apply_column_function(
        spark, times.utc_instant, [date(2020, 1, 2)], "date"
    ) == {date(2020, 1, 2): datetime(2020, 1, 2)}


def test_tags(spark):
    expected = {
        " OAK , oak,,Été": ("oak", "été"),
        "a b": ("a b",),
        ",": (),
        "": (),
        None: None,
    }
    assert apply_column_function(spark, text.tags, expected) == expected


def test_parse_json_object_requires_single_well_formed_object(spark):
    valid_cases = {
        '{"a": 1, "b": "x"}': {"a": 1, "b": "x"},
        ' {"a": "1", "b": 2} ': {"a": None, "b": "2"},
    }
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
    ]
    invalid_inputs += [
        "{'a': 1}",
        '{"a": 1, "b": "x',
        r'{"b": "\q", "a": 1}',
        '{"b": "\t", "a": 1}',
        "null",
        "",
        "7",
    ]
    invalid_inputs += [
        '{"a": 1},null] junk',
        '{"a": 1},{"a": 1}] junk',
        '{"a": 1, "b": "x\\q}',
        '{"a": 1, "b": "x\t}',
    ]
    valid_cases |= {'{\t"a": 1, "b": "\\\\q\\u00e9"}': {"a": 1, "b": "\\qé"}}
    expected = (
        valid_cases | {"{}": {"a": None, "b": None}} | dict.fromkeys(invalid_inputs)
    )
    schema = StructType.fromDDL("a bigint, b string")
    assert (
        apply_column_function(
            spark, lambda line: json_text.parse_json_object(line, schema), expected
        )
        == expected
    )


@pytest.mark.parametrize("fractions_are_usual", [True, False])
def test_verbatim_parsing_preserves_number_formatting_and_strings(
    spark, fractions_are_usual
):
    number_literals = [
        "0.00050",
        "-1E3",
        "7",
        "0",
        "-0",
        "-0.0",
        "12345678.5",
        "1e999",
        "-1e999",
        "0.1234567890123456789012",
    ]
    expected = {
        f'{{"b" :{number}, "a": 7}}': {"a": 7, "b": number}
        for number in number_literals
    }
    expected |= {f'{{"b"{" " * 50}:{" " * 50}1.50}}': {"a": None, "b": "1.50"}}
    expected |= {r'{"b": "said \"b\": 1.50"}': {"a": None, "b": 'said "b": 1.50'}}
    expected |= {
        '{"a": 1.0, "b": "2.5"}': {"a": None, "b": "2.5"},
        '{"b": 1.}': None,
        '{"b": 01.5}': None,
    }

    def parse_line(line):
        return json_text.parse_json_object_verbatim(
            line, StructType.fromDDL("a bigint, b string"), fractions_are_usual
        )

    assert apply_column_function(spark, parse_line, expected) == expected


def test_json_type(spark):
    expected = {
        "1": "bigint",
        "1.0": "double",
        "1e3": "double",
        "true": "boolean",
        '"1"': "string",
        "null": None,
    }
    expected |= {"{}": "struct", "[1]": "array", "9" * 20: "bigint"}
    assert (
        apply_column_function(
            spark, lambda value: json_text.json_type(F.parse_json(value)), expected
        )
        == expected
    )
