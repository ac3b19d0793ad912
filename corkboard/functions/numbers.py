"""Numeric string parsing, bucketing and range checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Follower count suffixes and the zeros they expand to.
COUNT_SUFFIXES = {"k": "000", "M": "000000"}

# Minimum age of each age group. Minors and null ages are labelled unknown.
AGE_GROUPS = {"18-24": 18, "25-35": 25, "36-50": 36, "50+": 51}
UNKNOWN_AGE = "Unknown"

LATITUDE_LIMITS = (-90, 90)
LONGITUDE_LIMITS = (-180, 180)
AGE_LIMITS = (0, 120)

_DECIMAL = r"(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*)(?:\.(?<fraction>\d*))?"


def parse_integer(text: Column, target_type: str = "bigint") -> Column:
    """Parse a plain signed decimal, truncating toward zero. Return null on invalid input or overflow."""
    truncated = F.regexp_replace(text, rf"^\s*{_DECIMAL}\s*\z", "${sign}0${whole}")
    return F.when(text.contains("."), truncated).otherwise(text).try_cast(target_type)


def real_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent. Anything else is null, even tokens like ``inf`` that a cast accepts."""
    return F.when(
        text.rlike(rf"^\s*{_DECIMAL}(?:[eE][+-]?\d+)?\s*\z"), text.try_cast("double")
    )


def follower_count(text: Column) -> Column:
    """Parse a follower count using the standard rule, which replaces each suffix with its zeros.

    ``136k`` is 136000, but ``1.5k`` becomes ``1.5000`` and truncates to 1. Existing reports depend on
    this behaviour; :func:`true_follower_count` returns the intended value.
    """
    for suffix, zeros in COUNT_SUFFIXES.items():
        text = F.replace(text, F.lit(suffix), F.lit(zeros))
    return parse_integer(text, "int")


def true_follower_count(text: Column) -> Column:
    """Parse a follower count, treating its suffix as a multiplier: ``1.5k`` is 1500.

    The decimal point is shifted in the string, so the result is exact for any number of digits.
    """
    count = parse_integer(text)
    for suffix, zeros in COUNT_SUFFIXES.items():
        pattern = rf"^\s*{_DECIMAL}{suffix}\s*\z"
        integer_part = F.regexp_replace(text, pattern, "${sign}0${whole}")
        fraction_digits = F.rpad(
            F.regexp_replace(text, pattern, "${fraction}"), len(zeros), "0"
        )
        count = F.when(
            text.rlike(pattern),
            F.concat(integer_part, fraction_digits).try_cast("bigint"),
        ).otherwise(count)
    return count


def age_group(age: Column) -> Column:
    """Return the age group label for a numeric age."""
    label = F.lit(UNKNOWN_AGE)
    for name, min_age in AGE_GROUPS.items():
        label = F.when(age >= min_age, name).otherwise(label)
    return label


def is_valid_location(coordinates: Column) -> Column:
    """Check that a ``[latitude, longitude]`` pair is within valid bounds. NaN is invalid."""
    return coordinates[0].between(*LATITUDE_LIMITS) & coordinates[1].between(
        *LONGITUDE_LIMITS
    )
