"""Derived dimension columns and filter predicates shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corkboard.functions import numbers
from corkboard.functions.times import utc_date, utc_year


def post_year() -> Column:
    return utc_year(F.col("timestamp")).alias("post_year")


def post_month() -> Column:
    """Truncate the post's UTC date to the first day of the month."""
    return F.trunc(utc_date(F.col("timestamp")), "month").alias("post_month")


def joining_year() -> Column:
    return utc_year(F.col("date_joined")).alias("joining_year")


def age_group(df: DataFrame) -> Column:
    """Return the user's age group. The ``age`` column of ``df`` may be numeric (batch) or a string (streaming)."""
    is_string = isinstance(df.schema["age"].dataType, StringType)
    return numbers.age_group(
        numbers.parse_integer(F.col("age")) if is_string else F.col("age")
    ).alias("age_group")


def has_poster() -> Column:
    return F.col("poster_name").isNotNull()


def has_image() -> Column:
    return F.col("image_src").isNotNull() & (F.col("image_src") != "")
