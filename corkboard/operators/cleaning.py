"""Cleaning rules shared by batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from corkboard.functions.numbers import follower_count
from corkboard.functions.times import parse_time
from corkboard.model import GEO, KEY, PIN, USER, PostTables, RecordKind
from corkboard.operators.repeats import deduplicate_by_key

# Sentinel values that the upstream collector writes for missing data, by column. Matched against the whole value.
NO_DATA_MARKERS = {
    "title": ("No Title Data Available",),
    "description": (
        "No description available",
        "No description available Story format",
    ),
    "follower_count": ("User Info Error",),
    "poster_name": ("User Info Error",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "image_src": ("Image src error.",),
}

# Prefix that the collector adds to storage paths.
SAVE_LOCATION_PREFIX = "Local save in "

# Non-key columns of each cleaned table, in output order.
CLEAN_COLUMNS = {
    PIN: tuple(name for name in PIN.schema.names if name != PIN.key),
    GEO: ("country", "coordinates", "timestamp"),
    USER: ("user_name", "age", "date_joined"),
}

_SOURCE_FIELDS = {
    "coordinates": ("latitude", "longitude"),
    "user_name": ("first_name", "last_name"),
}

_CONVERSIONS: dict[str, Callable[..., Column]] = {
    "follower_count": follower_count,
    "save_location": lambda path: F.replace(path, F.lit(SAVE_LOCATION_PREFIX)),
    "coordinates": F.array,
    "timestamp": parse_time,
    "user_name": lambda first, last: F.concat(first, F.lit(" "), last),
    "date_joined": parse_time,
}


def get_source_fields(columns: Iterable[str]) -> list[str]:
    """Return the raw fields that the given cleaned columns are derived from."""
    return [
        field for column in columns for field in _SOURCE_FIELDS.get(column, (column,))
    ]


def is_no_data_marker(field: str) -> Column:
    """Check whether a raw field exactly matches one of its no-data markers."""
    return (
        F.col(field).isin(*NO_DATA_MARKERS[field])
        if field in NO_DATA_MARKERS
        else F.lit(False)
    )


def clean_column(column: str) -> Column:
    """Build the expression that derives a cleaned column from a raw record."""
    inputs = [
        F.when(~is_no_data_marker(f), F.col(f)) if f in NO_DATA_MARKERS else F.col(f)
        for f in get_source_fields([column])
    ]
    return _CONVERSIONS[column](*inputs) if column in _CONVERSIONS else inputs[0]


def clean_values(
    raw_df: DataFrame,
    kind: RecordKind,
    columns: Iterable[str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select the key and the cleaned ``columns`` (all by default), without deduplicating.

    Columns in ``keep`` pass through unchanged, as do those already typed as timestamps, e.g. from the database.
    """
    timestamp_cols = {
        field.name
        for field in raw_df.schema
        if isinstance(field.dataType, TimestampType)
    }
    output_cols = CLEAN_COLUMNS[kind] if columns is None else columns
    exprs = [
        name if name in timestamp_cols else clean_column(name).alias(name)
        for name in output_cols
    ]
    return raw_df.select(F.col(kind.key).alias(KEY), *exprs, *keep)


def clean(
    raw_df: DataFrame,
    kind: RecordKind,
    columns: Iterable[str] | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Clean raw records and deduplicate them by key.

    Malformed records have a null key and collapse into a single row that signals their presence,
    unless ``drop_null_keys`` is set. Values are converted first because numbers and timestamps are
    cheaper to shuffle than strings.
    """
    cleaned_df = clean_values(raw_df, kind, columns)
    return deduplicate_by_key(
        cleaned_df.filter(F.col(KEY).isNotNull()) if drop_null_keys else cleaned_df
    )


def clean_pin(raw_df: DataFrame) -> DataFrame:
    """Clean pin records: replace no-data markers with null, parse follower counts and strip the path prefix."""
    return clean(raw_df, PIN)


def clean_geo(raw_df: DataFrame) -> DataFrame:
    """Clean geo records: combine latitude and longitude into an array and parse the post timestamp."""
    return clean(raw_df, GEO)


def clean_user(raw_df: DataFrame) -> DataFrame:
    """Clean user records: concatenate first and last name (null if either is null) and parse ``date_joined``."""
    return clean(raw_df, USER)


def clean_all(raw_tables: PostTables) -> PostTables:
    return PostTables(
        clean_pin(raw_tables.pin),
        clean_geo(raw_tables.geo),
        clean_user(raw_tables.user),
    )
