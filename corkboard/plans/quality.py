"""Data quality reports: duplicate deliveries, missing records, cleaning losses and implausible values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.numbers import (
    AGE_LIMITS,
    LATITUDE_LIMITS,
    LONGITUDE_LIMITS,
    true_follower_count,
)
from corkboard.model import KEY, PIN, PostTables, RecordKind
from corkboard.operators.cleaning import (
    NO_DATA_MARKERS,
    clean_column,
    is_no_data_marker,
)
from corkboard.operators.relational import flag_key_presence, union_by_name
from corkboard.operators.repeats import deduplicate_by_key

# Possible outcomes of cleaning a value, in evaluation order.
CLEANING_OUTCOMES = ("raw_null", "marker", "unreadable", "kept")


def _keyed(raw_df: DataFrame, kind: RecordKind, *columns: Column | str) -> DataFrame:
    return raw_df.filter(F.col(kind.key).isNotNull()).select(
        F.col(kind.key).alias(KEY), *columns
    )


def repeat_delivery_profile(raw: PostTables) -> DataFrame:
    """Count keys and duplicate rows by topic and number of deliveries."""
    deliveries = union_by_name(
        _keyed(table, kind, F.lit(kind.name).alias("topic"))
        for kind, table in raw.items()
    )
    delivery_counts = deliveries.groupBy("topic", KEY).agg(F.count("*").alias("copies"))
    return delivery_counts.groupBy("topic", "copies").agg(
        F.count("*").alias("key_count"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        F.min(KEY).alias("min_ind"),
    )


def join_coverage(raw: PostTables) -> DataFrame:
    """Count join keys by which of the three tables contain them. Analyses drop keys that lack a required record."""
    keys_by_flag = {
        f"in_{kind.name}": _keyed(table, kind) for kind, table in raw.items()
    }
    coverage = (
        flag_key_presence(keys_by_flag, [KEY])
        .groupBy(*keys_by_flag)
        .agg(F.count("*").alias("key_count"))
    )
    # The unpartitioned window is safe because there are at most seven flag combinations.
    return coverage.withColumn(
        "key_share", F.col("key_count") / F.sum("key_count").over(Window.partitionBy())
    )


def _classify_cleaning_outcome(field: str) -> Column:
    conditions = [
        F.col(field).isNull(),
        is_no_data_marker(field),
        clean_column(field).isNull(),
        F.lit(True),
    ]
    return F.coalesce(
        *[F.when(condition, code) for code, condition in enumerate(conditions)]
    ).alias(field)


def _count_cleaning_losses(raw_df: DataFrame, kind: RecordKind) -> DataFrame:
    fields = [
        name
        for name in kind.schema.names
        if name in NO_DATA_MARKERS or name == kind.time_field
    ]
    outcomes = deduplicate_by_key(
        _keyed(raw_df, kind, *map(_classify_cleaning_outcome, fields))
    )
    column_stats = [
        F.struct(
            F.lit(field).alias("column_name"),
            F.count("*").alias("row_count"),
            *[
                F.count_if(F.col(field) == code).alias(outcome)
                for code, outcome in enumerate(CLEANING_OUTCOMES)
            ],
        )
        for field in fields
    ]
    return outcomes.agg(F.array(*column_stats).alias("tallies")).select(
        F.inline("tallies")
    )


def cleaning_loss_report(raw: PostTables) -> DataFrame:
    """Count null, no-data marker, unparseable and retained values for each column that cleaning can set to null.

    Values are classified before deduplication, so only outcome codes are shuffled, not the raw text.
    """
    return union_by_name(
        _count_cleaning_losses(table, kind) for kind, table in raw.items()
    )


def follower_count_true_value(raw_pin: DataFrame) -> DataFrame:
    """Compare each post's raw follower count, its value after standard cleaning and its true numeric value."""
    counts = deduplicate_by_key(_keyed(raw_pin, PIN, "follower_count")).select(
        KEY,
        F.col("follower_count").alias("raw_count"),
        clean_column("follower_count").alias("cleaned_count"),
        true_follower_count(F.col("follower_count")).alias("true_count"),
    )
    return counts.withColumn(
        "differs", ~F.col("cleaned_count").eqNullSafe(F.col("true_count"))
    )


def implausible_posts(geo: DataFrame, user: DataFrame) -> DataFrame:
    """Return one row per key and plausibility rule that its cleaned records violate. Nulls are not violations."""
    violation_conditions = {
        "latitude_range": ~F.col("coordinates")[0].between(*LATITUDE_LIMITS),
        "longitude_range": ~F.col("coordinates")[1].between(*LONGITUDE_LIMITS),
        "age_range": ~F.col("age").between(*AGE_LIMITS),
        "posted_before_joining": F.col("timestamp") < F.col("date_joined"),
    }
    rules = F.array(
        *[F.when(condition, rule) for rule, condition in violation_conditions.items()]
    )
    return (
        geo.join(user, KEY, "full")
        .select(KEY, F.explode(rules).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )
