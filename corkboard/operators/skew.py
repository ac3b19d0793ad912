"""Salted many-to-one joins for skewed keys.

Both joins distribute a hot key's rows across salt buckets (``_lane``) and replicate its lookup row to each
bucket. They differ in how they identify hot keys, and always return the same result as a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.relational import collect_scalar

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 50_000
MOST_HOT_KEYS = 10_000

BROADCAST_BYTES = 32 * 2**20
UNIFORM_SALT_BUCKETS = 256


def salt_bucket_count(
    load: Column, rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> Column:
    """Return the number of salt buckets for a key with ``load`` rows."""
    return F.least(
        F.greatest(F.ceil(load / rows_per_lane), F.lit(1)), F.lit(MAX_SALT_BUCKETS)
    )


def compute_salt(salt_by: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(salt_by), num_buckets)


def explode_salts(num_buckets: Column) -> Column:
    """Generate one row per salt value."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))


def join_spread(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    load: Column,
    salt_by: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting the hot keys.

    ``lookup_df`` has one row per key, and ``load`` is an expression over it that gives the key's row count.

    Adaptive query execution cannot split a skewed join when one side is aggregated by the join key,
    which is the case when joining a group's aggregates back to its rows.

    Only the ``MOST_HOT_KEYS`` hottest keys are broadcast. Any other key holds less than
    1 / ``MOST_HOT_KEYS`` of the rows and joins with salt 0.
    """
    lookup_df = lookup_df.withColumn("_lanes", salt_bucket_count(load, rows_per_lane))
    hot_keys = (
        lookup_df.filter(F.col("_lanes") > 1)
        .select(*keys, "_lanes")
        .orderBy(F.desc("_lanes"), *keys)
    )
    salt = compute_salt(salt_by, F.coalesce("_lanes", F.lit(1)))
    salted_df = rows.join(
        F.broadcast(hot_keys.limit(MOST_HOT_KEYS)), list(keys), "left"
    ).withColumn("_lane", salt)
    replicated_df = lookup_df.withColumn("_lane", explode_salts(F.col("_lanes")))
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Join batch or streaming ``rows`` to a static ``lookup_df`` that is normally small.

    The lookup is broadcast if its estimated size fits in ``BROADCAST_BYTES``. Otherwise every key is salted.
    """
    size_bytes = (
        collect_scalar(lookup_df, F.sum(F.octet_length(F.to_json(F.struct("*"))))) or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys))
    salted_df = rows.withColumn(
        "_lane", compute_salt(salt_by, F.lit(UNIFORM_SALT_BUCKETS))
    )
    return salted_df.join(
        lookup_df.withColumn("_lane", explode_salts(F.lit(UNIFORM_SALT_BUCKETS))),
        [*keys, "_lane"],
    ).drop("_lane")
