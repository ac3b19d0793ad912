"""Bitmap-filtered joins between a wide table and a narrow table that matches only some of its rows.

A bitmap of the narrow table's join keys is broadcast, and only the rows that pass this filter are
shuffled. The bitmap has a fixed size, so its false positive rate rises as it fills, but the subsequent
join is always exact. The narrow table is scanned more than once, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.skew import join_spread

# Maximum bitmap size in 64-bit words, stored one word per row.
SIEVE_WORDS = 2**19


def _split_by_possible_match(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``lookup`` and those whose key definitely is not."""
    word_idx = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(F.xxhash64(key), 58).cast("int"),
    )
    keys = lookup.select(F.col(key).cast(rows.schema[key].dataType))
    bitmap = keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    probes = rows.select(
        F.struct("*").alias("row"), word_idx.alias("word"), mask.alias("bit")
    )
    probes = probes.join(F.broadcast(bitmap), "word", "left")
    might_match = F.coalesce("bits", F.lit(0)).bitwiseAND(F.col("bit")) != 0
    might_match &= F.col("row")[key].isNotNull()
    return probes.filter(might_match).select("row.*"), probes.filter(
        ~might_match
    ).select("row.*")


def approx_semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup``, plus some false positives, without shuffling ``rows``."""
    return _split_by_possible_match(rows, lookup, key)[0]


def anti_join(rows: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``exclusions``."""
    candidates, unmatched = _split_by_possible_match(rows, exclusions, key)
    return unmatched.unionByName(
        candidates.join(exclusions.select(key), key, "left_anti")
    )


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, size_col: str, salt_by: str
) -> DataFrame:
    """Inner join ``rows`` with ``groups`` on ``key``, salting groups with a large ``size_col`` to avoid skew."""
    return join_spread(
        approx_semi_join(rows, groups, key), groups, [key], F.col(size_col), salt_by
    )


def salted_left_join(
    rows: DataFrame, groups: DataFrame, key: str, size_col: str, salt_by: str
) -> DataFrame:
    """Like :func:`salted_join`, but keep unmatched rows, with nulls in the group columns."""
    candidates, unmatched = _split_by_possible_match(rows, groups, key)
    joined = join_spread(
        candidates, groups, [key], F.col(size_col), salt_by, how="left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
