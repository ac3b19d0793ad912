"""Row numbering, pagination and exact medians without sorting a table or group in a single task.

Distinct integers are bucketed into blocks by their high bits. A block holds at most ``2 ** bits``
values regardless of their distribution, so a window over one block has a bounded size. Block
offsets are computed the same way, as a prefix sum over the block counts. No sampling is involved,
so row numbers are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16
REGION_BITS = 24


def _preceding_weight_sum(
    weight_col: str, order_by: str, partition_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight_col).over(window) - F.col(weight_col)


def _compute_block_offsets(df: DataFrame, key: str) -> DataFrame:
    """Compute the row count (``_rows``) and start offset (``_start``) for each block of a unique 64-bit key."""
    blocks = df.groupBy(F.shiftright(key, BLOCK_BITS).alias("_block")).agg(
        F.count("*").alias("_rows")
    )
    blocks = blocks.withColumn("_region", F.shiftright("_block", REGION_BITS))
    regions = blocks.groupBy("_region").agg(F.sum("_rows").alias("_rows"))
    regions = regions.select(
        "_region", _preceding_weight_sum("_rows", "_region", []).alias("_region_start")
    )
    start = F.col("_region_start") + _preceding_weight_sum(
        "_rows", "_block", ["_region"]
    )
    return blocks.join(regions, "_region").select(
        "_block", "_rows", start.alias("_start")
    )


def _add_row_offsets(df: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
    offset = (
        F.col("_start")
        + F.row_number().over(Window.partitionBy("_block").orderBy(key))
        - 1
    )
    joined_df = df.withColumn("_block", F.shiftright(key, BLOCK_BITS)).join(
        blocks, "_block"
    )
    return joined_df.select(offset.alias("row_offset"), *df.columns)


def number_rows(df: DataFrame, key: str) -> DataFrame:
    """Prepend a zero-based ``row_offset`` column, ordered by the unique integer ``key``."""
    return _add_row_offsets(df, key, _compute_block_offsets(df, key))


def paginate(df: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Return up to ``limit`` rows starting at ``offset``, as numbered by :func:`number_rows`.

    Spark's built-in ``OFFSET`` sends all skipped rows to a single task. This only counts them,
    and numbers just the blocks that overlap the page.
    """
    if offset < 0 or limit < 0:
        raise ValueError("The offset and the limit must not be negative.")
    overlaps_page = (F.col("_start") < offset + limit) & (
        F.col("_start") + F.col("_rows") > offset
    )
    bounds = (
        _compute_block_offsets(df, key)
        .filter(overlaps_page)
        .agg(F.min("_block"), F.max("_block"), F.min("_start"))
    )
    first_block, last_block, base_offset = bounds.first()
    if first_block is None:
        return df.select(F.lit(0).cast("bigint").alias("row_offset"), "*").limit(0)
    candidates_df = df.filter(
        F.col(key).between(
            first_block << BLOCK_BITS, ((last_block + 1) << BLOCK_BITS) - 1
        )
    )
    numbered_df = number_rows(candidates_df, key).withColumn(
        "row_offset", F.col("row_offset") + base_offset
    )
    return numbered_df.filter(F.col("row_offset").between(offset, offset + limit - 1))


def lower_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact lower ``median``: the value at rank ceil(n / 2), or null if all values are null.

    ``histogram`` has one row per group and 32-bit value in ``value_col``, with its frequency in
    ``weight_col``. In the result, ``weight_col`` is the group's total, including null values.
    """
    bucketed_df = histogram.select(
        F.struct(*group_cols).alias("_group"),
        F.coalesce(F.shiftright(value_col, BLOCK_BITS), F.lit(0)).alias("_block"),
        F.when(F.col(value_col).isNotNull(), F.col(weight_col))
        .otherwise(0)
        .alias("_known"),
        value_col,
        weight_col,
    )
    blocks = bucketed_df.groupBy("_group", "_block").agg(
        F.sum("_known").alias("_known")
    )
    median_rank = F.shiftright(
        F.sum("_known").over(Window.partitionBy("_group")) + 1, 1
    )
    blocks = blocks.select(
        "_group",
        "_block",
        (median_rank - _preceding_weight_sum("_known", "_block", ["_group"])).alias(
            "_left"
        ),
    )
    in_lower_half = _preceding_weight_sum(
        "_known", value_col, ["_group", "_block"]
    ) < F.col("_left")
    lower_half = bucketed_df.join(blocks, ["_group", "_block"]).withColumn(
        "_lower", F.when(in_lower_half, F.col(value_col))
    )
    medians = lower_half.groupBy("_group").agg(
        F.sum(weight_col).alias(weight_col), F.max("_lower").alias("median")
    )
    return medians.select("_group.*", weight_col, "median")
