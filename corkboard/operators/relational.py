"""Small relational helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_scalar(df: DataFrame, column: Column | str) -> Any:
    """Collect a single value, such as a setting or a total. Return None for no rows and raise for more than one."""
    rows = df.select(column).take(2)
    if len(rows) > 1:
        raise ValueError(f"Expected at most one row for {column}.")
    return rows[0][0] if rows else None


def desc_with_tiebreak(metric_col: str, tiebreak_col: str) -> list[Column]:
    """Return a sort order of ``metric_col`` descending, then ``tiebreak_col`` ascending, with nulls last."""
    return [F.col(metric_col).desc_nulls_last(), F.col(tiebreak_col).asc_nulls_last()]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
    keep_ties: bool = False,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group, optionally with their rank in a column named ``rank_as``.

    Spark applies the limit in every map task before the shuffle, so even a very large group
    reaches its reducer as a few rows per task.
    """
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    top_df = df.withColumn("_place", rank).filter(F.col("_place") <= n)
    return (
        top_df.withColumnRenamed("_place", rank_as)
        if rank_as
        else top_df.drop("_place")
    )


def flag_key_presence(sources: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct key, with a boolean column per source indicating whether it contains the key.

    Uses a single aggregation instead of a chain of full outer joins. Null keys are dropped.
    """
    flagged_df = union_by_name(
        df.select(*keys, *[F.lit(flag == source).alias(flag) for flag in sources])
        for source, df in sources.items()
    )
    return (
        flagged_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*[F.max(flag).alias(flag) for flag in sources])
    )
