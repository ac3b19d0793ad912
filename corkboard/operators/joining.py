"""Join a post's cleaned records on the post key.

The key is unique in each table, so these joins cannot be skewed. Cleaning leaves the tables partitioned
and sorted by key, so joining them immediately afterwards needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from corkboard.model import KEY, RecordKind
from corkboard.operators.cleaning import CLEAN_COLUMNS


def group_columns_by_kind(columns: Collection[str]) -> dict[RecordKind, list[str]]:
    """Group the given cleaned columns by the record kind that they belong to."""
    unknown = set(columns).difference(*CLEAN_COLUMNS.values())
    if unknown:
        raise ValueError(f"No cleaned table has the columns {sorted(unknown)}.")
    columns_by_kind = {
        kind: [name for name in names if name in columns]
        for kind, names in CLEAN_COLUMNS.items()
    }
    return {kind: names for kind, names in columns_by_kind.items() if names}


def join_records(dfs: Iterable[DataFrame], how: str = "inner") -> DataFrame:
    """Join DataFrames on the post key, keeping a single key column."""
    return reduce(lambda left, right: left.join(right, KEY, how), dfs)
