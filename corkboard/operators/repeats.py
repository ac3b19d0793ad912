"""Deduplication of redelivered records in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.model import KEY
from corkboard.operators.relational import top_n_per_group


def deduplicate_within_batches(
    stream_df: DataFrame, keys: Sequence[str], ends_of: str | None = None
) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, without a shuffle or any state.

    Batch ``dropDuplicates`` does a partial aggregation before the shuffle, but the streaming version
    does not, so every duplicate of a hot key would go to a single task. This acts as the map-side
    combiner. If ``ends_of`` names a column, the rows with its minimum and maximum value are kept for
    each key; otherwise the first row is kept.
    """
    keys = list(keys)
    agg_funcs = ["min", "max"] if ends_of else ["min"]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(ends_of) if ends_of else batch
            indexed_keys = pa.table(
                {key: ordered[key] for key in keys} | {"place": np.arange(len(ordered))}
            )
            row_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", func) for func in agg_funcs]
            )
            yield ordered.take(
                np.unique(
                    [row_indices[f"place_{func}"].to_numpy() for func in agg_funcs]
                )
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one complete row per key, treating null keys as equal. Streaming state never expires.

    Both modes drop duplicates map-side first. Batch mode uses a top-1 window, which passes
    string-heavy rows through as they are, whereas ``dropDuplicates`` would copy them column by column.
    """
    if df.isStreaming:
        return deduplicate_within_batches(df, [KEY]).dropDuplicates([KEY])
    return top_n_per_group(df, [KEY], [F.col(KEY)])
