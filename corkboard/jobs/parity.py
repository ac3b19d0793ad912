"""Check that the batch and streaming pipelines produce the same cleaned records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from corkboard.functions.numbers import real_number
from corkboard.model import KEY, KINDS, PostTables, RecordKind
from corkboard.operators.cleaning import CLEAN_COLUMNS
from corkboard.operators.relational import union_by_name


def _cast_to_batch_type(value: Column, batch_type: DataType) -> Column:
    return (
        F.transform(value, real_number)
        if isinstance(batch_type, ArrayType)
        else value.try_cast(batch_type)
    )


def _compare_topic(
    kind: RecordKind, batch_df: DataFrame, stream_df: DataFrame
) -> DataFrame:
    columns = sorted(CLEAN_COLUMNS[kind])
    cast_columns = [
        _cast_to_batch_type(F.col(name), batch_df.schema[name].dataType).alias(name)
        for name in columns
    ]
    left_df = batch_df.dropna(subset=[KEY]).select(
        KEY, F.struct(*columns).alias("batch")
    )
    right_df = stream_df.dropna(subset=[KEY]).select(
        KEY, F.struct(*cast_columns).alias("stream")
    )
    mismatched_columns = [
        F.when(~F.col("batch")[name].eqNullSafe(F.col("stream")[name]), name)
        for name in columns
    ]
    status = (
        F.when(F.col("stream").isNull(), "batch_only")
        .when(F.col("batch").isNull(), "stream_only")
        .when(F.col("unequal") == "", "same")
        .otherwise("differs")
    )
    comparison_df = left_df.join(right_df, KEY, "full").withColumn(
        "unequal", F.concat_ws(",", *mismatched_columns)
    )
    return comparison_df.select(
        F.lit(kind.name).alias("topic"),
        KEY,
        status.alias("status"),
        F.when(status == "differs", F.col("unequal")).alias("differing_columns"),
    )


def compare_batch_and_stream(
    batch_tables: PostTables, stream_tables: PostTables
) -> DataFrame:
    """Report, per topic and key, whether the record is missing from a pipeline or which cleaned columns differ.

    Stream tables store numbers as strings. These are cast to the batch types first; non-numeric values become null.
    """
    return union_by_name(
        _compare_topic(kind, batch_tables.of(kind), stream_tables.of(kind))
        for kind in KINDS
    )
