"""Select database rows by offset, for pagination or as a random sample to replay as traffic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.model import KEY, KINDS, PIN, PostTables, RecordKind
from corkboard.operators.ordering import number_rows, paginate
from corkboard.session import run_in_parallel, materialize, task_count

DEFAULT_SEED = 100

# Minimum and maximum number of draws per task.
DRAWS_PER_TASK = (10_000, 5_000_000)


@runtime_checkable
class Destination(Protocol):
    """A sink of three topics or three streams, one per record kind."""

    def publish(self, kind: RecordKind, df: DataFrame) -> None: ...


def read_page(
    source: Callable[[RecordKind], DataFrame], kind: RecordKind, offset: int, limit: int
) -> DataFrame:
    """Read up to ``limit`` rows of a source table in key order, starting at ``offset``, and add ``row_offset``."""
    return paginate(source(kind), kind.key, offset, limit)


def sample_post_keys(
    pin_df: DataFrame, count: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample posts uniformly with replacement, returning ``draw_no``, ``row_offset`` and the key.

    ``count`` defaults to the number of posts. Each offset is a hash of the seed and the draw number. Unlike
    ``rand``, this is independent of partitioning, so the sample is deterministic across clusters and retries.
    """
    spark = pin_df.sparkSession
    post_count = pin_df.count()
    count = post_count if count is None else count
    num_partitions = task_count(spark, count, *DRAWS_PER_TASK)
    offset = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), "id"), F.lit(max(post_count, 1))
    )
    draws_df = spark.range(count, numPartitions=num_partitions).select(
        F.col("id").alias("draw_no"), offset.alias("row_offset")
    )
    keys_df = number_rows(pin_df.select(F.col(PIN.key).alias(KEY)), KEY)
    return draws_df.join(keys_df, "row_offset").select("draw_no", "row_offset", KEY)


def select_rows_by_keys(database: PostTables, keys_df: DataFrame) -> PostTables:
    """Return the database rows matching ``keys_df``, once per occurrence of each key."""
    return PostTables.build(
        lambda kind: database.of(kind).join(
            keys_df.select(F.col(KEY).alias(kind.key)), kind.key
        )
    )


def replay_sample(
    database: PostTables,
    destinations: Sequence[Destination],
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample posts, publish their pin, geo and user rows to every destination, and return the draws."""
    draws_df = materialize(sample_post_keys(database.pin, count, seed))
    sampled_tables = select_rows_by_keys(database, draws_df)

    def publish(delivery: tuple[Destination, RecordKind]) -> None:
        destination, kind = delivery
        destination.publish(kind, sampled_tables.of(kind))

    run_in_parallel(draws_df.sparkSession, publish, product(destinations, KINDS))
    return draws_df
