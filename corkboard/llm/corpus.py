"""Corpus table readers, and the text patterns and column helpers shared by all operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.sources.dataset import ROW_GROUP_BYTES, MIN_SPLIT_BYTES
from corkboard.sources.files import HadoopFiles, escape_glob

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, dataset_dir: str, table: str, partition_key: str
) -> DataFrame:
    """Read a dataset table. If it may be a single row group, repartition by ``partition_key`` to use all cores."""
    path = f"{dataset_dir}/{table}.parquet"
    df = spark.read.parquet(escape_glob(path))
    if (
        MIN_SPLIT_BYTES < HadoopFiles(spark).size(path) < ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, partition_key)
    return df


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_corpus_table(spark, dataset_dir, "documents", "doc_id")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def complex_literal(value: list, data_type: str) -> Column:
    """Build a large or nested literal from a single JSON string, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per use inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
