"""Append-only partitioned tables in which each partition is written exactly once."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from corkboard.model import KEY
from corkboard.sources.bucketed import BucketSpec
from corkboard.sources.files import HadoopFiles, escape_glob
from corkboard.sources.stored import FORMAT_OPTIONS

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AppendOnlyTable:
    """A table laid out as ``<path>/<column>=<value>/``. Partitions are fully staged, then moved into place.

    A ``keyed`` table is bucketed by the post key, so new rows can be checked against existing keys
    without shuffling the table. The bucket count is the number of shuffle partitions at the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str,
        table_format: str = "parquet",
        keyed: bool = False,
    ):
        """``partition`` is the partition column's name and type, such as ``"loaded_on date"``."""
        self.spark = spark
        self.path = path
        self.table_format = table_format
        self._partition = partition
        self._prefix = f"{partition.split()[0]}="
        self._keyed = keyed
        self._options = FORMAT_OPTIONS.get(table_format, {})
        self._files = HadoopFiles(spark)

    def values(self) -> list[str]:
        """Return the non-null partition values as strings."""
        names = (
            name.removeprefix(self._prefix)
            for name in self._files.matching(self.path, f"{self._prefix}*")
        )
        return [name for name in names if name != _NULL_PARTITION]

    def has(self, partition_value: object) -> bool:
        return self._files.exists(self._folder(partition_value))

    def add(self, partition_value: object, df: DataFrame) -> None:
        """Write ``df``, even if empty, as a new partition. Do nothing if the partition already exists."""
        if self.has(partition_value):
            return
        if not self._layout():
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            schema_ddl = ", ".join(
                f"`{name}` {data_type}" for name, data_type in df.dtypes
            )
            self._files.write_text(
                f"{self.path}/_layout.json",
                json.dumps({"columns": schema_ddl, "buckets": num_buckets}),
            )
        staging_path = f"{self.path}/_writing-{uuid.uuid4().hex[:8]}"
        if self._keyed:
            self._buckets().write(df, staging_path, **self._options)
        else:
            df.write.save(staging_path, self.table_format, **self._options)
        self._files.move(staging_path, self._folder(partition_value))

    def location(self) -> str:
        """Return the path to pass to ``spark.read.load``."""
        return escape_glob(self._files.qualified(self.path))

    def read(self) -> DataFrame:
        schema = f"{self._layout()['columns']}, {self._partition}"
        return self.spark.read.load(
            self.location(), self.table_format, schema, **self._options
        )

    def read_partition(self, partition_value: object) -> DataFrame:
        partition_path = escape_glob(self._folder(partition_value))
        return self.spark.read.load(
            partition_path,
            self.table_format,
            self._layout()["columns"],
            **self._options,
        )

    def by_key(self) -> DataFrame:
        """Read a keyed table with its bucketing preserved, without the partition column."""
        return self._buckets().read(self.spark, self.path, self._layout()["columns"])

    def without_stored_keys(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self.by_key().select(KEY), KEY, "left_anti")
            if self._layout()
            else df
        )

    def _folder(self, partition_value: object) -> str:
        return f"{self.path}/{self._prefix}{_NULL_PARTITION if partition_value is None else partition_value}"

    def _layout(self) -> dict:
        path = f"{self.path}/_layout.json"
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def _buckets(self) -> BucketSpec:
        return BucketSpec([KEY], self._layout()["buckets"], self.table_format)
