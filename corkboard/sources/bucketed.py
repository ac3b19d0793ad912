"""Read and write folders bucketed and sorted by a key, so that later joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog, so a table is registered just long enough to get a
DataFrame. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corkboard.sources.files import HadoopFiles, escape_glob


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"corkboard_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets on the ``keys`` columns. A folder must be read and written with the same spec."""

    keys: Sequence[str]
    count: int
    table_format: str = "parquet"

    def write(
        self, rows: DataFrame, folder: str, in_buckets: bool = False, **options: str
    ) -> None:
        """Write a new ``folder`` with one file per bucket.

        Set ``in_buckets`` to skip the shuffle when ``rows`` are already partitioned by bucket.
        """
        partitioned = rows if in_buckets else rows.repartition(self.count, *self.keys)
        writer = partitioned.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        writer = writer.option("__globPaths__", "false")
        with _temp_table_name(rows.sparkSession) as name:
            writer.saveAsTable(
                name,
                self.table_format,
                path=HadoopFiles(rows.sparkSession).qualified(folder),
                **options,
            )

    def read(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Read ``folder`` recursively as a bucketed table."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        location = (
            escape_glob(HadoopFiles(spark).qualified(folder))
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING {self.table_format} OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)
