"""Versioned tables with atomic commits, readable by plain Spark.

Spark's overwrite mode deletes a table before writing the new one, and its append mode duplicates rows
when a job is rerun. Here each write goes to a new version directory and is committed by writing its
manifest. The directories hold fully materialized rows in a standard format, so any reader can load the
table's ``location`` or query it by name. Older versions are left for storage retention policies to expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.operators.relational import collect_scalar
from corkboard.sources.files import HadoopFiles, escape_glob

# Records the table schema and the directory of each partition in this version.
MANIFEST = "_manifest.json"

# By default, Spark truncates JSON timestamps to milliseconds and treats a carriage return as a line separator.
FORMAT_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    },
    "text": {"lineSep": "\n"},
}

_UNPARTITIONED = "all"


def publish_view(name: str, df: DataFrame, location: str, table_format: str) -> None:
    """Create or replace the catalog view ``name`` over the files backing ``df``, in a single statement."""
    if df.isEmpty():
        # An empty table may have no files to infer the schema from.
        column_exprs, source_clause = dict.fromkeys(df.columns, "NULL"), "WHERE false"
    else:
        column_exprs, source_clause = {
            c: f"`{c}`" for c in df.columns
        }, f"FROM {table_format}.`{location.replace('`', '``')}`"
    select_list = ", ".join(
        f"CAST({column_exprs[column]} AS {data_type}) AS `{column}`"
        for column, data_type in df.dtypes
    )
    df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {select_list} {source_clause}"
    )


class StoredTable:
    """A versioned table at ``path`` in any file format Spark can write. Concurrent writers are not supported.

    If ``name`` is set, each commit also points a catalog view of that name at the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_format: str = "parquet",
        name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.table_format = table_format
        self.name = name
        self._options = FORMAT_OPTIONS.get(table_format, {})
        self._files = HadoopFiles(spark)
        self._last_use_of_own: dict[str, int] = {}

    def version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        return max(self._versions(), default=None)

    def exists(self) -> bool:
        return self.version() is not None

    def location(self) -> str:
        """Return a path for ``spark.read.load`` that matches only the latest committed version."""
        return self._location_of(self._manifest()["parts"].values())

    def superseded(self) -> list[str]:
        """List committed directories that the table no longer references, for storage cleanup."""
        active_dirs = (
            {
                directory.split("/")[0]
                for directory in self._manifest()["parts"].values()
            }
            if self.exists()
            else ()
        )
        return [
            f"{self.path}/{name}"
            for name in self._versions().values()
            if name not in active_dirs
        ]

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally limited to the partitions in ``parts``."""
        manifest = self._manifest()
        selected_parts = manifest["parts"] if parts is None else set(map(str, parts))
        directories = [
            directory
            for part, directory in manifest["parts"].items()
            if part in selected_parts
        ]
        return self._load(directories, StructType.fromJson(manifest["schema"]))

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage.

        ``audit`` runs on the written data before the commit. If it raises, readers still see the previous version.
        ``version`` defaults to the next number; callers with their own numbering may pass a higher one.
        """
        version = (self.version() or 0) + 1 if version is None else version
        version_dir = self._write(df, partition_by, version)
        written_df = self._load([version_dir], df.schema)
        if audit:
            audit(written_df)
        self._commit(version_dir, version, df.schema, {_UNPARTITIONED: version_dir})
        return written_df

    def replace_parts(
        self, df: DataFrame, partition_expr: Column, version: int
    ) -> None:
        """Overwrite only the partitions present in ``df``, as assigned by the integer ``partition_expr``."""
        parts = self._manifest()["parts"] if self.exists() else {}
        version_dir = self._write(
            df.withColumn("part", partition_expr).hint("rebalance", "part"),
            ["part"],
            version,
        )
        parts |= {
            name.removeprefix("part="): f"{version_dir}/{name}"
            for name in self._list(version_dir, "part=*")
        }
        parts.pop(_UNPARTITIONED, None)
        self._commit(
            version_dir, version, df.schema, parts or {_UNPARTITIONED: version_dir}
        )

    def publish(self) -> None:
        """Point the table's catalog view, if configured, at the latest committed version."""
        if self.name:
            publish_view(self.name, self.read(), self.location(), self.table_format)

    def discard_own_folders(self, unused_since: int) -> None:
        """Delete directories written by this instance and last referenced before version ``unused_since``."""
        for directory in [
            directory
            for directory, version in self._last_use_of_own.items()
            if version < unused_since
        ]:
            self._files.remove(f"{self.path}/{directory}")
            del self._last_use_of_own[directory]

    def _write(self, df: DataFrame, partition_by: Sequence[str], version: int) -> str:
        version_dir = f"version-{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{version_dir}"
        df.write.save(
            path,
            self.table_format,
            partitionBy=list(partition_by) or None,
            **self._options,
        )
        if partition_by and not self._list(version_dir, f"{partition_by[0]}=*"):
            # An empty DataFrame writes no partitions, but readers need a file to infer the schema from.
            df.limit(0).write.save(path, self.table_format, "append", **self._options)
        self._last_use_of_own[version_dir] = version
        return version_dir

    def _commit(
        self, version_dir: str, version: int, schema: StructType, parts: dict[str, str]
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "parts": parts}
        self._files.write_text(
            f"{self.path}/{version_dir}/{MANIFEST}", json.dumps(manifest)
        )
        active_dirs = {directory.split("/")[0] for directory in parts.values()}
        self._last_use_of_own |= dict.fromkeys(
            active_dirs & self._last_use_of_own.keys(), version
        )
        self.publish()

    def _list(self, directory: str, pattern: str) -> list[str]:
        return self._files.matching(f"{self.path}/{directory}", pattern)

    def _versions(self) -> dict[int, str]:
        version_dirs = [
            match.split("/")[0]
            for match in self._files.matching(self.path, f"version-*/{MANIFEST}")
        ]
        return {int(name.split("-")[1]): name for name in version_dirs}

    def _manifest(self) -> dict:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return json.loads(
            self._files.read_text(f"{self.path}/{versions[max(versions)]}/{MANIFEST}")
        )

    def _location_of(self, directories: Collection[str]) -> str:
        joined_dirs = ",".join(directories)
        return f"{escape_glob(self._files.qualified(self.path))}/" + (
            f"{{{joined_dirs}}}" if len(directories) > 1 else joined_dirs
        )

    def _load(self, directories: Collection[str], schema: StructType) -> DataFrame:
        paths = [self._location_of(directories)] if directories else []
        return self.spark.read.load(
            paths, self.table_format, schema, **self._options
        ).select(*schema.names)


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the ``StoredTable`` at ``path``, falling back to a plain Spark read if there is none."""
    table = StoredTable(spark, path, table_format)
    return table.read() if table.exists() else spark.read.load(path, table_format)


def read_settings(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> dict[str, str]:
    """Read a single-row table as string options by column name, keeping credentials out of code and CLI arguments."""
    settings = collect_scalar(read_table(spark, path, table_format), F.struct("*"))
    if settings is None:
        raise ValueError(f"The settings table at {path} is empty.")
    return {
        name: str(value)
        for name, value in settings.asDict().items()
        if value is not None
    }
