"""Idempotent streaming sinks. Each applies a micro-batch exactly once, even when it is retried."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.operators.relational import collect_scalar, union_by_name
from corkboard.session import cached
from corkboard.sources.files import HadoopFiles
from corkboard.sources.growing import AppendOnlyTable
from corkboard.sources.stored import FORMAT_OPTIONS, StoredTable, publish_view
from corkboard.streaming.job import StreamJob, is_running

Transform = Callable[[DataFrame], DataFrame]

# Number of micro-batches to retain superseded files for, so that in-flight reads can finish.
GRACE_BATCHES = 32


@dataclass(frozen=True)
class JobOutput:
    """A streaming job's checkpoint and tables. The result is stored in ``<folder>/table`` and registered as ``name``."""

    spark: SparkSession
    folder: str
    table_format: str = "parquet"
    name: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def result_table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/table", self.table_format, self.name
        )

    def working_table(self, table_name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{table_name}", self.table_format)

    def batch_log(self, table_name: str, keyed: bool = False) -> AppendOnlyTable:
        """Return an append-only table partitioned by micro-batch ID."""
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/{table_name}",
            "batch bigint",
            self.table_format,
            keyed,
        )


@dataclass(frozen=True)
class CatalogTables:
    """Catalog tables that streams append to, each with its own data and checkpoint directories."""

    spark: SparkSession
    table_root: str
    checkpoint_root: str
    table_format: str = "parquet"
    database: str | None = None

    @classmethod
    @contextmanager
    def private(cls, spark: SparkSession, base_dir: str) -> Iterator[CatalogTables]:
        """Yield tables in a temporary database, isolating a test run from live tables of the same name.

        The database is dropped on exit. Its files remain in ``base_dir``, so existing DataFrames stay readable.
        """
        database = f"corkboard_{uuid.uuid4().hex[:12]}"
        location = HadoopFiles(spark).qualified(f"{base_dir}/{database}")
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {{location}}", location=location
        )
        try:
            yield cls(
                spark,
                f"{base_dir}/tables",
                f"{base_dir}/checkpoints",
                database=database,
            )
        finally:
            spark.sql(f"DROP DATABASE {database} CASCADE")

    def identifier(self, table: str) -> str:
        return ".".join(
            "`" + name.replace("`", "``") + "`"
            for name in (self.database, table)
            if name
        )

    def read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(self.identifier(table))

    def appending(self, table: str, stream_df: DataFrame) -> StreamJob:
        """Build the job ``query_<table>``, which appends ``stream_df`` to the table, creating it if needed."""
        data_dir, checkpoint_dir = self._folders(table, self._generation(table))
        return StreamJob(
            name=f"query_{table}",
            rows=stream_df,
            checkpoint=checkpoint_dir,
            sink=lambda writer: writer.toTable(
                self.identifier(table), self.table_format, path=data_dir
            ),
            result=lambda: self.read(table),
        )

    def reset(self, table: str) -> tuple[str, str]:
        """Reset a table and its checkpoint, so that its next job starts from the earliest record.

        Drops the table from the catalog and switches to a new, empty generation of directories. No
        files are deleted; the old data and checkpoint directories are returned for separate cleanup.
        """
        generation = self._generation(table)
        if is_running(self.spark, self._folders(table, generation)[1]):
            raise RuntimeError(f"Stop query_{table} before its table is reset.")
        identifier = self.identifier(table)
        if self.spark.catalog.tableExists(identifier):
            if self.spark.catalog.getTable(identifier).tableType != "EXTERNAL":
                raise ValueError(
                    f"{identifier} was not made by a stream job, and dropping it could delete its files."
                )
            self.spark.sql(f"DROP TABLE {identifier}")
        HadoopFiles(self.spark).make_folder(self._folders(table, generation + 1)[1])
        return self._folders(table, generation)

    def _generation(self, table: str) -> int:
        names = HadoopFiles(self.spark).matching(
            f"{self.checkpoint_root}/{table}", "generation-*"
        )
        return max((int(name.removeprefix("generation-")) for name in names), default=1)

    def _folders(self, table: str, generation: int) -> tuple[str, str]:
        subdir = f"{table}/generation-{generation}"
        return (
            HadoopFiles(self.spark).qualified(f"{self.table_root}/{subdir}"),
            f"{self.checkpoint_root}/{subdir}",
        )


def append_job(name: str, stream_df: DataFrame, output: JobOutput) -> StreamJob:
    """Build a job that appends ``stream_df`` to the result table."""
    options = {
        "path": HadoopFiles(output.spark).qualified(f"{output.folder}/table"),
        "format": output.table_format,
    }
    options |= FORMAT_OPTIONS.get(output.table_format, {})
    return StreamJob(
        name=name,
        rows=stream_df,
        checkpoint=output.checkpoint,
        sink=lambda writer: (
            writer.toTable(output.name, **options)
            if output.name
            else writer.start(**options)
        ),
        result=lambda: output.spark.read.schema(stream_df.schema.toDDL()).load(
            **options
        ),
    )


def foreach_batch_job(
    name: str,
    stream_df: DataFrame,
    output: JobOutput,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that caches each micro-batch for reuse and passes it, with its batch ID, to ``process_batch``."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation: stateful operators commit only when executed, and a retry may never read their output.
            batch_df.write.format("noop").mode("append").save()
            process_batch(batch_df, batch_id)

    return StreamJob(
        name,
        stream_df,
        output.checkpoint,
        lambda writer: writer.foreachBatch(run_batch).start(),
        read_result,
        output_mode,
    )


def partition_append_job(
    name: str,
    stream_df: DataFrame,
    output: JobOutput,
    process_batch: Callable[[AppendOnlyTable, DataFrame, int], None],
    keyed: bool,
) -> StreamJob:
    """Build a job that calls ``process_batch(table, batch_df, batch_id)`` to append each partition of the result table."""
    table = output.batch_log("table", keyed)

    def read_result() -> DataFrame:
        return table.read().drop("batch")

    def process_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(table, batch_df, batch_id)
        if output.name:
            publish_view(
                output.name, read_result(), table.location(), output.table_format
            )

    return foreach_batch_job(name, stream_df, output, process_and_publish, read_result)


def overwrite_batch(
    table: StoredTable,
    batch_id: int,
    build_df: Callable[[], DataFrame],
    partition: Column | None = None,
) -> None:
    """Overwrite the table with ``build_df()``, or just each ``partition`` in it, unless the batch is already committed."""
    if batch_id < (table.version() or 0):
        table.publish()
    elif partition is None:
        table.replace(build_df(), version=batch_id + 1)
    else:
        table.replace_parts(build_df(), partition, version=batch_id + 1)
    table.discard_own_folders(unused_since=batch_id + 1 - GRACE_BATCHES)


def upsert_batch(
    table: StoredTable,
    batch_id: int,
    updates: DataFrame,
    merge: Transform,
    partition: Column | None = None,
) -> None:
    """Upsert a micro-batch. ``merge`` combines the existing and new rows for each key into a single row.

    By default the whole table is rewritten, which suits small tables. For a large table, pass a
    ``partition`` expression so that only the affected partitions are read and rewritten.
    """

    def merge_updates() -> DataFrame:
        if not table.exists():
            return merge(updates)
        return merge(
            union_by_name(
                [
                    updates,
                    table.read(
                        None
                        if partition is None
                        else collect_scalar(updates, F.collect_set(partition))
                    ),
                ]
            )
        )

    overwrite_batch(table, batch_id, merge_updates, partition)


def upsert_job(
    name: str,
    stream_df: DataFrame,
    output: JobOutput,
    merge: Transform,
    partition: Column | None = None,
) -> StreamJob:
    """Build a job that upserts each micro-batch into the result table with :func:`upsert_batch`."""
    table = output.result_table()
    return foreach_batch_job(
        name,
        stream_df,
        output,
        lambda batch_df, batch_id: upsert_batch(
            table, batch_id, batch_df, merge, partition
        ),
        table.read,
    )


def running_totals_job(
    name: str,
    stream_df: DataFrame,
    output: JobOutput,
    merge: Transform,
    finalize: Transform,
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that upserts ``stream_df`` into ``<folder>/totals`` and writes ``finalize(totals)`` as its result."""
    totals_table = output.working_table("totals")
    result_table = output.result_table()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(totals_table, batch_id, batch_df, merge)
        overwrite_batch(result_table, batch_id, lambda: finalize(totals_table.read()))

    return foreach_batch_job(
        name, stream_df, output, process_batch, result_table.read, output_mode
    )
