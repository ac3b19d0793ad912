"""Spark session utilities: shared scratch space, lineage truncation, task counts and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import get_ident
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from corkboard.sources.files import HadoopFiles, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Run folders created for the current result, by thread ID. A thread-local cannot be pickled with a task closure.
_scratch_folders: dict[int, list[str]] = {}


def local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local Spark session. On a cluster, pass the cluster's own session to the jobs instead."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression costs more than running a small query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Compile generated code once and share it across all queries and streams.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("corkboard")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corkboard-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run in the shared folder."""
    folder = f"{get_shared_folder(spark)}/corkboard/{label}-{uuid.uuid4().hex[:12]}"
    _scratch_folders.get(get_ident(), []).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    Unlike a checkpoint, the result is compressed, has a known size and supports column pruning.
    """
    folder = new_run_folder(rows.sparkSession, label)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage the result of ``compute``, then delete the intermediate run folders it created.

    Folders created before the call or by other threads are kept, and nothing is deleted on failure.
    In nested calls, the result's own folder is tracked as a scratch folder of the enclosing call.
    """
    thread_id = get_ident()
    outer_folders, _scratch_folders[thread_id] = _scratch_folders.get(thread_id), []
    try:
        rows = compute()
    finally:
        created_folders = _scratch_folders.pop(thread_id)
        if outer_folders is not None:
            _scratch_folders[thread_id] = outer_folders
    result = staged(rows, label)
    files = HadoopFiles(rows.sparkSession)
    for folder in created_folders:
        files.remove(folder)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(
    spark: SparkSession, work_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use: one per core, unless ``work_size`` is too small or too large for that.

    Intended for the few stages that adaptive query execution cannot size automatically.
    """
    parallelism = min(
        work_size // min_per_task + 2, spark.sparkContext.defaultParallelism
    )
    return max(parallelism, work_size // max_per_task + 1)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
