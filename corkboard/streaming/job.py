"""Starting, awaiting and stopping streaming queries."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corkboard.session import task_count
from corkboard.sources.files import HadoopFiles

_CONF_PREFIX = "spark.sql.streaming"
_CLASS_PREFIX = "org.apache.spark.sql.execution.streaming"

STATE_STORE = f"{_CONF_PREFIX}.stateStore.providerClass"
ROCKSDB = f"{_CLASS_PREFIX}.state.RocksDBStateStoreProvider"

# Streaming defaults, which the parent session can override: keep state on disk rather than on the heap,
# and merge session windows locally before the shuffle.
STREAM_SETTINGS = {
    STATE_STORE: ROCKSDB,
    f"{_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}

# RocksDB supports changelog checkpointing and can use one state store per join partition instead of four.
ROCKSDB_SETTINGS = {
    f"{_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_CONF_PREFIX}.join.stateFormatVersion": "3",
}

# Optional settings for checkpoints on local disk, where Hadoop already writes checksums
# and Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_SETTINGS = {
    f"{_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
    f"{_CONF_PREFIX}.checkpointFileManagerClass": f"{_CLASS_PREFIX}.checkpointing.FileSystemBasedCheckpointFileManager",
}

# Minimum and maximum compressed input size per state partition.
STATE_PARTITION_BYTES = (2**20, 4 * 2**30)

log = logging.getLogger(__name__)


class LateRecordsError(RuntimeError):
    """Raised when a watermark drops records that arrive later than the job's ``disorder`` allows."""


def estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the number of state partitions from the input size.

    State is never repartitioned, and each partition adds a commit to every micro-batch.
    """
    return task_count(spark, input_bytes, *STATE_PARTITION_BYTES)


def stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a session with the streaming defaults, overridden by the configuration of ``spark``.

    The parent session is not modified. A job's ``state_partitions`` cannot change after its first start.
    """
    settings = dict(STREAM_SETTINGS)
    if spark.conf.get(STATE_STORE, ROCKSDB) == ROCKSDB:
        settings |= ROCKSDB_SETTINGS
    settings |= spark.conf.getAll
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    if (
        database := spark.catalog.currentDatabase()
    ) != session.catalog.currentDatabase():
        session.catalog.setCurrentDatabase(database)
    return session


def is_running(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the query that owns ``checkpoint`` is active in any session of the application.

    Uses the shared state because ``spark.streams`` only covers a single session.
    """
    files = HadoopFiles(spark)
    metadata_path = f"{checkpoint}/metadata"
    active_ids = spark._jsparkSession.sharedState().activeStreamingQueries().keySet()
    return files.exists(metadata_path) and json.loads(files.read_text(metadata_path))[
        "id"
    ] in map(str, active_ids)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. ``result`` reads the output written so far."""

    name: str
    rows: DataFrame
    checkpoint: str
    sink: Callable[[DataStreamWriter], StreamingQuery]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, until_consumed: bool = False) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        writer = self.rows.writeStream.queryName(self.name).outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint)
        return self.sink(
            writer.trigger(availableNow=True) if until_consumed else writer
        )


class RunningJobs:
    """A group of concurrent streaming queries that are all stopped if one fails.

    ``late_rows`` counts, by query, the rows that a watermark dropped while the queries were awaited.
    Dropped rows raise :class:`LateRecordsError`, or log a warning if ``allow_late`` is set.
    """

    def __init__(
        self,
        jobs: Iterable[StreamJob],
        until_consumed: bool = False,
        allow_late: bool = False,
    ):
        self.queries: list[StreamingQuery] = []
        self.late_rows: Counter[str] = Counter()
        self._allow_late = allow_late
        self._inspected_until: dict[str, str] = {}
        try:
            for job in jobs:
                self.queries.append(job.start(until_consumed))
        except BaseException:
            self.stop()
            raise

    def await_termination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([self._await_briefly(query) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _await_briefly(self, query: StreamingQuery) -> bool:
        terminated = query.awaitTermination(1)
        last_checked = self._inspected_until.get(query.name, "")
        if (progress := query.lastProgress) and progress.timestamp > last_checked:
            batches = [
                batch
                for batch in query.recentProgress
                if batch.timestamp > last_checked
            ]
            self._inspected_until[query.name] = batches[-1].timestamp
            if dropped := sum(
                op.numRowsDroppedByWatermark
                for batch in batches
                for op in batch.stateOperators
            ):
                self.late_rows[query.name] += dropped
                message = f"{query.name} dropped {dropped} rows that came too late. Give it a longer disorder."
                if not self._allow_late:
                    raise LateRecordsError(message)
                log.warning(message)
        return terminated
