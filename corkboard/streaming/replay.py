"""Replay a dataset's recorded streams through a job in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.model import CLICK_SCHEMA, RecordKind
from corkboard.operators.relational import union_by_name
from corkboard.session import run_in_parallel, new_run_folder
from corkboard.sources.dataset import Dataset
from corkboard.sources.files import HadoopFiles
from corkboard.sources.streams import FolderStreams
from corkboard.streaming.job import (
    RunningJobs,
    StreamJob,
    estimate_state_partitions,
    stream_session,
)
from corkboard.streaming.sinks import JobOutput

DELIVERIES = 2

MAX_TIMESTAMP = "TIMESTAMP '9000-01-01 00:00:00Z'"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Replay:
    """A single replay of the recorded streams for ``kinds``, with its own job ``output`` location.

    The input is split by arrival time into consecutive chunks, so watermarks advance and state expires as
    they would on a live stream. ``deliveries`` is either a number of equal time intervals or the
    timestamps to split at. ``streams`` exposes the records delivered so far.
    """

    def __init__(
        self,
        data: Dataset,
        kinds: Sequence[RecordKind],
        deliveries: int | Sequence[datetime] = DELIVERIES,
    ):
        self._data = data
        self._kinds = kinds
        self._files = HadoopFiles(data.spark)
        self._stream_folders: list[str] = []
        self.folder = new_run_folder(data.spark, "replay")
        self.output = JobOutput(data.spark, self.folder)
        input_bytes = data.size(*[f"stream_{kind.name}" for kind in kinds])
        session = stream_session(
            data.spark, estimate_state_partitions(data.spark, input_bytes)
        )
        self.streams = FolderStreams(session, f"{self.folder}/delivered")
        if isinstance(deliveries, Sequence):
            self._cuts = sorted(
                (cutoff - _EPOCH) // timedelta(microseconds=1) for cutoff in deliveries
            )
        else:
            self._cuts = self._even_cuts(deliveries)
        run_in_parallel(
            data.spark,
            lambda kind: self._stage(data.recorded(kind), self.streams.folder(kind)),
            kinds,
        )

    def add_clicks(self) -> DataFrame:
        """Add the dataset's clicks to the replay, assigned to deliveries by click time, and return their stream."""
        folder = f"{self.streams.root}/clicks"
        self._stage(self._data.clicks(), folder, time="clicked_at")
        return self.streams.spark.readStream.schema(CLICK_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )

    def closing_streams(self, kind: RecordKind) -> DataFrame:
        """Return the stream for ``kind`` with an end-of-input sentinel, for jobs that emit once a watermark passes.

        The sentinel arrives with the last delivery and has no payload and a far-future timestamp.
        It advances the watermark past all other records, flushing any pending results.
        """
        self._files.make_folder(f"{self.folder}/signals")
        sentinel = self.streams.spark.readStream.text(
            f"{self.folder}/signals", pathGlobFilter="end"
        )
        return union_by_name(
            [
                self.streams(kind),
                sentinel.select(F.expr(MAX_TIMESTAMP).alias("arrived_at")),
            ]
        )

    def deliveries(self) -> Iterator[int]:
        """Move one staged delivery at a time into the source folders and yield its one-based number."""
        for delivery_no in range(1, len(self._cuts) + 2):
            for folder in self._stream_folders:
                if self._files.exists(
                    staged_dir := f"{folder}-waiting/delivery={delivery_no}"
                ):
                    self._files.move(staged_dir, f"{folder}/{delivery_no}")
            if delivery_no > len(self._cuts):
                self._files.write_text(f"{self.folder}/signals/end", "end of input")
            yield delivery_no

    def consume(self, job: StreamJob) -> None:
        """Run ``job`` from its checkpoint until it has processed all available input."""
        RunningJobs([job], until_consumed=True).await_termination()

    def play(self, job: StreamJob) -> DataFrame:
        """Run ``job`` over all deliveries and return its result."""
        for _ in self.deliveries():
            self.consume(job)
        return job.result()

    def _even_cuts(self, deliveries: int) -> list[int]:
        if deliveries < 1:
            raise ValueError("There must be at least one delivery.")
        arrivals = union_by_name(map(self._data.recorded, self._kinds)).select(
            F.unix_micros("arrived_at").alias("at")
        )
        start, end = (
            micros or 0 for micros in arrivals.agg(F.min("at"), F.max("at")).first()
        )
        return [
            start + (end - start) * delivery_no // deliveries
            for delivery_no in range(1, deliveries)
        ]

    def _stage(self, records: DataFrame, folder: str, time: str = "arrived_at") -> None:
        past_cutoffs = F.filter(
            F.lit(self._cuts), lambda cutoff: cutoff <= F.unix_micros(time)
        )
        records.withColumn("delivery", F.size(past_cutoffs) + 1).write.partitionBy(
            "delivery"
        ).parquet(f"{folder}-waiting")
        if not self._files.matching(f"{folder}-waiting", "delivery=*"):
            # Write an empty file, since a job needs at least one input file to write its empty result.
            records.write.parquet(folder)
        self._files.make_folder(folder)
        self._stream_folders.append(folder)
