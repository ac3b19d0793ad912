"""Read a dataset: a directory of Parquet tables containing the system's records.

``topic_<kind>``
    Historical topic records, parsed but not cleaned.
``topic_lines``
    Raw text of recently landed topic files, one row per line.
``stream_<kind>``
    Recorded stream data, one row per record.
``source_<kind>``
    A snapshot of the source database that feeds both the topics and the streams.
``post_clicks``, ``profile_follows``
    Engagement events for posts and profiles.

Explicit schemas avoid a Spark job to read Parquet footers and make Spark interpret the tables'
timezone-naive timestamps as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corkboard.model import (
    CLICK_SCHEMA,
    FOLLOW_SCHEMA,
    LINE_SCHEMA,
    STREAM_RECORD_SCHEMA,
    PostTables,
    RecordKind,
)
from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import decode_lines, decode_payloads
from corkboard.operators.joining import group_columns_by_kind, join_records
from corkboard.sources.files import HadoopFiles, escape_glob
from corkboard.sources.topics import topic_lines

# Typical Parquet row group size, and the minimum size of compressed JSON worth repartitioning.
ROW_GROUP_BYTES = 128 * 2**20
MIN_SPLIT_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``folder``. Each is a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def size(self, *tables: str) -> int:
        """Return the total size of the tables in bytes."""
        files = HadoopFiles(self.spark)
        return sum(files.size(self._path(table)) for table in tables)

    def archive(self, kind: RecordKind) -> DataFrame:
        """Read a topic's raw history, including duplicates and malformed records."""
        return self._read(f"topic_{kind.name}", kind.schema)

    def cleaned(
        self, kind: RecordKind, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the key and ``columns`` (default: all) of a topic's cleaned history, one row per non-null key."""
        return clean(self.archive(kind), kind, columns, drop_null_keys=True)

    def posts(self, *columns: str) -> DataFrame:
        """Return the key and cleaned ``columns`` of each historical post that has the required record kinds."""
        return join_records(
            self.cleaned(kind, kind_columns)
            for kind, kind_columns in group_columns_by_kind(columns).items()
        )

    def lines(self, for_parsing: bool = False) -> DataFrame:
        lines = self._read("topic_lines", LINE_SCHEMA)
        return (
            self._on_all_cores(lines, "topic_lines", "line_id")
            if for_parsing
            else lines
        )

    def landed(
        self, kind: RecordKind, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Decode ``fields`` (default: all) from the landed lines that the batch job reads."""
        return decode_lines(topic_lines(self.lines(), kind), kind, fields)

    def recorded(self, kind: RecordKind) -> DataFrame:
        return self._read(f"stream_{kind.name}", STREAM_RECORD_SCHEMA)

    def streamed(
        self, kind: RecordKind, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Decode ``fields`` (default: all) from a recorded stream."""
        return decode_payloads(self.recorded(kind), kind, fields)

    def source(self, kind: RecordKind) -> DataFrame:
        return self._read(f"source_{kind.name}", kind.database_schema)

    def database(self) -> PostTables:
        return PostTables.build(self.source)

    def clicks(self) -> DataFrame:
        """Read all click events, including duplicate deliveries."""
        return self._read("post_clicks", CLICK_SCHEMA)

    def follows(self) -> DataFrame:
        return self._read("profile_follows", FOLLOW_SCHEMA)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(escape_glob(self._path(table)))

    def _on_all_cores(self, df: DataFrame, table: str, id_column: str) -> DataFrame:
        """Repartition a table that may have fewer row groups than cores. Larger tables are left unchanged.

        Each row group is read by a single task, and parsing its JSON costs far more than shuffling it.
        """
        size_bytes = self.size(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores, id_column)
            if MIN_SPLIT_BYTES < size_bytes < num_cores * ROW_GROUP_BYTES
            else df
        )
