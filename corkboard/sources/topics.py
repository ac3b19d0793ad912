"""Read and write topics as JSON Lines files under ``<root>/topics/<account>.<kind>/partition=<n>/``."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date, utc_instant
from corkboard.model import DEFAULT_ACCOUNT, KINDS, RecordKind
from corkboard.operators.decoding import to_raw_records, decode_lines
from corkboard.operators.relational import collect_scalar
from corkboard.sources.files import HadoopFiles, escape_glob

# The only partition of each topic that the jobs read.
LIVE_PARTITION = 0

# Connectors and Spark's JSON writer produce .json files; lines restored verbatim are in .txt files.
TOPIC_FILES = "*.{json,txt}"

_DATE_PARTITION_PREFIX = "landed_on="

# Matches names that are neither hidden nor date partition directories.
_UNDATED_GLOB = (
    "{"
    + ",".join(
        f"{_DATE_PARTITION_PREFIX[:i]}[^{char}{'' if i else '_.'}]*"
        for i, char in enumerate(_DATE_PARTITION_PREFIX)
    )
    + "}"
)


def topic_lines(
    lines: DataFrame, kind: RecordKind, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Filter landed lines to the topic and partition that the jobs read for ``kind``."""
    return lines.filter(
        (F.col("topic") == kind.topic(account))
        & (F.col("partition_no") == LIVE_PARTITION)
    )


def _read_files(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    return spark.read.text(
        patterns, lineSep="\n", pathGlobFilter=TOPIC_FILES, recursiveFileLookup=True
    )


def _folder_date() -> Column:
    """Extract the date from a file's ``landed_on=<date>`` directory, or null if there is none."""
    return F.substring(
        F.substring_index("_metadata.file_path", "/landed_on=", -1), 1, 10
    ).try_cast("date")


def _landing_date() -> Column:
    return F.coalesce(
        _folder_date(), utc_date(F.col("_metadata.file_modification_time"))
    ).alias("landed_on")


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read lines from all topics and partitions under ``root``, with each file's location and landing time."""
    file_path = F.col("_metadata.file_path")
    path_regex = r".*/topics/([^/]+)/partition=(\d+)/"
    return _read_files(spark, f"{escape_glob(root)}/topics/*/partition=*").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(file_path, path_regex, 1).alias("topic"),
        F.regexp_extract(file_path, path_regex, 2).cast("int").alias("partition_no"),
        F.col("_metadata.file_name").alias("file_name"),
        F.coalesce(
            utc_instant(_folder_date()), "_metadata.file_modification_time"
        ).alias("landed_at"),
        F.col("value").alias("line"),
    )


@dataclass(frozen=True)
class TopicFolders:
    """An account's three topic directories under ``root``, which may be any URI that Spark can read.

    If ``landed_by`` is set, topics are read as of the end of that UTC date. If ``non_finite``
    is set, the strings that :meth:`publish` writes for NaN and infinity are parsed back to those values.
    """

    spark: SparkSession
    root: str
    account: str = DEFAULT_ACCOUNT
    landed_by: date | None = None
    non_finite: bool = False

    def folder(self, kind: RecordKind) -> str:
        return (
            f"{self.root}/topics/{kind.topic(self.account)}/partition={LIVE_PARTITION}"
        )

    def exists(self, kind: RecordKind) -> bool:
        return HadoopFiles(self.spark).exists(self.folder(kind))

    def check_account(self) -> None:
        if not any(map(self.exists, KINDS)):
            raise FileNotFoundError(
                f"There are no topics of the account {self.account} below {self.root}."
            )

    def lines(self, kind: RecordKind) -> DataFrame:
        """Read each ``line`` of a topic with its file's UTC landing date, ``landed_on``.

        The date comes from the file's ``landed_on=<date>`` directory, falling back to its
        modification time. In both cases, filtering on it prunes files without opening them.
        A topic with no data yet returns no rows, but an account with no topics raises an error.
        """
        self.check_account()
        lines = self._lines_in(
            [escape_glob(self.folder(kind))] if self.exists(kind) else []
        )
        return (
            lines.filter(F.col("landed_on") <= self.landed_by)
            if self.landed_by
            else lines
        )

    def landing_dates(self, kind: RecordKind) -> set[date]:
        """Return the distinct landing dates. Date partitions are parsed by name, without listing their files."""
        self.check_account()
        partition_dirs = HadoopFiles(self.spark).matching(
            self.folder(kind), f"{_DATE_PARTITION_PREFIX}????-??-??"
        )
        dates = {
            date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX))
            for name in partition_dirs
        }
        if undated_paths := self._present(kind, _UNDATED_GLOB):
            files_df = self.spark.read.load(
                undated_paths,
                "binaryFile",
                pathGlobFilter=TOPIC_FILES,
                recursiveFileLookup=True,
            )
            dates.update(collect_scalar(files_df, F.collect_set(_landing_date())))
        return dates

    def lines_of_day(self, kind: RecordKind, day: date) -> DataFrame:
        """Read the :meth:`lines` that landed on ``day``, without listing files in other date partitions."""
        return self._lines_in(
            self._present(kind, f"{_DATE_PARTITION_PREFIX}{day}", _UNDATED_GLOB)
        ).filter(F.col("landed_on") == day)

    def _present(self, kind: RecordKind, *patterns: str) -> list[str]:
        paths = (f"{escape_glob(self.folder(kind))}/{pattern}" for pattern in patterns)
        return list(filter(HadoopFiles(self.spark).any_match, paths))

    def _lines_in(self, patterns: list[str]) -> DataFrame:
        return _read_files(self.spark, patterns).select(
            F.col("value").alias("line"), _landing_date()
        )

    def read(self, kind: RecordKind) -> DataFrame:
        """Read a topic's JSON files as raw records using the declared schema.

        Each line is validated individually. Spark's JSON file reader would also accept records from
        a top-level array or from a line with trailing content.
        """
        return decode_lines(self.lines(kind), kind, non_finite=self.non_finite)

    def read_inferred(self, kind: RecordKind) -> DataFrame:
        """Read a topic with schema inference, including undeclared fields. This scans the files twice."""
        topic_path = escape_glob(self.folder(kind))
        return self.spark.read.json(
            topic_path, pathGlobFilter=TOPIC_FILES, recursiveFileLookup=True
        )

    def publish(self, kind: RecordKind, df: DataFrame) -> None:
        """Append database rows to a topic as JSON files."""
        to_raw_records(df, kind).write.json(
            self.folder(kind), "append", compression="none", ignoreNullFields=False
        )

    def restore(self, lines: DataFrame, dated: bool = True) -> TopicFolders:
        """Restore a table of landed lines to this account's topic directories, which must not exist yet.

        Lines are written verbatim, including malformed ones, and partitioned by landing date if
        ``dated`` is set. All three topics are written in a single pass without a shuffle.
        """
        topics = [kind.topic(self.account) for kind in KINDS]
        partition_columns = {
            "kind": F.substring_index("topic", ".", -1),
            "partition": F.col("partition_no"),
        }
        if dated:
            partition_columns["landed_on"] = utc_date(F.col("landed_at"))
        output_df = lines.filter(
            F.col("topic").isin(topics) & F.col("line").isNotNull()
        ).withColumns(partition_columns)
        staging_path = f"{self.root}/_restoring-{uuid.uuid4().hex[:8]}"
        output_df.select(*partition_columns, "line").write.partitionBy(
            *partition_columns
        ).text(staging_path, compression="none", lineSep="\n")
        files = HadoopFiles(self.spark)
        for kind, topic in zip(KINDS, topics):
            if files.exists(f"{staging_path}/kind={kind.name}"):
                files.move(
                    f"{staging_path}/kind={kind.name}", f"{self.root}/topics/{topic}"
                )
            files.make_folder(self.folder(kind))
        return self
